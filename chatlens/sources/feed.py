"""The live message feed: typed messages captured as they arrive.

Rows may be delivered again later (same event_id, later received_at) or
repeated exactly. ``dedupe_feed`` keeps the earliest delivery of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("reply_to", T.LongType()),
    ]
)

FEED_COLUMNS = [f.name for f in MESSAGE_FEED_SCHEMA.fields]


def read_message_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_FEED_SCHEMA).parquet(path)


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the earliest received_at.

    Redeliveries carry equal other fields, so the earliest one is found with a
    single aggregate that combines map-side, not a sort of each event's rows.
    """
    others = [c for c in FEED_COLUMNS if c not in ("event_id", "received_at")]
    agg = feed.groupBy("event_id").agg(
        F.min(F.struct("received_at", *others)).alias("first")
    )
    return agg.select(
        "event_id",
        *[F.col("first." + c).alias(c) for c in ("chat_id", "sender", "sent_at", "received_at", "kind", "body", "reply_to")],
    )
