"""Matching live-captured feed messages with the same messages in exports.

Both sides are first reduced to distinct messages (the feed by event_id, the
exports by removing overlapping copies), then keyed by chat, time, sender,
type and text. Repeats of one key are numbered on each side so that two
identical messages match two, not four, rows. A full outer join on the key and
that number lists each message once, with where it was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH_KEY = ["chat_id", "ts", "sender", "msg_type", "text"]

def feed_export_matching(feed: DataFrame, history: DataFrame) -> DataFrame:
    """chat_id, ts, sender, msg_type, text, copy, event_id, in_feed, in_export, status.

    ``feed`` is the de-duplicated feed; ``history`` the de-duplicated export
    messages (chat_id, ts, sender, body, copy, msg_type). Text is compared
    only for text messages; media match on type.
    """
    f = feed.select(
        "chat_id",
        F.col("sent_at").alias("ts"),
        "sender",
        F.upper("kind").alias("msg_type"),
        F.when(F.col("kind") == "text", F.col("body")).alias("text"),
        "event_id",
    )
    key_order = Window.partitionBy(*MATCH_KEY).orderBy("event_id")
    f = f.withColumn("copy", F.row_number().over(key_order)).withColumn("in_feed", F.lit(True))
    e = history.select(
        "chat_id",
        "ts",
        "sender",
        "msg_type",
        F.when(F.col("msg_type") == "TEXT", F.col("body")).alias("text"),
        "copy",
    ).withColumn("in_export", F.lit(True))
    cond = [f[c].eqNullSafe(e[c]) for c in MATCH_KEY] + [f["copy"] == e["copy"]]
    joined = f.join(e, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(f[c], e[c]).alias(c) for c in MATCH_KEY],
        F.coalesce(f["copy"], e["copy"]).cast("int").alias("copy"),
        f["event_id"],
        F.coalesce(f["in_feed"], F.lit(False)).alias("in_feed"),
        F.coalesce(e["in_export"], F.lit(False)).alias("in_export"),
    )
    status = (
        F.when(F.col("in_feed") & F.col("in_export"), F.lit("both"))
        .when(F.col("in_feed"), F.lit("feed_only"))
        .otherwise(F.lit("export_only"))
    )
    return out.withColumn("status", status)
