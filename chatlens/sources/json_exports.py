"""Chat exports kept as lines of JSON, whose fields differ by version.

A line is read as a VARIANT, so a new version needs no new schema: known fields
are looked up under each of their names, and all others are kept as they are.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.sources.exports import MESSAGES_SCHEMA

JSON_MESSAGES_SCHEMA = T.StructType([*MESSAGES_SCHEMA.fields, T.StructField("extra", T.StringType())])
#: Where the fields of a message may stand, the newest form first.
PLACES = {
    "file_id": ["$.file_id"],
    "line_no": ["$.line_no"],
    "chat_id": ["$.chat_id"],
    "ts": ["$.ts", "$.date"],
    "sender": ["$.from.name", "$.from", "$.sender"],
    "body": ["$.text", "$.body"],
    "msg_type": ["$.type", "$.msg_type"],
}
_KNOWN = ["version", *dict.fromkeys(place.split(".")[1] for places in PLACES.values() for place in places)]


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _field(name: str) -> Column:
    """The first place of a field that holds something; a list of lines is one text."""
    message, kind = F.col("message"), MESSAGES_SCHEMA[name].dataType.simpleString()
    found = []
    for place in PLACES[name]:
        if name == "body":
            found.append(F.array_join(F.try_variant_get(message, place, "array<string>"), "\n", ""))
        if name == "ts":
            found.append(F.try_variant_get(message, place, "string").try_cast(kind))
        else:
            found.append(F.try_variant_get(message, place, kind))
    return F.coalesce(*found).alias(name)


def _other_fields() -> Column:
    """The fields that fit no column, as JSON, or null. A sender with more than a name is kept whole."""
    message = F.col("message")
    more_than_a_name = F.coalesce(F.size(F.map_keys(F.try_variant_get(message, "$.from", "map<string,variant>"))) > 1, F.lit(False))
    others = F.map_filter(
        F.try_variant_get(message, "$", "map<string,variant>"),
        lambda name, _: ~name.isin(_KNOWN) | ((name == "from") & more_than_a_name),
    )
    return F.when(F.size(others) > 0, F.to_json(others)).alias("extra")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """The columns of messages, extra, value and reason, from lines of JSON in the column ``value``.

    ``reason`` is null for a message, not_json for a line that can't be read,
    and no_message for JSON without file, line, chat, time, sender or body.
    Blank lines are left out.
    """
    read = lines.where(F.col("value").rlike(r"\S")).select("value", F.try_parse_json("value").alias("message"))
    parsed = read.select("value", F.col("message").isNull().alias("broken"), *map(_field, PLACES), _other_fields())
    lacking = F.array_contains(F.array(*[F.col(name).isNull() for name in PLACES if name != "msg_type"]), True)
    reason = F.when(F.col("broken"), "not_json").when(lacking, "no_message")
    return parsed.withColumn("reason", reason).drop("broken")


def write_json_ingest(lines: DataFrame, out_dir: str) -> None:
    """Store messages, with ``extra``, in ``out_dir/messages`` and refused lines with their reason in ``out_dir/rejects``.

    Both tables replace earlier ones. Columns and types of the messages are
    those of text exports, so all reports can read them.
    """
    parsed = parse_json_lines(lines).persist(StorageLevel.DISK_ONLY)  # parsed once for both tables
    try:
        messages = parsed.where("reason is null").select(*JSON_MESSAGES_SCHEMA.names)
        messages.write.mode("overwrite").parquet(os.path.join(out_dir, "messages"))
        rejects = parsed.where("reason is not null").select("value", "reason")
        rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    finally:
        parsed.unpersist()
