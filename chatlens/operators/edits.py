"""What was deleted or changed in a chat between one export and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MESSAGE = ["ts", "sender", "body"]


def in_export_order() -> WindowSpec:
    """The exports of each chat by the time they were made, unknown times last. A chat has few exports."""
    return Window.partitionBy("chat_id").orderBy(F.col("exported_at").asc_nulls_last(), "file_id")


def _compared_files(messages: DataFrame, files: DataFrame) -> DataFrame:
    """For each file and each file it is compared with: file_id, the two files, sign, and the time that both cover.

    ``sign`` is -1 for the older file and 1 for the newer one.
    """
    spans = messages.groupBy("file_id", "chat_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    following = F.lead(F.struct("file_id", "first", "last")).over(in_export_order())
    pairs = spans.join(files.select("file_id", "exported_at"), "file_id").withColumn("new", following).where("new is not null")
    return pairs.select(
        F.explode(F.array(F.struct("file_id", F.lit(-1).alias("sign")), F.struct("new.file_id", F.lit(1).alias("sign")))).alias("side"),
        F.col("file_id").alias("old_file_id"),
        F.col("new.file_id").alias("new_file_id"),
        F.greatest("first", "new.first").alias("after"),
        F.least("last", "new.last").alias("before"),
    ).select("side.*", "old_file_id", "new_file_id", "after", "before")


def export_edits(messages: DataFrame, files: DataFrame) -> DataFrame:
    """chat_id, old_file_id, new_file_id, ts, sender, body, change, n_copies: messages that one of two exports holds more often.

    Each export of a chat is compared with the next one by ``exported_at``
    (unknown last, then by file_id), between the times that both cover. A
    message is ``removed`` if the older file holds more copies of it, else
    ``added``; a changed message is one of each. Copies are added up with their
    sign before they are shuffled, so that no file is ever in one place.
    """
    copies = messages.join(_compared_files(messages, files), "file_id").where("ts > after and ts < before")
    differences = copies.groupBy("chat_id", "old_file_id", "new_file_id", *MESSAGE).agg(F.sum("sign").alias("more"))
    return differences.where("more <> 0").select(
        "chat_id",
        "old_file_id",
        "new_file_id",
        *MESSAGE,
        F.when(F.col("more") < 0, "removed").otherwise("added").alias("change"),
        F.abs("more").alias("n_copies"),
    )
