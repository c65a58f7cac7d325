"""How far the clocks of a chat's exports differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import seconds_between
from chatlens.operators.edits import in_export_order
from chatlens.sources.storage import checkpoint_dir

#: Time zones differ by multiples of a quarter of an hour, by 26 hours at most.
STEP, MOST = 900, 93_600


def clock_shifts(messages: DataFrame, files: DataFrame) -> DataFrame:
    """file_id, chat_id, shift_seconds, n_matches: how far the clock of each export is ahead of that of the chat's first.

    Exports of a chat are taken by ``exported_at`` (unknown last, then by
    file_id). Text messages with the same sender and text in two exports that
    follow each other vote for the difference of their times. The most frequent
    one counts, of equal ones that nearest 0, then the negative one; ``n_matches``
    are its votes. Messages are counted by time first and only meet others at
    most 26 hours away, so a text that is sent very often stays harmless.
    """
    checkpoint_dir(messages.sparkSession)
    spans = messages.groupBy("file_id", "chat_id").agg(F.min("ts").alias("first"))
    in_order = in_export_order()
    ordered = spans.join(files.select("file_id", "exported_at"), "file_id").withColumn("older", F.lag("file_id").over(in_order))
    ordered = ordered.withColumn("place", F.row_number().over(in_order)).checkpoint()

    second = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    text = messages.where("msg_type = 'TEXT'").groupBy("file_id", "sender", "body", second.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # equal only for times that differ by a multiple of a step
    text = text.withColumns({"within_step": F.pmod("at", F.lit(STEP)), "bin": F.floor(F.col("at") / MOST)})
    newer = text.join(ordered.where("older is not null").select("file_id", "older"), "file_id")
    near = newer.withColumn("bin", F.explode(F.array(*[F.col("bin") + i for i in (-1, 0, 1)])))
    older = text.select(F.col("file_id").alias("older"), "sender", "body", "within_step", "bin", F.col("at").alias("older_at"), F.col("n").alias("older_n"))
    difference = F.col("at") - F.col("older_at")
    votes = (
        near.join(older, ["older", "sender", "body", "within_step", "bin"])
        .where(F.abs(difference) <= MOST)
        .groupBy("file_id", difference.alias("difference"))
        .agg(F.sum(F.col("n") * F.col("older_n")).alias("n_matches"))
    )
    best = F.min(F.struct((-F.col("n_matches")).alias("rank"), F.abs("difference").alias("size"), "difference")).alias("best")
    offsets = votes.groupBy("file_id").agg(best)
    so_far = Window.partitionBy("chat_id").orderBy("place")
    return ordered.join(offsets, "file_id", "left").select(
        "file_id",
        "chat_id",
        F.sum(F.coalesce("best.difference", F.lit(0))).over(so_far).alias("shift_seconds"),
        F.coalesce(-F.col("best.rank"), F.lit(0)).alias("n_matches"),
    )


def on_one_clock(messages: DataFrame, shifts: DataFrame) -> DataFrame:
    """``messages`` with all times on the clock of their chat's first export."""
    moved = messages.join(shifts.select("file_id", "shift_seconds"), "file_id")
    return moved.withColumn("ts", F.col("ts") - F.make_dt_interval(secs=F.col("shift_seconds"))).select(messages.columns)
