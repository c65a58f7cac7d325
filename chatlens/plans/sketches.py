"""Small stored summaries of who writes, which answer for any set of chats and months."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import month_start
from chatlens.plans import tables
from chatlens.sources.storage import checkpoint_dir, path_exists, run_folder

SKETCHES_SCHEMA = "chat_id string, sketch binary, month date"
#: 2 ** 14 registers: a standard error of 0.8%, in 16 KB at most.
REGISTER_BITS = 14


def add_senders(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Take the senders of new messages into the summaries at ``path``, one for each chat and month.

    Only the summaries of months in which there are new messages are read and
    written again. Messages taken in before change nothing.
    """
    checkpoint_dir(spark)
    # sketches leave out empty strings, so senders are taken in by their hash
    new = messages.groupBy("chat_id", month_start(F.col("ts")).alias("month")).agg(
        F.hll_sketch_agg(F.xxhash64("sender"), REGISTER_BITS).alias("sketch")
    )
    sketches = new.select("chat_id", "sketch", "month").checkpoint()
    if path_exists(spark, path):
        months = [row["month"] for row in sketches.select("month").distinct().collect()]
        known = read_sketches(spark, path).where(F.col("month").isin(months))
        both = sketches.union(known).groupBy("chat_id", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
        sketches = both.select("chat_id", "sketch", "month").checkpoint()
    dealt = sketches.hint("rebalance", F.col("month"))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCHES_SCHEMA).parquet(path)


def estimated_senders(sketches: DataFrame, by: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """n_senders_est: distinct senders of all given summaries together, or of each group that ``by`` makes of them."""
    grouped = by(sketches) if by else sketches.groupBy()
    return grouped.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_senders_est"))


def sender_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """chat_id, year, n_senders_est from stored summaries alone; chat_id is null for all chats together."""
    path = run_folder(spark, "sender_sketches")
    add_senders(spark, tables.messages(spark, folder), path)
    by_year = read_sketches(spark, path).withColumn("year", F.year("month"))
    groups = [[F.col("chat_id"), F.col("year")], [F.col("year")]]
    return estimated_senders(by_year, lambda s: s.groupingSets(groups, "chat_id", "year")).select("chat_id", "year", "n_senders_est")
