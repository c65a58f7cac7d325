"""Approximate reports with bounded memory per group.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
map-side partial states, so no group is ever materialised in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import month_start
from chatlens.operators.words import word_occurrences

# 1% relative standard deviation: with ~3 sigma the estimate stays within 5%.
DISTINCT_RSD = 0.01
# Rank error of 1/10000 of the group size, well inside a 1% tolerance.
QUANTILE_ACCURACY = 10000


def approx_distinct_senders_by_month(messages: DataFrame) -> DataFrame:
    """month, n_senders_est."""
    return messages.groupBy(month_start(F.col("ts")).alias("month")).agg(
        F.approx_count_distinct("sender", DISTINCT_RSD).cast("double").alias("n_senders_est")
    )


def approx_vocabulary_size_by_chat(messages: DataFrame) -> DataFrame:
    """chat_id, n_words_est (distinct words, estimated), n_uses (exact)."""
    return word_occurrences(messages).groupBy("chat_id").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("n_words_est"),
        F.count(F.lit(1)).alias("n_uses"),
    )


def approx_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """sender, n_gaps, p50, p90, p99 of gap_seconds (values that occur)."""
    agg = gaps.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile_approx("gap_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "sender",
        "n_gaps",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_message_length_quantiles(messages: DataFrame) -> DataFrame:
    """chat_id, n_text, p50, p95 of TEXT message length in code points."""
    text = messages.filter(F.col("msg_type") == "TEXT").select(
        "chat_id", F.char_length("body").alias("len")
    )
    agg = text.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_text"),
        F.percentile_approx("len", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "chat_id",
        "n_text",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
    )


def approx_top_words(messages: DataFrame, n: int = 100, tracked: int = 100_000) -> DataFrame:
    """word, n_uses_est for the n most used words, from one pass over them.

    Each task keeps a frequent-items sketch of at most ``tracked`` words, so
    memory doesn't grow with the vocabulary. An estimate is off by no more
    than a few times the number of words used divided by ``tracked``.
    """
    top = word_occurrences(messages).agg(F.expr(f"approx_top_k(word, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "n_uses_est")
