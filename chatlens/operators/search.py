"""Full-text search over conversations: a stored word index and ranked answers.

The index has one row for each word and conversation, sorted by word, so that
a search reads only the row groups of its own words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import classify, lower_word, raw_tokens, tokens
from chatlens.operators.conversation import with_sessions
from chatlens.sources.storage import stored

#: How soon further uses of a word stop counting, and how much long conversations are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def write_word_index(history: DataFrame, path: str, gap: int = 3600) -> None:
    """Index the words of every conversation of a de-duplicated history in the new folder ``path``."""
    conversation = ["chat_id", "session_start"]
    text = with_sessions(history, gap).where(classify(F.col("body")) == "TEXT")
    words = text.select(*conversation, F.explode(raw_tokens(F.col("body"))).alias("raw"))
    counted = words.groupBy(*conversation, lower_word(F.col("raw")).alias("word")).agg(F.count(F.lit(1)).alias("n_uses"))
    uses = stored(counted, "conversation_words")  # read for the sizes, for the bounds of the sort and for the index
    sizes = uses.groupBy(*conversation).agg(F.sum("n_uses").alias("n_words"))
    uses.join(sizes, conversation).orderBy("word", *conversation).write.parquet(os.path.join(path, "words"))
    indexed = history.sparkSession.read.parquet(os.path.join(path, "words"))
    totals = indexed.groupBy(*conversation).agg(F.max("n_words").alias("n_words"))
    totals.agg(F.count(F.lit(1)).alias("conversations"), F.sum("n_words").alias("n_words")).write.parquet(
        os.path.join(path, "totals")
    )


def search_conversations(spark: SparkSession, path: str, search: str, k: int = 20) -> DataFrame:
    """rank, chat_id, session_start, score, matched: the k conversations that best match any word of ``search``.

    ``score`` is BM25, rounded to 6 decimals; equal scores go by chat and time.
    ``matched`` lists the words found.
    """
    if k < 1:
        raise ValueError("k must be positive")
    wanted = spark.range(1).select(F.array_distinct(tokens(F.lit(search)))).first()[0]
    found = spark.read.parquet(os.path.join(path, "words")).where(F.col("word").isin(wanted))
    held_by = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # a row for each search word
    totals = spark.read.parquet(os.path.join(path, "totals")).withColumnRenamed("n_words", "all_words")
    rarity = F.ln(1 + (F.col("conversations") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = F.col("n_words") / (F.col("all_words") / F.col("conversations"))
    damped = F.col("n_uses") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length)
    part = rarity * (SATURATION + 1) * F.col("n_uses") / damped
    scored = (
        found.join(F.broadcast(held_by), "word")
        .join(F.broadcast(totals))
        .groupBy("chat_id", "session_start")
        .agg(F.round(F.sum(part), 6).alias("score"), F.array_sort(F.collect_list("word")).alias("matched"))
    )
    order = [F.desc("score"), F.asc("chat_id"), F.asc("session_start")]
    best = scored.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")  # over k rows
    return best.select(rank, "chat_id", "session_start", "score", "matched")
