"""Word reports over ``messages``: occurrences, frequencies and first uses.

Only TEXT messages have words. A word is a maximal run of non-delimiter
characters, lower-cased one word at a time. Pattern filters run before any
aggregation, so only matching words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import full_match, month_start, tokens
from chatlens.sources.storage import stored


def _require_pattern(pattern: str | None) -> str:
    if pattern is None or pattern == "":
        raise ValueError("a word pattern is required")
    return pattern


def word_occurrences(messages: DataFrame) -> DataFrame:
    """file_id, line_no, pos, word, sender, chat_id, ts: one row per occurrence."""
    text = messages.filter(F.col("msg_type") == "TEXT")
    exploded = text.select(
        "file_id",
        "line_no",
        F.posexplode(tokens(F.col("body"))).alias("pos", "word"),
        "sender",
        "chat_id",
        "ts",
    )
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def matching_words(messages: DataFrame, pattern: str | None) -> DataFrame:
    """Word occurrences, restricted to words the pattern matches in full."""
    words = word_occurrences(messages)
    if pattern is None:
        return words
    return words.filter(full_match(F.col("word"), pattern))


def word_counts(messages: DataFrame, pattern: str | None = None) -> DataFrame:
    """word, n_uses over all TEXT messages (optionally only matching words)."""
    return matching_words(messages, pattern).groupBy("word").agg(F.count(F.lit(1)).alias("n_uses"))


def word_counts_by_sender(messages: DataFrame, pattern: str) -> DataFrame:
    """word, sender, n_uses for words matching the pattern."""
    words = matching_words(messages, _require_pattern(pattern))
    return words.groupBy("word", "sender").agg(F.count(F.lit(1)).alias("n_uses"))


def word_counts_by_sender_day(messages: DataFrame, pattern: str) -> DataFrame:
    """word, sender, day, n_uses for words matching the pattern."""
    words = matching_words(messages, _require_pattern(pattern))
    return words.groupBy("word", "sender", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_uses")
    )


def first_word_use(messages: DataFrame, pattern: str) -> DataFrame:
    """The single earliest matching occurrence: word, sender, ts (no row if none).

    Ties go to the smaller file_id, then line_no, then position. A top-1 sort
    keeps one candidate per partition, never the whole input.
    """
    words = matching_words(messages, _require_pattern(pattern))
    return words.orderBy("ts", "file_id", "line_no", "pos").limit(1).select("word", "sender", "ts")


def word_first_use_by_word(messages: DataFrame) -> DataFrame:
    """word, first_ts, first_sender, n_uses, n_senders for every distinct word."""
    words = word_occurrences(messages)
    agg = words.groupBy("word").agg(
        F.min(F.struct("ts", "file_id", "line_no", "pos", "sender")).alias("first"),
        F.count(F.lit(1)).alias("n_uses"),
        F.countDistinct("sender").alias("n_senders"),
    )
    return agg.select(
        "word",
        F.col("first.ts").alias("first_ts"),
        F.col("first.sender").alias("first_sender"),
        "n_uses",
        "n_senders",
    )


def bigram_counts(messages: DataFrame) -> DataFrame:
    """first_word, second_word, n_uses for consecutive words of one message."""
    text = messages.filter(F.col("msg_type") == "TEXT").select(
        tokens(F.col("body")).alias("w")
    )
    pairs = text.filter(F.size("w") > 1).select(
        F.explode(
            F.arrays_zip(
                F.slice("w", 1, F.size("w") - 1).alias("first_word"),
                F.slice("w", 2, F.size("w") - 1).alias("second_word"),
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word")
    ).agg(F.count(F.lit(1)).alias("n_uses"))


def sender_vocabulary(messages: DataFrame) -> DataFrame:
    """sender, n_uses, n_distinct, ratio = n_distinct / n_uses."""
    per_word = word_occurrences(messages).groupBy("sender", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_word.groupBy("sender").agg(
        F.sum("n").alias("n_uses"), F.count(F.lit(1)).alias("n_distinct")
    )
    return agg.select(
        "sender", "n_uses", "n_distinct", (F.col("n_distinct") / F.col("n_uses")).alias("ratio")
    )


def top_words_per_sender(messages: DataFrame, k: int = 10) -> DataFrame:
    """sender, word, n_uses, rank: each sender's top-k words, ties at the boundary kept.

    The rank window runs over one row per sender and distinct word.
    """
    if k < 1:
        raise ValueError("k must be positive")
    per_word = word_occurrences(messages).groupBy("sender", "word").agg(
        F.count(F.lit(1)).alias("n_uses")
    )
    w = Window.partitionBy("sender").orderBy(F.desc("n_uses"))
    ranked = per_word.select("sender", "word", "n_uses", F.rank().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= k)


def distinctive_words(messages: DataFrame, k: int = 10) -> DataFrame:
    """sender, rank, word, n_uses, n_others, score: the k words that set each sender apart.

    ``score`` is the log-likelihood ratio of the sender's uses of a word and
    everyone else's. Only words that the sender uses at a higher rate than the
    others count; equal scores go by word.
    """
    if k < 1:
        raise ValueError("k must be positive")
    uses = word_occurrences(messages).groupBy("sender", "word").agg(F.count(F.lit(1)).alias("a"))
    scored = distinctive_scores(uses, "sender")
    best = Window.partitionBy("sender").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("sender", "rank", "word", F.col("a").alias("n_uses"), F.col("b").alias("n_others"), "score")


def distinctive_scores(uses: DataFrame, owner: str, within: str | None = None) -> DataFrame:
    """``uses`` (owner, word, a) with b, the uses by all others, and ``score``, for words above the others' rate.

    With ``within``, a column of ``uses``, only owners of the same value are compared.
    """
    pool = [within] if within else []
    uses = stored(uses, "word_uses")  # read for each of the sums
    by_word = uses.groupBy(*pool, "word").agg(F.sum("a").alias("of_word"))
    by_owner = uses.groupBy(*pool, owner).agg(F.sum("a").alias("c"))
    total = by_owner.groupBy(*pool).agg(F.sum("c").alias("total"))
    # One short row for each word, dealt by word: hashed, so that neither side is sorted.
    counts = uses.join(by_word.hint("shuffle_hash"), [*pool, "word"]).join(by_owner, [*pool, owner])
    counts = counts.join(total, pool) if pool else counts.join(F.broadcast(total))  # one row
    counts = counts.select(
        *pool, owner, "word", "a", (F.col("of_word") - F.col("a")).alias("b"), "c", (F.col("total") - F.col("c")).alias("d")
    )
    exact = lambda name: F.col(name).cast("decimal(19,0)")  # products of counts may not fit a long
    a, b, c, d = (F.col(name).cast("double") for name in "abcd")
    others = F.when(F.col("b") == 0, F.lit(0.0)).otherwise(b * F.ln(b * (c + d) / (d * (a + b))))
    return counts.where(exact("a") * exact("d") > exact("b") * exact("c")).withColumn(
        "score", 2 * (a * F.ln(a * (c + d) / (c * (a + b))) + others)
    )


def vocabulary_growth(messages: DataFrame) -> DataFrame:
    """month, n_uses, n_distinct, n_new_words, vocabulary_size per calendar month."""
    words = word_occurrences(messages).select("word", month_start(F.col("ts")).alias("month"))
    per_month_word = words.groupBy("month", "word").agg(F.count(F.lit(1)).alias("n"))
    first_month = per_month_word.groupBy("word").agg(F.min("month").alias("month"))
    new_per_month = first_month.groupBy("month").agg(F.count(F.lit(1)).alias("n_new_words"))
    usage = per_month_word.groupBy("month").agg(
        F.sum("n").alias("n_uses"), F.count(F.lit(1)).alias("n_distinct")
    )
    joined = usage.join(new_per_month, "month", "left").select(
        "month", "n_uses", "n_distinct", F.coalesce("n_new_words", F.lit(0)).alias("n_new_words")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per month: the global window is over a few hundred rows at most.
    return joined.select(
        "month",
        "n_uses",
        "n_distinct",
        F.col("n_new_words").cast("long").alias("n_new_words"),
        F.sum("n_new_words").over(running).cast("long").alias("vocabulary_size"),
    )
