"""Per-chat and per-sender summaries, rankings and calendar breakdowns.

Wherever several distinct counts are needed, the messages are first reduced to
one row per (entity, distinct value) group, so the expensive shuffle carries
partial aggregates instead of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import month_start, raw_tokens, seconds_between, with_sig4


def _is_media() -> F.Column:
    return F.col("msg_type") != "TEXT"


def _count_type(t: str) -> F.Column:
    return F.sum((F.col("msg_type") == t).cast("long"))


def chat_overview(messages: DataFrame) -> DataFrame:
    """chat_id, n_messages, n_senders, n_files, first_ts, last_ts, n_media, n_words."""
    part = messages.groupBy("chat_id", "sender", "file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(_is_media().cast("long")).alias("n_media"),
        F.sum(
            F.when(F.col("msg_type") == "TEXT", F.size(raw_tokens(F.col("body")))).otherwise(0)
        ).alias("n_words"),
    )
    return part.groupBy("chat_id").agg(
        F.sum("n").alias("n_messages"),
        F.countDistinct("sender").alias("n_senders"),
        F.countDistinct("file_id").alias("n_files"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_media").cast("long").alias("n_media"),
        F.sum("n_words").cast("long").alias("n_words"),
    )


def sender_profile(messages: DataFrame) -> DataFrame:
    """sender, n_messages, n_text, n_image, n_voice, n_video, avg_words,
    avg_gap_minutes, n_chats, n_active_days (all chats pooled)."""
    part = messages.groupBy("sender", "chat_id", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        _count_type("TEXT").alias("n_text"),
        _count_type("IMAGE").alias("n_image"),
        _count_type("VOICE").alias("n_voice"),
        _count_type("VIDEO").alias("n_video"),
        F.sum(
            F.when(F.col("msg_type") == "TEXT", F.size(raw_tokens(F.col("body")))).otherwise(0)
        ).alias("words"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    agg = part.groupBy("sender").agg(
        F.sum("n").alias("n_messages"),
        F.sum("n_text").alias("n_text"),
        F.sum("n_image").alias("n_image"),
        F.sum("n_voice").alias("n_voice"),
        F.sum("n_video").alias("n_video"),
        F.sum("words").alias("words"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.countDistinct("chat_id").alias("n_chats"),
        F.countDistinct("day").alias("n_active_days"),
    )
    staged = agg.select(
        "*",
        F.when(F.col("n_text") > 0, F.col("n_text")).alias("text_base"),
        F.when(F.col("n_messages") > 1, seconds_between(F.col("first"), F.col("last"))).alias("secs"),
        F.when(F.col("n_messages") > 1, (F.col("n_messages") - 1) * 60).alias("minutes_base"),
    )
    staged = with_sig4(staged, "words", "text_base", "avg_words")
    staged = with_sig4(staged, "secs", "minutes_base", "avg_gap_minutes")
    return staged.select(
        "sender",
        F.col("n_messages").cast("long").alias("n_messages"),
        F.col("n_text").cast("long").alias("n_text"),
        F.col("n_image").cast("long").alias("n_image"),
        F.col("n_voice").cast("long").alias("n_voice"),
        F.col("n_video").cast("long").alias("n_video"),
        F.when(F.col("text_base").isNotNull(), F.col("avg_words")).alias("avg_words"),
        F.when(F.col("minutes_base").isNotNull(), F.col("avg_gap_minutes")).alias("avg_gap_minutes"),
        "n_chats",
        "n_active_days",
    )


def chat_sender_ranking(messages: DataFrame) -> DataFrame:
    """chat_id, sender, n_messages, rank (dense, 1 = most), share of the chat."""
    counts = messages.groupBy("chat_id", "sender").agg(F.count(F.lit(1)).alias("n_messages"))
    # One row per member of the chat in each window partition.
    ranked_w = Window.partitionBy("chat_id").orderBy(F.desc("n_messages"))
    total_w = Window.partitionBy("chat_id")
    return counts.select(
        "chat_id",
        "sender",
        "n_messages",
        F.dense_rank().over(ranked_w).cast("int").alias("rank"),
        (F.col("n_messages") / F.sum("n_messages").over(total_w)).alias("share"),
    )


def media_share_by_month(messages: DataFrame) -> DataFrame:
    """chat_id, month, n_messages, n_image, n_voice, n_video, media_share."""
    agg = messages.groupBy("chat_id", month_start(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        _count_type("IMAGE").alias("n_image"),
        _count_type("VOICE").alias("n_voice"),
        _count_type("VIDEO").alias("n_video"),
    )
    return agg.select(
        "*",
        ((F.col("n_image") + F.col("n_voice") + F.col("n_video")) / F.col("n_messages")).alias(
            "media_share"
        ),
    )


def sender_activity_span(messages: DataFrame) -> DataFrame:
    """chat_id, sender, first_ts, last_ts, n_messages, n_active_months, n_active_days."""
    per_day = messages.groupBy("chat_id", "sender", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return per_day.groupBy("chat_id", "sender").agg(
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
        F.sum("n").cast("long").alias("n_messages"),
        F.countDistinct(F.trunc("day", "month")).alias("n_active_months"),
        F.count(F.lit(1)).alias("n_active_days"),
    )


def churned_senders(messages: DataFrame, year: int = 2018) -> DataFrame:
    """sender, n_messages (in ``year``), last_ts: wrote in year, not in year + 1."""
    agg = messages.groupBy("sender").agg(
        F.sum((F.year("ts") == year).cast("long")).alias("n_messages"),
        F.sum((F.year("ts") == year + 1).cast("long")).alias("n_next"),
        F.max("ts").alias("last_ts"),
    )
    return agg.filter((F.col("n_messages") > 0) & (F.col("n_next") == 0)).select(
        "sender", "n_messages", "last_ts"
    )


def counts_rollup(messages: DataFrame) -> DataFrame:
    """level, chat_id, sender, msg_type, n_messages: per type, per sender, per
    chat and a grand total (levels 3, 2, 1, 0) in one grouping-sets aggregate."""
    agg = messages.rollup("chat_id", "sender", "msg_type").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return agg.select(level.cast("int").alias("level"), "chat_id", "sender", "msg_type", "n_messages")


def burst_days(messages: DataFrame, k: float = 3.0) -> DataFrame:
    """chat_id, day, n_messages, mean, sd: days above mean + k * sd of the chat's active days."""
    daily = messages.groupBy("chat_id", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    stats = daily.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("n_messages").alias("mean"),
        F.stddev_pop("n_messages").alias("sd"),
    )
    return (
        daily.join(stats.filter(F.col("n_days") >= 2), "chat_id")
        .filter(F.col("n_messages") > F.col("mean") + F.lit(k) * F.col("sd"))
        .select("chat_id", "day", "n_messages", "mean", "sd")
    )


def message_length_by_sender(messages: DataFrame) -> DataFrame:
    """sender, n_text, avg_chars, max_chars, n_multiline (TEXT messages, code points)."""
    text = messages.filter(F.col("msg_type") == "TEXT")
    return text.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_text"),
        F.avg(F.char_length("body")).alias("avg_chars"),
        F.max(F.char_length("body")).cast("long").alias("max_chars"),
        F.sum(F.col("body").contains("\n").cast("long")).alias("n_multiline"),
    )


def is_phone_number(sender: F.Column) -> F.Column:
    """'+' then digits only, once U+202A, U+202C and spaces are removed."""
    return F.regexp_replace(sender, "[\u202a\u202c ]", "").rlike(r"^\+[0-9]+$")


def unresolved_phone_senders(raw_messages: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw_sender, n_messages, n_chats: phone-number senders with no alias row."""
    phones = raw_messages.filter(is_phone_number(F.col("sender"))).groupBy("sender", "chat_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = aliases.select(F.col("alias").alias("sender")).distinct()
    missing = phones.join(known, "sender", "left_anti")
    return missing.groupBy(F.col("sender").alias("raw_sender")).agg(
        F.sum("n").cast("long").alias("n_messages"), F.count(F.lit(1)).alias("n_chats")
    )


def cross_chat_senders(messages: DataFrame) -> DataFrame:
    """sender, n_chats, chats (sorted): senders writing in two or more chats.

    The chat list of one sender is bounded by the chats they belong to.
    """
    pairs = messages.select("sender", "chat_id").distinct()
    agg = pairs.groupBy("sender").agg(F.sort_array(F.collect_list("chat_id")).alias("chats"))
    return agg.select("sender", F.size("chats").cast("long").alias("n_chats"), "chats").filter(
        F.col("n_chats") >= 2
    )


def monthly_active_senders(messages: DataFrame) -> DataFrame:
    """month, n_senders, n_chats, n_messages per calendar month, exact."""
    part = messages.groupBy(month_start(F.col("ts")).alias("month"), "sender", "chat_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return part.groupBy("month").agg(
        F.countDistinct("sender").alias("n_senders"),
        F.countDistinct("chat_id").alias("n_chats"),
        F.sum("n").cast("long").alias("n_messages"),
    )


def chat_volume_forecast(messages: DataFrame) -> DataFrame:
    """chat_id, n_months, last_month, slope, forecast: least-squares line over
    the chat's monthly counts (silent months as 0), extended one month."""
    monthly = messages.groupBy("chat_id", month_start(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = monthly.groupBy("chat_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # One row per chat and month of its active range (bounded by the calendar).
    grid = span.select(
        "chat_id",
        "first",
        "last",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    series = grid.join(monthly, ["chat_id", "month"], "left").select(
        "chat_id",
        "last",
        F.months_between("month", "first").cast("double").alias("x"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("y"),
    )
    s = series.groupBy("chat_id", "last").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("m") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("m") > 1, (F.col("m") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(
        F.lit(0.0)
    )
    fitted = s.select("chat_id", "last", "m", "sx", "sy", slope.alias("slope"))
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("m")
    return fitted.select(
        "chat_id",
        F.col("m").cast("long").alias("n_months"),
        F.col("last").alias("last_month"),
        "slope",
        (intercept + F.col("slope") * F.col("m")).alias("forecast"),
    )


def rolling_active_senders(messages: DataFrame, days: int = 7) -> DataFrame:
    """chat_id, day, n_senders: distinct senders of a chat on each of its dates and the ``days`` - 1 dates before.

    A sender counts from a date on which they write until their next one, or
    until ``days`` dates have passed. These spans never overlap, so adding up
    where they begin and end gives exact numbers, at a cost that doesn't grow with ``days``.
    """
    active = messages.select("chat_id", "sender", F.col("ts").cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("chat_id", "sender").orderBy("day"))
    until = F.least(F.date_add("day", days), following)  # null, for the last date, doesn't count
    comes = F.struct("day", F.lit(1).alias("change"), F.lit(1).alias("written"))
    goes = F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("written"))
    changes = active.withColumn("until", until).select("chat_id", F.inline(F.array(comes, goes)))
    daily = changes.groupBy("chat_id", "day").agg(F.sum("change").alias("change"), F.max("written").alias("written"))
    so_far = Window.partitionBy("chat_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("n_senders", F.sum("change").over(so_far)).where("written = 1").select("chat_id", "day", "n_senders")


def message_rank_overall(messages: DataFrame) -> DataFrame:
    """file_id, line_no, n_chars, rank, percentile of each TEXT message by length among those of all chats, exact.

    Messages are counted by length, and lengths by binary prefix. The messages
    longer than one of n characters are those with a larger prefix that first
    differs from n in one of its zero bits; so every rank is the sum of a few
    counts, and nothing is ever sorted or numbered in one place.
    """
    text = messages.where("msg_type = 'TEXT'").select("file_id", "line_no", F.char_length("body").cast("long").alias("n_chars"))
    lengths = text.groupBy("n_chars").agg(F.count(F.lit(1)).alias("n"))
    bits = lengths.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(31))))
    prefix = F.expr("shiftright(n_chars, bit)")
    counts = bits.groupBy("bit", prefix.alias("prefix")).agg(F.sum("n").alias("held"))
    beside = bits.select("n_chars", "n", "bit", prefix.bitwiseXOR(F.lit(1)).alias("prefix"), (prefix % 2 == 0).alias("longer"))
    ranks = beside.join(counts, ["bit", "prefix"], "left").groupBy("n_chars", "n").agg(
        F.coalesce(F.sum(F.when(F.col("longer"), F.col("held"))), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(F.when(~F.col("longer"), F.col("held"))), F.lit(0)).alias("n_shorter"),
    )
    share = 100 * F.col("n_shorter") / (F.col("n") + F.col("n_longer") + F.col("n_shorter"))
    return text.join(ranks, "n_chars").select(
        "file_id", "line_no", "n_chars", (F.col("n_longer") + 1).alias("rank"), share.alias("percentile")
    )
