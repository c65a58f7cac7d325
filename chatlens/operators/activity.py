"""Message activity reports over a ``messages`` DataFrame.

``messages`` has the columns file_id, line_no, chat_id, ts (TIMESTAMP_NTZ),
sender, body and msg_type, as produced by ``chatlens.sources.exports``. Every
report here is a declarative plan of built-in aggregates and windows; all
aggregates combine map-side, so a hot sender or chat costs no more than its
share of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import de_number, month_start, raw_tokens, seconds_between, with_sig4
from chatlens.operators.sequence import hour_bucket, with_previous


def _positive_days(days) -> int:
    if isinstance(days, bool) or not isinstance(days, int) or days <= 0:
        raise ValueError(f"days must be a positive integer, got {days!r}")
    return days


def day_label(day) -> F.Column:
    """ddMMyyyy with the calendar year."""
    return F.format_string("%02d%02d%04d", F.dayofmonth(day), F.month(day), F.year(day))


def messages_per_sender(messages: DataFrame) -> DataFrame:
    """Who writes the most: sender, n_messages (all types, repeats included)."""
    return messages.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages"))


def messages_per_sender_type(messages: DataFrame) -> DataFrame:
    """sender, msg_type, n_messages for each pair that occurs."""
    return messages.groupBy("sender", "msg_type").agg(F.count(F.lit(1)).alias("n_messages"))


def messages_per_sender_month(messages: DataFrame) -> DataFrame:
    """sender, month (first day, DATE), n_messages; silent months give no row."""
    return messages.groupBy("sender", month_start(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def filter_sender(messages: DataFrame, name: str | None) -> DataFrame:
    """Keep senders containing ``name`` as a literal, case-sensitive substring."""
    if name is None or name == "":
        return messages
    return messages.filter(F.col("sender").contains(F.lit(name)))


def monthly_trend(messages: DataFrame, name: str | None = None) -> DataFrame:
    """sender, month_label (MMyy), n_messages, growth, ordered by sender and month.

    growth is n / previous - 1 against the immediately preceding calendar
    month, 0 when that month is silent, in German number notation. The window
    only sees one row per sender and month.
    """
    counts = messages_per_sender_month(filter_sender(messages, name))
    w = Window.partitionBy("sender").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_n = F.lag("n_messages").over(w)
    with_prev = counts.select(
        "*",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_n).alias("prev"),
    )
    growth = F.when(F.col("prev").isNull(), F.lit("0")).otherwise(
        de_number(F.col("n_messages") - F.col("prev"), F.col("prev"))
    )
    return with_prev.orderBy("sender", "month").select(
        "sender",
        F.format_string("%02d%02d", F.month("month"), F.year("month") % 100).alias("month_label"),
        "n_messages",
        growth.alias("growth"),
    )


def message_gaps(messages: DataFrame) -> DataFrame:
    """file_id, line_no, sender, ts, gap_seconds: time since the same sender's
    previous message (all chats pooled, ordered by ts, file_id, line_no)."""
    base = messages.select("file_id", "line_no", "sender", "ts")
    prev = with_previous(
        base,
        keys=["sender"],
        order=["ts", "file_id", "line_no"],
        carry=["ts"],
        bucket=hour_bucket(F.col("ts")),
    )
    return prev.filter(F.col("prev_ts").isNotNull()).select(
        "file_id",
        "line_no",
        "sender",
        "ts",
        seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_seconds"),
    )


def avg_gap_minutes(messages: DataFrame) -> DataFrame:
    """sender, avg_gap_minutes for senders with two or more messages.

    Consecutive gaps telescope to (latest - earliest), so one aggregate does
    it: no sort and no window over a sender's messages.
    """
    agg = messages.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    spans = agg.filter(F.col("n") > 1).select(
        "sender",
        seconds_between(F.col("first"), F.col("last")).alias("secs"),
        ((F.col("n") - 1) * 60).alias("minutes_base"),
    )
    return with_sig4(spans, "secs", "minutes_base", "avg_gap_minutes").select("sender", "avg_gap_minutes")


def message_word_counts(messages: DataFrame) -> DataFrame:
    """file_id, line_no, chat_id, sender, n_words for every TEXT message (0 allowed)."""
    return messages.filter(F.col("msg_type") == "TEXT").select(
        "file_id",
        "line_no",
        "chat_id",
        "sender",
        F.size(raw_tokens(F.col("body"))).cast("long").alias("n_words"),
    )


def daily_activity(messages: DataFrame) -> DataFrame:
    """chat_id, day, sender, msg_type, n_messages, n_words; media have no words."""
    n_words = F.when(F.col("msg_type") == "TEXT", F.size(raw_tokens(F.col("body")))).otherwise(0)
    return messages.groupBy("chat_id", F.col("ts").cast("date").alias("day"), "sender", "msg_type").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(n_words).alias("n_words")
    )


def avg_words_per_message(messages: DataFrame) -> DataFrame:
    """sender, avg_words: words per TEXT message, 4 significant digits."""
    counts = message_word_counts(messages)
    agg = counts.groupBy("sender").agg(
        F.sum("n_words").alias("words"), F.count(F.lit(1)).alias("n")
    )
    return with_sig4(agg, "words", "n", "avg_words").select("sender", "avg_words")


def avg_messages_by_hour(messages: DataFrame, days: int) -> DataFrame:
    """hour ('00'..'23'), avg_messages = messages in that hour / days."""
    days = _positive_days(days)
    agg = messages.groupBy(F.hour("ts").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    out = with_sig4(agg.withColumn("days", F.lit(days)), "n", "days", "avg_messages")
    return out.select(F.format_string("%02d", F.col("h")).alias("hour"), "avg_messages")


def avg_messages_by_weekday(messages: DataFrame) -> DataFrame:
    """weekday ('1' Sunday .. '7'), avg_messages per active day of that weekday."""
    per_day = messages.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_day.groupBy(F.dayofweek("day").alias("wd")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days")
    )
    out = with_sig4(agg, "n", "days", "avg_messages")
    return out.select(F.col("wd").cast("string").alias("weekday"), "avg_messages")


def avg_daily_messages_by_sender(messages: DataFrame, days: int) -> DataFrame:
    """sender, avg_messages = the sender's messages / days."""
    days = _positive_days(days)
    agg = messages_per_sender(messages).withColumn("days", F.lit(days))
    return with_sig4(agg, "n_messages", "days", "avg_messages").select("sender", "avg_messages")


def week_year_label(day: Column) -> Column:
    """Day, month and ISO week-based year of a date as ddMMyyyy."""
    return F.concat(F.date_format(day, "ddMM"), F.format_string("%04d", F.extract(F.lit("YEAROFWEEK"), day)))


def busiest_days(messages: DataFrame, week_year: bool = False) -> DataFrame:
    """day_label (ddMMyyyy), n_messages; busiest first, ties by earlier day.

    ``week_year`` labels and groups days by day, month and ISO week-based
    year, as the original report did: days around New Year then carry the
    neighbouring year, and two dates a year apart can share one label.
    """
    day = F.col("ts").cast("date")
    if not week_year:
        per_day = messages.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_messages"))
        return per_day.orderBy(F.desc("n_messages"), F.asc("day")).select(
            day_label(F.col("day")).alias("day_label"), "n_messages"
        )
    per_label = messages.groupBy(week_year_label(day).alias("day_label")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.min(day).alias("first_day")
    )
    return per_label.orderBy(F.desc("n_messages"), F.asc("first_day")).select("day_label", "n_messages")


def weekday_hour_heatmap(messages: DataFrame) -> DataFrame:
    """weekday (1 Sunday..7), hour (0-23), n_messages, n_senders."""
    return messages.groupBy(
        F.dayofweek(F.col("ts").cast("date")).alias("weekday"), F.hour("ts").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("sender").alias("n_senders"),
    )
