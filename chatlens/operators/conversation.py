"""Conversation structure: de-duplicated chat history, sessions, replies, silences.

A chat exported twice repeats a stretch of messages line for line, while a
message may also genuinely be sent twice in a row. ``dedupe_overlapping_exports``
keeps, per identical (chat_id, ts, sender, body), as many copies as the most
found in any one file. The ordered reports that follow run on that history and
use the bucketed neighbour helpers, so a very busy chat is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import seconds_between
from chatlens.operators.sequence import hour_bucket, top_n_per_key, with_previous, with_running_max

MESSAGE_KEY = ["chat_id", "ts", "sender", "body"]
HISTORY_ORDER = ["ts", "sender", "body", "copy"]


def dedupe_overlapping_exports(messages: DataFrame) -> DataFrame:
    """chat_id, ts, sender, body, copy, msg_type: one row per kept copy.

    Texts are shuffled once, by message, which serves both counts. The type
    follows from the body; as a key it leaves only numbers to aggregate, which
    needs no sort.
    """
    message = [*MESSAGE_KEY, "msg_type"]
    per_file = messages.repartition(*MESSAGE_KEY).groupBy(*message, "file_id").agg(F.count(F.lit(1)).alias("n"))
    per_message = per_file.groupBy(*message).agg(F.max("n").alias("k"))
    return per_message.select(
        *MESSAGE_KEY,
        F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))).alias("copy"),
        "msg_type",
    )


def with_sessions(history: DataFrame, gap: int = 3600) -> DataFrame:
    """``history`` (without msg_type) with the ``session_start`` of each message.

    A session starts at a chat's first message and at every message more than
    ``gap`` seconds after the previous one. Each message's session is the
    latest start at or before it, a running maximum over the chat's order.
    """
    prev = with_previous(
        history.select(*MESSAGE_KEY, "copy"),
        keys=["chat_id"],
        order=HISTORY_ORDER,
        carry=["ts"],
        bucket=hour_bucket(F.col("ts")),
    )
    starts = prev.withColumn(
        "start_ts",
        F.when(
            F.col("prev_ts").isNull() | (seconds_between(F.col("prev_ts"), F.col("ts")) > gap),
            F.col("ts"),
        ),
    )
    return with_running_max(
        starts,
        keys=["chat_id"],
        order=HISTORY_ORDER,
        value="start_ts",
        bucket=hour_bucket(F.col("ts")),
        out="session_start",
    ).drop("prev_ts", "start_ts")


def conversation_sessions(history: DataFrame, gap: int = 3600) -> DataFrame:
    """chat_id, session_start, session_end, n_messages, n_senders, starter."""
    return with_sessions(history, gap).groupBy("chat_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("sender").alias("n_senders"),
        F.min(F.struct(*HISTORY_ORDER)).getField("sender").alias("starter"),
    )


def replies(history: DataFrame, window: int = 1800) -> DataFrame:
    """chat_id, from_sender, to_sender, delay_seconds for every reply.

    A message replies to the message just before it in its chat when that one
    has another sender and is at most ``window`` seconds older.
    """
    prev = with_previous(
        history.select(*MESSAGE_KEY, "copy"),
        keys=["chat_id"],
        order=HISTORY_ORDER,
        carry=["ts", "sender"],
        bucket=hour_bucket(F.col("ts")),
    )
    delay = seconds_between(F.col("prev_ts"), F.col("ts"))
    return prev.filter(
        F.col("prev_ts").isNotNull() & (F.col("prev_sender") != F.col("sender")) & (delay <= window)
    ).select(
        "chat_id",
        F.col("sender").alias("from_sender"),
        F.col("prev_sender").alias("to_sender"),
        delay.alias("delay_seconds"),
    )


def reply_pairs(history: DataFrame, window: int = 1800) -> DataFrame:
    """chat_id, from_sender, to_sender, n_replies, avg_reply_seconds."""
    return replies(history, window).groupBy("chat_id", "from_sender", "to_sender").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.avg("delay_seconds").alias("avg_reply_seconds"),
    )


def response_time_by_sender(history: DataFrame, window: int = 1800) -> DataFrame:
    """sender, n_replies, avg_seconds, median_seconds (lower median), max_seconds.

    Delays are whole seconds within ``window``, so a sender has at most
    window + 1 distinct delays: the exact median comes from a cumulative count
    over those, never from collecting one sender's delays in one place.
    """
    per_delay = replies(history, window).groupBy(
        F.col("from_sender").alias("sender"), "delay_seconds"
    ).agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy("sender")
    w_cum = Window.partitionBy("sender").orderBy("delay_seconds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_delay.select(
        "sender",
        "delay_seconds",
        "n",
        F.sum("n").over(w_cum).alias("cum"),
        F.sum("n").over(w_all).alias("total"),
    )
    median = (
        cum.filter(F.col("cum") >= F.ceil(F.col("total") / 2))
        .groupBy("sender")
        .agg(F.min("delay_seconds").alias("median_seconds"))
    )
    stats = per_delay.groupBy("sender").agg(
        F.sum("n").alias("n_replies"),
        (F.sum(F.col("n") * F.col("delay_seconds")) / F.sum("n")).alias("avg_seconds"),
        F.max("delay_seconds").alias("max_seconds"),
    )
    return stats.join(median, "sender").select(
        "sender",
        F.col("n_replies").cast("long").alias("n_replies"),
        F.col("avg_seconds").cast("double").alias("avg_seconds"),
        F.col("median_seconds").cast("long").alias("median_seconds"),
        F.col("max_seconds").cast("long").alias("max_seconds"),
    )


def longest_silences(history: DataFrame, n: int = 3) -> DataFrame:
    """chat_id, rank, gap_start, gap_end, gap_seconds: each chat's n longest
    spans between consecutive distinct message times."""
    times = history.select("chat_id", "ts").distinct()
    prev = with_previous(
        times, keys=["chat_id"], order=["ts"], carry=["ts"], bucket=hour_bucket(F.col("ts"))
    )
    gaps = prev.filter(F.col("prev_ts").isNotNull()).select(
        "chat_id",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_seconds"),
    )
    top = top_n_per_key(
        gaps,
        keys=["chat_id"],
        order=[F.desc("gap_seconds"), F.asc("gap_start")],
        n=n,
        bucket=hour_bucket(F.col("gap_start")),
    )
    return top.select("chat_id", "rank", "gap_start", "gap_end", "gap_seconds")


def export_lateness(messages: DataFrame, files: DataFrame) -> DataFrame:
    """file_id, chat_id, last_ts, exported_at, lag_seconds, n_repeated per file
    with messages; a message is repeated when an earlier export of the chat
    (smaller exported_at, unknown last, then smaller file_id) holds it too."""
    order = files.select(
        "file_id",
        "exported_at",
        F.struct(
            F.col("exported_at").isNull().alias("unknown"),
            F.col("exported_at").alias("at"),
            F.col("file_id").alias("id"),
        ).alias("file_order"),
    )
    m = messages.select("file_id", *MESSAGE_KEY).join(order, "file_id")
    first_holder = Window.partitionBy(*MESSAGE_KEY)
    flagged = m.withColumn(
        "repeated", F.min("file_order").over(first_holder) < F.col("file_order")
    )
    agg = flagged.groupBy("file_id", "chat_id", "exported_at").agg(
        F.max("ts").alias("last_ts"),
        F.sum(F.col("repeated").cast("long")).alias("n_repeated"),
    )
    return agg.select(
        "file_id",
        "chat_id",
        "last_ts",
        "exported_at",
        seconds_between(F.col("last_ts"), F.col("exported_at")).alias("lag_seconds"),
        F.col("n_repeated").cast("long").alias("n_repeated"),
    )
