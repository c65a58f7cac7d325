"""Who was in which group and when, from the join and leave notices of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import RECORD_TIME_PATTERN
from chatlens.operators.conversation import with_sessions
from chatlens.operators.intervals import join_overlapping
from chatlens.operators.sequence import hour_bucket, with_previous, with_running_max
from chatlens.sources.exports import resolve_aliases
from chatlens.sources.storage import checkpoint_dir

#: Notices, after the time: someone came in by themselves, was added by another member, or left.
JOINED = r"(?s)^(.+) ist beigetreten\z"
ADDED = r"(?s)^.+? hat (.+) hinzugefügt\z"
LEFT = r"(?s)^(.+) hat die Gruppe verlassen\z"


def membership_events(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """chat_id, member, ts, leaves: each join and leave once, however many exports repeat it.

    ``parsed`` are parsed records; only the header lines of system notices are read.
    """
    notice = F.regexp_replace(F.substring_index("record", "\n", 1), RECORD_TIME_PATTERN, "")
    found = parsed.where("reason = 'system_notice'").select("chat_id", "ts", notice.alias("notice"))
    member = lambda pattern: F.nullif(F.regexp_extract("notice", pattern, 1), F.lit(""))
    events = found.select(
        "chat_id",
        F.coalesce(*map(member, (JOINED, ADDED, LEFT))).alias("member"),
        "ts",
        F.col("notice").rlike(LEFT).alias("leaves"),
    )
    return resolve_aliases(events.where("member is not null"), aliases, "member").distinct()


def membership_periods(events: DataFrame) -> DataFrame:
    """chat_id, member, joined_at, left_at: one row for each stay of a member in a group.

    A stay begins with the first event of a member and with each one after a
    leave. ``joined_at`` is null if a leave has no join before it, ``left_at``
    if the member is still there. At equal times a join comes before a leave.
    """
    keys, order, hour = ["chat_id", "member"], ["ts", "leaves"], hour_bucket(F.col("ts"))
    after = with_previous(events, keys, order, carry=["leaves"], bucket=hour)
    begins = after.withColumn("begin", F.when(F.coalesce("prev_leaves", F.lit(True)), F.col("ts")))
    stays = with_running_max(begins, keys, order, "begin", hour, "stay")
    return stays.groupBy(*keys, "stay").agg(
        F.min(F.when(~F.col("leaves"), F.col("ts"))).alias("joined_at"),
        F.max(F.when(F.col("leaves"), F.col("ts"))).alias("left_at"),
    ).drop("stay")


def member_stays(periods: DataFrame, messages: DataFrame) -> DataFrame:
    """``periods``, and for everyone who writes in a chat without having one there a stay that is open on both sides."""
    writers = messages.select("chat_id", F.col("sender").alias("member")).distinct()
    unknown = writers.join(periods, ["chat_id", "member"], "left_anti")
    return periods.unionByName(unknown, allowMissingColumns=True)


def conversation_audience(history: DataFrame, stays: DataFrame, gap: int = 3600) -> DataFrame:
    """chat_id, session_start, member, n_messages: who was in the group during each conversation.

    ``history`` is the de-duplicated history, which falls into conversations as
    in ``conversation_sessions``. Silent readers have 0 messages. Whoever wrote
    in a conversation is listed even outside their stays.
    """
    checkpoint_dir(history.sparkSession)
    writers = with_sessions(history, gap).groupBy("chat_id", "session_start", F.col("sender").alias("member")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("ts").alias("last")
    ).checkpoint()
    sessions = writers.groupBy("chat_id", "session_start").agg(F.max("last").alias("session_end"))
    present = join_overlapping(sessions, stays, "chat_id", ("session_start", "session_end"), ("joined_at", "left_at"))
    readers = present.select("chat_id", "session_start", "member", F.lit(0).cast("long").alias("n_messages"))
    return readers.union(writers.drop("last")).groupBy("chat_id", "session_start", "member").agg(
        F.sum("n_messages").alias("n_messages")
    )


#: Stands for the open begin of a stay; earlier than any message.
_EVER = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _comings_and_goings(stays: DataFrame) -> DataFrame:
    """chat_id, member, ts, turn, change: +1 (turn 0) where a person comes in, -1 (turn 2) after they left.

    Stays of one person that touch or overlap count as one.
    """
    keys, order = ["chat_id", "member"], ["ts", "turn", "change"]
    begin = F.struct(F.coalesce("joined_at", F.expr(_EVER)).alias("ts"), F.lit(0).alias("turn"), F.lit(1).alias("change"))
    end = F.struct(F.col("left_at").alias("ts"), F.lit(2).alias("turn"), F.lit(-1).alias("change"))
    steps = stays.select(*keys, F.inline(F.array(begin, end))).where("ts is not null")
    # repeated steps at one moment are added up, which makes the order total
    steps = steps.groupBy(*keys, "ts", "turn").agg(F.sum("change").alias("change"))
    stayed = with_running_max(steps, keys, order, "change", hour_bucket(F.col("ts")), "open", total=F.sum)
    comes = (F.col("turn") == 0) & (F.col("open") == F.col("change"))
    goes = (F.col("turn") == 2) & (F.col("open") == 0)
    return stayed.where(comes | goes).select(*keys, "ts", "turn", F.when(comes, 1).otherwise(-1).cast("long").alias("change"))


def _with_open_stays(messages: DataFrame, changes: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``messages`` (with turn 1) and ``out``: the sum of all changes before each of them, of equal ``keys``.

    Messages and changes are put in one order, so that no message looks for its changes.
    """
    place = ["file_id", "line_no"]
    rows = messages.unionByName(changes, allowMissingColumns=True).fillna(0, place)
    summed = with_running_max(rows, keys, ["ts", "turn", *place], "change", hour_bucket(F.col("ts")), out, total=F.sum)
    return summed.where("turn = 1").drop("change")


def group_size_at_message(messages: DataFrame, stays: DataFrame) -> DataFrame:
    """file_id, line_no, chat_id, ts, n_members: how many people were in the chat when each message was sent.

    Someone who comes in or leaves at that very moment is there, and so is the sender in any case.
    """
    checkpoint_dir(messages.sparkSession)
    changes = _comings_and_goings(stays).checkpoint()
    sent = messages.select("file_id", "line_no", "chat_id", "ts", F.col("sender").alias("member"), F.lit(1).alias("turn"))
    per_chat = changes.groupBy("chat_id", "ts", "turn").agg(F.sum("change").alias("change"))
    counted = _with_open_stays(sent, per_chat, ["chat_id"], "n_present")
    own = _with_open_stays(counted, changes, ["chat_id", "member"], "own_stays")
    absent = (F.coalesce("own_stays", F.lit(0)) == 0).cast("long")
    return own.select("file_id", "line_no", "chat_id", "ts", (F.coalesce("n_present", F.lit(0)) + absent).alias("n_members"))
