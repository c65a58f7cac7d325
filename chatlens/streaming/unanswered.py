"""Text messages of the live feed that nobody answers in time.

Each message waits in the state of its chat until its time is up. Then a timer
looks whether somebody else wrote meanwhile, reports the message if not, and
drops what can no longer answer anything. A chat's state is kept in parts of a few
hours, so that a busy chat is worked on in several places when a long feed is read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from chatlens.streaming.feed import append_to_table, event_instant, single_deliveries, wall_clock

#: Seconds within which an answer counts.
WAIT = 1800
#: Seconds of receiving times that one part of a chat's state covers, at least.
PART_SECONDS = 6 * 3600
#: Messages received in the same second may come in two batches, so the watermark stays this far behind.
DELAY_MS = 1000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_STATE = "received long, event_id long, sender string, sent long, is_text boolean"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _millis(ts: Column) -> Column:
    """Milliseconds since 1970 of a wall-clock time, whatever the session's time zone."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), ts)


class Unanswered(StatefulProcessor):
    """Reports text messages without an answer once ``wait`` milliseconds have passed."""

    def __init__(self, wait: int) -> None:
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.messages = handle.getListState("messages", _STATE)

    def _look_again(self, messages: list[tuple]) -> None:
        """Set a timer for when the time of the first message is up."""
        self.handle.registerTimer(min(m[0] for m in messages) + self.wait - DELAY_MS - 1)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = [(r.received, r.event_id, r.sender, r.sent, r.is_text) for r in rows]
        self.messages.appendList(new)
        self._look_again(new)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() + DELAY_MS
        messages = sorted(map(tuple, self.messages.get())) if self.messages.exists() else []
        waiting = [m for m in messages if m[0] + self.wait > now]
        if waiting:
            self.messages.put(waiting)
            self._look_again(waiting)
        else:
            self.messages.clear()
        for message in messages[: len(messages) - len(waiting)]:
            received, event_id, sender, sent, is_text = message
            if is_text and key[1] == received // (PART_SECONDS * 1000) and not self._answered(message, messages):
                yield Row(event_id=event_id, chat_id=key[0], sender=sender, sent=sent, due=received + self.wait)

    def _answered(self, message: tuple, messages: list[tuple]) -> bool:
        received, _, sender, sent, _ = message
        for at in range(bisect_left(messages, (received,)), len(messages)):
            other = messages[at]
            if other[0] > received + self.wait:
                return False
            if other[2] != sender and other[3] >= sent:
                return True
        return False

    def close(self) -> None:
        pass


def unanswered_messages(feed: DataFrame, wait: int = WAIT) -> DataFrame:
    """event_id, chat_id, sender, sent_at, due of text messages without an answer, from a stream of single deliveries.

    An answer is a message of another sender in the same chat, sent no earlier
    and received within ``wait`` seconds. Messages without sender count for
    nothing. Rows must come in order of ``received_at``, to the second.
    """
    received, part = F.col("received"), PART_SECONDS * 1000
    rows = feed.where("sender is not null").select(
        "event_id",
        "chat_id",
        "sender",
        _millis(F.col("sent_at")).alias("sent"),
        "received_at",
        _millis(F.col("received_at")).alias("received"),
        (F.col("kind") == "text").alias("is_text"),
    )
    # a message may also answer one of the part before its own
    parts = F.array_distinct(F.array(F.floor((received - wait * 1000) / part), F.floor(received / part)))
    timed = rows.withColumns({"part": F.explode(parts), "received_ts": event_instant(F.col("received_at"))})
    found = (
        timed.withWatermark("received_ts", f"{DELAY_MS} milliseconds")
        .groupBy("chat_id", "part")
        .transformWithState(
            Unanswered(wait * 1000), "event_id long, chat_id string, sender string, sent long, due long", "append", "eventTime"
        )
    )
    return found.select("event_id", "chat_id", "sender", wall_clock(F.timestamp_millis("sent")).alias("sent_at"), wall_clock(F.timestamp_millis("due")).alias("due"))


def unanswered_messages_stream(stream: DataFrame, workdir: str, wait: int = WAIT) -> DataFrame:
    """Take in new deliveries of the feed, then report messages whose time is up; all reports so far are returned.

    Deliveries first go to a feed table that holds each event once; the reports
    are a stream over that table. Both keep their progress below ``workdir``,
    so that a restart goes on where the last run stopped.
    """
    spark, single = stream.sparkSession, single_deliveries(stream, workdir)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # timers need it
    try:
        return append_to_table(unanswered_messages(single, wait), workdir, "unanswered")
    finally:
        spark.conf.set(_PROVIDER, before)
