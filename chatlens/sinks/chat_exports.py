"""Writing chats in the format of the exports they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.conversation import HISTORY_ORDER
from chatlens.operators.sequence import hour_bucket, with_running_max


def chat_records(history: DataFrame) -> DataFrame:
    """chat_id, seq, record: the messages of each chat as an export holds them, numbered from 1.

    ``history`` is de-duplicated; its order is by time, then sender, text and
    copy. Messages are numbered hour by hour, not chat by chat.
    """
    # a wall-clock time becomes text without passing through a time zone
    time = F.regexp_replace(F.col("ts").cast("string"), r"^(\d+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*$", "$3.$2.$1, $4")
    counted = history.select("chat_id", *HISTORY_ORDER, F.lit(1).cast("long").alias("one"))
    numbered = with_running_max(counted, ["chat_id"], HISTORY_ORDER, "one", hour_bucket(F.col("ts")), "seq", total=F.sum)
    return numbered.select("chat_id", "seq", F.concat(time, F.lit(": "), "sender", F.lit(": "), "body").alias("record"))


def write_chat_exports(records: DataFrame, path: str) -> None:
    """A folder ``chat_id=<id>`` of text files for each chat; the files, by name, and their records are in order.

    A long chat is written by several tasks. Earlier exports at ``path`` are replaced.
    """
    in_order = records.repartitionByRange("chat_id", "seq").sortWithinPartitions("chat_id", "seq")
    in_order.select("chat_id", "record").write.mode("overwrite").option("lineSep", "\n").partitionBy("chat_id").text(path)
