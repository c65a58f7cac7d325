"""Keeping stored chat tables current: partitioned messages, merges, streaming ingest.

* ``write_messages_partitioned`` stores messages partitioned by chat and
  month; rewriting replaces only the partitions present in the input.
* ``merge_exports`` folds new export files into a de-duplicated messages
  table. A message key's copy count only ever grows to the largest count of any
  one merged file, so each merge only appends the missing copies; a file merged
  twice adds nothing, and a log of merged files lets a stopped merge resume.
* ``keep_daily_activity`` keeps daily totals of that table current.
* ``ExportStreamIngest`` ingests export files arriving in a folder with
  Structured Streaming; each micro-batch holds whole files and is written to
  its own batch partition, so a replayed batch overwrites itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.columns import month_start
from chatlens.operators.activity import daily_activity
from chatlens.operators.conversation import MESSAGE_KEY
from chatlens.sources import exports
from chatlens.plans import tables
from chatlens.sources.storage import checkpoint_dir, path_exists, run_folder

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("chat_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sender", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("copy", T.IntegerType()),
        T.StructField("msg_type", T.StringType()),
    ]
)


#: Declared, as an inferred schema would read chat "007" back as the number 7.
PARTITIONED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sender", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("msg_type", T.StringType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("month", T.DateType()),
    ]
)

DAILY_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("chat_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("sender", T.StringType()),
        T.StructField("msg_type", T.StringType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("n_words", T.LongType()),
    ]
)

MERGE_LOG_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())])


# Partitioned messages ---------------------------------------------------------


def with_month(messages: DataFrame) -> DataFrame:
    return messages.select(
        "file_id", "line_no", "chat_id", month_start(F.col("ts")).alias("month"), "ts", "sender", "body", "msg_type"
    )


def write_messages_partitioned(messages: DataFrame, path: str) -> None:
    """Write messages under ``path`` partitioned by chat_id and month.

    Only the (chat_id, month) partitions present in ``messages`` are replaced;
    writing the same input again leaves the same stored rows.
    """
    (
        with_month(messages)
        .hint("rebalance", F.col("chat_id"), F.col("month"))  # splits a month of a very busy chat
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chat_id", "month")
        .parquet(path)
    )


def read_messages_partitioned(spark: SparkSession, path: str, chat_id: str | None = None) -> DataFrame:
    """The stored messages; a chat filter prunes every other chat's folders."""
    df = spark.read.schema(PARTITIONED_SCHEMA).parquet(path)
    if chat_id is not None:
        df = df.filter(F.col("chat_id") == chat_id)
    return df.select("file_id", "line_no", "chat_id", "month", "ts", "sender", "body", "msg_type")


def write_messages_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the folder's exports, store them partitioned, and read them back."""
    target = os.path.join(run_folder(spark, "messages_partitioned"), "messages")
    write_messages_partitioned(tables.messages(spark, folder), target)
    return read_messages_partitioned(spark, target)


# Merging exports ----------------------------------------------------------------


def _read_months(spark: SparkSession, path: str, schema: T.StructType, months: list[date] | None = None) -> DataFrame:
    """A table stored by month; with ``months``, only their folders are read."""
    stored = spark.read.schema(T.StructType([*schema, T.StructField("month", T.DateType())])).parquet(path)
    return (stored if months is None else stored.where(F.col("month").isin(months))).drop("month")


def merge_messages(spark: SparkSession, messages: DataFrame, table_path: str) -> list[date]:
    """Add the copies of ``messages`` that the de-duplicated table does not hold yet.

    Only the months of ``messages`` are read, and returned.
    """
    checkpoint_dir(spark)
    per_file = messages.groupBy(*MESSAGE_KEY, "file_id").agg(F.count(F.lit(1)).alias("n"))
    wanted = per_file.groupBy(*MESSAGE_KEY).agg(F.max("n").alias("k_new")).checkpoint()
    months = [row[0] for row in wanted.select(month_start(F.col("ts"))).distinct().collect()]
    held = _read_months(spark, table_path, HISTORY_SCHEMA, months).groupBy(*MESSAGE_KEY).agg(F.max("copy").alias("k_old"))
    k_old = F.coalesce("k_old", F.lit(0))
    missing = wanted.join(held, MESSAGE_KEY, "left").where(F.col("k_new") > k_old)
    copies = F.sequence((k_old + 1).cast("int"), F.col("k_new").cast("int"))
    rows = missing.select(*MESSAGE_KEY, F.explode(copies).alias("copy"), month_start(F.col("ts")).alias("month"))
    stored = exports.classify_messages(rows).hint("rebalance", F.col("month"))
    stored.write.mode("append").partitionBy("month").parquet(table_path)
    return months


def merge_exports(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    aliases: DataFrame,
    workdir: str,
    after_merge: Callable[[list[date]], None] | None = None,
) -> DataFrame:
    """Merge all export files that are not merged yet into ``workdir/messages``; returns the table.

    A message has as many copies as the file that holds it most often, so the
    order of files doesn't matter and all pending ones are merged in one pass.
    They are logged after that, and after ``after_merge``, which is given the
    months concerned: a merge that was stopped starts over, and finds what it
    had already added.
    """
    table_path = os.path.join(workdir, "messages")
    log_path = os.path.join(workdir, "merged_files")
    if not path_exists(spark, table_path):
        empty = spark.createDataFrame([], HISTORY_SCHEMA).withColumn("month", month_start(F.col("ts")))
        empty.write.mode("append").partitionBy("month").parquet(table_path)
    if not path_exists(spark, log_path):
        spark.createDataFrame([], MERGE_LOG_SCHEMA).write.mode("append").parquet(log_path)
    merged = spark.read.schema(MERGE_LOG_SCHEMA).parquet(log_path)
    pending = files.select("file_id").distinct().join(merged, "file_id", "left_anti")
    if not pending.isEmpty():
        messages = exports.ingest_messages(lines.join(pending, "file_id", "left_semi"), aliases)
        months = merge_messages(spark, messages, table_path)
        if after_merge:
            after_merge(months)
        pending.write.mode("append").parquet(log_path)
    return _read_months(spark, table_path, HISTORY_SCHEMA)


def keep_daily_activity(spark: SparkSession, lines: DataFrame, aliases: DataFrame, workdir: str) -> DataFrame:
    """Take in the export files of ``lines`` that are new and return the daily totals over all so far.

    The files are merged into a de-duplicated history first. Then the totals
    of the months concerned are made anew from it and replace the stored ones,
    so that neither a repeated file nor a stopped run counts a message twice.
    """
    totals = os.path.join(workdir, "daily_activity")

    def update(months: list[date]) -> None:
        history = _read_months(spark, os.path.join(workdir, "messages"), HISTORY_SCHEMA, months)
        counted = daily_activity(history).withColumn("month", F.trunc("day", "month"))
        kept = counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        kept.partitionBy("month").parquet(totals)

    merge_exports(spark, lines, lines, aliases, workdir, after_merge=update)
    if not path_exists(spark, totals):
        return spark.createDataFrame([], DAILY_ACTIVITY_SCHEMA)
    return _read_months(spark, totals, DAILY_ACTIVITY_SCHEMA)


def daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "daily_activity")
    return keep_daily_activity(spark, tables.export_lines(spark, folder), tables.sender_aliases(spark, folder), work)


def merge_new_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "merge_exports")
    return merge_exports(
        spark,
        tables.export_lines(spark, folder),
        tables.export_files(spark, folder),
        tables.sender_aliases(spark, folder),
        work,
    )


# Streaming ingest ---------------------------------------------------------------


class ExportStreamIngest:
    """Ingest export lines arriving as whole files into messages and rejects.

    Layout under ``workdir``: ``checkpoint/``, ``messages/`` and ``rejects/``,
    both partitioned by the micro-batch that wrote them.
    """

    def __init__(self, workdir: str, aliases: DataFrame, block_lines: int = exports.DEFAULT_BLOCK_LINES):
        self.workdir = workdir
        self.aliases = aliases
        self.block_lines = block_lines

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(os.path.join(self.workdir, name))
        )

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_records(exports.assemble_records(lines, self.block_lines)).persist()
        msgs = exports.classify_messages(exports.resolve_aliases(exports.extract_messages(parsed), self.aliases))
        self._write(msgs.select(*exports.MESSAGE_COLUMNS), "messages", batch_id)
        self._write(exports.rejected_records(parsed), "rejects", batch_id)
        parsed.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", os.path.join(self.workdir, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def read_messages(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "messages", exports.MESSAGES_SCHEMA)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "rejects", exports.REJECTS_SCHEMA)

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        path = os.path.join(self.workdir, name)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*schema.names)  # without the batch number
