"""Loading the chat tables from a folder that holds one Parquet table per name.

A folder laid out as ``<folder>/<table>.parquet`` (export_lines, export_files,
sender_aliases, message_feed) is the input of every job in ``chatlens.plans``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chatlens.sources import exports
from chatlens.sources.feed import read_message_feed
from chatlens.sources.storage import path_exists, run_folder


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_lines(spark, table_path(folder, "export_lines"))


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_files(spark, table_path(folder, "export_files"))


def sender_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_sender_aliases(spark, table_path(folder, "sender_aliases"))


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_feed(spark, table_path(folder, "message_feed"))


def messages(
    spark: SparkSession, folder: str, merge_notices: bool = False, noon_as_midnight: bool = False
) -> DataFrame:
    """Typed, alias-resolved messages: those stored in the folder, else parsed from its export lines."""
    stored = os.path.join(folder, "messages")
    if path_exists(spark, stored):
        return spark.read.schema(exports.MESSAGES_SCHEMA).parquet(stored)
    return exports.ingest_messages(
        export_lines(spark, folder),
        sender_aliases(spark, folder),
        merge_notices=merge_notices,
        noon_as_midnight=noon_as_midnight,
    )


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages with senders as written, before alias resolution."""
    return exports.raw_messages(export_lines(spark, folder))


def ingested(spark: SparkSession, folder: str) -> str:
    """A folder with ``messages`` and ``rejects`` of the exports: this one if both are stored here, else a new one.

    Jobs that need both, or read messages several times, parse the exports only once this way.
    """
    if all(path_exists(spark, os.path.join(folder, name)) for name in ("messages", "rejects")):
        return folder
    work = run_folder(spark, "ingested")
    exports.write_ingest(export_lines(spark, folder), sender_aliases(spark, folder), work)
    return work


def notices(spark: SparkSession, ingested_folder: str) -> DataFrame:
    """The stored rejects, parsed again: records with ts and reason, system notices among them."""
    stored = spark.read.schema(exports.REJECTS_SCHEMA).parquet(os.path.join(ingested_folder, "rejects"))
    return exports.parse_records(stored.drop("reason"))
