"""Requests to be forgotten: one person's messages and names leave all stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.activity import daily_activity
from chatlens.operators.pseudonyms import messages_without, names_of_person, rejects_without
from chatlens.plans import tables
from chatlens.plans.maintenance import DAILY_ACTIVITY_SCHEMA
from chatlens.sources import exports
from chatlens.sources.storage import remove_run_folder, run_folder

#: The tables of a store, in the order in which they are replaced.
STORED = {
    "rejects": exports.REJECTS_SCHEMA,
    "daily_activity": DAILY_ACTIVITY_SCHEMA,
    "messages": exports.MESSAGES_SCHEMA,
}


def write_store(spark: SparkSession, folder: str, store: str) -> None:
    """Parse the folder's exports into ``store``: messages, rejects and daily totals of the messages."""
    exports.write_ingest(tables.export_lines(spark, folder), tables.sender_aliases(spark, folder), store)
    daily_activity(_read(spark, store, "messages")).write.mode("overwrite").parquet(os.path.join(store, "daily_activity"))


def _read(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(STORED[name]).parquet(os.path.join(store, name))


def forget_person(spark: SparkSession, store: str, aliases: DataFrame, person: str | None) -> None:
    """Take a person out of the messages, rejects and daily totals in ``store``.

    All known names that lead to the same person through the alias table are
    meant. Messages they sent and rejected records that hold one of the names
    go; in texts of others each name becomes '[removed]', unless it is part of
    another person's longer name. The daily totals are counted anew. A person
    that nobody knows, or null, changes nothing; nor does a second request.

    All new tables are complete before the first stored one is replaced. If
    the job is stopped while it replaces them, they are still in the newest
    ``forgotten-`` folder below the checkpoint folder. The exports, the alias
    table and older checkpoints are for the caller to delete.
    """
    names = names_of_person(_read(spark, store, "messages"), aliases, person).checkpoint()
    new = run_folder(spark, "forgotten")
    messages_without(_read(spark, store, "messages"), names).write.parquet(os.path.join(new, "messages"))
    rejects_without(_read(spark, store, "rejects"), names).write.parquet(os.path.join(new, "rejects"))
    daily_activity(_read(spark, new, "messages")).write.parquet(os.path.join(new, "daily_activity"))
    for name in STORED:
        _read(spark, new, name).write.mode("overwrite").parquet(os.path.join(store, name))
    remove_run_folder(spark, new)


def most_active_sender(messages: DataFrame) -> str | None:
    """The sender with the most messages, the smaller name if several have as many; null without messages."""
    counted = messages.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
    return counted["sender"] if counted else None


def forget_person_job(spark: SparkSession, folder: str, person: str | None = None) -> DataFrame:
    """Store the folder's exports, forget a person, by default the most active one, and return the messages left."""
    store = run_folder(spark, "store")
    write_store(spark, folder, store)
    person = person or most_active_sender(_read(spark, store, "messages"))
    forget_person(spark, store, tables.sender_aliases(spark, folder), person)
    return _read(spark, store, "messages")
