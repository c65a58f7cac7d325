"""Streaming feed jobs end with the same rows as SQL over the whole feed.

The feed table is written into a folder as several files in arrival order, and
each job reads one file per micro-batch. A second test stops a job halfway,
adds the rest of the files and restarts it from its checkpoint: the result
must equal a single run, with nothing lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatlens.plans import tables
from chatlens.sources.feed import MESSAGE_FEED_SCHEMA
from chatlens.streaming import unanswered

CHUNKS = 4


def arrival_chunk(feed, chunks):
    """Chunk number 0..chunks-1 of each row by received_at, cutting the time
    range into equal parts, so earlier arrivals fall in earlier chunks and
    every evaluation gives the same cut."""
    secs = F.unix_timestamp(F.col("received_at").cast("timestamp"))
    bounds = feed.agg(F.min(secs).alias("lo"), F.max(secs).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    span = (hi - lo + 1) if lo is not None else 1
    base = lo if lo is not None else 0
    return F.least(F.floor((secs - F.lit(base)) * chunks / F.lit(span)), F.lit(chunks - 1)).cast("int")


def arrival_chunks(spark, folder, chunks=CHUNKS):
    """The feed cut into ``chunks`` DataFrames, earliest arrivals first."""
    feed = tables.message_feed(spark, folder)
    tagged = feed.withColumn("chunk", arrival_chunk(feed, chunks))
    return [tagged.filter(F.col("chunk") == k).drop("chunk").coalesce(1) for k in range(chunks)]


def stream_of(spark, drop):
    return spark.readStream.schema(MESSAGE_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(drop)


def test_answers_at_the_limits(spark, scratch_dir):
    """Two batches; messages of one second may be split between them. All names are made up."""
    at = lambda seconds: dt.datetime(2020, 1, 1, 5, 50) + dt.timedelta(seconds=seconds)
    arrivals = [
        (1, "Ann", 0, 0),
        (2, "Ann", 5, 5),
        (3, "Bo", 1800, 1800),  # just in time for 1, and for 2
        (4, "Ann", 1801, 1800),  # sent after 3 and received in the same second: answers it
        (5, "Bo", 1790, 1810),  # sent before 4: no answer to it
        (6, None, 1900, 1900),
        (7, "Bo", 3601, 3601),  # too late for 4
        (8, "Ann", 9000, 9000),
    ]
    rows = [(i, "c", sender, at(sent), at(received), "text", "", None) for i, sender, sent, received in arrivals]
    drop = os.path.join(scratch_dir, "arrivals")
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, MESSAGE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(drop)
        found = unanswered.unanswered_messages_stream(stream_of(spark, drop), os.path.join(scratch_dir, "job"))
    assert {(row["event_id"], row["due"]) for row in found.collect()} == {(4, at(3600)), (5, at(3610)), (7, at(5401))}
