"""Prepare a corpus for training: five stages from raw documents to token ids.

``run`` reads ``documents``, ``labels`` and ``benchmark`` from a folder of
tables. Each stage writes its result as Parquet, and the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality_rules
from chatlens.llm.frames import read_table
from chatlens.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, which are fitted on labelled ones."""
    return quality_rules.keep_good_documents(docs, quality_rules.fit_rules(docs, read_table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.one_of_each_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids and the text that they decode to, for each document."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents in ``folder`` that come through every stage."""
    docs, work = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
