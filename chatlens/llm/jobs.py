"""Jobs over a folder of tables: each reads its tables whole and returns one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import (
    byte_bpe,
    decontamination,
    license_scan,
    line_dedup,
    lm_scoring,
    near_dedup,
    quality_classifier,
    quality_rules,
    toxicity,
)
from chatlens.llm.frames import in_fold, read_table


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is also in the benchmark, and in which items."""
    found = decontamination.benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document after encoding and decoding."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), byte_bpe.default_vocabulary())


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after the removal of widely repeated ones, with a digest of what is left."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"), "n_lines", "n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_rules.judge_documents(docs, quality_rules.fit_rules(docs, labels))


def _with_decision(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is kept out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    return _with_decision(toxicity.fit(docs, labels.where(~held_out)).score(docs), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a quarter of the ids is kept out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = quality_classifier.fit(docs, labels.where(~held_out))
    return _with_decision(quality_classifier.score_documents(docs, model), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their runs of four words."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document; a seventh of the ids is kept out of training."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 7, 2)
    model = lm_scoring.fit(docs.where(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_scan_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_names").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "name_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
