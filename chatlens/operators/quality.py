"""Ingest quality per export file: lines, records, accepted messages, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import BOM
from chatlens.sources.exports import DEFAULT_BLOCK_LINES, assemble_records, parse_records


def ingest_quality_by_file(
    lines: DataFrame, files: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """One row per export file with line, message and reject counts.

    Line statistics come from one aggregate over the raw lines; record outcomes
    from one aggregate over parsed records. Both are per file and small, and
    are joined onto the file list so files without lines still get a row.
    """
    line_stats = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("line").endswith("\r").cast("long")).alias("n_crlf_lines"),
        F.max((F.col("line_no") == 1) & F.col("line").startswith(BOM)).alias("has_bom"),
    )
    parsed = parse_records(assemble_records(lines, block_lines))

    def n_reason(r: str) -> F.Column:
        return F.sum((F.col("reason") == r).cast("long"))

    rec_stats = parsed.groupBy("file_id").agg(
        F.sum(F.col("reason").isNull().cast("long")).alias("n_messages"),
        n_reason("no_header").alias("n_no_header"),
        n_reason("system_notice").alias("n_system_notice"),
        n_reason("bad_timestamp").alias("n_bad_timestamp"),
        F.min(F.when(F.col("reason").isNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("reason").isNull(), F.col("ts"))).alias("last_ts"),
    )
    out = files.select("file_id", "chat_id").join(line_stats, "file_id", "left").join(
        rec_stats, "file_id", "left"
    )

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "file_id",
        "chat_id",
        zero("n_lines"),
        zero("n_messages"),
        zero("n_no_header"),
        zero("n_system_notice"),
        zero("n_bad_timestamp"),
        zero("n_crlf_lines"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "first_ts",
        "last_ts",
    )
