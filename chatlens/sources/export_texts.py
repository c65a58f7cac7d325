"""Chat exports as users have them: text files, split for reading wherever Spark likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Line numbers in a block of record assembly. They grow with bytes here, not lines.
BLOCK_NUMBERS = 1 << 22


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """path, line_no, line of every text file at ``path`` and in folders below it.

    ``line_no`` rises with the line's place in its file and is 1 for the first
    line, but has gaps: a line is numbered from the byte where its split
    begins, so that splits can be numbered apart from each other. Only a line
    feed ends a line.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    placed = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    # A split of n bytes holds up to n + 1 lines, hence two numbers for each byte.
    in_split = F.row_number().over(Window.partitionBy("path", "split").orderBy("place"))
    return placed.select("path", (F.col("split") * 2 + in_split).alias("line_no"), "line")


def with_file_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Export lines (file_id, chat_id, line_no, line) from ``lines`` and ``files`` (path, file_id, chat_id)."""
    return lines.join(files, "path").select("file_id", "chat_id", "line_no", "line")
