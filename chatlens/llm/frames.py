"""Running Arrow functions over document tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

#: Texts of one Arrow batch are worked on in slices of about this many bytes.
SLICE_BYTES = 2 << 20
#: Rows that ``map_rows`` turns into Python objects at once.
ROWS_AT_ONCE = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at least one row and about ``SLICE_BYTES`` of text."""
    sizes = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to slices of ``df``; it returns the columns of ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                columns = function(piece)
                yield pa.RecordBatch.from_arrays(
                    [_as_arrow(columns[field.name], field.type) for field in target], schema=target
                )

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, function: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to each row as a dictionary; it gives any number of rows with the columns of ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(row, ROWS_AT_ONCE).to_pylist()
                yield pa.RecordBatch.from_pylist([new for own in piece for new in function(own)], schema=target)

    return df.mapInArrow(run, schema)


def filter_slices(df: DataFrame, keep: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """The rows of ``df``, with all columns, for which ``keep`` gives true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield piece.filter(keep(piece))

    return df.mapInArrow(run, df.schema)


def replace_text(df: DataFrame, function: Callable[[pa.RecordBatch], dict], counts: list[str]) -> DataFrame:
    """``df`` with the text, and the long columns ``counts``, that ``function`` returns."""
    schema = StructType([*(f for f in df.schema if f.name not in counts), *(StructField(c, LongType()) for c in counts)])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                new = function(piece)
                columns = [new[f.name] if f.name in new else piece[f.name] for f in target]
                yield pa.RecordBatch.from_arrays([_as_arrow(c, f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column is called so."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def list_column(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """A list for each of n rows, from values in order of the row that owns them."""
    ends = np.cumsum([0, *np.bincount(owner, minlength=n)[:n]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _as_arrow(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All rows of ``df``, or if there are more than ``rows``, a little fewer than that, by a hash of ``key``."""
    n = df.count()
    share = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return df if n <= rows else df.where(share < F.lit(0.95 * rows / n))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text, label of at most about ``rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = bounded_sample(known.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id", rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def count_levels(counts: DataFrame) -> list[tuple[int, int, int]]:
    """For each floor(log2 n), highest first: how many rows of ``counts`` are there, and the sum of their ``n``."""
    level = F.floor(F.log2("n")).alias("level")
    return sorted(map(tuple, counts.groupBy(level).agg(F.count(F.lit(1)), F.sum("n")).collect()), reverse=True)


def frequent(levels: list[tuple[int, int, int]], most: int) -> Column:
    """True for the rows of the highest levels, as many of them as hold no more than ``most`` rows."""
    total, least = 0, 64
    for level, rows, _ in levels:
        total += rows
        if total > most:
            break
        least = level
    return F.floor(F.log2("n")) >= least


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """A-Z as small letters; all other characters stay as they are."""
    plain = ~text.rlike(r"[^\x00-\x7Fß-ÿ]")  # here lower() changes nothing else, and is faster
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
