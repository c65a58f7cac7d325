"""Ordered-neighbour lookups that stay bounded when one key is very hot.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key into
one task; one chat or sender may hold a third of all rows. Here the window is
partitioned by ``(key, bucket)`` instead, where the bucket is a coarse,
order-preserving cut of the ordering (for example the hour of the time). Each
bucket takes its predecessor from a small per-bucket summary (one row per key
and bucket), whose own window per key has at most as many rows as there are
buckets in the key's time range; the predecessor enters the bucket's window as
one extra boundary row, so every row is sorted once and never joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_boundary_rows(b: DataFrame, keys: list[str], before: DataFrame, values: dict[str, str]) -> DataFrame:
    """Rows of ``b`` (tagged ``_side`` 1) plus one boundary row (``_side`` 0)
    per row of ``before`` (keys, _bucket, and the columns named in the values
    of ``values``), carrying those values into the columns named by its keys;
    every other column of the boundary row is null."""
    fixed = set(keys) | {"_bucket"}
    cols = []
    for f in b.schema.fields:
        if f.name in fixed:
            cols.append(F.col(f.name))
        elif f.name in values:
            cols.append(F.col(values[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    boundary = before.select(*cols, F.lit(0).alias("_side"))
    return b.withColumn("_side", F.lit(1)).unionByName(boundary)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each column c of ``carry``: its value in the row
    just before, in ascending ``order`` within ``keys`` (null for the first).

    ``bucket`` must never decrease along ``order`` within a key (a truncation
    of the first order column works). ``order`` columns must not be null and
    should make the order total.

    The last row of every (keys, bucket) is found with one aggregate that
    combines map-side; a window per key over those rows (one per bucket) gives
    each bucket its predecessor, which joins the bucket's own rows as a
    boundary row sorted first. One window per (keys, bucket) then does the rest.
    """
    b = df.withColumn("_bucket", bucket)
    last = b.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_v_" + c) for c in carry])).alias(
            "_last"
        )
    )
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    before = last.select(*keys, "_bucket", F.lag("_last").over(per_key).alias("_before")).filter(
        F.col("_before").isNotNull()
    )
    rows = _with_boundary_rows(b, keys, before, {c: "_before._v_" + c for c in carry})
    w = Window.partitionBy(*keys, "_bucket").orderBy("_side", *order)
    out = rows.select(*df.columns, *[F.lag(c).over(w).alias(prefix + c) for c in carry], "_side")
    return out.filter(F.col("_side") == 1).drop("_side")


def hour_bucket(ts: Column) -> Column:
    """Whole hours since 1970 of a wall-clock time (no zone): an order-preserving cut."""
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def with_running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    out: str,
    total: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over all rows up to and
    including the current one, in ascending ``order`` within ``keys``.

    Computed per ``(keys, bucket)`` window; the largest value of all earlier
    buckets comes from a per-bucket summary and enters each bucket as a
    boundary row, like ``with_previous``. ``bucket`` must never decrease
    along ``order``. Another ``total`` that can be taken of its own results,
    such as ``F.sum``, gives that instead of the largest value.
    """
    b = df.withColumn("_bucket", bucket)
    summary = b.groupBy(*keys, "_bucket").agg(total(value).alias("_btotal"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(*keys, "_bucket", total("_btotal").over(per_key).alias("_before")).filter(
        F.col("_before").isNotNull()
    )
    rows = _with_boundary_rows(b, keys, before, {value: "_before"})
    inner = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_side", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = rows.select(*df.columns, total(value).over(inner).alias(out), "_side")
    return result.filter(F.col("_side") == 1).drop("_side")


def top_n_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    n: int,
    bucket: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows per key in ``order`` (ties broken by ``order``
    itself), numbered 1..n in ``rank_col``.

    Two rounds: the top n within each ``(keys, bucket)``, then the top n of
    those candidates per key, so a hot key never sorts all its rows in one task.
    """
    b = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    cand = b.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r", "_bucket")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2).cast("int")).filter(F.col(rank_col) <= n)
