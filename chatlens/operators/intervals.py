"""Joining spans of time that meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.operators.sequence import hour_bucket

#: Hours in one bin of time.
BIN_HOURS = 24 * 30


def _bin(ts: Column) -> Column:
    return F.floor(hour_bucket(ts) / BIN_HOURS)


def _in_bins(spans: DataFrame, begin: str, end: str, first: str) -> DataFrame:
    """Each span once for every bin that it touches, with the number of its first bin."""
    return spans.withColumns(
        {first: _bin(F.col(begin)), "_bin": F.explode(F.sequence(_bin(F.col(begin)), _bin(F.col(end))))}
    )


def join_overlapping(
    spans: DataFrame, stays: DataFrame, key: str, span: tuple[str, str], stay: tuple[str, str]
) -> DataFrame:
    """Each pair of a span and a stay with the same ``key`` that share a moment, once.

    ``span`` and ``stay`` name the columns with begin and end, both included. A
    stay may be open: null stands for the earliest begin or latest end of the
    key's spans. Both sides are cut into bins of 30 days and joined within
    them, so that neither a key with very many spans nor a stay of years makes
    one large task; a pair that shares several bins counts in the first of them.
    Columns other than ``key`` must have different names.
    """
    (span_begin, span_end), (stay_begin, stay_end) = span, stay
    known = spans.groupBy(key).agg(F.min(span_begin).alias("_from"), F.max(span_end).alias("_to"))
    # clipped to the time of the spans, so that a long stay fills no bins in which nothing is
    clipped = stays.join(known, key).withColumns(
        {
            "_begin": F.greatest(F.coalesce(stay_begin, "_from"), "_from"),
            "_end": F.least(F.coalesce(stay_end, "_to"), "_to"),
        }
    )
    held = _in_bins(clipped.where("_begin <= _end"), "_begin", "_end", "_stay_bin").drop("_from", "_to")
    pairs = _in_bins(spans, span_begin, span_end, "_span_bin").join(held, [key, "_bin"])
    meets = (F.col("_begin") <= F.col(span_end)) & (F.col("_end") >= F.col(span_begin))
    once = F.col("_bin") == F.greatest("_span_bin", "_stay_bin")
    return pairs.where(meets & once).drop("_bin", "_span_bin", "_stay_bin", "_begin", "_end")
