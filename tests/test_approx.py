"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chatlens.functions.columns import tokens
from chatlens.operators import activity
from chatlens.plans import reports, tables
from table_checks import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_distinct_senders_by_month_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    msgs = tables.messages(spark, folder)
    exact = {
        r.month: r.n
        for r in msgs.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month"))
        .agg(F.countDistinct("sender").alias("n"))
        .collect()
    }
    est = {r.month: r.n_senders_est for r in reports.approx_distinct_senders_by_month(spark, folder).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, (month, est[month], n)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_vocabulary_size_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    msgs = tables.messages(spark, folder).filter(F.col("msg_type") == "TEXT")
    words = msgs.select("chat_id", F.explode(tokens(F.col("body"))).alias("word"))
    exact = {
        r.chat_id: (r.n_words, r.n_uses)
        for r in words.groupBy("chat_id")
        .agg(F.countDistinct("word").alias("n_words"), F.count(F.lit(1)).alias("n_uses"))
        .collect()
    }
    got = {r.chat_id: (r.n_words_est, r.n_uses) for r in reports.approx_vocabulary_size_by_chat(spark, folder).collect()}
    assert set(got) == set(exact)
    for chat, (n_words, n_uses) in exact.items():
        assert got[chat][1] == n_uses
        assert abs(got[chat][0] - n_words) <= 0.05 * n_words, (chat, got[chat][0], n_words)


def _rank_ok(values: list[int], v: int, q: float) -> bool:
    """v occurs in the sorted values at a position within 1% of n (at least 1) of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1.0, 0.01 * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= tol for p in positions)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_message_length_quantiles_within_rank_error(spark, dataset):
    folder = data_dir(dataset)
    msgs = tables.messages(spark, folder).filter(F.col("msg_type") == "TEXT")
    lengths: dict[str, list[int]] = {}
    for r in msgs.select("chat_id", F.char_length("body").alias("n")).collect():
        lengths.setdefault(r.chat_id, []).append(r.n)
    got = {r.chat_id: r for r in reports.approx_message_length_quantiles(spark, folder).collect()}
    assert set(got) == set(lengths)
    for chat, values in lengths.items():
        values.sort()
        row = got[chat]
        assert row.n_text == len(values)
        assert _rank_ok(values, row.p50, 0.5), (chat, row.p50)
        assert _rank_ok(values, row.p95, 0.95), (chat, row.p95)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_gap_quantiles_within_rank_error(spark, dataset):
    folder = data_dir(dataset)
    gaps: dict[str, list[int]] = {}
    for r in activity.message_gaps(tables.messages(spark, folder)).select("sender", "gap_seconds").collect():
        gaps.setdefault(r.sender, []).append(r.gap_seconds)
    got = {r.sender: r for r in reports.approx_gap_quantiles(spark, folder).collect()}
    assert set(got) == set(gaps)
    for sender, values in gaps.items():
        values.sort()
        row = got[sender]
        assert row.n_gaps == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (sender, q, v)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_top_words_within_count_error(spark, dataset):
    folder = data_dir(dataset)
    msgs = tables.messages(spark, folder).filter(F.col("msg_type") == "TEXT")
    exact = {
        r.word: r.n
        for r in msgs.select(F.explode(tokens(F.col("body"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c100 = counts[min(100, len(counts)) - 1]
    got = {r.word: r.n_uses_est for r in reports.approx_top_words(spark, folder).collect()}
    assert len(got) <= 100
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0001 * total, (word, est, exact[word])
        assert exact[word] >= c100 - 0.0002 * total, word
    for word, c in exact.items():
        if c > c100 + 0.0002 * total:
            assert word in got, word
