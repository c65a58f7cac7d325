from __future__ import annotations

import random
import re

import pytest

from chatlens.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return (*counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def prose(pick, n):
    return " ".join(pick.choice("the of rain fell on every old roof in town and nobody spoke much about it until night".split()) for _ in range(n))


def test_counts_equal_brute_force(documents):
    pick = random.Random(2)
    texts = [None, "", "\n\n", " x ", "é" * 30, "a b \x1c c", "l\nl\n l\nl"]
    for _ in range(120):
        parts = [pick.choice(["one two three four five six", "ab # | <x>", "日本 é", "\n", "\r\n", "same line\nsame line"]) for _ in range(pick.randrange(12))]
        texts.append(pick.choice([" ", "\n"]).join(parts) + " " + prose(pick, pick.randrange(60)))
    found = quality_rules.judge_documents(documents(texts), quality_rules.Rules(None, 1.0)).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[f] for f in fields) for r in found} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(r["kept"] != r["base_failed"] for r in found)


@pytest.fixture(scope="module")
def fitted(spark):
    """Prose and symbol-ridden junk made up for the test; every tenth document is junk."""
    pick = random.Random(4)
    texts = [" ".join(w + "###" for w in prose(pick, 80).split()) if i % 10 == 0 else prose(pick, 20 + i % 200) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 600)], "doc_id long, quality int")
    return docs, quality_rules.fit_rules(docs, labels)


def test_forest_rejects_junk_that_it_has_not_seen(fitted):
    docs, rules = fitted
    rows = [r for r in quality_rules.judge_documents(docs, rules).collect() if r["doc_id"] >= 600 and not r["base_failed"]]
    assert not any(r["kept"] for r in rows if r["doc_id"] % 10 == 0)
    good = [r["kept"] for r in rows if r["doc_id"] % 10]
    assert sum(good) >= 0.95 * len(good)


def test_every_labelled_document_counts(spark, monkeypatch):
    """Made-up prose; the one bad document, whichever it is, widens the box, and all good ones are in the leaves."""
    monkeypatch.setattr(quality_rules, "TREES", 3)
    monkeypatch.setattr(quality_rules, "TREE_ROWS", 8)
    seen = []
    count_leaves = quality_rules.IsolationForest.count_leaves
    monkeypatch.setattr(
        quality_rules.IsolationForest, "count_leaves", lambda self, counts, n: (seen.append((counts, n)), count_leaves(self, counts, n))
    )
    pick = random.Random(6)
    docs = spark.createDataFrame([(i, prose(pick, 30 + i % 50)) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    kept = quality_rules.judge_documents(docs, quality_rules.fit_rules(docs, labels)).where("not base_failed")
    ((counts, n),) = seen
    good = kept.count()
    assert 0.4 * good < n < 0.6 * good
    assert [sum(c["n"] for c in counts if c["tree"] == tree) for tree in range(3)] == [n] * 3


def test_filter_keeps_columns(fitted, documents):
    _, rules = fitted
    docs = documents([None, "", "a few words only", prose(random.Random(1), 50)]).selectExpr("*", "true AS kept", "1 AS label")
    kept = quality_rules.keep_good_documents(docs, rules)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [3]
    assert quality_rules.judge_documents(docs.limit(0), rules).count() == 0
