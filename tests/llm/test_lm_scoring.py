from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from chatlens.llm import lm_scoring


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.encode().split(), None]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(9)
    phrases = ["the cat sat on the mat", "a dog ran", "rain fell all night", "É à Z"]
    made = [" ".join(pick.choice([*phrases, f"w{int(pick.paretovariate(0.5))}"]) for _ in range(pick.randrange(40))) for _ in range(300)]
    return [None, "", "\n", *made]


@pytest.mark.parametrize("frequent", [1 << 20, 10, 0])
def test_base_score_equals_brute_force(documents, texts, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm_scoring, "FILTER_BITS", 1 << 22)
    train = texts[:200]
    counts = Counter(t for text in train for t in tokens(text))
    model = lm_scoring.fit(documents(train))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    space = model.tokens + model.distinct + 1
    rows = {r["doc_id"]: r for r in lm_scoring.score_documents(documents(texts), model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert rows[i]["n_tokens"] == len(own)
        assert rows[i]["n_known"] == sum(counts[t] > 0 for t in own)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / space) for t in own))


@pytest.mark.parametrize("frequent", [1 << 20, 10])
@pytest.mark.parametrize("bits", [1 << 24, 1 << 12])
def test_score_counts_every_pair_at_any_filter_size(documents, texts, monkeypatch, frequent, bits):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm_scoring, "FILTER_BITS", bits)
    train = texts[:200]
    words = Counter(t for text in train for t in tokens(text))
    pairs = Counter(p for text in train for p in zip([None, *tokens(text)], tokens(text)))
    rounded = lambda n: 1.5 * 2 ** math.floor(math.log2(n)) - 0.5 if n else 0
    space, weight = sum(words.values()) + len(words) + 1, lm_scoring.SMOOTHING

    def chance(before, word):
        alone = weight * (rounded(words[word]) + 1) / space
        return (rounded(pairs[before, word]) + alone) / (rounded(words[before]) + weight)

    model = lm_scoring.fit(documents(train))
    assert (model.least > 1) == (bits < 1 << 24)
    rows = {r["doc_id"]: r["score"] for r in lm_scoring.score_documents(documents(texts), model).collect()}
    want = [sum(math.log10(chance(*p)) for p in zip([None, *tokens(text)], tokens(text))) for text in texts]
    same = [rows[i] == pytest.approx(score) for i, score in enumerate(want)]
    assert sum(same) > 0.95 * len(same)  # the filter takes a few unknown pairs for known ones
    assert sum(rows.values()) == pytest.approx(sum(want), rel=0.01)


def test_pairs_make_held_out_text_likelier(documents, texts, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FILTER_BITS", 1 << 22)
    model = lm_scoring.fit(documents(texts[:200]))
    found = lm_scoring.score_documents(documents(list(enumerate(texts))[200:]), model).toPandas()
    assert found["score"].sum() > 0.8 * found["base_score"].sum()
    order = lm_scoring.score_documents(documents(["the cat sat on the mat", "mat the on sat cat the"]), model).toPandas()
    assert order.set_index("doc_id")["score"].diff()[1] < -1


def test_counts_come_back_rounded():
    import numpy as np

    counts = np.concatenate([np.arange(1, 3000), [10**6, 10**9]])
    grams = lm_scoring.mix(np.arange(len(counts)).astype(np.uint64))
    held = lm_scoring.CountFilter(1 << 22)
    held.add(grams, counts)
    ratio = held.counts(grams) / counts
    assert (ratio >= 0.7).all() and np.mean(ratio <= 1.5) > 0.97
    assert np.mean(held.counts(lm_scoring.mix(grams)) > 0) < 0.03


def test_odd_tables(documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FILTER_BITS", 1 << 16)
    docs = documents([(1, "a b"), (1, "a b"), (None, "c")]).selectExpr("*", "1 AS gram", "2 AS n", "3 AS score")
    rows = {r["doc_id"]: r["n_tokens"] for r in lm_scoring.score_documents(docs, lm_scoring.fit(docs)).collect()}
    assert rows == {1: 6, None: 2}
    untrained = lm_scoring.fit(docs.limit(0))
    assert untrained.tokens == 0
    assert {r["base_score"] for r in lm_scoring.score_documents(docs, untrained).collect()} == {0.0}
    assert lm_scoring.score_documents(docs.limit(0), untrained).count() == 0
