"""Held-out accuracy of the toxicity and quality models. All insults and junk are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm import quality_classifier, toxicity
from chatlens.llm.frames import in_fold

WORDS = "rain fell on every old roof in town and nobody spoke much about it until night came down".split()
INSULTS = ["blockhead", "dimwit", "nitwit"]
ODD = [(9001, None), (9002, ""), (9003, " \n"), (None, "rain"), (9004, "a" * 300_000), (9001, "rain")]


@pytest.fixture(scope="module")
def tables(spark):
    pick, docs, labels = random.Random(13), [], []
    for i in range(1200):
        words = [pick.choice(WORDS) for _ in range(pick.randrange(15, 120))]
        toxic, junk = i % 5 == 0, i % 4 == 1
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        if junk:
            words = [w + pick.choice(["###", "&&&", "$$$"]) for w in words]
        docs.append((i, " ".join(words), 1, "x"))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame(docs + [(*row, 0, "y") for row in ODD], "doc_id long, text string, score int, features string")
    return docs.repartition(4), spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def check(docs, labels, label, scored):
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    truth = {r["doc_id"]: r[label] for r in labels.where(in_fold(labels["doc_id"], 3, 1)).collect() if r[label] is not None}
    hits = [(r["score"] >= 0.7) == truth[r["doc_id"]] for r in rows if r["doc_id"] in truth]
    assert len(hits) > 300 and sum(hits) >= 0.97 * len(hits)


def test_toxicity_of_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.fit(docs, labels.where(~in_fold(labels["doc_id"], 3, 1)))
    check(docs, labels, "toxic", model.score(docs))
    assert model.score(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    model = quality_classifier.fit(docs, labels.where(~in_fold(labels["doc_id"], 3, 1)))
    check(docs, labels, "quality", quality_classifier.score_documents(docs, model))
    assert quality_classifier.score_documents(docs.limit(0), model).count() == 0


def test_no_labels(tables):
    docs, labels = tables
    few = docs.where("doc_id < 5")
    assert {r["score"] for r in toxicity.fit(docs, labels.limit(0)).score(few).collect()} == {0.0}
    assert {r["score"] for r in quality_classifier.score_documents(few, quality_classifier.fit(docs, labels.limit(0))).collect()} == {0.5}


def plain_score(network, text):
    """One pass of the network, place by place."""
    vectors, filters = network.weights["bytes"].astype(float), network.weights["filters"].astype(float)
    width, chunk, step = quality_classifier.WIDTH, quality_classifier.CHUNK, quality_classifier.STEP
    data, strongest = text.encode(), []
    for at in range(0, max(1, len(data)), chunk):
        row = data[at : at + chunk + width].ljust(chunk + width, b"\0")
        answers = [np.concatenate([vectors[b] for b in row[i : i + width]]) @ filters for i in range(0, chunk + 1, step)]
        strongest.append(np.max(answers, axis=0))
    pooled = np.tanh(np.concatenate([np.max(strongest, axis=0), np.mean(strongest, axis=0)]))
    return 1 / (1 + np.exp(-(pooled @ network.weights["pooled"] + network.weights["bias"][0])))


def test_network_equals_a_plain_pass_and_its_slopes(monkeypatch):
    pick = random.Random(5)
    texts = [None, "", "é", *["".join(pick.choices("abc #é", k=n)) for n in (255, 256, 257, 700, 3000)]]
    network = quality_classifier.ByteNetwork(seed=3)
    want = [plain_score(network, text or "") for text in texts]
    assert np.allclose(network.score(pa.array(texts)), want, atol=1e-5)
    monkeypatch.setattr(quality_classifier, "CHUNKS_AT_ONCE", 2)
    assert np.allclose(network.score(pa.array(texts)), want, atol=1e-5)

    labels = np.arange(len(texts)) % 2
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    loss = lambda: -np.mean([np.log(p if y else 1 - p) for p, y in zip((plain_score(network, t or "") for t in texts), labels)])
    slopes = network.gradients(pa.array(texts), labels)
    for name, place in (("bytes", (97, 2)), ("filters", (5, 1)), ("pooled", 3), ("pooled", 20), ("bias", 0)):
        weight, small = network.weights[name], 1e-5
        weight[place] += small
        more = loss()
        weight[place] -= 2 * small
        assert np.isclose((more - loss()) / (2 * small), slopes[name][place], rtol=0.02, atol=1e-5)
        weight[place] += small
