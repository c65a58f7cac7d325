"""Reply-graph PageRank against a dense power iteration on a small made-up graph."""

from __future__ import annotations

import numpy as np

from chatlens.operators import graph


def dense_pagerank(names, weights, damping=0.85, rounds=2000):
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        spread = r[out == 0].sum() / n
        nxt = np.full(n, (1 - damping) / n) + damping * spread
        for i in range(n):
            if out[i] > 0:
                nxt += damping * r[i] * m[i] / out[i]
        r = nxt
    return {name: r[idx[name]] / r.sum() for name in names}


def test_pagerank_matches_dense_iteration(spark):
    # Reply counts per chat; "Eda" only receives replies (a dangling node),
    # and Ada -> Bo appears in two chats.
    pairs = [
        ("c1", "Ada", "Bo", 3),
        ("c2", "Ada", "Bo", 1),
        ("c1", "Bo", "Ada", 2),
        ("c1", "Bo", "Cem", 1),
        ("c2", "Cem", "Ada", 5),
        ("c2", "Cem", "Eda", 1),
        ("c3", "Dan", "Eda", 2),
    ]
    df = spark.createDataFrame(pairs, "chat_id string, from_sender string, to_sender string, n_replies long")
    got = {r.sender: r.score for r in graph.reply_pagerank(df).collect()}
    weights = {}
    for _, a, b, k in pairs:
        weights[(a, b)] = weights.get((a, b), 0) + k
    want = dense_pagerank(sorted(got), weights)
    assert set(got) == {"Ada", "Bo", "Cem", "Dan", "Eda"}
    for name, score in want.items():
        assert abs(got[name] - score) < 1e-9, (name, got[name], score)


def test_reply_edges_pool_chats(spark):
    pairs = [("c1", "Ada", "Bo", 3), ("c2", "Ada", "Bo", 1), ("c1", "Ada", "Cem", 4)]
    df = spark.createDataFrame(pairs, "chat_id string, from_sender string, to_sender string, n_replies long")
    rows = {(r.from_sender, r.to_sender): (r.n_replies, r.n_chats, r.share) for r in graph.reply_edges(df).collect()}
    assert rows == {("Ada", "Bo"): (4, 2, 0.5), ("Ada", "Cem"): (4, 1, 0.5)}
