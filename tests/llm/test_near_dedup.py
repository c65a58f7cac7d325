from __future__ import annotations

import random

import pytest

from chatlens.llm import near_dedup
from chatlens.llm.components import connected_components


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size):
    sets = {i: shingles(t, size) for i, t in enumerate(texts)}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    found = components(sets, links)
    return {i: (len(sets[i]), found[i]) for i in sets}


def copies(pick, base, n, edits):
    for _ in range(n):
        words = base.split()
        for _ in range(pick.randrange(edits + 1)):
            words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
        yield " ".join(words)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    say = lambda n: " ".join(f"v{int(pick.paretovariate(0.4)) % 5000}" for _ in range(n))
    made = [None, "", " \n", "one", "One", "one two three", "one two three ", "ONE two\nthree four"]
    for n, size, edits in ((60, 150, 12), (40, 60, 4), (15, 400, 30), (3, 30, 1), (2, 12, 1)):
        base = say(size)
        made += [base, base.upper(), *copies(pick, base, n, edits)]
    shared = say(50)
    made += [f"{say(40)} {shared} {say(40)}" for _ in range(40)]
    pick.shuffle(made)
    return made


@pytest.mark.parametrize("size, block", [(4, 2000), (5, 7)])
def test_groups_equal_brute_force(documents, texts, monkeypatch, size, block):
    monkeypatch.setattr(near_dedup, "SIGNATURE_BLOCK", block)
    monkeypatch.setattr(near_dedup, "SET_BLOCK", 100 * block)
    want = expected(texts, size)
    found = near_dedup.near_duplicates(documents(texts), size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert len({c for _, c in want.values()}) < len(texts) - 40


def test_odd_rows(documents):
    docs = documents([(4, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (8, None)])
    docs = docs.selectExpr("*", "1 AS component_id", "2 AS dropped_id")
    kept = near_dedup.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["4", "4", "8", "None"]
    assert near_dedup.one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(8)
    links = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(300, 340)] + [(7, 7), (1, 2), (2, 3), (3, 1), (1, 2)]
    links += [(pick.randrange(1000, 1400), pick.randrange(1000, 1400)) for _ in range(220)]
    pick.shuffle(links)
    want = components({n for a, b in links if a != b for n in (a, b)}, [link for link in links if link[0] != link[1]])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


@pytest.mark.parametrize("share", [2, 1000])
def test_nodes_with_very_many_links(spark, monkeypatch, share):
    monkeypatch.setattr("chatlens.llm.components.BUSY_SHARE", share)
    links = [(5000, n) for n in range(5001, 8000)] + [(n, 9000) for n in range(100, 2000, 2)] + [(9001, 9000), (7000, 9001), (20, 21)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(components({n for link in links for n in link}, links).items())
