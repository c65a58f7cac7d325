from __future__ import annotations

import random
import re

from chatlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def cases():
    pick = random.Random(5)
    say = lambda n, vocabulary="ab cd é f9 Gh the of and to in x y z".split(): " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, say(pick.choice([3, 9, 10, 11, 25, 60]), "the of and to in ä1".split() if i % 3 == 0 else "ab cd é f9 gh x y z u v w".split())) for i in range(40)]
    items += [(40, ""), (41, None), (42, "... !"), (7, "a second text under the same id as item seven, with more words")]
    texts = [None, "", "one", " \n\t ", "the"]
    for _ in range(120):
        a, b = pick.choice(items)[1] or "", pick.choice(items)[1] or ""
        cut = pick.randrange(0, 6)
        texts.append(" ".join([say(pick.randrange(0, 12)), *a.upper().split()[cut:], say(pick.randrange(0, 3)), b.replace(" ", ", ")]))
    return texts, items


def test_overlap_equals_brute_force(spark, documents, monkeypatch):
    texts, items = cases()
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items) for i, t in enumerate(texts)}
    for block in (1 << 20, 500):  # one pass, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.benchmark_overlap(documents(texts), table).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
        kept = decontamination.without_benchmark_passages(documents(texts), table)
        assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in want if not want[i][1]]
    assert sum(bool(w[1]) for w in want.values()) > 60


def test_empty_tables_and_clashing_columns(spark, documents):
    table = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    docs = documents(["x a b c", "a b"]).selectExpr("*", "1 AS n_hit", "'s' AS items", "2 AS spans")
    assert sorted(decontamination.without_benchmark_passages(docs, table).columns) == sorted(docs.columns)
    assert {r["doc_id"]: r["n_hit"] for r in decontamination.benchmark_overlap(docs, table).collect()} == {0: 3, 1: 0}
    assert decontamination.benchmark_overlap(docs.limit(0), table).count() == 0
    assert decontamination.benchmark_overlap(docs, table.limit(0)).where("contaminated").count() == 0
