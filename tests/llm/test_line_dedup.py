from __future__ import annotations

import random

from chatlens.llm import line_dedup

ENDS = " \t\n\x0b\x0c\r"


def key(line):
    line = line.strip(ENDS)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line) if len(line) >= 40 else None


def expected(texts):
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    drop = lambda i, line: key(line) and len(holders[key(line)]) >= 5 and i < max(holders[key(line)])
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not drop(i, line)]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def cases():
    pick = random.Random(3)
    common = [f"Line {i} {'é' if i % 2 else 'e'} " + "x" * (25 + i) for i in range(30)]
    texts = [None, "", "\n", "\n\n", *[common[20]] * 4]
    for _ in range(150):
        lines = [pick.choice(common[: pick.randrange(1, 30)]) for _ in range(pick.randrange(0, 6))]
        lines = [pick.choice(["", " ", " ", "\t"]) + pick.choice([line, line.upper(), line]) + pick.choice(["", "\r", " "]) for line in lines]
        texts.append("\n".join([*lines, pick.choice(["", "own " * pick.randrange(30)])]))
    return texts


def test_lines_equal_brute_force(documents):
    texts = cases()
    found = line_dedup.drop_repeated_lines(documents(texts), "n_lines", "n_dropped").collect()
    assert {r["doc_id"]: (r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found} == expected(texts)
    assert sum(r["n_dropped"] for r in found) > 50


def test_full_filter_gives_the_same(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "FILTER_BITS", 64)
    texts = cases()
    found = line_dedup.drop_repeated_lines(documents(texts), "n_lines", "n_dropped").collect()
    assert {r["doc_id"]: (r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found} == expected(texts)


def test_nulls_repeated_rows_and_clashing_columns(documents):
    line = "the same line of more than forty characters, " * 2
    docs = documents([*[(i, line) for i in range(6)], (5, line), (None, line), (9, None)])
    docs = docs.selectExpr("*", "'k' AS keys", "1 AS own_id", "7 AS n_lines")
    found = line_dedup.drop_repeated_lines(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in found.collect())
    lost, kept = [(False, i, "") for i in range(5)], [(False, 5, line), (False, 5, line)]
    assert rows == [*lost, *kept, (False, 9, None), (True, 0, line)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
