"""Near words, forms and roots equal those found by comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chatlens.llm import spelling_variants

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def compared(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(text or "" for text in texts).translate(SMALL))
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def found(docs):
    rows = list(map(tuple, spelling_variants.spelling_variants(docs).collect()))
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_variants_equal_comparing_all_words(documents, monkeypatch):
    random.seed(3)
    words = ["".join(random.choices("aabeÄäé", k=random.randrange(3, 9))) for _ in range(700)]
    words += ["A" * 3000, "a" * 2999, "a" * 2998 + "b"]
    texts = [None, "", "1 ."] + [" ".join([word.upper() if word.isascii() else word] * int(3 * random.paretovariate(0.8))) for word in words]
    assert found(documents(texts)) == compared(texts)
    monkeypatch.setattr(spelling_variants, "HALVES_A_TASK", 50)
    assert found(documents(texts)) == compared(texts)
    # the smallest leaves and blocks of pairs give the same
    halves = spelling_variants._halves(spelling_variants.word_counts(documents(texts))).toArrow()
    usual = spelling_variants._near_words(halves)
    monkeypatch.setattr(spelling_variants, "LEAF", 1)
    monkeypatch.setattr(spelling_variants, "PAIRS", 10)
    assert spelling_variants._near_words(halves) == usual


def test_chain_of_forms(documents):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb"]
    texts = [" ".join([word] * (3 * 2**i)) for i, word in enumerate(chain)]
    roots = {row[0]: row[2] for row in found(documents(texts).withColumns({"word": F.lit(1), "n": F.lit(2), "half": F.lit(3)}))}
    assert roots == dict.fromkeys(chain, "bbbbbb")


def test_nothing_to_compare(documents):
    assert found(documents([])) == found(documents([None, "a few short words"])) == set()
