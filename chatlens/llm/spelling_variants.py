"""Group spelling variants: link each word with a far more frequent one that is one letter away.

Two words one edit apart share their first or their last half, so each word is
sent to the few groups of words that hold one of its halves. In such a group the
words are arranged by how many letters they have of each of eight letter groups,
one level after the other. The search goes depth first through these levels: an
edit adds at most one letter to one group and takes at most one from another, so
a word may follow branches with one letter more and one letter less in all. What
it reaches at the end is compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import ascii_lower
from chatlens.sources.storage import checkpoint_dir

#: Characters of words.
LETTERS = "A-Za-zÀ-ÿ"
#: Shorter and rarer words are left out.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's form must be so many times as frequent as the word.
TIMES = 2
#: Letter groups: a letter belongs to that of its code modulo this number.
LEVELS = 8
#: So many words are compared directly, without further levels.
LEAF = 12
#: Halves of words that one task searches at once, on average.
HALVES_A_TASK = 200_000
#: Pairs compared at once.
PAIRS = 1 << 21

_FOUND = "word string, n_near long, form string, form_n long"


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n: words of at least 5 letters that occur at least 3 times in all texts, A-Z as small letters."""
    runs = F.split(ascii_lower(F.col("text").cast("string")), f"[^{LETTERS}]+")
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def _halves(words: DataFrame) -> DataFrame:
    """For each word and half of it a row with ``shorter``, the length of the shorter word of a pair, and ``half``."""
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    left = F.floor(F.col("shorter") / 2).cast("int")
    halves = F.array(
        F.xxhash64(F.lit("left"), "shorter", F.substr("word", F.lit(1), left)),
        F.xxhash64(F.lit("right"), "shorter", F.substr("word", F.length("word") - F.col("shorter") + left + 1)),
    )
    return sized.where(F.col("shorter") >= LEAST_LETTERS).select("word", "n", "shorter", F.posexplode(halves).alias("side", "half"))


def _search(counts: np.ndarray, words: np.ndarray, seekers: np.ndarray, more: np.ndarray, fewer: np.ndarray, level: int, found: list) -> None:
    """Add to ``found`` the pairs (seeker, word) whose letter counts, from ``level`` on, differ by no more than the
    letters that each seeker may still have ``more`` or ``fewer``."""
    if not len(seekers):
        return
    if len(words) <= LEAF or level == LEVELS:
        found.append((np.repeat(seekers, len(words)), np.tile(words, len(seekers))))
        return
    branches, wanted = counts[words, level], counts[seekers, level]
    for branch in range(branches.min(), branches.max() + 1):
        surplus = np.maximum(wanted - branch, 0)
        deficit = np.maximum(branch - wanted, 0)
        fits = np.flatnonzero((surplus <= more) & (deficit <= fewer))
        _search(counts, words[branches == branch], seekers[fits], (more - surplus)[fits], (fewer - deficit)[fits], level + 1, found)


def _shared(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters are equal from the places a and b on, going by ``step``, up to ``most``."""
    shared, going, k = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(going):
        going = going[k < most[going]]
        going = going[letters[a[going] + k * step] == letters[b[going] + k * step]]
        k += 1
        shared[going] = k
    return shared


def _near_words(table: pa.Table) -> pa.Table:
    """For each half of a word that leads to near words: how many, and the most frequent of them."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    shorter, side, half = (table[name].to_numpy() for name in ("shorter", "side", "half"))
    length = np.array(list(map(len, words)))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    start = np.cumsum(length) - length
    cell = np.repeat(np.arange(len(words)) * LEVELS, length) + letters % LEVELS
    counts = np.bincount(cell, minlength=len(words) * LEVELS).reshape(-1, LEVELS)
    # the place of each row when the most frequent words come first, then the smallest
    rank = np.empty(len(words), np.int64)
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank[by_rank] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def compare(found: list) -> None:
        a, b = map(np.concatenate, zip(*found))
        once = (a < b) & (np.minimum(length[a], length[b]) == shorter[a])
        a, b = a[once], b[once]
        least = np.minimum(length[a], length[b])
        first = _shared(letters, start[a], start[b], least, 1)
        last = _shared(letters, start[a] + length[a] - 1, start[b] + length[b] - 1, least, -1)
        one_edit = first + last >= np.maximum(length[a], length[b]) - 1
        # where both halves are equal, the pair counts on the left
        again = (side[a] == 1) & (first >= least // 2)
        a, b = a[one_edit & ~again], b[one_edit & ~again]
        for one, other in ((a, b), (b, a)):
            np.add.at(near, one, 1)
            np.minimum.at(best, one, rank[other])

    order = np.argsort(half, kind="stable")
    found, pairs = [], 0
    for group in np.split(order, np.flatnonzero(np.diff(half[order])) + 1):
        if len(group) > 1:
            before, budget = len(found), np.ones(len(group), np.int64)
            _search(counts, group, group, budget, budget, 0, found)
            pairs += sum(len(a) for a, _ in found[before:])
            if pairs > PAIRS:
                compare(found)
                found, pairs = [], 0
    if found:
        compare(found)
    has = np.flatnonzero(near)
    form = by_rank[best[has]]
    return pa.table(
        {"word": table["word"].take(pa.array(has)), "n_near": near[has], "form": table["word"].take(pa.array(form)), "form_n": n[form]}
    )


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form, form_n for each word with others one edit away: their number and the most frequent of them.

    ``words`` has word and n, each word once. Of equally frequent words the smallest counts.
    """
    tasks = 4 * words.count() // HALVES_A_TASK + 1
    part = F.pmod("half", F.lit(tasks))
    found = _halves(words).groupBy(part).applyInArrow(_near_words, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form, ...) with ``root``, where the chain of forms that begins at a word ends.

    Each round doubles the links that are followed. A chain is short, as counts double with each link.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms.join(roots, "word")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for each word of at least 5 letters that occurs at least 3 times.

    ``n`` is how often it occurs and ``n_near`` the number of such words that
    are one inserted, deleted or replaced letter away. ``form`` is the most
    frequent of them (of equal ones the smallest) if at least twice as frequent
    as the word, with its count ``form_n``; else both are null. ``root`` is the
    last word when forms are followed. A null text has no words; repeated rows
    count again; columns other than text are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs).checkpoint()
    joined = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= TIMES * F.col("n")
    forms = joined.select(
        "word",
        F.when(frequent, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
