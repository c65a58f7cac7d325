"""Judge documents by rule statistics and an isolation forest over them.

Two fixed rules reject texts that are too short or repeat themselves. An
isolation forest, grown on documents labelled as good, then tells how few
random splits set a document's statistics apart from theirs; documents that
stand alone too soon are rejected. The limit is set on other labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import filter_slices, map_slices
from chatlens.llm.hashing import WRITTEN_WORDS, count_bytes, hash_word_runs, hash_words, mix, text_bytes
from chatlens.sources.storage import stored

LEAST_WORDS = 10
#: Percentage of words in repeated windows above which a text is rejected.
MOST_REPEATED = 20
REPEAT_WINDOW = 5
TREES, TREE_ROWS = 100, 256
#: Share of good labelled documents that the limit may reject.
FALSE_REJECTS = 0.002
#: The limit is a multiple of one by this number.
LIMIT_STEPS = 100_000

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_STOPS = np.isin(_BYTES, list(b"!?;:_=~^\\/{}[]()+@\"`"))
_STARTS = (_BYTES & 0xC0) != 0x80  # the first byte of each character
_WORD_STARTS = _STARTS & (WRITTEN_WORDS > 0)


def _repeated_words(words) -> np.ndarray:
    """Words of each text that lie in windows of five words found twice or more in it."""
    runs, at = hash_word_runs(words, REPEAT_WINDOW)
    owner = np.searchsorted(words.first, at, side="right") - 1
    keys = mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(at) else at
    n = len(words.hashes)
    change = np.bincount(again, minlength=n + 1) - np.bincount(again + REPEAT_WINDOW, minlength=n + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:n]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _repeated_lines(text: pa.StringScalar) -> int:
    lines = [line for line in (text.as_py() or "").encode().split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def rule_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rules' counts for each text, and its statistics for the forest, all free of its length."""
    data, offsets = text_bytes(texts)
    words = hash_words(texts, WRITTEN_WORDS)
    counts = {
        "n_words": words.counts(),
        "word_chars": count_bytes(data, offsets, _WORD_STARTS),
        "n_symbols": count_bytes(data, offsets, _SYMBOLS),
        "n_dup_lines": np.array([_repeated_lines(text) for text in texts], np.int64),
        "n_repeat_words": _repeated_words(words),
    }
    equal = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[: len(words.hashes)]
    equal[words.first[:-1][words.counts() > 0]] = False
    echoes = np.concatenate([[0], np.cumsum(equal)])
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    shares = [
        counts["n_symbols"] / chars,
        count_bytes(data, offsets, _CAPITALS) / chars,
        count_bytes(data, offsets, _STOPS) / chars,
        1 - count_bytes(data, offsets, _LETTERS & _STARTS) / chars,
        (echoes[words.first[1:]] - echoes[words.first[:-1]]) / n,
        counts["n_repeat_words"] / n,
    ]
    return counts, np.stack([np.log(chars / n), *map(np.sqrt, shares)], axis=1)  # the root spreads small shares


def fixed_rules_fail(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


class IsolationForest:
    """Trees of random splits; the fewer splits set a row apart, the odder it is.

    Splits are drawn over the box from ``low`` to ``high``, which may be wider
    than ``rows``, so that values which no row has are set apart as well. Each
    tree is grown until it sets ``TREE_ROWS`` random rows apart;
    ``count_leaves`` then weighs its leaves by any number of rows.
    """

    def __init__(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0):
        self.random = np.random.default_rng(seed)
        self.size = min(TREE_ROWS, len(rows))
        self.depth = 2 * int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = []
        for _ in range(TREES):
            nodes: list[tuple[int, float, int, float]] = []
            chosen = rows[self.random.choice(len(rows), self.size, replace=False)]
            self._grow(chosen, low, high, 0, nodes)
            self.trees.append(tuple(map(np.array, zip(*nodes))))

    @staticmethod
    def _expected(n: float) -> float:
        """Mean number of splits that set one of n rows apart."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, nodes: list) -> int:
        """Add a node (feature, split, right child, path length); the left child follows it."""
        own = len(nodes)
        nodes.append((-1, 0.0, 0, float(depth)))
        if len(rows) > 1 and depth < self.depth and (low < high).any():
            feature = int(self.random.choice(np.flatnonzero(low < high)))
            split = self.random.uniform(low[feature], high[feature])
            left, wall = rows[:, feature] <= split, np.arange(len(low)) == feature
            self._grow(rows[left], low, np.where(wall, split, high), depth + 1, nodes)
            right = self._grow(rows[~left], np.where(wall, split, low), high, depth + 1, nodes)
            nodes[own] = (feature, split, right, 0.0)
        return own

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node where each row ends."""
        for feature, split, right, _ in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = feature[at] >= 0
                turn = rows[np.arange(len(rows)), feature[at]] > split[at]
                at = np.where(inner, np.where(turn, right[at], at + 1), at)
            yield at

    def count_leaves(self, counts: Iterable[tuple[int, int, int]], rows: int) -> None:
        """Lengthen the paths to leaves (tree, node, n) that hold many of all ``rows``."""
        for tree, node, n in counts:
            self.trees[tree][3][node] += self._expected(n * self.size / rows)

    def oddness(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher for rows that few splits set apart."""
        total = np.zeros(len(rows))
        for (_, _, _, length), at in zip(self.trees, self.leaves(rows)):
            total += length[at]
        return 2 ** (-total / TREES / max(self._expected(self.size), 1.0))


@dataclass
class Rules:
    """A fitted forest and the oddness above which documents are rejected; None rejects nothing."""

    forest: IsolationForest | None
    limit: float

    def verdicts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        counts, statistics = rule_statistics(texts)
        failed = fixed_rules_fail(counts)
        oddness = self.forest.oddness(statistics) if self.forest else np.zeros(len(failed))
        return counts | {"oddness": oddness, "base_failed": failed, "kept": ~failed & (oddness <= self.limit)}


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """good, grows (whether it is for the trees or for the limit) and row, the statistics, of every labelled document."""

    def statistics(batch: pa.RecordBatch) -> dict:
        counts, rows = rule_statistics(batch["text"])
        return {"doc_id": batch["doc_id"], "passes": ~fixed_rules_fail(counts), "row": list(rows)}

    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    texts = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text")
    # joined afterwards, so that no text is shuffled
    rows = map_slices(texts, statistics, "doc_id long, passes boolean, row array<double>")
    return rows.join(known.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id").select(
        (F.col("passes") & (F.col("label") == 1)).alias("good"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("grows"),
        F.xxhash64("doc_id", F.lit(1)).alias("draw"),
        "row",
    )


def _leaf_counts(rows: DataFrame, forest: IsolationForest) -> DataFrame:
    """tree, node, n: how many of ``rows`` end in each leaf."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, at in enumerate(forest.leaves(_matrix(batch["row"]))):
                node, n = np.unique(at, return_counts=True)
                yield pa.RecordBatch.from_pydict({"tree": np.full(len(node), tree), "node": node, "n": n})

    found = rows.select("row").mapInArrow(count, "tree long, node long, n long")
    return found.groupBy("tree", "node").agg(F.sum("n").alias("n"))


def _levels(rows: DataFrame, forest: IsolationForest) -> DataFrame:
    """level, n: how many of ``rows`` have an oddness of up to so many steps."""

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.ceil(forest.oddness(_matrix(batch["row"])) * LIMIT_STEPS)
            yield pa.RecordBatch.from_pydict({"level": steps.astype(np.int64)})

    return rows.select("row").mapInArrow(level, "level long").groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def _matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def fit_rules(docs: DataFrame, labels: DataFrame) -> Rules:
    """Fit the forest on one half of the good documents and set its limit on the other half.

    Good are those with a ``quality`` of 1 that pass the fixed rules. All
    labelled documents are read; the bad ones widen the box of the splits. Path
    lengths come from counts of the whole first half, and the limit is the
    lowest that rejects no more than ``FALSE_REJECTS`` of the whole other half.
    With too few good documents, only the fixed rules hold.
    """
    rows = stored(_labelled_statistics(docs, labels), "rule_statistics")
    good = rows.where("good")
    growing, others = good.where("grows"), good.where("not grows")
    n, n_others = growing.count(), others.count()
    if min(n, n_others) < 10:
        return Rules(None, 1.0)
    drawn = growing.orderBy("draw").limit(TREES * TREE_ROWS).collect()
    width = len(drawn[0]["row"])
    low, high = (
        np.array(rows.agg(*(edge(F.col("row")[i]) for i in range(width))).first(), float) for edge in (F.min, F.max)
    )
    forest = IsolationForest(np.array([row["row"] for row in drawn]), low, high)
    forest.count_leaves(_leaf_counts(growing, forest).collect(), n)
    levels = sorted(map(tuple, _levels(others, forest).collect()))
    last = int(np.ceil((1 - FALSE_REJECTS) * (n_others - 1)))
    place = np.searchsorted(np.cumsum([count for _, count in levels]), last, side="right")
    return Rules(forest, levels[place][0] / LIMIT_STEPS)


def judge_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """doc_id, the rules' counts, base_failed, kept and oddness, for each row of ``docs``.

    A null or empty text has no words and fails. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_slices(
        docs.selectExpr("doc_id", "CAST(text AS STRING) AS text"),
        lambda batch: {"doc_id": batch["doc_id"]} | shared.value.verdicts(batch["text"]),
        f"doc_id long, {counts}, base_failed boolean, kept boolean, oddness double",
    )


def keep_good_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs``, all columns, that the rules keep."""
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    return filter_slices(docs, lambda batch: pa.array(shared.value.verdicts(batch["text"])["kept"]))
