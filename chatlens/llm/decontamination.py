"""Find and measure passages of benchmark items in documents, by winnowing.

A fingerprint is the smallest hash among six neighbouring runs of five words.
Texts that share ten words in a row share a fingerprint there, whatever stands
around it. Fingerprints of the documents are looked up among those of the
items, and each hit is extended to the windows of ten words around it, which
must occur in an item word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import filter_slices, list_column, map_slices
from chatlens.llm.hashing import PLAIN_WORDS, Words, hash_word_runs, hash_words

#: Words in a window; shorter items form one window of their own length.
WINDOW = 10
#: Words in a fingerprinted run. WINDOW - RUN + 1 runs lie in each window.
RUN = 5
#: Item text that is broadcast at a time; larger benchmarks take several passes.
BLOCK_BYTES = 16 << 20


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed run hashes of each text and the index of their first words."""
    runs, at = hash_word_runs(words, RUN)
    reach = WINDOW - RUN
    n = len(runs) - reach
    if n <= 0:
        return runs[:0], at[:0]
    whole = at[reach:] - at[:n] == reach  # the runs of one text follow each other
    lowest = runs[:n].copy()
    for k in range(1, reach + 1):
        np.minimum(lowest, runs[k : n + k], out=lowest)
    chosen = np.zeros(len(runs), bool)
    for k in range(reach + 1):
        chosen[k : n + k] |= whole & (runs[k : n + k] == lowest)
    return runs[chosen], at[chosen]


class ItemIndex:
    """Fingerprints and windows of a block of items."""

    def __init__(self, item_ids: list[str], texts: list[str]):
        words = hash_words(pa.array(texts, pa.string()), PLAIN_WORDS)
        self.item_ids = np.array(item_ids, object)
        self.fingerprints = np.unique(fingerprints(words)[0])
        counts = words.counts()
        self.windows = {}
        for length in sorted({min(int(n), WINDOW) for n in counts if n}):
            runs, at = hash_word_runs(words, length)
            item = np.searchsorted(words.first, at, side="right") - 1
            fits = (counts[item] == length) | (length == WINDOW)
            order = np.argsort(runs[fits], kind="stable")
            self.windows[length] = runs[fits][order], item[fits][order]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of each item window found in the texts."""
        found = [(np.zeros(0, np.int64),) * 3]
        for length, (windows, items) in self.windows.items():
            runs, at = hash_word_runs(words, length)
            if length == WINDOW:
                prints, places = fingerprints(words)
                hits = places[np.isin(prints, self.fingerprints)]
                near = np.unique((hits[:, None] - np.arange(WINDOW - RUN + 1)).ravel())
                kept = np.isin(at, near, assume_unique=True) if len(near) else np.zeros(len(at), bool)
                runs, at = runs[kept], at[kept]
            low, high = np.searchsorted(windows, runs, "left"), np.searchsorted(windows, runs, "right")
            times = high - low
            which = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append((np.repeat(at, times), np.full(len(which), length), items[which]))
        return tuple(np.concatenate(column) for column in zip(*found))


def _hits(batch: pa.RecordBatch, index: ItemIndex) -> dict:
    """Word count, covered spans of words and ids of found items of each document."""
    words = hash_words(batch["text"], PLAIN_WORDS)
    n, firsts = len(words.hashes), words.first[:-1][words.counts() > 0]
    at, length, item = index.occurrences(words)
    covered = np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1))[:n] > 0
    joined = covered[1:] & covered[:-1]
    joined[firsts[1:] - 1] = False  # a span ends with its document
    starts = np.flatnonzero(covered & ~np.concatenate([[False], joined])[:n])
    ends = np.flatnonzero(covered & ~np.concatenate([joined, [False]])[:n]) + 1
    owner = np.searchsorted(words.first, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - words.first[owner]), pa.array(ends - words.first[owner])], ["start", "end"]
    )
    pairs = np.unique(np.stack([np.searchsorted(words.first, at, side="right") - 1, item]), axis=1)
    return {
        "n_words": words.counts(),
        "spans": list_column(owner, spans, batch.num_rows),
        "items": list_column(pairs[0], pa.array(index.item_ids[pairs[1]], pa.string()), batch.num_rows),
    }


def _item_blocks(items: DataFrame) -> Iterator[Broadcast]:
    """Broadcast indexes of the items, each of about ``BLOCK_BYTES`` of text."""
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("item_id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows]))


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items, contaminated for each document.

    ``items`` (item_id, text) are searched for in whole document texts. A word
    is hit if it lies in ten words in a row that an item has too, or in a
    whole item of fewer words. ``n_hit`` counts hit words and ``items`` holds
    the sorted ids of the items found. Null or empty texts have no words; rows
    that share a doc_id are reported as one, with the union of their spans.
    Items without id or text are left out. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = None
    for index in _item_blocks(items):
        hits = map_slices(
            texts,
            lambda batch, index=index: {"doc_id": batch["doc_id"]} | _hits(batch, index.value),
            "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>",
        )
        found = hits if found is None else found.union(hits)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["to"], x["start"]))).alias("n"),
            F.greatest(a["to"], x["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    return (
        found.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            covered.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no window of an item."""
    for index in _item_blocks(items):
        docs = filter_slices(
            docs, lambda batch, index=index: pc.equal(pc.list_value_length(_hits(batch, index.value)["spans"]), 0)
        )
    return docs
