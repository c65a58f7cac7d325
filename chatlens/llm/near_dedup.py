"""Near-duplicate documents: MinHash candidates, exact links, connected components.

1. Documents with the same set of word shingles form a class, and its smallest
   doc_id stands for it from then on.
2. The minima of many universal hashes over a set are its signature. Documents
   that share a band of minima are compared by signature; those that may be
   similar enough are joined into clusters.
3. Inside clusters, full shingle sets decide which documents are linked, and
   linked documents form the components that are returned.

Large buckets and clusters are worked on in blocks: each task compares two
blocks and returns only links that join them up, never all similar pairs. Work
within one group of n different near copies grows with n * n / block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.llm.frames import free_name, list_column, map_slices
from chatlens.llm.hashing import hash_word_runs, hash_words, mix
from chatlens.sources.storage import checkpoint_dir

#: Bands of minima; at a similarity of 0.8, all bands differ once in two million pairs.
BANDS, ROWS = 28, 4
#: Documents whose signatures agree less are not compared in full: five standard errors below 0.8.
LEAST_AGREEMENT = 0.6
#: Percentage of all shingles of two documents that both must hold.
LEAST_SHARED = 80
#: Documents in a block of signatures, and shingles in one of full sets.
SIGNATURE_BLOCK, SET_BLOCK = 8000, 1_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, ROWS).astype(np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for all words if they are fewer than ``size``."""
    words = hash_words(texts)
    counts = words.counts()
    runs, at = hash_word_runs(words, size)
    ends = np.searchsorted(at, words.first)
    sets = [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    for short in range(1, size):
        if (counts == short).any():
            runs, at = hash_word_runs(words, short)
            for text in np.flatnonzero(counts == short):
                sets[text] = runs[np.searchsorted(at, words.first[text])][None]
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which must not be empty, the least value of every hash function."""
    found = np.empty((len(sets), len(_FACTORS)), np.uint32)
    sizes = np.cumsum([0, *map(len, sets)])
    at = 0
    while at < len(sets):  # as many sets at a time as stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + 50_000, side="right")) - 1)
        values = (np.concatenate(sets[at:to]) >> np.uint64(32)).astype(np.uint32)
        starts = sizes[at:to] - sizes[at]
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            found[at:to, k] = np.minimum.reduceat(values * factor + shift, starts)
        at = to
    return found


def _describe(batch: pa.RecordBatch, size: int) -> dict:
    """Set size, class key, signature and band hashes of each document; nulls for one without words."""
    sets = shingle_sets(batch["text"], size)
    full = np.array([len(s) > 0 for s in sets], bool)
    least = minima([s for s in sets if len(s)])
    bands = (least.reshape(-1, BANDS, ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    signatures = iter((least & np.uint32(0xFFFF)).astype(np.uint16))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": list(map(len, sets)),
        "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "signature": [next(signatures).tobytes() if len(s) else None for s in sets],
        "bands": list_column(np.repeat(np.flatnonzero(full), BANDS), pa.array(mix(bands).ravel().view(np.int64)), len(sets)),
    }


def joining_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join up all of n members that ``similar`` (a member, others) connects.

    Each member is compared only with those that nothing has reached yet.
    """
    links, left, reached = [], np.arange(n), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        member = reached.pop()
        near = similar(member, left)
        links += [(member, other) for other in left[near]]
        reached += left[near].tolist()
        left = left[~near]
    return links


def _by_signature(signatures: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    table = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), -1)
    return lambda member, others: (table[others] == table[member]).mean(axis=1) >= LEAST_AGREEMENT


def _by_full_set(sets: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([len(s) // 8 for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, place = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    left, shingles, begins = np.arange(len(sets)), place, starts

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        nonlocal left, shingles, begins
        if len(others) < len(left) / 2:  # go on with the sets that are still compared
            kept = np.repeat(np.isin(left, others), sizes[left])
            left, shingles, begins = others, shingles[kept], np.cumsum(sizes[others]) - sizes[others]
        own = np.zeros(len(distinct), np.int32)
        own[place[starts[member] : starts[member] + sizes[member]]] = 1
        shared = np.add.reduceat(own[shingles], begins)[np.searchsorted(left, others)] if len(others) else others
        return 100 * shared >= LEAST_SHARED * (sizes[member] + sizes[others] - shared)

    return similar


def _links_in_groups(members: DataFrame, block: int, comparer: Callable) -> DataFrame:
    """a, b: links between members (group, size, doc_id, content) of the same group.

    Groups with a ``size`` above ``block`` are dealt out by pairs of blocks.
    """
    blocks = F.ceil(F.col("size") / block).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    dealt = members.select("group", "doc_id", "content", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    task = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    ordered = dealt.select(task.alias("task"), "doc_id", "content").repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, contents in _runs(batches):
            links = joining_links(len(ids), comparer(contents)) if len(ids) > 1 else []
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

    return ordered.mapInArrow(compare, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """doc_id and content of neighbouring rows with the same task, one task after the other."""
    task, ids, contents = None, [], []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        edges = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1), len(tasks)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a < b:
                if tasks[a] != task and ids:
                    yield np.concatenate(ids), contents
                    ids, contents = [], []
                task = tasks[a]
                ids.append(batch["doc_id"][a:b].to_numpy())
                contents += batch["content"][a:b].to_pylist()
    if ids:
        yield np.concatenate(ids), contents


def _clusters(leaders: DataFrame) -> DataFrame:
    """node, component: documents whose signatures may be those of near duplicates."""
    members = leaders.select("doc_id", F.explode("bands").alias("group"))
    buckets = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least"), F.bit_xor(F.xxhash64("doc_id")).alias("all")
    )
    # the same documents often meet in many bands; one bucket of each kind will do
    kinds = buckets.where("size > 1").groupBy("size", "least", "all").agg(F.min("group").alias("group"))
    suspects = members.join(kinds.select("group", "size"), "group")
    signed = suspects.join(leaders.select("doc_id", F.col("signature").alias("content")), "doc_id")
    return connected_components(_links_in_groups(signed, SIGNATURE_BLOCK, _by_signature))


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: near-duplicate groups of documents.

    Two documents are linked if at least 80% of the distinct shingles of
    ``shingle_words`` words (split at ASCII white space, A-Z lower-cased) that
    either holds are in both. ``component_id`` is the smallest doc_id that links
    lead to, and ``kept`` marks the document that has it. A text with fewer
    words is one shingle; null, empty and blank texts have none and are linked
    with nothing. Rows that share a doc_id count as linked. Rows without
    doc_id are kept and have no component. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text")
    described = map_slices(
        texts,
        lambda batch: _describe(batch, shingle_words),
        "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>",
    ).checkpoint()
    classes = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    leaders = described.join(classes.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
    clusters = _clusters(leaders.where("set_key is not null")).checkpoint()
    sized = clusters.join(leaders.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = sized.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    placed = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "size")
    full_sets = map_slices(
        texts.join(placed, "doc_id"),
        lambda batch: {name: batch[name] for name in ("doc_id", "group", "size")}
        | {"content": [s.tobytes() for s in shingle_sets(batch["text"], shingle_words)]},
        "doc_id long, group long, size long, content binary",
    )
    linked = connected_components(_links_in_groups(full_sets, SET_BLOCK, _by_full_set))
    named = classes.join(linked, classes["leader"] == linked["node"], "left").select(
        "set_key", F.coalesce("component", "leader").alias("component_id")
    )
    return described.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs``, all columns, without those that ``near_duplicates`` doesn't keep."""
    own = free_name(docs, "dropped_id")
    dropped = near_duplicates(docs, shingle_words).where("not kept").select(F.col("doc_id").alias(own)).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped[own], "left_anti")
