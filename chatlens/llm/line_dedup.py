"""Drop lines that many documents repeat, keeping one place for each.

Two Bloom filters, for hashes of lines seen once and seen again, leave few
lines to look at: only suspected repeats are shuffled, as 128-bit keys, to
count their documents exactly and to choose the document that keeps them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.bloom import fill_filter
from chatlens.llm.frames import free_name, map_slices, replace_text
from chatlens.sources.storage import checkpoint_dir

#: Shorter lines are never dropped.
LEAST_CHARS = 40
#: Lines in fewer documents are never dropped.
LEAST_DOCUMENTS = 5
#: Size of each filter. A full one lets more lines be counted, with the same result.
FILTER_BITS = 1 << 27


def line_key(line: bytes) -> bytes | None:
    """What equal lines have in common, or None for a line that is too short."""
    line = line.strip()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode()) < LEAST_CHARS:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _keys(text: pa.StringScalar) -> set[bytes]:
    return set(map(line_key, (text.as_py() or "").encode().split(b"\n"))) - {None}


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _batch_hashes(batch: pa.RecordBatch) -> dict:
    """Hashes of the lines of a batch, those in several documents twice."""
    found, times = np.unique(_hashes([key for text in batch["text"] for key in _keys(text)]), return_counts=True)
    return {"hash": np.repeat(found, np.minimum(times, 2)).view(np.int64)}


def lines_to_drop(docs: DataFrame) -> DataFrame:
    """doc_id, keys: for each document that loses lines, the keys of these lines."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    repeats = fill_filter(map_slices(texts, _batch_hashes, "hash long"), FILTER_BITS, repeated=True)
    shared = spark.sparkContext.broadcast(repeats)

    def suspects(batch: pa.RecordBatch) -> dict:
        keys = [list(_keys(text)) for text in batch["text"]]
        flat = [key for own in keys for key in own]
        suspected = shared.value.has(_hashes(flat))
        rows = np.repeat(np.arange(len(keys)), list(map(len, keys)))[suspected]
        return {"doc_id": batch["doc_id"].take(pa.array(rows)), "key": pa.array(flat, pa.binary()).filter(suspected)}

    checkpoint_dir(spark)
    found = map_slices(texts, suspects, "doc_id long, key binary").checkpoint()
    repeated = found.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
    # rebalanced, so that the join has its own exchange and can split a line that very many documents hold
    return (
        found.join(repeated.where(F.col("documents") >= LEAST_DOCUMENTS).hint("rebalance"), "key")
        .where(F.col("doc_id") < F.col("last"))
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
    )


def drop_repeated_lines(docs: DataFrame, n_lines: str | None = None, n_dropped: str | None = None) -> DataFrame:
    """``docs`` with ``text`` freed of lines that at least five documents hold.

    Lines are compared without ASCII white space at their ends and without
    regard to the case of A-Z; those of at least 40 characters are dropped
    everywhere but in the document of the largest doc_id that holds them. All
    columns and rows stay. With ``n_lines`` and ``n_dropped``, columns of
    these names tell how many lines a text had and lost. A null text stays
    null and counts as one empty line. Rows without doc_id lose no lines. Each
    row counts as a document; rows that share a doc_id lose the same lines.
    """
    keys, own = free_name(docs, "keys"), free_name(docs, "own_id")
    drops = lines_to_drop(docs).select(F.col("doc_id").alias(own), F.col("keys").alias(keys))
    counts = [name for name in (n_lines, n_dropped) if name]

    def clean(batch: pa.RecordBatch) -> dict:
        texts, lines, dropped = [], [], []
        for text, drop in zip(batch["text"], batch[keys]):
            text, before = text.as_py(), 0
            lines.append((text or "").count("\n") + 1)
            if drop.as_py():
                unwanted = set(drop.as_py())
                kept = [line for line in text.encode().split(b"\n") if line_key(line) not in unwanted]
                text, before = b"\n".join(kept).decode(), lines[-1] - len(kept)
            texts.append(text)
            dropped.append(before)
        return {"text": texts} | {name: value for name, value in ((n_lines, lines), (n_dropped, dropped)) if name}

    joined = docs.join(drops, docs["doc_id"] == drops[own], "left").drop(own)
    return replace_text(joined, clean, counts).drop(keys)
