"""Bloom filters over 64-bit hashes, filled by Spark and small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The lowest bits of a hash name its shard, a part of the filter that one task fills.
SHARDS = 64
_TURNS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class BloomFilter:
    """A fixed number of bits; a hash that was added is always found again."""

    def __init__(self, bits: int, probes: int = 3):
        self.words = np.zeros((SHARDS, max(1, bits // SHARDS // 64)), np.uint64)
        self.probes = probes

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = (hashes % np.uint64(SHARDS)) * np.uint64(self.words.shape[1])
        for turn in _TURNS[: self.probes]:
            place = (hashes * turn) >> np.uint64(16)
            yield first + (place >> np.uint64(6)) % np.uint64(self.words.shape[1]), np.uint64(1) << (place & np.uint64(63))

    def add(self, hashes: np.ndarray) -> None:
        for word, bit in self._places(hashes):
            np.bitwise_or.at(self.words.reshape(-1), word, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        flat = self.words.reshape(-1)
        for word, bit in self._places(hashes):
            found &= (flat[word] & bit) != 0
        return found


def fill_filter(hashes: DataFrame, bits: int, probes: int = 3, repeated: bool = False) -> BloomFilter:
    """A filter of ``bits`` bits over the long column ``hash``, without nulls.

    With ``repeated``, only hashes that come at least twice are added: each
    task keeps a filter of hashes seen once and one of those seen again. The
    hashes are dealt out by shard and read as a stream, so that a task holds
    no more than the two filters, and the driver only the finished one.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = BloomFilter(bits, probes), BloomFilter(bits, probes)
        for batch in batches:
            found, times = np.unique(batch["hash"].to_numpy().view(np.uint64), return_counts=True)
            if repeated:
                again.add(found[(times > 1) | once.has(found)])
            once.add(found)
        made = again if repeated else once
        for shard in np.flatnonzero(made.words.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"shard": [int(shard)], "words": [made.words[shard].tobytes()]})

    dealt = hashes.select("hash").repartition(F.col("hash").bitwiseAND(SHARDS - 1))
    result = BloomFilter(bits, probes)
    for row in dealt.mapInArrow(fill, "shard long, words binary").toLocalIterator():
        result.words[row["shard"]] |= np.frombuffer(row["words"], np.uint64)
    return result
