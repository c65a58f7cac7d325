"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers.

Texts stay UTF-8 bytes in Arrow's own buffer: a table says which bytes belong
to words and how they are folded, and prefix sums of a polynomial give every
word's hash without making Python strings. Two different words share a hash
with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)
#: Texts are hashed in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 20


def fold_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """For each byte 0 if it separates words, else the byte plus 1, with A-Z as a-z."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Words are runs without white space, A-Z lower-cased.
SPACED_WORDS = fold_table(WHITE_SPACE)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))


#: Words are runs without white space, as they are written.
WRITTEN_WORDS = fold_table(WHITE_SPACE, lower=False)


@dataclass
class Words:
    """Hashes of all words of a batch; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def count_bytes(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each text, how many of its bytes ``wanted`` (true or false for each byte value) marks."""
    sums = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _piece(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in one piece; no word goes on over a break."""
    n = len(data)
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, (n - 1).bit_length()))
    folded *= up[:n]
    return starts, mix(np.add.reduceat(folded, starts) * down[starts])


def _next_gap(data: np.ndarray, at: int, table: np.ndarray) -> int:
    """The first byte from ``at`` on that separates words, or the end."""
    for k in range(at, len(data), 4096):
        gaps = np.flatnonzero(table[data[k : k + 4096]] == 0)
        if len(gaps):
            return k + int(gaps[0])
    return len(data)


def hash_words(texts: pa.Array, table: np.ndarray = SPACED_WORDS) -> Words:
    """Hashes of the words of each text, in order."""
    data, offsets = text_bytes(texts)
    breaks = offsets[:-1][np.diff(offsets) > 0]
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        to = _next_gap(data, at + PIECE_BYTES, table)
        low, high = np.searchsorted(breaks, (at, to))
        begins, found = _piece(data[at:to], breaks[low:high] - at, table)
        starts.append(begins + at)
        hashes.append(found)
        at = to
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def hash_word_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words within a text, and the index of its first word."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = h[: len(h) - n + 1].copy()
    for k in range(1, n):
        runs = runs * _STEP + h[k : len(h) - n + 1 + k]
    left = np.repeat(words.first[1:], words.counts())[: len(runs)] - np.arange(len(runs))
    at = np.flatnonzero(left >= n)
    return mix(runs[at]), at
