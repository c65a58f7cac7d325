"""Byte-level BPE: whole texts to token ids and back.

Every match of the split pattern is encoded by itself. An Aho-Corasick
automaton over the vocabulary (bytes mapped to Latin-1 characters) finds all
tokens that occur in it; the encoder takes the longest at each place and goes
back to a shorter one where two neighbours could not stand side by side in a
merge result. Whether they can depends on the two tokens alone and is
remembered, so the work grows linearly with the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chatlens.llm.frames import map_slices

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts and token pairs remembered by each worker process.
REMEMBERED = 400_000


def read_vocabulary(path: str) -> tuple[bytes, ...]:
    """Tokens in rank order from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        ranks = dict(line.split() for line in lines if line.strip())
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in ranks.items())
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tuple(token for _, token in tokens)


class ByteBpe:
    """Encoder and decoder for one vocabulary; a token's id is its rank."""

    def __init__(self, vocabulary: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(vocabulary):
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.parts: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: join the neighbours of lowest rank, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(self.ranks):
                break
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.merge(self.vocabulary[left] + self.vocabulary[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_part(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        starting: list[list[int]] = [[] for _ in data]
        for end, token in self.automaton.iter(data.decode("latin-1")):
            starting[end + 1 - len(self.vocabulary[token])].append(token)
        path: list[int] = []
        at, dead = 0, set()
        while at < len(data):
            while starting[at]:
                token = starting[at].pop()  # the longest that is left
                to = at + len(self.vocabulary[token])
                if to not in dead and (not path or self.fit(path[-1], token)):
                    path.append(token)
                    at = to
                    break
            else:
                dead.add(at)
                at -= len(self.vocabulary[path.pop()])
        return path

    def _part_bytes(self, part: str) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        ids = np.array(self.encode_part(part.encode()), "<u4").tobytes()
        if len(part) <= 64:
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known = self.parts.get
        return np.frombuffer(b"".join([known(part) or self._part_bytes(part) for part in self.split(text)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(vocabulary: tuple[bytes, ...]) -> ByteBpe:
    return ByteBpe(vocabulary)


def _over_texts(docs: DataFrame, vocabulary: tuple[bytes, ...], columns, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> dict:
        bpe = _encoder(shared.value)
        return {"doc_id": batch["doc_id"]} | columns(bpe, [bpe.encode(text.as_py() or "") for text in batch["text"]])

    return map_slices(docs.select("doc_id", F.col("text").cast("string").alias("text")), encode, schema)


def encode_documents(docs: DataFrame, vocabulary: tuple[bytes, ...]) -> DataFrame:
    """doc_id, ids, text: the token ids of each whole text and what they decode to, one row per input row.

    A null or empty text has no ids and comes back empty. Other columns are ignored.
    """

    def columns(bpe: ByteBpe, encoded: list[np.ndarray]) -> dict:
        ends = np.cumsum([0, *map(len, encoded)])
        ids = np.concatenate([np.zeros(0, "<u4"), *encoded]).astype(np.int32)
        texts = [bpe.decode(own).decode() for own in encoded]
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), "text": texts}

    return _over_texts(docs, vocabulary, columns, "doc_id long, ids array<int>, text string")


def decode_documents(encoded: DataFrame, vocabulary: tuple[bytes, ...]) -> DataFrame:
    """``encoded`` with ``text``, what its column ``ids`` decodes to.

    No ids, or null, give an empty text. Bytes that are no UTF-8, as in ids cut
    off inside a character, become replacement characters. An id outside the
    vocabulary is an error. A column ``text`` that is there already is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(shared.value.__getitem__, ids or ())).decode(errors="replace") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rest = encoded.drop("text")
    return rest.mapInArrow(decode, StructType([*rest.schema, StructField("text", StringType())]))


def round_trip(docs: DataFrame, vocabulary: tuple[bytes, ...]) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 of each text encoded and decoded.

    The digests are those of the ids as little-endian 32-bit integers and of
    the bytes that the ids decode to. Null counts as an empty text.
    """

    def columns(bpe: ByteBpe, encoded: list[np.ndarray]) -> dict:
        return {
            "n_tokens": list(map(len, encoded)),
            "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in encoded],
            "decoded_sha256": [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
        }

    return _over_texts(
        docs, vocabulary, columns, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def default_vocabulary() -> tuple[bytes, ...]:
    """The multilingual byte-level vocabulary in the folder TOKENIZER_DIR."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
