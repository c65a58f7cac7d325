from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import byte_bpe

ODD = [None, "", " ", "\n\n  x", "I'll we've", "a" * 5000, "=" * 999 + " " * 777, "👍🏽 日本語 ½Ⅷ² \x1c\x85​", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks={token: rank for rank, token in enumerate(vocabulary)},
        special_tokens={},
    )


def test_ids_equal_the_library(vocabulary, library):
    bpe = byte_bpe.ByteBpe(vocabulary)

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.text(max_size=60) | st.text(alphabet="aeinrstl -_=\n'", max_size=80))
    def same(text):
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()

    same()


def test_documents_round_trip(documents, vocabulary, library):
    docs = documents(ODD).selectExpr("*", "'x' AS ids", "0 AS n_tokens")
    rows = {r["doc_id"]: r for r in byte_bpe.round_trip(docs, vocabulary).collect()}
    encoded = byte_bpe.encode_documents(docs, vocabulary)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    for decoded in (encoded, byte_bpe.decode_documents(encoded.drop("text"), vocabulary)):
        assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: text or "" for i, text in enumerate(ODD)}
    for i, text in enumerate(ODD):
        want = library.encode_ordinary(text or "")
        assert ids[i] == want and rows[i]["n_tokens"] == len(want)
        assert rows[i]["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.round_trip(docs.limit(0), vocabulary).count() == 0


def test_stored_ids_of_any_kind(spark, vocabulary):
    space = vocabulary.index(b" ")
    half = vocabulary.index("é".encode()[:1])
    stored = spark.createDataFrame([(1, None), (2, []), (3, [space, half]), (3, [space] * 3)], "text int, ids array<int>")
    assert [row["text"] for row in byte_bpe.decode_documents(stored, vocabulary).collect()] == ["", "", " \ufffd", "   "]
