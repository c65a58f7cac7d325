"""Small document tables for the tests of text operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A function from texts, or (doc_id, text) pairs, to a documents table."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", None, None if t is None else len(t)) for i, t in rows], DOCUMENTS
        ).repartition(3)

    return build
