"""License names are found as a plain search finds them, notices with words added or missing."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from chatlens.llm import license_scan

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIT = next(text for text, label in license_scan.NOTICES.items() if label == "mit")


def searched(text):
    """Word count, places of names and their labels, found by comparing at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    places, labels = [], set()
    for name, label in license_scan.NAMES.items():
        name = name.split()
        for at in range(len(words)):
            if words[at : at + len(name)] == name:
                places.append(at)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)


def found(docs):
    columns = "n_words", "n_names", "first_word", "last_word", "name_labels"
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in license_scan.scan_licenses(docs).collect()}


def test_names_equal_a_plain_search(documents):
    random.seed(5)
    parts = ["GNU", "general", "Public", "license", "apache", "CC-BY", "cc", "by", "MIT", "ünd", "\n", "Kit", "7"]
    texts = [None, "", " .,", "mit license", "CC BY", "cc by " * 40, "gnu general public\nlicense", "licenſe mit"]
    texts += [" ".join(random.choices(parts, k=random.randrange(60))) for _ in range(150)]
    assert found(documents(texts)) == {i: searched(text) for i, text in enumerate(texts)}


def test_notice_may_gain_and_lose_words(documents):
    words = MIT.split()
    changed = words[:9] + ["really"] + words[9:20] + words[22:]
    texts = ["so: " + " ".join(changed).upper(), " ".join(words[: len(words) // 2]), " ".join(words[::-1])]
    labels = {row["doc_id"]: row["labels"] for row in license_scan.scan_licenses(documents(texts)).collect()}
    assert labels == {0: ["mit"], 1: [], 2: []}
    notice = license_scan.license_places(documents(texts[:1])).where("share > 0.75").collect()
    assert len(notice) == 1 and notice[0]["start"] in (0, 1, 2)


def test_odd_rows(documents):
    docs = documents([(1, "mit license"), (1, "mit license"), (None, "cc by"), (None, None), (2, "x " * 300_000 + "mit license")])
    more = docs.withColumns({name: F.lit("mit") for name in ("label", "words", "hash", "template", "at")})
    rows = sorted(map(str, (tuple(row)[:4] for row in license_scan.scan_licenses(more).collect())))
    assert rows == ["(1, 2, 1, 0)", "(2, 300002, 1, 300000)", "(None, 0, 0, None)", "(None, 2, 1, 0)"]
    assert license_scan.scan_licenses(documents([])).count() == 0
