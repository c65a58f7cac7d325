"""Find credentials in documents, with a random forest to remove false alarms.

Any long run of letters, digits and signs is a candidate, and so is whatever is
assigned to the name of a credential. Its length, changes
between kinds of characters, the part of it that dictionary words cover,
whether it lies in a path and the words before it are the features of a random
forest, which is trained on findings that were labelled before.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import bounded_sample, count_levels, frequent, map_slices
from chatlens.sources.storage import checkpoint_dir

_CANDIDATE = re.compile(r"[A-Za-z0-9_+/=~.\-]{16,}")
_WORD = re.compile(r"[^\W\d_]+")
_KINDS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
#: Words that often name a credential.
NAMES = {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "credentials", "passwort", "clave"}
_ASSIGN = re.compile("[=:]")
#: What is assigned, up to the closing quote or, without quotes, to the next white space.
_VALUE = re.compile(r"""\s*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']\S*))""")
#: The name of a credential at the end of a text, as a word of its own or the last part of one like dbPassword.
_NAMED = re.compile(rf"""(?:(?<![^\W\d_])|(?<=[a-z])(?=[A-Z]))(?i:{"|".join(sorted(NAMES))})["']?\s*$""")
#: Characters before a candidate that are read for names, and names looked at.
BEFORE = 40
#: Frequent words of the documents that make up the dictionary, and their lengths.
DICTIONARY_WORDS, SHORTEST, LONGEST = 20_000, 4, 12
#: Labelled findings that the forest is trained on.
SAMPLE_ROWS = 50_000
#: Of shorter values nothing is shown.
SHOWN_FROM = 16


def frequent_words(docs: DataFrame) -> tuple[str, ...]:
    """The most frequent words of all documents, lower-cased: at most ``DICTIONARY_WORDS``, without splitting ties."""

    def count(batch: pa.RecordBatch) -> dict:
        found = Counter(word for text in batch["text"] for word in (text.as_py() or "").lower().split())
        found = {w: n for w, n in found.items() if SHORTEST <= len(w) <= LONGEST and w.isascii() and w.isalpha()}
        return {"word": list(found), "n": list(found.values())}

    checkpoint_dir(docs.sparkSession)
    counts = map_slices(docs.selectExpr("CAST(text AS STRING) AS text"), count, "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    top = counts.where(frequent(count_levels(counts), DICTIONARY_WORDS))
    return tuple(sorted(row["word"] for row in top.collect()))


@lru_cache(maxsize=2)
def _finder(words: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, len(word))
    if words:
        found.make_automaton()
    return found


def _covered(value: str, finder: ahocorasick.Automaton) -> float:
    """Share of the characters that lie in dictionary words."""
    if not len(finder):
        return 0.0
    covered, to = 0, -1
    for end, size in sorted(finder.iter(value.lower()), key=lambda hit: hit[0] - hit[1]):
        covered += max(0, end - max(to, end - size))
        to = max(to, end)
    return covered / len(value)


def _spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate."""
    done = at = 0
    while sign := _ASSIGN.search(text, at):
        at = sign.end()
        if not _NAMED.search(text[max(0, at - 1 - BEFORE) : at - 1]) or not (hit := _VALUE.match(text, at)):
            continue
        start, end = hit.span(hit.lastindex)
        yield from (run.span() for run in _CANDIDATE.finditer(text, done, start))
        yield start, end
        # a value of several words can hold further candidates
        done = at = start if any(map(str.isspace, hit[hit.lastindex])) else end
    yield from (run.span() for run in _CANDIDATE.finditer(text, done))


def _features(text: str, start: int, value: str, finder: ahocorasick.Automaton) -> list[float]:
    before = text[max(0, start - BEFORE) : start]
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return [
        float(len(value)),
        len(_KINDS.findall(value)) / len(value),
        sum(map(str.isdigit, value)) / len(value),
        entropy,
        _covered(value, finder),
        float(value.count("/") + value.count(".") + before[-1:].count("@") + before.endswith("://")),
        float(any(word.lower() in NAMES for word in _WORD.findall(before)[-3:])),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
    ]


def find_candidates(docs: DataFrame, dictionary: tuple[str, ...]) -> DataFrame:
    """doc_id, start, value, before, features of every candidate in whole texts.

    ``start`` counts characters from 0. Null and empty texts have none. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)

    def find(batch: pa.RecordBatch) -> dict:
        finder, found = _finder(shared.value), []
        for row, text in enumerate(batch["text"].to_pylist()):
            for start, end in _spans(text or ""):
                value = text[start:end]
                found.append((row, start, value, text[max(0, start - BEFORE) : start], _features(text, start, value, finder)))
        rows, starts, values, before, features = zip(*found) if found else [()] * 5
        ids = batch["doc_id"].take(pa.array(rows, pa.int64()))
        return {"doc_id": ids, "start": starts, "value": values, "before": before, "features": features}

    schema = "doc_id long, start long, value string, before string, features array<double>"
    return map_slices(docs.selectExpr("doc_id", "CAST(text AS STRING) AS text"), find, schema)


def fit(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Train on labelled candidates (features, label 0 or 1); None without both classes.

    At most ``SAMPLE_ROWS`` are used, chosen by a hash, up to half of them of either class.
    """
    known = findings.select("features", F.col("label").cast("int").alias("label"))
    halves = [bounded_sample(known.where(F.col("label") == label), "features", SAMPLE_ROWS // 2) for label in (0, 1)]
    sample = halves[0].union(halves[1]).select(array_to_vector("features").alias("features"), "label").persist()
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=0).fit(sample)


def accept(candidates: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """``candidates`` with the forest's ``score``, where it is at least ``least``; all, with null, without a forest."""
    if forest is None:
        return candidates.withColumn("score", F.lit(None).cast("double"))
    scored = forest.transform(candidates.withColumn("features", array_to_vector("features")))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*candidates.columns, "score").where(F.col("score") >= least)


def redact(value: Column) -> Column:
    """The length of a value and, if it is long, its first four characters: enough to find it but not to use it."""
    shown = F.when(F.length(value) >= SHOWN_FROM, F.substring(value, 1, 4)).otherwise("")
    return F.concat(shown, F.lit("... ("), F.length(value).cast("string"), F.lit(" characters)"))
