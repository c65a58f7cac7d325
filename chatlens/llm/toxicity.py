"""Toxicity of documents: boosted trees over a few dense features.

A lexicon of words that set toxic documents apart is learned from labelled
rows. Features are how many of these words a text holds and how densely, how
near they stand to words that address someone, how many appear only once
digits and signs are read as letters, and shares of capitals, punctuation and
mixed words. Spark's gradient-boosted trees are trained on them and an
isotonic regression turns their answer into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import labelled_sample, map_slices
from chatlens.llm.hashing import PLAIN_WORDS, Words, count_bytes, hash_words, text_bytes

#: Labelled documents that the lexicon and the trees are trained on.
SAMPLE_ROWS = 20_000
#: Words in the lexicon, and the fewest toxic documents that each must be in.
LEXICON_WORDS, LEAST_DOCUMENTS = 200, 3
#: Words on either side of a lexicon word in which an address counts as near.
NEAR = 5
ADDRESSES = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos ti tú tus usted ustedes"

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = np.isin(_BYTES, list(b"!?*#$%&@"))
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)


def _read_as_letters() -> np.ndarray:
    """PLAIN_WORDS with digits and signs that stand for letters folded to them."""
    table = PLAIN_WORDS.copy()
    for sign, letter in zip(b"013457@$!", b"oieastasi"):
        table[sign] = table[letter]
    return table


_DISGUISED_WORDS = _read_as_letters()


@dataclass
class Lexicon:
    """Hashes of telling words in order, and how strongly each one tells."""

    hashes: np.ndarray
    weights: np.ndarray

    def find(self, words: Words) -> np.ndarray:
        """The weight of each word, 0 outside the lexicon."""
        if not len(self.hashes):
            return np.zeros(len(words.hashes))
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words.hashes, self.weights[at], 0.0)


def _per_text(words: Words, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of features for each text; all are 0 for an empty one."""
    data, offsets = text_bytes(texts)
    words = hash_words(texts, PLAIN_WORDS)
    weights = lexicon.find(words)
    hits, n, size = _per_text(words, weights > 0), np.maximum(words.counts(), 1), np.maximum(np.diff(offsets), 1)
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, words.owner(), weights)
    addressed = np.isin(words.hashes, hash_words(pa.array([ADDRESSES])).hashes)
    reach = np.cumsum(np.concatenate([np.zeros(NEAR + 1), addressed, np.zeros(NEAR)]))
    near = (weights > 0) & (reach[2 * NEAR + 1 :] > reach[: len(words.hashes)])
    disguised = hash_words(texts, _DISGUISED_WORDS)
    columns = [
        hits,
        hits / n,
        _per_text(words, weights),
        strongest,
        _per_text(words, near),
        np.maximum(_per_text(disguised, lexicon.find(disguised) > 0) - hits, 0),
        count_bytes(data, offsets, _CAPITALS) / size,
        count_bytes(data, offsets, _MARKS) / size,
        count_bytes(data, offsets, _DIGITS) / size,
    ]
    return np.stack(columns, axis=1).astype(float)


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words that far more toxic than other documents of ``sample`` (text, label) hold."""

    def distinct_words(batch: pa.RecordBatch) -> dict:
        words = hash_words(batch["text"], PLAIN_WORDS)
        pairs = np.unique(np.stack([words.owner().astype(np.uint64), words.hashes]), axis=1)
        return {"toxic": batch["label"].take(pa.array(pairs[0].astype(np.int64))), "word": pairs[1].view(np.int64)}

    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    counts = map_slices(sample, distinct_words, "toxic int, word long").groupBy("word")
    toxic, other = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    weight = F.log(toxic / other * F.lit((totals["other"] or 0) + 1.0) / F.lit((totals["toxic"] or 0) + 1.0))
    telling = (
        counts.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .select("word", weight.alias("weight"), (weight * F.sqrt("toxic")).alias("strength"))
        .where("weight > 1.5")
        .orderBy(F.desc("strength"), "word")
        .limit(LEXICON_WORDS)
        .toPandas()
    )
    hashes = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], telling["weight"].to_numpy(float)[order])


@dataclass
class ToxicityModel:
    """Fitted parts; without both classes in training, only the share of toxic rows."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, score: the probability that a document is toxic, for each row of ``docs``.

        Null counts as an empty text. Other columns are ignored.
        """
        texts = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text")
        if not self.trees:
            return texts.select("doc_id", F.lit(self.share).alias("score"))
        rows = _feature_rows(texts, self.lexicon, "doc_id long")
        scored = self.calibration.transform(_raw_scores(self.trees, rows))
        return scored.select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _feature_rows(texts: DataFrame, lexicon: Lexicon, own: str) -> DataFrame:
    """The column that ``own`` declares, and the features as a vector."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    name = own.split()[0]
    rows = map_slices(
        texts,
        lambda batch: {name: batch[name], "row": list(features(batch["text"], shared.value))},
        f"{own}, row array<double>",
    )
    return rows.select(name, array_to_vector("row").alias("features"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most ``SAMPLE_ROWS`` documents with a ``toxic`` label of 0 or 1.

    The lexicon and the trees learn from four fifths of them, the calibration
    from the rest, which they have not seen.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)))
    sample = sample.persist()
    learned, kept = sample.where("part > 0"), sample.where("part = 0")
    classes = [{r[0] for r in part.select("label").distinct().collect()} for part in (learned, kept)]
    share = float(sample.agg(F.avg("label")).first()[0] or 0.0)
    if classes != [{0, 1}, {0, 1}]:
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64), np.zeros(0)), None, None, share)
    lexicon = learn_lexicon(learned)
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=0, cacheNodeIds=False)
    model = trees.fit(_feature_rows(learned, lexicon, "label int").persist())
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated")
    fitted = calibration.fit(_raw_scores(model, _feature_rows(kept, lexicon, "label int")))
    sample.unpersist()
    return ToxicityModel(lexicon, model, fitted, share)
