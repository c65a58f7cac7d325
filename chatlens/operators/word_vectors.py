"""Word vectors from the words around each word, and the nearest neighbours of every word.

No step holds the vocabulary in one place. How much more often two words meet
than by chance is aggregated over all texts; each word's row of these numbers
is folded into a few hundred sums, whose positions and signs come from hashes;
and the main directions of these sums give the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import tokens
from chatlens.operators.words import word_occurrences
from chatlens.sources.storage import checkpoint_dir

#: Words whose vectors one task compares with those of as many others.
WORDS_A_BLOCK = 8192
#: Rows of likenesses that are in memory at once.
ROWS_AT_ONCE = 512
#: Sums that the row of a word is folded into, and how many of them each neighbouring word adds to.
SUMS, PLACES = 512, 4

#: Stands before the first and after the last word of each text.
_EDGE = ""


def meetings(messages: DataFrame, reach: int) -> DataFrame:
    """word, other, n: how often two words stand at most ``reach`` words apart in a text message.

    Both directions are counted. The edge of a text counts as the word ''.
    """
    edge = F.array(F.lit(_EDGE))
    texts = messages.where("msg_type = 'TEXT'").select(F.concat(edge, tokens(F.col("body")), edge).alias("words"))
    apart = lambda steps: F.arrays_zip(
        F.expr(f"slice(words, 1, greatest(size(words) - {steps}, 0))").alias("word"),
        F.expr(f"slice(words, {steps} + 1, size(words))").alias("other"),
    )
    pairs = texts.select(F.inline(F.concat(*(apart(steps) for steps in range(1, reach + 1)))))
    counted = pairs.where("word is not null and other is not null").groupBy("word", "other").count()
    turned = F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "count")
    both = F.array(F.struct("word", "other", "count"), turned)
    return counted.select(F.inline(both)).toDF("word", "other", "n").groupBy("word", "other").agg(F.sum("n").alias("n"))


def _every_place(sums: pa.Array) -> pa.Array:
    """All ``SUMS`` numbers of each word from a list of those that are not zero, or null."""
    filled = pc.list_flatten(sums)
    rows = np.zeros((len(sums), SUMS))
    rows[pc.list_parent_indices(sums), pc.struct_field(filled, "place")] = pc.struct_field(filled, "value")
    return pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * SUMS, rows.ravel())


def word_vectors(messages: DataFrame, size: int = 64, min_count: int = 5, reach: int = 3) -> DataFrame:
    """word, vector (``size`` numbers) for each word found at least ``min_count`` times in text messages.

    Words that meet the same words get similar vectors; one that meets no word
    more often than by chance gets zeros.
    """
    checkpoint_dir(messages.sparkSession)
    frequent = word_occurrences(messages).groupBy("word").count().where(F.col("count") >= min_count).select("word").checkpoint()
    met = meetings(messages, reach).checkpoint()
    totals = met.groupBy("word").agg(F.sum("n").alias("n_word"))
    everything = F.lit(float(totals.agg(F.sum("n_word")).first()[0] or 0))
    weighed = (
        met.join(frequent, "word")
        .join(totals, "word")
        .join(totals.toDF("other", "n_other"), "other")
        .select("word", "other", F.log(F.col("n") * everything / F.col("n_word") / F.col("n_other")).alias("weight"))
        .where("weight > 0")
    )
    hashes = [F.xxhash64("other", F.lit(number)) for number in range(PLACES)]
    places = F.array(
        *(
            F.struct(
                F.pmod(code, F.lit(SUMS)).cast("int").alias("place"),
                F.when(F.shiftright(code, 40).bitwiseAND(1) == 1, F.col("weight")).otherwise(-F.col("weight")).alias("value"),
            )
            for code in hashes
        )
    )
    sums = weighed.select("word", F.inline(places)).groupBy("word", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("word").agg(F.collect_list(F.struct("place", "value")).alias("sums"))
    every_place = F.arrow_udf(_every_place, "array<double>")
    folded = frequent.join(rows, "word", "left").select("word", array_to_vector(every_place("sums")).alias("row")).checkpoint()
    if folded.isEmpty():
        return folded.select("word", F.array().cast("array<double>").alias("vector"))
    found = PCA(k=size, inputCol="row", outputCol="vector").fit(folded).transform(folded)
    return found.select("word", vector_to_array("vector").alias("vector"))


def _unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _largest(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the largest finite values of each row, ``most`` at most; the first of equal ones."""
    most = min(most, values.shape[1])
    least = np.partition(values, -most, axis=1)[:, -most]
    row, column = np.nonzero(values >= least[:, None])
    finite = np.isfinite(values[row, column])
    row, column = row[finite], column[finite]
    order = np.lexsort((column, -values[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], column[kept]


def nearest_words(vectors: DataFrame, neighbours: int) -> DataFrame:
    """word, neighbour, similarity (cosine), rank over rows of word and vector; ties by the smaller word.

    The search is exact: words are dealt into blocks, each block meets every
    other one in a task of its own, and the best of each task are ranked.
    """

    schema = pa.schema({"word": pa.string(), "neighbour": pa.string(), "similarity": pa.float64()})

    def best(asked: pa.Table, others: pa.Table) -> pa.Table:
        if not asked.num_rows or not others.num_rows:  # a block that no word fell into
            return schema.empty_table()
        others = others.sort_by("word")
        words, names = (np.array(table["word"].to_pylist(), object) for table in (asked, others))
        rows, columns = _unit_rows(asked["vector"]), _unit_rows(others["vector"]).T
        same = pc.fill_null(pc.index_in(asked["word"], value_set=others["word"]), -1).to_numpy()
        found = []
        for at in range(0, len(words), ROWS_AT_ONCE):
            part = words[at : at + ROWS_AT_ONCE]
            likeness = np.round(rows[at : at + ROWS_AT_ONCE] @ columns, 9)
            itself = np.flatnonzero(same[at : at + ROWS_AT_ONCE] >= 0)
            likeness[itself, same[at + itself]] = -np.inf
            row, column = _largest(likeness, neighbours)
            found.append((part[row], names[column], likeness[row, column]))
        return pa.table([np.concatenate(column) for column in zip(*found)], schema=schema)

    blocks = vectors.count() // WORDS_A_BLOCK + 1
    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("own")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("each")
    dealt = vectors.select("word", "vector", own, each)
    met = dealt.groupBy("own", "each").cogroup(dealt.groupBy("each", "own"))
    found = met.applyInArrow(best, "word string, neighbour string, similarity double")
    nearest = Window.partitionBy("word").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= neighbours)


def word_embedding_neighbours(messages: DataFrame, neighbours: int = 5, min_count: int = 5) -> DataFrame:
    """word, neighbour, similarity, rank: the nearest others of each word found at least ``min_count`` times."""
    checkpoint_dir(messages.sparkSession)
    return nearest_words(word_vectors(messages, min_count=min_count).checkpoint(), neighbours)
