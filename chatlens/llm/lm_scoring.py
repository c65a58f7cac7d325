"""Score texts with a bigram language model held in a log-frequency Bloom filter.

Counts of words and word pairs come from the whole training corpus. They are
rounded to powers of two: an n-gram counted c times is in the filter at levels
1 to 1 + log2(c), so probing level after level finds its count again. The
filter has a fixed size and is broadcast; the most frequent n-grams go in first,
and the counts of those that it has no room for are joined.
A second score uses exact word counts: those of frequent words are broadcast
too, a bounded number of them, and those of rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.bloom import SHARDS, BloomFilter
from chatlens.llm.frames import count_levels, frequent, map_slices
from chatlens.llm.hashing import hash_words, mix
from chatlens.sources.storage import checkpoint_dir

#: Size of the broadcast filter.
FILTER_BITS = 1 << 29
#: Frequent words whose exact counts are broadcast, at most.
FREQUENT_WORDS = 1 << 20
#: How many occurrences of a word its own pairs must have to weigh as much as the word model.
SMOOTHING = 50.0

_END = np.uint64(0x5851F42D4C957F2D)
_LEVEL = np.uint64(0x2545F4914F6CDD1D)
_SIGN = np.uint64(1 << 63)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, the pairs they end, and where texts start."""
    words = hash_words(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    tokens[np.arange(len(words.hashes)) + words.owner()] = words.hashes & ~_SIGN
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return tokens, mix(before * _LEVEL + tokens) | _SIGN, first


def _at_level(grams: np.ndarray, level: int) -> np.ndarray:
    """What the filter holds for n-grams at a level; the lowest bits, which name the shard, stay."""
    shard = np.uint64(SHARDS - 1)
    return mix(grams + _LEVEL * np.full(1, level, np.uint64)) & ~shard | grams & shard


def _rounded(counts: np.ndarray) -> np.ndarray:
    """The middle of the level of each count, from 1 on."""
    return 1.5 * 2 ** np.floor(np.log2(counts)) - 0.5


class CountFilter:
    """Rounded counts of n-grams by repeated probes of one Bloom filter."""

    def __init__(self, bits: int):
        self.filter = BloomFilter(bits)

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            self.filter.add(_at_level(grams[levels >= level], level))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """0 for an n-gram that is not there, else the middle of its level."""
        distinct, place = np.unique(grams, return_inverse=True)
        found, left, level = np.zeros(len(distinct)), np.arange(len(distinct)), 1
        while len(left):
            left = left[self.filter.has(_at_level(distinct[left], level))]
            found[left] = 1.5 * 2 ** (level - 1) - 0.5
            level += 1
        return found[place]


@dataclass
class LanguageModel:
    tokens: int
    distinct: int
    #: Rounded counts of the n-grams counted ``least`` times or more, but for frequent words.
    counts: Broadcast
    least: int
    frequent: Broadcast
    rare: DataFrame
    #: Pairs counted less than ``least`` times.
    rare_pairs: DataFrame


def _count_words(batch: pa.RecordBatch) -> dict:
    gram, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
    return {"gram": gram.view(np.int64), "n": n}


def _count_pairs(batch: pa.RecordBatch) -> dict:
    gram, n = np.unique(_tokens(batch["text"])[1], return_counts=True)
    return {"gram": gram.view(np.int64), "n": n}


def _fill(grams: DataFrame) -> tuple[CountFilter, int]:
    """A filter with n-grams by falling count, half full at most, and the count from which it holds all of them."""
    result, least = CountFilter(FILTER_BITS), 1
    room = FILTER_BITS / SHARDS * np.log(2) / result.filter.probes

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, used, least = CountFilter(FILTER_BITS), np.zeros(SHARDS), 1
        for batch in batches:
            if least > 1:
                continue
            gram, n = batch["gram"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            shard, levels, fit = (gram % np.uint64(SHARDS)).astype(np.int64), 1 + np.floor(np.log2(n)), len(n)
            while (now := used + np.bincount(shard[:fit], levels[:fit], SHARDS)).max() > room:
                fit //= 2
            made.add(gram[:fit], n[:fit])
            used = now
            if fit < len(n):
                least = 2 ** int(levels[fit])
        for shard in np.flatnonzero(used).tolist() or [0] * (least > 1):
            yield pa.RecordBatch.from_pydict({"shard": [shard], "words": [made.filter.words[shard].tobytes()], "least": [least]})

    dealt = grams.repartition(F.col("gram").bitwiseAND(SHARDS - 1)).sortWithinPartitions(F.desc("n"))
    for row in dealt.mapInArrow(fill, "shard long, words binary, least long").toLocalIterator():
        result.filter.words[row["shard"]] |= np.frombuffer(row["words"], np.uint64)
        least = max(least, row["least"])
    return result, least


def fit(docs: DataFrame) -> LanguageModel:
    """Count words and pairs of all texts of ``docs``; a null text is an empty one."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("CAST(text AS STRING) AS text")
    add_up = lambda counts: counts.groupBy("gram").agg(F.sum("n").alias("n"))
    words = add_up(map_slices(texts, _count_words, "gram long, n long")).checkpoint()
    levels = count_levels(words)
    is_frequent = frequent(levels, FREQUENT_WORDS)
    top = words.where(is_frequent).orderBy("gram").toArrow()
    rare, pairs = words.where(~is_frequent), add_up(map_slices(texts, _count_pairs, "gram long, n long"))
    held, least = _fill(rare.union(pairs))
    share = docs.sparkSession.sparkContext.broadcast
    return LanguageModel(
        tokens=sum(row[2] for row in levels),
        distinct=sum(row[1] for row in levels),
        counts=share(held),
        least=least,
        frequent=share((top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy())),
        rare=rare,
        rare_pairs=pairs.where(F.col("n") < least).select(F.col("gram").alias("pair"), F.col("n").alias("n_pair")),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score, score for each document.

    Tokens are words (split at ASCII white space, A-Z lower-cased) and one end
    of text. ``n_known`` tokens are in the training corpus. ``base_score`` is
    the log10 probability under add-one smoothed exact word counts, ``score``
    that under the pair model, which falls back on rounded word counts. Null
    and empty texts consist of their end. Rows that share a doc_id are scored
    as the parts of one document. Other columns are ignored.
    """
    space = float(model.tokens + model.distinct + 1)
    held, least, exact_counts = model.counts, model.least, model.frequent

    def score(batch: pa.RecordBatch) -> dict:
        """A row with the sums of each document and one for each of its tokens that needs a count from a table."""
        tokens, pairs, first = _tokens(batch["text"])
        starts, rows = first[:-1], np.arange(batch.num_rows)
        words, counts = exact_counts.value
        at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
        exact = np.where(words[at] == tokens, counts[at], 0) if len(words) else np.zeros(len(tokens))
        seen, rare = _rounded(np.maximum(exact, 1)), exact == 0
        seen[rare] = held.value.counts(tokens[rare])
        seen[rare & (seen < least)] = 0
        before = np.concatenate([seen[:0], np.roll(seen, 1)])
        before[starts] = seen[first[1:] - 1]  # every text follows an end
        both = held.value.counts(pairs)
        both = np.where(both < least, 0, np.minimum(both, np.minimum(before, seen)))  # no pair is more frequent than its words
        # the words before are those of the text in another order, so each is divided by at its own place
        chance = (both + SMOOTHING * (seen + 1) / space) / (seen + SMOOTHING)
        unsure = (both == 0) & (least > 1)
        later = np.flatnonzero(rare | unsure)
        owner = np.searchsorted(first, later, side="right") - 1
        total = lambda values: np.concatenate([np.add.reduceat(values, starts), np.zeros(len(later))])
        # rows that look for no word, or no pair, get keys that none has, all different, so that the joins spread them
        other = mix(pairs + np.arange(len(pairs), dtype=np.uint64))
        keys = lambda wanted, found, free: np.concatenate([free[starts], np.where(wanted, found, free)[later]]).view(np.int64)
        return {
            "doc_id": batch["doc_id"].take(pa.array(np.concatenate([rows, owner]))),
            "n_tokens": total(np.ones(len(tokens))).astype(np.int64),
            "n_known": total((exact > 0).astype(float)).astype(np.int64),
            "known": total(np.log10(exact + 1)),
            "score": total(np.where(unsure, 0, np.log10(chance))),
            "gram": keys(rare, tokens, other | _SIGN),
            "pair": keys(unsure, pairs, other & ~_SIGN),
            "seen": np.concatenate([np.full(len(rows), -1.0), np.where(unsure, seen, -1)[later]]),
        }

    parts = map_slices(
        docs.selectExpr("doc_id", "CAST(text AS STRING) AS text"),
        score,
        "doc_id long, n_tokens long, n_known long, known double, score double, gram long"
        + (", pair long, seen double" if least > 1 else ""),
    )
    joined = parts.join(model.rare, "gram", "left")
    if least > 1:
        rounded = lambda n: F.coalesce(1.5 * F.pow(F.lit(2.0), F.floor(F.log2(n))) - 0.5, F.lit(0.0))
        seen = F.when(F.col("seen") > 0, F.col("seen")).otherwise(rounded("n"))
        chance = (rounded("n_pair") + SMOOTHING * (seen + 1) / space) / (seen + SMOOTHING)
        found = F.when(F.col("seen") >= 0, F.log10(chance)).otherwise(F.col("score"))
        joined = joined.join(model.rare_pairs, "pair", "left").withColumn("score", found)
    known = F.sum(F.col("known") + F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0)))
    return joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("n")).alias("n_known"),
        (known - F.sum("n_tokens") * F.lit(float(np.log10(space)))).alias("base_score"),
        F.sum("score").alias("score"),
    )
