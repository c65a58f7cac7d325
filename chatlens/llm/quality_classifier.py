"""Document quality from raw bytes, by a small convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of each chunk; the strongest answer of each filter in a
chunk is kept, then the strongest and the mean over all chunks, which one
logistic unit turns into a probability. The network is trained on the driver
on a bounded sample of labelled documents and scores them where they lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.frames import labelled_sample, map_slices
from chatlens.llm.hashing import text_bytes

#: Labelled documents that the network is trained on.
SAMPLE_ROWS = 4000
FILTERS, WIDTH, STEP, DEPTH = 16, 8, 2, 8
#: New bytes in each chunk; WIDTH more are shared with the next one.
CHUNK = 256
EPOCHS, BATCH, RATE = 6, 32, 0.01
#: Few labels are gone through more often, until so many batches have been learned from.
LEAST_STEPS = 750
#: Chunks that are worked on at once.
CHUNKS_AT_ONCE = 512


class Chunks:
    """Texts cut into rows of CHUNK + WIDTH bytes, zeros after a text's end; ``first`` has each text's first row."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        counts = np.maximum(1, -(-np.diff(self.offsets) // CHUNK))
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.owner = np.repeat(np.arange(len(counts)), counts)

    def rows(self, at: int = 0, to: int | None = None) -> np.ndarray:
        """The rows from ``at`` to ``to``; a long text is never laid out whole."""
        owner = self.owner[at:to]
        begin = (np.arange(at, at + len(owner)) - self.first[owner]) * CHUNK
        place = (self.offsets[owner] + begin)[:, None] + np.arange(CHUNK + WIDTH)
        inside = place < self.offsets[owner + 1][:, None]
        found = np.zeros(place.shape, np.uint8)
        found[inside] = self.data[place[inside]]
        return found


class ByteNetwork:
    """Byte vectors, filters over them and weights of their pooled answers."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "bytes": draw(0.5, 256, DEPTH),
            "filters": draw(1 / np.sqrt(WIDTH * DEPTH), WIDTH * DEPTH, FILTERS),
            "pooled": draw(0.1, 2 * FILTERS),
            "bias": np.zeros(1, np.float32),
        }
        self.weights["bytes"][0] = 0

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """The byte vectors under each place of the filters: row, place, WIDTH * DEPTH."""
        vectors = self.weights["bytes"][rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DEPTH, axis=1)[:, :: STEP * DEPTH]

    def _answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each row, and where it was."""
        strongest, places = [], []
        for at in range(0, len(rows), CHUNKS_AT_ONCE):
            windows = self._windows(rows[at : at + CHUNKS_AT_ONCE])
            answers = (windows.reshape(-1, WIDTH * DEPTH) @ self.weights["filters"]).reshape(*windows.shape[:2], FILTERS)
            places.append(answers.argmax(axis=1))
            strongest.append(np.take_along_axis(answers, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(strongest), np.concatenate(places)

    def _probability(self, answers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = np.maximum.reduceat(answers, first[:-1])
        mean = np.add.reduceat(answers, first[:-1]) / np.diff(first)[:, None]
        pooled = np.tanh(np.concatenate([top, mean], axis=1))
        return 1 / (1 + np.exp(-(pooled @ self.weights["pooled"] + self.weights["bias"]))), pooled

    def score(self, texts: pa.Array) -> np.ndarray:
        cut = Chunks(texts)
        blocks = range(0, len(cut.owner), CHUNKS_AT_ONCE)
        answers = [self._answers(cut.rows(at, at + CHUNKS_AT_ONCE))[0] for at in blocks]
        return self._probability(np.concatenate(answers), cut.first)[0] if answers else np.zeros(0)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss; only the strongest places pass them on."""
        cut = Chunks(texts)
        rows, first = cut.rows(), cut.first
        answers, places = self._answers(rows)
        probability, pooled = self._probability(answers, first)
        error = (probability - labels).astype(np.float32) / len(labels)
        back = error[:, None] * self.weights["pooled"] * (1 - pooled**2)
        counts = np.diff(first)
        owner = np.repeat(np.arange(len(counts)), counts)
        is_top = answers == np.maximum.reduceat(answers, first[:-1])[owner]
        slope = back[owner, :FILTERS] * is_top + back[owner, FILTERS:] / counts[owner, None]
        under = places[..., None] * STEP + np.arange(WIDTH)  # row, filter, byte
        values = rows[np.arange(len(rows))[:, None, None], under]
        vectors = self.weights["bytes"][values].reshape(len(rows), FILTERS, -1)
        to_bytes = (slope[..., None] * self.weights["filters"].T).reshape(*values.shape, DEPTH)
        found = np.zeros_like(self.weights["bytes"])
        np.add.at(found, values.ravel(), to_bytes.reshape(-1, DEPTH))
        found[0] = 0
        return {
            "bytes": found,
            "filters": np.einsum("nf,nfk->kf", slope, vectors),
            "pooled": error @ pooled,
            "bias": error.sum(keepdims=True),
        }

    def train(self, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> None:
        """Adam over shuffled batches, with a falling rate."""
        random = np.random.default_rng(seed)
        moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in self.weights.items()}
        batches = -(-len(labels) // BATCH)
        epochs = max(EPOCHS, -(-LEAST_STEPS // batches))
        steps, at = epochs * batches, 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for chosen in np.array_split(order, batches):
                at += 1
                for name, slope in self.gradients(texts.take(pa.array(chosen)), labels[chosen]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    size = np.sqrt(square / (1 - 0.999**at)) + 1e-8
                    self.weights[name] -= RATE * (1 - at / (steps + 1)) * (mean / (1 - 0.9**at)) / size


def fit(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on at most ``SAMPLE_ROWS`` documents with a ``quality`` of 0 or 1.

    Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS).orderBy("doc_id").toArrow()
    network = ByteNetwork()
    if sample.num_rows:
        network.train(sample["text"].combine_chunks(), sample["label"].to_numpy())
    else:
        network.weights["pooled"][:] = 0
    return network


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, score: the probability that a document is good, for each row of ``docs``.

    Null counts as an empty text, which is scored as well. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return map_slices(
        docs.selectExpr("doc_id", "CAST(text AS STRING) AS text"),
        lambda batch: {"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"]).astype(float)},
        "doc_id long, score double",
    )
