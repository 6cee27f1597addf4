"""Learned text quality: random-indexing word vectors and a small network.

Every word has a fixed sparse random index vector. Its word vector is the sum
of its neighbours' index vectors over the whole corpus, which Spark adds up
from all tasks. A document is the mean of its words' vectors; a two-layer
network turns that into a probability, with a temperature fitted on rows that
the weights were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.labelled import fold, training_texts
from promolake.llm.texts import byte_rows, slices
from promolake.llm.word_hashes import SPACED, ALNUM, words_of

SAMPLE_ROWS = 20_000     # labelled documents to learn from
BUCKETS = 1 << 14        # word vectors, by hash: a fixed-size table for any corpus
SIZE = 32                # numbers in a vector
NONZERO = 4              # of an index vector
REACH = 2                # neighbours on either side
HIDDEN = 32
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3

MARKS = SPACED & ~ALNUM  # punctuation and symbols


def index_vectors() -> np.ndarray:
    """A few +1 and -1 at random places for each bucket."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    places = np.argsort(rng.random((BUCKETS, SIZE)), axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice([-1.0, 1.0], (BUCKETS, NONZERO)).astype(np.float32), 1)
    return vectors


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and runs of marks in reading order, and each text's first."""
    words, marks = words_of(texts, ALNUM), words_of(texts, MARKS)
    order = np.argsort(np.concatenate([words.starts, marks.starts]), kind="stable")
    hashes = np.concatenate([words.hashes, marks.hashes])[order]
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), words.bounds + marks.bounds


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vector of each bucket from the neighbours of all its words in the corpus, scaled to length 1."""
    names = [f"v{i}" for i in range(SIZE)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, SIZE))
        for batch in batches:
            texts = byte_rows(batch, text)
            for start, stop in slices(texts):
                tokens, bounds = tokens_of(texts[start:stop])
                owner = np.repeat(np.arange(stop - start), np.diff(bounds))
                near = np.zeros((len(tokens), SIZE), np.float32)
                for step in range(1, REACH + 1):
                    same = (owner[step:] == owner[:-step])[:, None]
                    near[step:] += index[tokens[:-step]] * same
                    near[:-step] += index[tokens[step:]] * same
                for i in range(SIZE):
                    total[:, i] += np.bincount(tokens, near[:, i], BUCKETS)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(total[seen, i]) for i in range(SIZE))], ["bucket", *names])

    sums = (docs.select(text).mapInArrow(gather, "bucket long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[sums["bucket"]] = sums[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text and the logarithm of its length; zeros without words."""
    tokens, bounds = tokens_of(texts)
    counts = np.diff(bounds)
    pooled = np.zeros((len(texts), SIZE + 1))
    full = np.flatnonzero(counts)
    if len(full):
        pooled[full, :SIZE] = np.add.reduceat(vectors[tokens], bounds[full], axis=0) / counts[full, None]
        pooled[full, SIZE] = np.log1p(counts[full]) / 10
    return pooled


@dataclass
class Network:
    """Two layers with standardised inputs; the temperature divides the logit."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.centre) / self.scale @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def _loss(logit: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logit) - y * logit))


def train(x: np.ndarray, y: np.ndarray, steps: int = 1500, batch: int = 512) -> Network:
    """Fit on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(11)
    if len(x) < 10:
        x, y = np.zeros((10, SIZE + 1)), np.full(10, y.mean() if len(y) else 0.5)
    order = rng.permutation(len(x))
    kept, rest = order[len(x) // 5:], order[: len(x) // 5]
    net = Network(x[kept].mean(axis=0), x[kept].std(axis=0) + 1e-3, rng.normal(0, 0.2, (SIZE + 1, HIDDEN)),
                  np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
    weights = [net.first, net.first_bias, net.second, net.second_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.choice(kept, min(batch, len(kept)))
        inputs = (x[rows] - net.centre) / net.scale
        hidden = np.tanh(inputs @ net.first + net.first_bias)
        slope = (1 / (1 + np.exp(-(hidden @ net.second + net.second_bias[0]))) - y[rows]) / len(rows)
        back = slope[:, None] * net.second * (1 - hidden**2)
        for w, g, m, s in zip(weights, [inputs.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)],
                              mean, square):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    logit = net.logit(x[rest])
    net.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(logit / t, y[rest])))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted) for each whole text; null and blank texts get the score of an empty one.

    Labels of the held-out fold are never read.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs, text))

    def pooled(batch: pa.RecordBatch) -> np.ndarray:
        texts = byte_rows(batch, batch.schema.names[1])
        return np.concatenate([pool(texts[a:b], vectors.value) for a, b in slices(texts)] or [np.zeros((0, SIZE + 1))])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pooled(batch).tolist(), pa.list_(pa.float64()))], ["label", "x"])

    held = fold(F.col(key), FOLDS) == HELD_OUT
    sample = (training_texts(docs, labels, "quality", held, SAMPLE_ROWS, key=key, text=text)
              .mapInArrow(examples, "label double, x array<double>").toPandas())
    net = context.broadcast(train(np.array(sample["x"].tolist()).reshape(-1, SIZE + 1), sample["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.value.score(pooled(batch)))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(key, text).mapInArrow(score, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), (fold(F.col("key"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
