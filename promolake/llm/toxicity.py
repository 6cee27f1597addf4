"""Toxicity by multiple-instance learning.

Only documents have labels, but one sentence makes a document toxic. Each
sentence gets a probability from its words, and a document's is the noisy-or
of its sentences': 1 - prod(1 - p). Training through that formula from
document labels teaches which words matter, and the sentence probabilities
then show where the offence stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.labelled import fold, training_texts
from promolake.llm.texts import byte_rows, settled, slices
from promolake.llm.word_hashes import ALNUM, stems_of, words_of

SAMPLE_ROWS = 12_000    # labelled documents to learn from
BUCKET_BITS = 18        # word weights, by hash
STEMS = (4, 6)          # bytes of word beginnings that have weights too, for words not seen in training
SIGNAL = 4.0            # standard errors by which a word must be commoner in toxic documents to get a weight
EPOCHS = 200
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3

STOPS = np.zeros(256, bool)
STOPS[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Buckets of each word and its stems, with the first word of each sentence, and the first sentence of each text."""

    words: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray  # first and last word's start in the text's bytes


def sentences_of(texts: list[bytes]) -> Sentences:
    words = words_of(texts, ALNUM)
    hashes = np.stack([words.hashes, *stems_of(texts, words, ALNUM, STEMS)], 1)
    buckets = (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
    ended = np.cumsum(STOPS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)], dtype=np.int32)[words.starts]
    firsts = np.flatnonzero(np.diff(ended, prepend=-1))
    bounds = np.searchsorted(firsts, words.bounds)
    lasts = np.append(firsts[1:], len(buckets)) - 1
    offsets = np.repeat(np.cumsum([0] + [len(t) + 1 for t in texts[:-1]]), np.diff(bounds))
    spans = np.stack([words.starts[firsts] - offsets, words.starts[lasts] - offsets], 1) if len(firsts) else np.zeros((0, 2), np.int64)
    return Sentences(buckets, firsts, bounds, spans)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i; an empty range has 0."""
    totals = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return totals[bounds[1:]] - totals[bounds[:-1]]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def logits(self, found: Sentences) -> np.ndarray:
        return _sums(self.weights[found.words].sum(axis=1), np.append(found.firsts, len(found.words))) + self.bias

    def score(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each text by noisy-or, and of each sentence."""
        logits = np.clip(self.logits(found), -30, 30)
        return -np.expm1(-_sums(np.logaddexp(0, logits), found.bounds)), 1 / (1 + np.exp(-logits))


def _owners(found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """The text of each sentence and the sentence of each word."""
    counts = np.diff(np.append(found.firsts, len(found.words)))
    return np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds)), np.repeat(np.arange(len(counts)), counts)


def word_counts(sample: DataFrame) -> np.ndarray:
    """How many clean and toxic texts hold words of each bucket; the last column counts the texts."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            labels, texts = batch.column(0).to_numpy() > 0, byte_rows(batch)
            seen[:, size] += np.bincount(labels, minlength=2)
            for start, stop in slices(texts):
                found = sentences_of(texts[start:stop])
                document, sentence = _owners(found)
                pairs = np.unique(document[sentence][:, None] * size + found.words)
                for side in (0, 1):
                    seen[side, :size] += np.bincount(pairs[labels[start + pairs // size] == side] % size, minlength=size)
        side, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(bucket), pa.array(seen[side, bucket])], ["side", "bucket", "n"])

    counts = (sample.mapInArrow(count, "side long, bucket long, n long")
              .groupBy("side", "bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros((2, size + 1))
    seen[counts["side"], counts["bucket"]] = counts["n"]
    return seen


def telling_words(seen: np.ndarray) -> np.ndarray:
    """For each bucket, whether its words are clearly commoner in toxic texts."""
    (clean, toxic), seen = seen[:, -1], seen[:, :-1]
    share = (seen.sum(axis=0) + 1) / (clean + toxic + 2)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    return seen[1] / toxic - seen[0] / clean > SIGNAL * error


def bags(sample: DataFrame, known: np.ndarray) -> pa.Table:
    """(label, sentences, sentence, word) of each text: its number of sentences, and where its known words stand."""
    shared = sample.sparkSession.sparkContext.broadcast(known)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_rows(batch)
            for start, stop in slices(texts):
                found = sentences_of(texts[start:stop])
                document, sentence = _owners(found)
                word, column = np.nonzero(shared.value[found.words])
                ends = np.searchsorted(document[sentence[word]], np.arange(stop - start + 1)).astype(np.int32)
                places = sentence[word] - found.bounds[document[sentence[word]]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(np.diff(found.bounds).astype(np.int64)),
                     *(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                       for values in (places, found.words[word, column]))], ["label", "sentences", "sentence", "word"])

    return sample.mapInArrow(reduce, "label double, sentences long, sentence array<int>, word array<int>").toArrow()


def train(sample: DataFrame) -> Model:
    """Fit word weights to the labels (0 or 1) of whole texts through the noisy-or, with Adam on all texts at once.

    Tasks read the texts; only places of telling words come to the driver.
    """
    weights, seen = np.zeros(1 << BUCKET_BITS, np.float32), word_counts(sample)
    if not seen[:, -1].all():
        return Model(weights, 0.0 if seen[1, -1] else -10.0)
    table = bags(sample, telling_words(seen)).combine_chunks()
    labels, texts = table["label"].to_numpy(), len(table)
    bounds = np.concatenate(([0], np.cumsum(table["sentences"].to_numpy())))
    n, document = int(bounds[-1]), np.repeat(np.arange(texts), np.diff(bounds))
    sentence = pc.list_flatten(table["sentence"]).to_numpy() + np.repeat(bounds[:-1], pc.list_value_length(table["sentence"]).to_numpy())
    words = pc.list_flatten(table["word"]).to_numpy()
    vocabulary, words = np.unique(words, return_inverse=True)
    parameters = np.zeros(len(vocabulary) + 1)  # the last is the bias
    parameters[-1] = -6.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, EPOCHS + 1):
        logits = np.clip(np.bincount(sentence, parameters[words], n) + parameters[-1], -30, 30)
        clean = _sums(np.logaddexp(0, logits), bounds)  # -log of the chance that no sentence is toxic
        pull = np.where(labels > 0, -np.exp(-clean) / np.maximum(-np.expm1(-clean), 1e-6), 1.0)
        slope = pull[document] / (1 + np.exp(-logits)) / texts
        gradient = np.append(np.bincount(words, slope[sentence], len(vocabulary)), slope.sum())
        gradient[:-1] += 1e-4 * parameters[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights[vocabulary] = parameters[:-1]
    return Model(weights, float(parameters[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted, sentences) for each whole text.

    ``sentences`` lists the offending ones with the byte places of their first
    and last word and their probability; a toxic text has one at least. Null
    and wordless texts score 0. Rows that share an id are scored each; other
    columns are left behind.
    Labels of the held-out fold are never read.
    """
    held = fold(F.col(key), FOLDS) == HELD_OUT
    sample = settled(training_texts(docs, labels, "toxic", held, SAMPLE_ROWS, key=key, text=text), "toxicity-sample")
    model = train(sample)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sentence = pa.struct([("start", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores, places = byte_rows(batch, text), [], []
            for start, stop in slices(texts):
                found = sentences_of(texts[start:stop])
                whole, parts = shared.value.score(found)
                scores += whole.tolist()
                for p, a, b in zip(whole, found.bounds[:-1], found.bounds[1:]):
                    # Several weak sentences may add up; then the worst of them is listed.
                    worst = np.flatnonzero(parts[a:b] >= min(THRESHOLD, parts[a:b].max())) + a if p >= THRESHOLD and b > a else []
                    places.append([{"start": int(found.spans[i, 0]), "last_word": int(found.spans[i, 1]),
                                    "score": float(parts[i])} for i in worst])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(places, pa.list_(sentence))], ["key", "score", "sentences"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(key, text).mapInArrow(
        score, f"key {kind}, score double, sentences array<struct<start:long,last_word:long,score:double>>")
    return scored.select(F.col("key").alias(key), (fold(F.col("key"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
