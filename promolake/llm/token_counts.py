"""Token counts by a two-tier lookup on the map side.

The vocabulary joins no piece over a word start, so a text's count is the sum
over its pre-tokens (a run of blanks with the word after it). Lengths of
frequent pre-tokens are broadcast as one compact table; each worker encodes
the rest with the library and keeps the lengths in a bounded cache. What is
frequent is found over the whole corpus, from a short list of each task. Both
tiers only save time: every pre-token of every text is counted where it stands.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.texts import byte_rows

MARK = "▁"  # how the vocabulary writes a blank
PRE_TOKEN = re.compile(" +[^ ]*")
COUNTED = 400_000        # pre-tokens that a task counts at once; beyond that it forgets the rarer half
SUMMARY_SIZE = 20_000    # pre-tokens that a task reports as frequent
TABLE_SIZE = 50_000      # entries of the broadcast table
CACHE_SIZE = 500_000     # lengths that a worker keeps
CACHED_CHARS = 64        # longer pre-tokens are encoded anew each time


def pre_tokens(text: str) -> list[str]:
    """The text cut before each run of blanks; the library puts one blank before a text."""
    return PRE_TOKEN.findall(" " + text.replace(MARK, " ")) if text else []


def splits_at_blanks(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a blank after another character."""
    return not any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size()))


class Lengths(dict):
    """Token count by pre-token; a miss asks the library."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.room = CACHE_SIZE

    def __missing__(self, piece: str) -> int:
        # The library adds the first blank itself, but to no empty text.
        count = len(self.processor.encode(piece[1:])) if len(piece) > 1 else 1
        if self.room > 0 and len(piece) <= CACHED_CHARS:
            self[piece] = count
            self.room -= 1
        return count


_LENGTHS: dict[str, Lengths] = {}  # of this worker, by the digest of the model


def frequent_pieces(df: DataFrame, text: str) -> list[str]:
    """The most frequent pre-tokens of the whole corpus, merged from one bounded summary a task."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in byte_rows(batch, text):
                counts.update(pre_tokens(value.decode()))
                if len(counts) > COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED // 2)))
        top = [(piece, n) for piece, n in counts.most_common(SUMMARY_SIZE) if len(piece) <= CACHED_CHARS]
        yield pa.RecordBatch.from_arrays([pa.array([piece for piece, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    merged = df.select(text).mapInArrow(summarise, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in merged.orderBy(F.desc("n"), "piece").limit(TABLE_SIZE).collect()]


def frequent_lengths(df: DataFrame, text: str, model: bytes) -> dict[str, int]:
    lengths = Lengths(model, {})
    return {piece: lengths[piece] for piece in frequent_pieces(df, text)}


def count_tokens(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for each row, as the library would count the whole text.

    A null text counts as empty and has no tokens. Repeated rows each give a
    row; other columns are left behind.
    """
    if not splits_at_blanks(sentencepiece.SentencePieceProcessor(model_proto=model)):
        raise ValueError("this vocabulary has pieces that span words")
    shared = df.sparkSession.sparkContext.broadcast((model, frequent_lengths(df, text, model)))

    name = hashlib.sha256(model).hexdigest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _LENGTHS.get(name)
        if lengths is None:
            _LENGTHS.clear()
            lengths = _LENGTHS[name] = Lengths(*shared.value)
        look_up = lengths.__getitem__
        for batch in batches:
            texts = byte_rows(batch, text)
            tokens = [sum(map(look_up, pre_tokens(value.decode()))) for value in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    kind = df.schema[key].dataType.simpleString()
    counted = df.select(key, text).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
