"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that can end its
encoding. Storing that token for each prefix gives the encoding of any prefix
by walking back, lets bytes be appended without starting over, and lets an
edit in the middle keep everything before it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.texts import byte_rows, slices

# How the vocabularies cut a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_SIZE = 400_000  # encoded pieces that a worker keeps
CACHED_CHARS = 64     # longer pieces are encoded anew each time
STEM_BYTES = 8         # pieces that begin alike share the work on so many bytes
STEM_CACHE_SIZE = 100_000
PAIR_CACHE_SIZE = 1_000_000  # token pairs whose verdict a worker keeps


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id from a rank file: base64 and number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Vocabulary:
    """Tokens with their merge order, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._right: dict[bytes, list[tuple[bytes, float]]] = {}
        self._left: dict[bytes, list[tuple[bytes, float]]] = {}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for a byte or a token no merges reach."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 40:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Tokens at one end while this one is being merged, each with the rank at which it is used up."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            until, halves = self.ranks[token], self.halves(token)
            if halves is None:
                return found
            token = halves[side]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two tokens apart when they stand side by side.

        They stay apart unless some token at the end of ``left`` and one at
        the start of ``right`` would merge before either is used up by its own
        side; of equal merges the leftmost comes first.
        """
        if left not in self._right:
            self._right[left] = self._edge(left, 1)
        if right not in self._left:
            self._left[right] = self._edge(right, 0)
        for a, a_until in self._right[left]:
            for b, b_until in self._left[right]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def ends(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can end a prefix whose rest ends with ``before`` (empty: has no rest)."""
        known = self.reachable(token) and (not before or self.fits(before, token))
        if len(self.pairs) < PAIR_CACHE_SIZE:
            self.pairs[before, token] = known
        return known

    def reachable(self, token: bytes) -> bool:
        return len(token) == 1 or self.halves(token) is not None


class Prefixes:
    """A piece with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [b""]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; what is stored for its prefixes stays valid.

        Only one token can end a prefix, so candidates may be tried in any
        order: first those that start where the prefix before it is cut, which
        is nearly always right, then all others.
        """
        vocabulary, last = self.vocabulary, self.last
        at = len(self.piece)
        piece = self.piece = self.piece + more
        ranks, pairs, ends = vocabulary.ranks, vocabulary.pairs, vocabulary.ends
        for end in range(at + 1, len(piece) + 1):
            start = end - 1
            while True:
                token = piece[start:end]
                if token in ranks:
                    fits = pairs.get((last[start], token))
                    if fits or fits is None and ends(last[start], token):
                        break
                if not start:
                    for start in range(max(0, end - vocabulary.longest), end):
                        token = piece[start:end]
                        if token in ranks:
                            fits = pairs.get((last[start], token))
                            if fits or fits is None and ends(last[start], token):
                                break
                    break
                start -= len(last[start])
            last.append(token)

    def edit(self, start: int, stop: int, new: bytes) -> None:
        """Replace bytes start:stop; only prefixes beyond ``start`` are encoded anew."""
        rest = new + self.piece[stop:]
        self.piece = self.piece[:start]
        del self.last[start + 1:]
        self.append(rest)

    def copy(self) -> Prefixes:
        other = Prefixes(self.vocabulary)
        other.piece, other.last = self.piece, self.last.copy()
        return other

    def tokens(self) -> list[int]:
        out, end = [], len(self.piece)
        while end:
            token = self.last[end]
            out.append(self.vocabulary.ranks[token])
            end -= len(token)
        return out[::-1]


class Cache(dict):
    """Results of ``work`` by short string, up to a bound; a miss is worked out."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key: str):
        value = self.work(key)
        if len(key) <= CACHED_CHARS and len(self) < CACHE_SIZE:
            self[key] = value
        return value


# A blank between white space: only there does the split look beyond a blank.
INNER_BLANK = re.compile(r"\s (?:\s|\Z)")


class Codec:
    """Encodes whole texts to decimal ids joined by blanks, and decodes them."""

    def __init__(self, data: bytes, pattern: str = SPLIT):
        self.vocabulary = Vocabulary(read_ranks(data))
        self.split = regex.compile(pattern).findall
        self.names = {str(rank): token for token, rank in self.vocabulary.ranks.items()}
        self.stems: dict[bytes, Prefixes] = {}  # encoded beginnings, to which the rest of a piece is appended
        self.pieces = Cache(self._piece)
        self.words = Cache(lambda word: self._cut(" " + word))

    def _piece(self, piece: str) -> str:
        raw = piece.encode()
        whole = self.vocabulary.ranks.get(raw)
        if whole is not None:
            return str(whole)
        stem = raw[:STEM_BYTES]
        known = self.stems.get(stem)
        if known is None:
            known = Prefixes(self.vocabulary, stem)
            if len(self.stems) < STEM_CACHE_SIZE:
                self.stems[stem] = known
        prefixes = known.copy()
        prefixes.append(raw[STEM_BYTES:])
        return " ".join(map(str, prefixes.tokens()))

    def _cut(self, text: str) -> str:
        return " ".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> str:
        """Ids of the whole text.

        No piece goes on over a blank after a word, so the split may as well
        be made word by word, and most words are known.
        """
        if INNER_BLANK.search(text):
            return self._cut(text)
        first, *words = text.split(" ")
        ids = map(self.words.__getitem__, words)
        return " ".join([self._cut(first), *ids] if first else ids)

    def decode(self, ids: list[str]) -> bytes:
        return b"".join(map(self.names.__getitem__, ids))


class Shipped:
    """A rank file on its way to the workers, where it arrives as a codec."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return Codec, (self.data,)


def encode_texts(df: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Encode each whole text and decode the ids again.

    Gives (key, n_tokens, ids_sha256, decoded_sha256) and, if asked, the ids
    themselves as ``ids`` array<int>. A null text is encoded as an empty one.
    """
    # As a broadcast, a worker keeps the codec and all it has learned from task to task and drops it with the next job.
    shared = df.sparkSession.sparkContext.broadcast(Shipped(rank_file))
    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            texts = byte_rows(batch, text)
            # Ids take many times the room of their text, so few texts are held at once.
            for start, stop in slices(texts):
                counts, ids_sha, back_sha, all_ids = [], [], [], []
                for value in texts[start:stop]:
                    joined = codec.encode(value.decode())
                    ids = joined.split()
                    counts.append(len(ids))
                    ids_sha.append(sha(joined.encode()))
                    back_sha.append(sha(codec.decode(ids)))
                    if with_ids:
                        all_ids.append(np.fromiter(map(int, ids), np.int32, len(ids)))
                columns = [batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                           pa.array(back_sha, pa.string())]
                names = ["key", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), np.concatenate(all_ids)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    out = df.select(key, text).mapInArrow(encode, schema)
    return out.select(F.col("key").alias(key), *out.columns[1:])
