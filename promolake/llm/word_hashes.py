"""Vectorised words: 64-bit hashes of all words of many texts, without a Python string per word.

A word is a maximal run of word bytes. Its hash is a polynomial over random
byte codes, taken from one running sum over the buffer, then mixed. Equal
words have equal hashes wherever they stand; two different words of a corpus
share one with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Everything but white space of ASCII.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
# ASCII letters and digits, and all bytes of non-ASCII characters (after lower-casing).
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

SEGMENT = 1 << 20
_CODES = np.random.default_rng(20240101).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    np.multiply.accumulate(np.full(n - 1, base, np.uint64), out=out[1:])
    return out


_UP = _powers(_BASE, SEGMENT + 1)
_DOWN = _powers(_INVERSE, SEGMENT + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class StringNames:
    """Fingerprints of the strings in a buffer of a segment at most, by start and length."""

    def __init__(self, buffer: np.ndarray):
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_CODES[buffer] * _UP[: len(buffer)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * _DOWN[starts] + lengths.astype(np.uint64))

    def everywhere(self, length: int) -> np.ndarray:
        """Of all strings of one length, by their start."""
        sums = self.sums[length:] - self.sums[:-length]
        return mix(sums * _DOWN[: len(sums)] + np.uint64(length))


@dataclass
class Words:
    """Hash and start byte of each word, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i]:bounds[i + 1]


def _segment(buffer: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_CODES[buffer] * _UP[: len(buffer)], out=sums[1:])
    # The length enters the hash, so that no word equals another's tail of zero terms.
    return mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64)), starts


def words_of(texts: list[bytes], word_bytes: np.ndarray) -> Words:
    """Words of every text after lower-casing A-Z; words never cross texts."""
    joined = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = word_bytes[joined]
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + SEGMENT, len(joined))
        if end < len(joined):  # cut between words; a word beyond a whole segment is cut at its end
            gaps = np.flatnonzero(~inside[at:end])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        if end - at == SEGMENT and inside[end - 1] and inside[end]:
            stop = end + int(np.argmin(inside[end:]))
            first = at
            hashes.append(_long_word(joined[first:stop]))
            starts.append(np.array([first]))
            at = stop
            continue
        found, where = _segment(joined[at:end], inside[at:end])
        hashes.append(found)
        starts.append(where + at)
        at = end
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
    where = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
                 where, np.searchsorted(where, offsets))


def _long_word(word: np.ndarray) -> np.ndarray:
    """Hash of one word that is longer than a segment."""
    total = np.uint64(len(word))
    with np.errstate(over="ignore"):
        for at in range(0, len(word), SEGMENT):
            part = word[at:at + SEGMENT]
            total = mix(np.array([total]))[0] + (_CODES[part] * _UP[: len(part)]).sum(dtype=np.uint64)
    return mix(np.array([total], np.uint64))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def stems_of(texts: list[bytes], words: Words, word_bytes: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of each word's first bytes, for each of a few lengths; a shorter word gives its own."""
    joined = np.concatenate([LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)], np.full(max(lengths), 10, np.uint8)])
    total, inside, found = np.zeros(len(words.starts), np.uint64), np.ones(len(words.starts), bool), []
    for at in range(max(lengths)):
        letters = joined[words.starts + at]
        inside &= word_bytes[letters]
        total = total * np.uint64(_BASE) + np.where(inside, _CODES[letters], np.uint64(0))
        if at + 1 in lengths:
            found.append(mix(total + np.uint64(at)))
    return found
