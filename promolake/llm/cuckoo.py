"""Cuckoo filter over numpy: may a key be among those put in? Keys can be taken out again."""

from __future__ import annotations

import numpy as np

from promolake.llm.word_hashes import mix

SLOTS = 4       # marks in a bucket
MOST_MOVES = 500
FIRST_BUCKETS = 64


class Full(Exception):
    """No free slot could be made for some keys."""


class CuckooFilter:
    """16-bit marks of 64-bit key fingerprints, each in one of two buckets that the mark and either bucket tell."""

    def __init__(self, buckets: int = FIRST_BUCKETS, data: bytes | None = None):
        self.slots = np.zeros((buckets, SLOTS), np.uint16) if data is None else np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(names >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        bucket = (names & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return mark, bucket, self._other(bucket, mark)

    def holds(self, names: np.ndarray) -> np.ndarray:
        """True for every key put in, and for about one in 8,000 others."""
        mark, one, other = self._find(names)
        return (self.slots[one] == mark[:, None]).any(axis=1) | (self.slots[other] == mark[:, None]).any(axis=1)

    def _swap(self, bucket: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Replace one mark ``old`` by ``new`` in each bucket where there is one; gives which were replaced."""
        done = np.zeros(len(bucket), bool)
        for slot in range(SLOTS):
            open_ = np.flatnonzero(~done & (self.slots[bucket, slot] == old))
            here = open_[np.unique(bucket[open_], return_index=True)[1]]  # one key a bucket at a time
            self.slots[bucket[here], slot] = new[here]
            done[here] = True
        return done

    def add(self, names: np.ndarray) -> None:
        """Put keys in, each once more than before; raises ``Full`` if they do not fit."""
        mark, bucket, other = self._find(names)
        left = ~self._swap(bucket, np.zeros_like(mark), mark)
        mark, bucket = mark[left], other[left]
        for move in range(MOST_MOVES):
            left = ~self._swap(bucket, np.zeros_like(mark), mark)
            mark, bucket = mark[left], bucket[left]
            if not len(mark):
                return
            # One key of each full bucket takes the slot of another, which goes to its second bucket.
            first = np.unique(bucket, return_index=True)[1]
            slot = (move + bucket[first]) % SLOTS
            out = self.slots[bucket[first], slot].copy()
            self.slots[bucket[first], slot] = mark[first]
            mark[first] = out
            bucket[first] = self._other(bucket[first], out)
        raise Full

    def remove(self, names: np.ndarray) -> None:
        """Take out keys that were put in."""
        mark, bucket, other = self._find(names)
        while len(mark):
            done = self._swap(bucket, mark, np.zeros_like(mark))
            done[~done] = self._swap(other[~done], mark[~done], np.zeros_like(mark[~done]))
            if not done.any():
                raise KeyError("a key to be taken out was never put in")
            mark, bucket, other = mark[~done], bucket[~done], other[~done]


def filter_of(names: np.ndarray) -> CuckooFilter:
    """A filter that holds the keys and has room for as many again at least."""
    buckets = FIRST_BUCKETS
    while buckets * SLOTS < 2 * len(names):
        buckets *= 2
    while True:
        made = CuckooFilter(buckets)
        try:
            made.add(names)
            return made
        except Full:
            buckets *= 2
