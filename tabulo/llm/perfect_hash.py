"""A minimal perfect hash: every key of a fixed set gets its own number below the set's size.

Keys are hashed into a field of bits. Those alone at their bit are done; the others go on to the
next, smaller field. A key's number is how many bits are set before its own. Other words may land on
a set bit too, so the keys are stored in the order of their numbers and compared.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import xxhash

# Bits in a field for each key that is left: more need fewer fields.
ROOM = 1.5


def _positions(hashes: np.ndarray, field: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (field + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers `keys`, which must all be different."""

    def __init__(self, keys: list[bytes]):
        for self.seed in count():
            left = hashes = self._hashes(keys)
            if len(np.unique(hashes)) == len(keys):
                break
        fields = []
        while len(left):
            size = int(ROOM * len(left)) + 1
            at = _positions(left, len(fields), size)
            alone = np.bincount(at, minlength=size) == 1
            fields.append(alone)
            left = left[~alone[at]]
        self.sizes = [len(f) for f in fields]
        self.bits = np.packbits(np.concatenate([np.zeros(0, bool), *fields]))
        self.keys: list[bytes] = [b""] * len(keys)
        for number, key in zip(self._numbers(hashes).tolist(), keys):
            self.keys[number] = key

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        seed = self.seed
        return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for those on no set bit."""
        bits = np.unpackbits(self.bits, count=sum(self.sizes)).astype(bool)
        before = np.cumsum(bits) - bits
        out, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for field, size in enumerate(self.sizes):
            at = start + _positions(hashes[left], field, size)
            out[left[bits[at]]] = before[at[bits[at]]]
            left, start = left[~bits[at]], start + size
        return out

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for words that are no key."""
        keys = self.keys
        found = self._numbers(self._hashes(words)).tolist()
        return np.array([n if n >= 0 and keys[n] == w else -1 for n, w in zip(found, words)], dtype=np.int64)
