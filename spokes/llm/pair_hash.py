"""A minimal perfect hash of integer keys, built bucket by bucket.

Every bucket has a row of bit arrays. A key that is alone at its place in the
first array sets the bit there; keys that meet go on to the next array. The
number of bits set before a key's own bit is its slot, so n keys fill n slots.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Places in a bit array for each key that is still to be placed.
SPREAD = 2
_LEVEL = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * _LEVEL % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_bucket(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The sizes of a bucket's bit arrays, their 64-bit words, and the distinct ``keys`` in the order of their slots."""
    sizes, words, placed = [], [np.zeros(0, np.uint64)], [keys[:0]]
    while len(keys):
        size = 64 * -(-SPREAD * len(keys) // 64)
        at = _places(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, bool)
        bits[at[alone]] = True
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        placed.append(keys[alone][np.argsort(at[alone])])
        sizes.append(size)
        keys = keys[~alone]
    return sizes, np.concatenate(words), np.concatenate(placed)


class PairHash:
    """The slots of all keys of several buckets; ``buckets`` holds what ``build_bucket`` gave for each number."""

    def __init__(self, buckets: dict[int, tuple[Sequence[int], np.ndarray, np.ndarray]], n_buckets: int):
        depth = max((len(sizes) for sizes, *_ in buckets.values()), default=0)
        self.sizes, self.starts = np.zeros((n_buckets, depth), np.int64), np.zeros((n_buckets, depth), np.int64)
        start = 0
        for number, (sizes, *_) in buckets.items():
            self.sizes[number, :len(sizes)] = sizes
            self.starts[number, :len(sizes)] = start + np.cumsum([0, *sizes])[:-1]
            start += sum(sizes)
        self.words = np.concatenate([np.zeros(0, np.uint64), *(words for _, words, _ in buckets.values())])
        self.keys = np.concatenate([np.zeros(0, np.int64), *(keys for *_, keys in buckets.values())])
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def slots(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for keys that are not in the table."""
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            sizes = self.sizes[buckets[open_keys], level]
            open_keys, sizes = open_keys[sizes > 0], sizes[sizes > 0]
            at = self.starts[buckets[open_keys], level] + _places(keys[open_keys], level, sizes)
            words, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = (words & bit) != 0
            lower = np.bitwise_count(words[here] & (bit[here] - np.uint64(1)))
            found[open_keys[here]] = self.before[at[here] >> 6] + lower
            open_keys = open_keys[~here]
        found[(found >= 0) & (self.keys[found] != keys)] = -1
        return found
