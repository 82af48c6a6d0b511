"""A minimal perfect hash over byte strings, with vectorised construction and lookup."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galewatch.llm.arrays import splitmix64
from galewatch.llm.words import hash_strings


class PerfectHashIndex:
    """Looks up the index of a string among `n` distinct keys, using a table of exactly `n` slots.

    Based on Limasset et al. (2017). Each level is a bit array in which a key sets the bit at its
    hash unless it collides with another key; colliding keys are retried on the next level. A key's
    slot is the rank of its bit, i.e. the number of set bits before it.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys must be distinct")
        self._keys = keys
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = hashes
        while len(pending):
            num_bits = 64 * (len(pending) // 32 + 1)
            bit_positions = _hash_to_slots(pending, len(self._levels), num_bits)
            is_unique = np.bincount(bit_positions, minlength=num_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (words, len(keys) - len(pending) + np.cumsum(popcounts) - popcounts)
            )
            pending = pending[~is_unique[bit_positions]]
        self._position_by_slot = np.argsort(self.slots(hashes))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's unique slot from 0 to n - 1. Unknown hashes get an arbitrary slot."""
        slots = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word, bit = np.divmod(
                _hash_to_slots(hashes[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word] << (63 - bit).astype(np.uint64)
            hit = prefix_bits >> np.uint64(63) == 1
            slots[pending[hit]] = (
                rank_offsets[word[hit]] + np.bitwise_count(prefix_bits[hit]) - 1
            )
            pending = pending[~hit]
        return slots

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index among the keys, or -1. Matches are verified byte for byte."""
        candidates = self._position_by_slot[self.slots(hash_strings(strings))]
        is_match = pc.equal(self._keys.take(candidates), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, candidates, -1)


def _hash_to_slots(hashes: np.ndarray, level: int, num_slots: int) -> np.ndarray:
    return (splitmix64(hashes + np.uint64(level)) % np.uint64(num_slots)).astype(
        np.int64
    )
