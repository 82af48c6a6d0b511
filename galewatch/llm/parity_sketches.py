"""Shingle sets, parity sketches and exact Jaccard verification.

A parity sketch XORs every shingle into one of its positions, so shingles that two sets share
cancel out. The Hamming distance between two sketches is therefore a lower bound on the size of
the sets' symmetric difference. The join uses sketches whose positions are 64-bit words; the
prefilter before exact verification uses one bit per position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from galewatch.llm.arrays import Ragged, splitmix64, run_start_mask
from galewatch.llm.words import LOWERCASE_TABLE, ngram_hashes, split_words

# A sketch has more than this many parts per allowed difference, so a set can use its rarest parts.
PARTS_PER_DIFFERENCE = 3

# The band in which each shingle has its own part.
_FINEST_BAND = 64


class Sketches(NamedTuple):
    """One row per set and size band: set index, maximum differing parts, and part keys."""

    owners: np.ndarray
    allowances: np.ndarray
    keys: Ragged


@dataclass(frozen=True)
class JaccardRule:
    """Matches texts whose `width`-word shingle sets have at least `percent` Jaccard similarity."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100"
            )

    def shingles(self, texts: list[bytes]) -> Ragged:
        """Return sorted distinct shingle hashes per text, padding short non-empty texts to `width`."""
        words = split_words(texts, LOWERCASE_TABLE).hashes()
        pad_sizes = np.where(words.sizes > 0, self.width - words.sizes, 0).clip(min=0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
        hashes = ngram_hashes(
            Ragged.of_sizes(padded, words.sizes + pad_sizes), self.width
        )
        for row in range(len(hashes)):
            hashes[row].sort()
        return hashes.where(_row_run_start_mask(hashes))

    def allows(self, difference, size_a, size_b):
        """Return whether sets of these sizes match, given their symmetric difference size."""
        return difference * (100 + self.percent) <= (100 - self.percent) * (
            size_a + size_b
        )

    def sketches(self, sets: Ragged) -> Sketches:
        """Return each set's non-empty sketch parts for every band that could contain a match.

        Band `b` has 2^b parts, and a pair is joined in the band of its smaller set. Matching sets
        differ in at most the allowed number of parts. If neither has more non-empty parts than
        that, they may agree only on empty parts, so such sets are also added to the finest band.
        """
        max_diffs = self._largest_difference(sets.sizes)
        max_band = self._band(sets.sizes)
        min_band = self._band(-(-sets.sizes * self.percent // 100))
        band_ranges = Ragged.of_sizes(
            np.empty((max_band - min_band + 1).sum()), max_band - min_band + 1
        )
        set_ids = band_ranges.owners
        bands = min_band[band_ranges.owners] + band_ranges.places
        max_part_diffs = np.minimum(
            max_diffs[set_ids], (2**bands - 1) // PARTS_PER_DIFFERENCE
        )
        keys = _compute_part_keys(sets.take(set_ids), bands)

        sparse_ids = np.unique(set_ids[keys.sizes <= max_part_diffs])
        finest_keys = _compute_part_keys(
            sets.take(sparse_ids), np.full(len(sparse_ids), _FINEST_BAND)
        )
        return Sketches(
            np.r_[set_ids, sparse_ids],
            np.r_[max_part_diffs, max_diffs[sparse_ids]],
            Ragged.of_sizes(
                np.r_[keys.values, finest_keys.values],
                np.r_[keys.sizes, finest_keys.sizes],
            ),
        )

    def _largest_difference(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _band(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(PARTS_PER_DIFFERENCE * self._largest_difference(sizes))[
            1
        ].astype(np.int64)


class TileComparison:
    """Compares sets before `split_index` with the rest, or with each other if none remain."""

    def __init__(self, rule: JaccardRule, sets: Ragged, split_index: int):
        self._rule, self._split = rule, split_index
        self._sizes = sets.sizes
        self._bits = compute_parity_sketches(sets)
        distinct, shingle_ids = np.unique(sets.values, return_inverse=True)
        self._numbered = sets.holding(shingle_ids)
        self._marked = np.zeros(len(distinct), np.int32)

    def joining_links(self, labels: np.ndarray) -> Iterator[tuple]:
        """Yield label pairs connected by a match, skipping sets already in the same component."""
        labels = labels.copy()
        for row, candidates in self._turns():
            matched_labels = np.unique(
                labels[self._linked(row, candidates[labels[candidates] != labels[row]])]
            )
            if len(matched_labels):
                yield from ((labels[row], label) for label in matched_labels)
                labels[np.isin(labels, matched_labels)] = labels[row]

    def link_weights(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of each set's matches."""
        totals = np.zeros_like(weights)
        for row, candidates in self._turns():
            matches = self._linked(row, candidates)
            totals[row] += weights[matches].sum()
            totals[matches] += weights[row]
        return totals

    def _turns(self) -> Iterator[tuple[int, np.ndarray]]:
        num_sets = len(self._sizes)
        for row in range(self._split):
            yield row, np.arange(
                self._split if self._split < num_sets else row + 1, num_sets
            )

    def _linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = self._rule.allows
        sizes = self._sizes
        bits = self._bits
        distance = np.bitwise_count(bits[candidates] ^ bits[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[is_match(distance, sizes[row], sizes[candidates])]
        if not len(candidates):
            return candidates
        self._marked[self._numbered[row]] = 1
        candidate_sets = self._numbered.take(candidates)
        overlap = candidate_sets.holding(self._marked[candidate_sets.values]).sums()
        self._marked[self._numbered[row]] = 0
        return candidates[
            is_match(
                sizes[row] + sizes[candidates] - 2 * overlap,
                sizes[row],
                sizes[candidates],
            )
        ]


def compute_parity_sketches(sets: Ragged) -> np.ndarray:
    """Return equal-width sketches of about four bits per shingle. Each shingle flips one bit."""
    num_words = len(sets.values) // (16 * max(len(sets), 1)) + 1
    bit_positions = (sets.values % np.uint64(64 * num_words)).astype(
        np.int64
    ) + 64 * num_words * sets.owners
    parity_bits = (
        np.bincount(bit_positions, minlength=64 * num_words * len(sets)) % 2 == 1
    )
    return np.packbits(parity_bits).view(np.uint64).reshape(len(sets), num_words)


def _compute_part_keys(sets: Ragged, bands: np.ndarray) -> Ragged:
    """Return a join key per non-empty part. Shingles are assigned to parts by hash prefix."""
    shingle_bands = np.repeat(bands, sets.sizes).astype(np.uint64)
    part_ids = sets.holding(sets.values >> (np.uint64(64) - shingle_bands))
    start_mask = _row_run_start_mask(part_ids)
    parity = np.bitwise_xor.reduceat(sets.values, np.flatnonzero(start_mask))
    non_empty = part_ids.where(start_mask)
    return non_empty.holding(
        splitmix64(parity + shingle_bands[start_mask]) ^ non_empty.values
    )


def _row_run_start_mask(rows: Ragged) -> np.ndarray:
    start_mask = run_start_mask(rows.values)
    start_mask[rows.offsets[:-1][rows.sizes > 0]] = True
    return start_mask
