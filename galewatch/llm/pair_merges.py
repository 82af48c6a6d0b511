"""Apply BPE merges to pre-tokens, lowest rank first, using a heap over a linked list."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np

from galewatch.llm.arrays import Ragged

# Pre-tokens are padded to the smallest of these widths that fits and merged in batches.
BATCH_WIDTHS = (4, 8, 16, 32, 64)

_NO_TOKEN = 2**24 - 1


class PairMerger:
    """Applies a vocabulary's BPE merges, stored in an open-addressing table keyed by id pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        has_all_bytes = all(bytes([byte]) in ranks for byte in range(256))
        if not has_all_bytes or max(ranks.values()) >= _NO_TOKEN:
            raise ValueError(
                "A vocabulary needs a token for every byte, and ranks below 2^24 - 1"
            )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._unions = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = np.fromiter(self._unions, np.int64)
        self._slot_bits = len(pairs).bit_length() + 2
        self._pairs = np.full(2**self._slot_bits + len(pairs), -1)
        self._ranks = np.full(len(self._pairs), _NO_TOKEN, np.int32)
        for slot, (pair, rank) in zip(
            self._home_slots(pairs).tolist(), self._unions.items()
        ):
            while self._pairs[slot] >= 0:
                slot += 1
            self._pairs[slot], self._ranks[slot] = pair, rank

    def merge(self, pre_tokens: list[bytes]) -> Ragged:
        """Return the token ids of each pre-token after applying all possible merges."""
        token_bytes = Ragged.of_bytes(pre_tokens, np.uint8)
        ids = token_bytes.holding(self._byte_ids[token_bytes.values])
        batch_ids = np.searchsorted(BATCH_WIDTHS, ids.sizes)
        for batch, width in enumerate(BATCH_WIDTHS):
            token_mask = np.arange(width) < ids.sizes[batch_ids == batch, None]
            batch_mask = np.repeat(batch_ids == batch, ids.sizes)
            padded = np.full(token_mask.shape, _NO_TOKEN, np.int32)
            padded[token_mask] = ids.values[batch_mask]
            ids.values[batch_mask] = self._merge_together(padded)[token_mask]
        for row in np.flatnonzero(batch_ids == len(BATCH_WIDTHS)):
            ids[row][:] = self._merge_alone(ids[row].tolist())
        return ids.where(ids.values != _NO_TOKEN)

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Merge one pre-token. A merged id replaces the left id; the right becomes `_NO_TOKEN`."""
        ids.append(_NO_TOKEN)
        next_idx = list(range(1, len(ids) + 1))
        prev_idx = list(range(-1, len(ids)))

        def get_merge_rank(idx: int) -> int | None:
            return self._unions.get(ids[idx] << 24 | ids[next_idx[idx]])

        heap = [
            (rank, idx)
            for idx in range(len(ids) - 1)
            if (rank := get_merge_rank(idx)) is not None
        ]
        heapify(heap)
        while heap:
            rank, idx = heappop(heap)
            if get_merge_rank(idx) != rank:
                continue
            ids[idx], ids[next_idx[idx]] = rank, _NO_TOKEN
            next_idx[idx] = next_idx[next_idx[idx]]
            prev_idx[next_idx[idx]] = idx
            for changed_idx in (prev_idx[idx], idx):
                if (
                    changed_idx >= 0
                    and (rank := get_merge_rank(changed_idx)) is not None
                ):
                    heappush(heap, (rank, changed_idx))
        return ids[:-1]

    def _merge_together(self, padded: np.ndarray) -> np.ndarray:
        """Run a vectorised `_merge_alone` over a batch, applying one merge per row per step.

        Each row's heap is a tournament tree with one leaf per position, so entries are updated in
        place with the same steps in every row. Two sentinels terminate each row's linked list.
        """
        num_rows, width = padded.shape
        stride, depth = width + 2, width.bit_length() - 1
        id_matrix = np.pad(padded, ((0, 0), (0, 2)), constant_values=_NO_TOKEN)
        heaps = np.zeros((num_rows, 2 * width), np.int32)
        initial_ranks = self._find(padded.ravel(), id_matrix[:, 1:-1].ravel())
        heaps[:, width:] = initial_ranks.reshape(num_rows, width) << depth | np.arange(
            width
        )
        for node in range(width - 1, 0, -1):
            heaps[:, node] = np.minimum(heaps[:, 2 * node], heaps[:, 2 * node + 1])
        ids, flat_heaps = id_matrix.ravel(), heaps.ravel()
        next_idx = np.arange(1, len(ids) + 1)
        prev_idx = np.arange(-1, len(ids) - 1)

        def update_heaps(rows: np.ndarray, idx: np.ndarray, ranks) -> None:
            offsets = rows * (2 * width)
            position = idx - rows * stride
            node = position + width
            entry = ranks << depth | position
            for _ in range(depth):
                flat_heaps[offsets + node] = entry
                entry = np.minimum(entry, flat_heaps[(offsets + node) ^ 1])
                node = node >> 1
            flat_heaps[offsets + 1] = entry

        rows = np.arange(num_rows)
        while len(rows := rows[heaps[rows, 1] >> depth != _NO_TOKEN]):
            rank, position = np.divmod(heaps[rows, 1], width)
            left = rows * stride + position
            right = next_idx[left]
            after = next_idx[right]
            before = prev_idx[left][position > 0]
            ids[left], ids[right] = rank, _NO_TOKEN
            next_idx[left], prev_idx[after] = after, left
            update_heaps(rows, right, _NO_TOKEN)
            update_heaps(rows, left, self._find(rank, ids[after]))
            update_heaps(
                rows[position > 0], before, self._find(ids[before], rank[position > 0])
            )
        return id_matrix[:, :width]

    def _find(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 24 | right_ids
        slots = self._home_slots(pairs)
        pending = np.arange(len(pairs))
        while len(pending):
            stored_pairs = self._pairs[slots[pending]]
            pending = pending[(stored_pairs != pairs[pending]) & (stored_pairs >= 0)]
            slots[pending] += 1
        return self._ranks[slots]

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
        hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
