"""Count hashes across a corpus and return the global counts for each document's hashes.

One row per n-gram would make the shuffle many times larger than the text. Instead, documents are
partitioned into blocks of a few megabytes. Each block pre-aggregates its hashes and sends one
compressed message of partial counts to each bucket of the hash space. The bucket sums them and
returns the totals to each block in their original order. A frequent hash thus costs one entry per
block, nothing is broadcast, and no task holds more than one block or bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import Ragged, run_start_mask

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

MESSAGE_SCHEMA = "block long, bucket long, numbers binary"


def assign_blocks(
    df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return `df` with a `block` column, and the number of blocks.

    Each block holds about `block_bytes` of `text`. Rows with the same `doc_id` share a block.
    """
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    num_blocks = (df.agg(F.sum(row_size)).first()[0] or 0) // block_bytes + 1
    doc_hash = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    return df.withColumn("block", F.pmod(doc_hash, F.lit(num_blocks))), num_blocks


@dataclass(frozen=True)
class DistributedCounter:
    """Counts hashes across a corpus partitioned into `blocks` blocks.

    Within its bucket, a hash is identified by `key_bits` bits. A bucket holds about 2^20 hashes at
    any corpus size, so one in 2^(key_bits - 20) collides and shares its total with another.
    """

    blocks: int
    key_bits: int
    counters: int = 1

    def cells(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys (truncated hashes) and each hash's index into them."""
        return np.unique(hashes >> np.uint64(self._dropped_bits), return_inverse=True)

    def report(
        self, block: pa.Table, hashes: np.ndarray, *masks: np.ndarray
    ) -> pa.Table:
        """Encode a block's partial counts per bucket: for all `hashes`, then for each mask."""
        keys, inverse = self.cells(hashes)
        counts = [
            np.bincount(inverse[mask], minlength=len(keys)) for mask in (..., *masks)
        ]
        buckets = keys >> np.uint64(64 - self._dropped_bits - self._bucket_bits)
        starts = np.flatnonzero(run_start_mask(buckets))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        entries = Ragged(
            np.column_stack([deltas.view(np.int64), *counts]), np.r_[starts, len(keys)]
        )
        return _encode_messages(
            np.full(len(starts), block["block"][0].as_py()), buckets[starts], entries
        )

    def answer(self, partial_counts: DataFrame) -> DataFrame:
        """Aggregate the partial counts by bucket and return the global totals for each block."""
        return partial_counts.groupBy("bucket").applyInArrow(
            lambda table: self._add_up(table), MESSAGE_SCHEMA
        )

    def totals(self, messages: pa.Table) -> np.ndarray:
        """Decode a block's aggregated messages into global counts, one row per key in `cells`."""
        return _decode_messages(
            messages.sort_by("bucket")["numbers"], self.counters
        ).values

    def _add_up(self, partial_counts: pa.Table) -> pa.Table:
        entries = _decode_messages(partial_counts["numbers"], 1 + self.counters)
        keys = np.concatenate(
            [entries[row][:, 0].cumsum() for row in range(len(entries))]
        )
        _, inverse = np.unique(keys, return_inverse=True)
        totals = [
            np.bincount(inverse, counts)[inverse] for counts in entries.values.T[1:]
        ]
        global_counts = entries.holding(np.column_stack(totals).astype(np.int64))
        return _encode_messages(
            partial_counts["block"].to_numpy(),
            partial_counts["bucket"].to_numpy(),
            global_counts,
        )

    @property
    def _bucket_bits(self) -> int:
        return max(self.blocks.bit_length() - 1, 1)

    @property
    def _dropped_bits(self) -> int:
        return max(64 - self._bucket_bits - self.key_bits, 0)


def _encode_messages(
    blocks: np.ndarray, buckets: np.ndarray, entries: Ragged
) -> pa.Table:
    """Compress each row of int64 entries after grouping its bytes by significance (byte shuffle)."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = entries.holding(entries.values.view(np.uint8))
    payloads = [compress(planes[row].T.tobytes()) for row in range(len(planes))]
    columns = [
        blocks.astype(np.int64),
        buckets.astype(np.int64),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, names=["block", "bucket", "numbers"])


def _decode_messages(messages: pa.ChunkedArray, width: int) -> Ragged:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(payload), np.uint8).reshape(8 * width, -1)
        for payload in messages.to_pylist()
    ]
    concatenated = np.concatenate([np.empty((8 * width, 0), np.uint8), *planes], axis=1)
    entries = np.ascontiguousarray(concatenated.T).view(np.int64)
    return Ragged.of_sizes(entries, [plane.shape[1] for plane in planes])
