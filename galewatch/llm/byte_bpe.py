"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved by a minimal perfect hash. The rest start
as linked lists of bytes, and a heap is used to repeatedly merge the lowest-ranked adjacent pair.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from galewatch.llm.arrays import Ragged, slice_by_size
from galewatch.llm.pair_merges import PairMerger
from galewatch.llm.perfect_hash import PerfectHashIndex
from galewatch.llm.texts import TextBatchFn, map_texts
from galewatch.llm.words import CachedTokenizer

# Pre-tokenizer regex of the public byte-level vocabularies. No match spans a `CachedTokenizer` split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_SLICE_TOKENS = 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file containing one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def build_pre_tokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text into `SPLIT_PATTERN` matches of any length."""
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    return lambda text: [match for match, _ in pre_tokenize(text)]


class Vocabulary:
    """Lookup tables for a ranked BPE vocabulary. A token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merger = PairMerger(ranks)
        self._whole = PerfectHashIndex(pa.array(list(ranks), pa.binary()))
        self._ids = np.array(list(ranks.values()), np.int32)
        tokens_by_id = [b""] * (self._ids.max() + 1)
        for token, rank in ranks.items():
            tokens_by_id[rank] = token
        self._spellings = Ragged.of_bytes(tokens_by_id, np.uint8)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as packed int32 token IDs."""
        pre_tokenize = build_pre_tokenizer()
        matches = [
            [text] if text.removeprefix(" ").isalpha() else pre_tokenize(text)
            for text in map(bytes.decode, texts)
        ]
        pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.binary())
        indices = self._whole.find(pre_tokens)
        is_miss = indices < 0
        merged = self._merger.merge(pre_tokens.filter(is_miss).to_numpy(False).tolist())
        indices[is_miss] = len(self._ids) + np.arange(len(merged))
        combined_lookup = Ragged(
            np.r_[self._ids, merged.values],
            np.r_[np.arange(len(self._ids)), len(self._ids) + merged.offsets],
        )
        ids = Ragged.of_sizes(indices, list(map(len, matches))).expand(combined_lookup)
        return ids.to_binary().to_numpy(False).tolist()

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token IDs to bytes."""
        in_range = (ids.values >= 0) & (ids.values < len(self._spellings))
        if not (in_range.all() and self._spellings.sizes[ids.values].all()):
            raise ValueError("An id is null or not in the vocabulary")
        return ids.expand(self._spellings).to_binary()


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode each row's full `text` without special tokens, returning `doc_id` and `ids`.

    If `round_trip` is set, a `decoded` column holds the IDs decoded back to bytes. Null or empty
    text produces no IDs. Ties between merges of equal rank go to the leftmost pair. The output has
    one row per input row, even if `doc_id` is null or duplicated. Empty input gives empty output.
    """

    def build_batch_fn() -> TextBatchFn:
        encode = CachedTokenizer(vocabulary.encode)

        def encode_batch(texts: list[bytes]) -> list[pa.Array]:
            ids = encode(texts)
            return (
                [ids.to_lists(), vocabulary.decode(ids)]
                if round_trip
                else [ids.to_lists()]
            )

        return encode_batch

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_texts(documents, build_batch_fn, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`.

    `decoded` is binary because a token sequence can end partway through a character. A null list
    decodes to empty bytes; a null or unknown token ID fails the job.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                Ragged.of_lists(batch["ids"]).sizes, DECODE_SLICE_TOKENS
            ):
                decoded = vocabulary.decode(Ragged.of_lists(batch["ids"][chunk]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "decoded": decoded}
                )

    rows = encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, decoded binary")
