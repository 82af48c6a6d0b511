"""Pack tokenised documents into training windows using minimum bin slack.

Based on Gupta and Ho (1999) and Fleszar and Hindi (2002): each window starts with the longest
pending piece, and a subset-sum table, stored as an integer bitset, selects the pieces that best fill
the remaining capacity. Packing is done within each partition, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from galewatch.llm.arrays import Ragged
from galewatch.llm.texts import map_batches, iter_text_slices, encode_utf8
from galewatch.llm.words import CachedTokenizer

ID_TYPE = np.dtype("<u4")

# Maximum number of partially filled windows buffered for repacking with the next batch.
MAX_BUFFERED_WINDOWS = 64

# Minimum input per task, to limit the padding from each task's final, partially filled window.
MIN_TASK_BYTES = 4 * 2**20

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise each `text`, append the EOS token `end_id`, and pack the token ids into windows.

    Returns one row per window: a unique `sequence_id`, `n_tokens`, the `ids` as little-endian
    uint32 values padded with `pad_id`, and their source `pieces`. A document is split only if it is
    longer than a window, into full windows and one remainder.

    Null or empty text produces only `end_id`, and special token strings are encoded as plain text.
    Every row is packed, even if its `doc_id` is null or duplicated. Pieces of equal length are
    interchangeable. Empty input produces empty output. A tokeniser whose tokens cross word
    boundaries is rejected with a ValueError.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_file)
    )
    pack = partial(
        _pack_partition,
        tokenizer=tokenizer,
        window=window,
        end_id=end_id,
        pad_id=pad_id,
    )
    texts = _coalesce_small_input(documents).select(
        "doc_id", encode_utf8("text").alias("text")
    )
    packed = map_batches(texts, pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with `ids` sliced to that piece's tokens.

    `start` is the piece's token offset in its document, `doc_tokens` is the document's total token
    count, and `offset` is the piece's token offset in its window.
    """
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids",
        (F.col("offset") * bytes_per_id + 1).cast("int"),
        (F.col("length") * bytes_per_id).cast("int"),
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items with lengths from 1 to `capacity` into bins and return each bin's item indexes."""
    items_by_length = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        items_by_length[lengths[item]].append(item)

    def pop_items(length: int, count: int) -> list[int]:
        items = [items_by_length[length].pop() for _ in range(count)]
        if not items_by_length[length]:
            del items_by_length[length]
        return items

    bins = []
    while items_by_length:
        max_length = next(iter(items_by_length))
        items = pop_items(max_length, 1)
        for length, count in find_closest_fill(
            items_by_length, capacity - max_length
        ).items():
            items += pop_items(length, count)
        bins.append(items)
    return bins


def find_closest_fill(
    items_by_length: Mapping[int, Sequence], capacity: int
) -> dict[int, int]:
    """Return the item counts per length that best fill `capacity` without exceeding it.

    Earlier lengths in the mapping are preferred, so short pieces remain available for smaller gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, items in items_by_length.items():
        if length > capacity:
            continue
        steps.append((length, reachable))
        remaining = min(len(items), capacity // length)
        batch_size = 1
        while remaining > batch_size:
            reachable |= reachable << (length * batch_size)
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        reachable = (reachable | reachable << (length * remaining)) & capacity_mask
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    counts = defaultdict(int)
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] += 1
    return dict(counts)


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    window: int,
    end_id: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    tokenize = _build_word_tokenizer(tokenizer.value)
    buffered: list[list[_Piece]] = []
    for batch, texts in iter_text_slices(batches):
        pending = list(chain.from_iterable(buffered))
        tokens = tokenize(texts)
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            ids = np.append(tokens[row], end_id).astype(ID_TYPE)
            for start in range(0, len(ids), window):
                pending.append(
                    _Piece(doc_id, start, len(ids), ids[start : start + window])
                )
        bins = pack_minimum_slack([len(piece.ids) for piece in pending], window)
        windows = sorted(
            ([pending[item] for item in items] for items in bins), key=_count_tokens
        )
        buffered = [
            pieces
            for pieces in windows[:MAX_BUFFERED_WINDOWS]
            if _count_tokens(pieces) < window
        ]
        yield _build_sequence_batch(windows[len(buffered) :], window, pad_id)
    yield _build_sequence_batch(buffered, window, pad_id)


def _count_tokens(pieces: list[_Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _build_sequence_batch(
    windows: list[list[_Piece]], window: int, pad_id: int
) -> pa.RecordBatch:
    padding = np.full(window, pad_id, ID_TYPE)
    rows = []
    for pieces in windows:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        ids = np.concatenate([*(piece.ids for piece in pieces), padding[n_tokens:]])
        piece_metadata = [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ]
        rows.append(
            {"n_tokens": n_tokens, "ids": ids.tobytes(), "pieces": piece_metadata}
        )
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def _coalesce_small_input(documents: DataFrame) -> DataFrame:
    """Coalesce partitions without a shuffle when plan statistics show that the input is small."""
    size_bytes = int(
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return documents.coalesce(min(max(size_bytes // MIN_TASK_BYTES, 1), 2**31 - 1))


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = "It's one  of the 12 Ünicode tests,\n in the end.\nA f(x)=y_z; "
    per_word_ids = _build_word_tokenizer(tokenizer)([probe.encode()]).values.tolist()
    if per_word_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"The tokeniser in {path} does not encode each word by itself")
    return tokenizer


def _build_word_tokenizer(tokenizer: Tokenizer) -> Callable[[list[bytes]], Ragged]:
    tokenizer.encode_special_tokens = True
    tokenize = CachedTokenizer(partial(_encode_words, tokenizer))
    normalizer = tokenizer.normalizer
    if (
        normalizer is None
        or normalizer.normalize_str(ascii_uppercase) != ascii_lowercase
    ):
        return tokenize

    # Lowercase early to improve the cache hit rate, unless the text may contain combining accents.
    def fold_case(text: bytes) -> bytes:
        return text if b"\xcc" in text or b"\xcd" in text else text.lower()

    return lambda texts: tokenize(list(map(fold_case, texts)))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Return the token ids of each word.

    Tokeniser calls are expensive, so words are batched with a control character as the separator.
    """

    def encode(text: bytes) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    separator, batch_size = b" \x01", 256
    separator_ids = encode(separator)
    space_prefixed = [word for word in words if word.startswith(b" ")]
    ids_by_word = {}
    for start in range(0, len(space_prefixed), batch_size):
        batch = space_prefixed[start : start + batch_size]
        ids = encode(separator.join([*batch, b""]))
        ends = ((np.flatnonzero(ids == separator_ids[-1]) + 1) * ids.itemsize).tolist()
        if len(ends) == len(batch):
            packed, separator_size = ids.tobytes(), separator_ids.nbytes
            ids_by_word.update(
                zip(
                    batch,
                    (packed[a : b - separator_size] for a, b in zip([0, *ends], ends)),
                )
            )
    return [ids_by_word.get(word) or encode(word).tobytes() for word in words]
