"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Groups are sorted by the hash of their key, which also randomises the corpus order. A binary search
finds the minimum capacity at which a greedy pass fits into the requested number of shards. It runs
on a summary of the sorted rows: hash ranges (spans) with their total sizes. Whenever a greedy pass
stops at a span containing several groups, Spark subdivides that span and the search is repeated.
The capacity is therefore exact, while the summary grows only logarithmically with the corpus.

All row-level processing uses built-in Spark functions.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.operators.ordering import add_row_numbers
from galewatch.plans.checkpoints import checkpoint

# Additional bits of the 64-bit hash used each time a span is subdivided.
SPLIT_BITS = 8


class _Span(NamedTuple):
    first_key: int
    last_key: int
    size: int
    rows: int


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` plus one for a separator, or 1 if it is null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    keep_columns: Sequence[Column | str] = ("*",),
    group_key: Column | str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Return `keep_columns` with each row's `size`, zero-based `shard` and `slot` in that shard.

    Rows with the same `group_key` share a shard, and nulls form one group. Slots are consecutive
    from 0, ordered by group and then `doc_id`; duplicate rows each get their own slot. Among the
    boundaries that achieve the minimum capacity, those closest to an even split are used. Shards
    may be empty if there are too few groups, and empty input gives empty output. `size` defaults
    to `text_size` and is treated as 0 if null or negative. The three new columns replace any
    selected columns with the same name.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_df = documents.select(
        F.xxhash64(group_key).alias("key"),
        "doc_id",
        F.greatest(text_size() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
        F.struct(*keep_columns).alias("kept"),
    )
    ordered_df = add_row_numbers(checkpoint(sized_df), ["key", "doc_id"], "number")
    spans = _refine_boundary_spans(ordered_df, num_shards)
    row_offsets = list(accumulate((span.rows for span in spans), initial=0))
    shard_starts = [
        row_offsets[idx]
        for idx in find_minimax_boundaries([span.size for span in spans], num_shards)
    ]

    shard = F.expr(_build_shard_lookup_sql(shard_starts, 0, num_shards))
    shard_start = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in shard_starts)})"), shard
    )
    new_columns = {
        "size": F.col("size"),
        "shard": shard,
        "slot": F.col("number") - 1 - shard_start,
    }
    passthrough_names = [
        name
        for name in sized_df.schema["kept"].dataType.names
        if name.lower() not in new_columns
    ]
    return ordered_df.select(
        *(F.col("kept").getField(name).alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def write_shards(documents: DataFrame, num_shards: int, folder: str) -> None:
    """Write the documents as Parquet partitioned by `shard`. `folder` must not already exist."""
    assign_shards(documents, num_shards).write.partitionBy("shard").parquet(folder)


def find_minimax_boundaries(sizes: Sequence[int], num_shards: int) -> list[int]:
    """Return each shard's start index, minimising the largest per-shard sum of `sizes`."""
    offsets = list(accumulate(sizes, initial=0))
    capacity, _ = _find_min_capacity(offsets, num_shards)
    # Fill the shards in reverse to find the earliest feasible start of each.
    min_starts = [len(sizes)]
    for _ in range(num_shards - 1):
        min_starts.append(bisect_left(offsets, offsets[min_starts[-1]] - capacity))
    boundaries = [0]
    for shards_left in range(num_shards, 1, -1):
        assigned_size = offsets[boundaries[-1]]
        target = assigned_size + (offsets[-1] - assigned_size) / shards_left
        upper_idx = bisect_left(offsets, target)
        nearest = min(
            upper_idx, max(upper_idx - 1, 0), key=lambda idx: abs(offsets[idx] - target)
        )
        max_start = bisect_right(offsets, assigned_size + capacity) - 1
        boundaries.append(
            min(
                max(nearest, boundaries[-1] + 1, min_starts[shards_left - 1]), max_start
            )
        )
    return boundaries


def _find_min_capacity(offsets: list[int], num_shards: int) -> tuple[int, set[int]]:
    """Return the minimum feasible capacity and the indices that overflowed smaller capacities."""
    low = -(-offsets[-1] // num_shards)
    high = offsets[-1]
    overflow_indices = set()
    while low < high:
        capacity = (low + high) // 2
        boundaries = [0]
        for _ in range(num_shards):
            boundaries.append(
                bisect_right(offsets, offsets[boundaries[-1]] + capacity) - 1
            )
        if boundaries[-1] == len(offsets) - 1:
            high = capacity
        else:
            low = capacity + 1
            overflow_indices.update(boundaries[1:])
    return low, overflow_indices


def _refine_boundary_spans(df: DataFrame, num_shards: int) -> list[_Span]:
    """Subdivide spans until every span that prevents a smaller capacity holds a single group."""
    spans = _summarise_spans(df, F.shiftright("key", 64 - SPLIT_BITS))
    while True:
        offsets = list(accumulate((span.size for span in spans), initial=0))
        overflow_spans = (
            spans[idx] for idx in _find_min_capacity(offsets, num_shards)[1]
        )
        spans_to_split = {
            span for span in overflow_spans if span.first_key != span.last_key
        }
        if not spans_to_split:
            return spans
        spans = sorted(
            {*spans, *_summarise_spans(df, _subspan_key(spans_to_split))}
            - spans_to_split
        )


def _subspan_key(spans: Iterable[_Span]) -> Column:
    """Return a column identifying each row's subspan, or null for rows outside `spans`."""
    prefixes = defaultdict(list)
    for span in spans:
        varying_bits = (span.first_key ^ span.last_key).bit_length()
        shift = -(-varying_bits // SPLIT_BITS) * SPLIT_BITS
        prefixes[shift].append(f"{span.first_key >> shift}L")
    cases = " ".join(
        f"WHEN shiftright(key, {shift}) IN ({', '.join(values)}) "
        f"THEN key & {-1 << (shift - SPLIT_BITS)}L"
        for shift, values in prefixes.items()
    )
    return F.expr(f"CASE {cases} END")


def _summarise_spans(df: DataFrame, span_key: Column) -> list[_Span]:
    keyed_df = df.select(span_key.alias("piece"), "key", "size").where(
        "piece IS NOT NULL"
    )
    spans = keyed_df.groupBy("piece").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(_Span(*span[1:]) for span in spans.collect())


def _build_shard_lookup_sql(starts: list[int], low: int, high: int) -> str:
    """Build a SQL expression that binary-searches for the shard of a one-based row `number`."""
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    left_sql = _build_shard_lookup_sql(starts, low, middle)
    right_sql = _build_shard_lookup_sql(starts, middle, high)
    return f"if(number <= {starts[middle]}L, {left_sql}, {right_sql})"
