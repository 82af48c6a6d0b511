"""Joins for pairs of tiles: size-bounded blocks of rows that are compared within one task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint, measure
from galewatch.plans.execution import get_shuffle_partitions


def join_tile_pairs(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each pair's tile contents as `left` and `right`; `right` is null for self-pairs.

    `pairs` holds two tile keys, and `tiles` holds a key and its content. Pairs with a skewed tile
    key are distributed across multiple tasks.
    """
    contents = measure(tiles.toDF("tile", "content"))
    pair_keys = pairs.toDF("a", "b").repartition(
        get_shuffle_partitions(pairs.sparkSession), "a", "b"
    )
    with_left = skew_join(
        checkpoint(pair_keys), contents.renamed("a", "left"), ["a"], spread_by=["b"]
    )
    with_both = skew_join(
        with_left, contents.renamed("b", "right"), ["b"], spread_by=["a"]
    )
    return with_both.select(
        "left", F.when(F.col("a") != F.col("b"), F.col("right")).alias("right")
    )


def iter_tile_members(pairs: pa.RecordBatch) -> Iterator[tuple[pa.Array, int]]:
    """Yield the concatenated tile members and the left tile's size per `join_tile_pairs` row."""
    for left, right in zip(pairs["left"], pairs["right"]):
        yield pa.concat_arrays(
            [side.values for side in (left, right) if side.is_valid]
        ), len(left)
