"""Distributed row numbering and lag/lead that avoid processing a whole group in one task.

Spark evaluates each window partition in a single task. These operators range-partition the rows
instead, compute within each partition, and adjust for the preceding and following partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.plans.checkpoints import checkpoint

# The low 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading `position`. The limit runs before the window."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by `order_by` and prepend `output_col` with consecutive row numbers starting at 1."""
    partitioned_df = checkpoint(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_PARTITION_MASK)
            .alias("_offset"),
        )
    )
    # Only one count per partition is collected to the driver.
    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_starts = F.expr(
        "array(" + ", ".join(f"{start}L" for start in starts) + ")"
    )
    row_number = F.get(partition_starts, "_slice") + F.col("_offset")
    return partitioned_df.select(row_number.alias(output_col), *df.columns)


def add_group_window_columns(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add window columns per `keys` group, ordered by `order_col`, which must be unique per group.

    The new columns are `number` (from 1), `group_size`, and `previous` and `next`: structs of the
    adjacent row's `order_col` and `value_cols`, null at group boundaries. Null keys form a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    row_values = F.struct(order_col, *value_cols)
    local_window = Window.partitionBy(*keys, "_slice")
    windowed_df = partitioned_df.withColumns(
        {
            "_group": F.struct(*keys),
            "number": F.row_number().over(local_window.orderBy(order_col)),
            "group_size": F.count("*").over(local_window),
            "previous": F.lag(row_values).over(local_window.orderBy(order_col)),
            "next": F.lead(row_values).over(local_window.orderBy(order_col)),
        }
    )
    rows_before = F.coalesce("_before", F.lit(0))
    rows_after = F.coalesce("_after", F.lit(0))
    boundaries_df = F.broadcast(
        _compute_slice_boundaries(partitioned_df, keys, order_col, value_cols)
    )
    return windowed_df.join(boundaries_df, ["_group", "_slice"], "left").select(
        *df.columns,
        (rows_before + F.col("number")).alias("number"),
        (rows_before + F.col("group_size") + rows_after).alias("group_size"),
        F.coalesce("previous", "_previous").alias("previous"),
        F.coalesce("next", "_next").alias("next"),
    )


def _compute_slice_boundaries(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return offsets and adjacent rows for groups spanning partitions (at most two per partition)."""
    first_row, last_row = (
        F.struct(
            *(
                agg_func(name, order_col).alias(name)
                for name in (order_col, *value_cols)
            )
        )
        for agg_func in (F.min_by, F.max_by)
    )
    partition_stats_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), first_row.alias("_first"), last_row.alias("_last")
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_slice")
    running_count = F.sum("_rows").over(ordered_window)
    return partition_stats_df.select(
        F.struct(*keys).alias("_group"),
        "_slice",
        (running_count - F.col("_rows")).alias("_before"),
        (F.sum("_rows").over(group_window) - running_count).alias("_after"),
        F.lag("_last").over(ordered_window).alias("_previous"),
        F.lead("_first").over(ordered_window).alias("_next"),
    ).where("_before + _after > 0")
