"""Join a DataFrame with skewed keys to a lookup table that has few rows per key."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.plans.checkpoints import Measured, checkpoint, measure
from galewatch.plans.execution import BUCKETS_PER_PARTITION, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Salting broadcasts a list of hot keys, so a table no larger than such a list is always broadcast.
MIN_BROADCAST_LIMIT = 64 * 1024

MAX_FILTER_VALUES = 1000


def skew_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    pairs_per_task: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup` without sending all rows of a hot key to a single task.

    Spark can only estimate the size of a computed table, and does not split a skewed join with one.
    `lookup` is therefore measured, and broadcast if it is within the session's threshold. Otherwise
    the hot keys of `df` are salted by the `spread_by` columns, which should distinguish rows that
    share a join key. `how` is inner, left, left_semi or left_anti.

    Spark sizes tasks by their input. For a join that fans out, pass `pairs_per_task`: the joined
    row pairs are then counted first, and the input is repartitioned into enough tasks for them.
    """
    right = lookup if isinstance(lookup, Measured) else measure(lookup)
    spark = df.sparkSession
    key_counts_df, n_tasks = _count_rows_per_key(df, on), None
    if pairs_per_task:
        key_counts_df = checkpoint(_count_pairs_per_key(df, right.rows, on))
        n_tasks = _estimate_task_count(key_counts_df, pairs_per_task)

    def maybe_repartition(input_df: DataFrame, *key: str) -> DataFrame:
        return input_df.repartition(n_tasks, *key) if n_tasks else input_df

    if right.size_bytes <= max(get_broadcast_limit(spark), MIN_BROADCAST_LIMIT):
        return maybe_repartition(df, *on, *spread_by).join(
            F.broadcast(right.rows), list(on), how
        )
    n_partitions = n_tasks or get_shuffle_partitions(spark)
    hot_keys = measure(
        _find_hot_keys(key_counts_df, BUCKETS_PER_PARTITION * n_partitions)
    )
    if not hot_keys.count:
        return maybe_repartition(df, *on).join(
            maybe_repartition(right.rows, *on).hint("merge"), list(on), how
        )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            F.broadcast(hot_keys.rows), F.xxhash64(*on) == F.col("_key"), "left"
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt_count(df).select(
        *df.columns, (F.pmod(F.xxhash64(*spread_by), salt_count) + 1).alias("_salt")
    )
    replicated_df = with_salt_count(right.rows).select(
        *right.rows.columns, F.explode(F.sequence(F.lit(1), salt_count)).alias("_salt")
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive.
    left_df = salted_df.repartition(n_partitions, *on, "_salt")
    right_df = maybe_repartition(replicated_df, *on, "_salt").hint("merge")
    return left_df.join(right_df, [*on, "_salt"], how).drop("_salt")


def anti_join(
    df: DataFrame, lookup: Measured, key: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose integer `key` is not in `lookup`.

    A small lookup is applied as a filter, which lets a scan skip whole files; larger ones use a join.
    """
    if lookup.count > MAX_FILTER_VALUES:
        return skew_join(df, lookup, [key], "left_anti", spread_by=spread_by).select(
            *df.columns
        )
    values = [
        row[key]
        for row in lookup.rows.select(key).take(lookup.count)
        if row[key] is not None
    ]
    return df.where(F.isnull(key) | ~F.col(key).isin(values)) if values else df


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, or 0 if it is disabled."""
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return max(0, int(number)) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _count_rows_per_key(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.groupBy(F.xxhash64(*on).alias("_key")).count()


def _count_pairs_per_key(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count joined row pairs per key. An unmatched row counts as one, as a task still reads it."""
    match_counts_df = _count_rows_per_key(lookup_df, on).withColumnRenamed(
        "count", "_matches"
    )
    counts_df = _count_rows_per_key(df, on).join(match_counts_df, "_key", "left")
    return counts_df.selectExpr("_key", "count * coalesce(_matches, 1) AS count")


def _estimate_task_count(key_counts_df: DataFrame, pairs_per_task: int) -> int | None:
    """Return the tasks needed, at least one per core, or None if all pairs fit in a single task."""
    [total_pairs] = key_counts_df.agg(F.sum("count")).first()
    n_tasks = math.ceil((total_pairs or 0) / pairs_per_task)
    return (
        max(n_tasks, key_counts_df.sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else None
    )


def _find_hot_keys(key_counts_df: DataFrame, pieces: int) -> DataFrame:
    """Return the hash and salt count of each key with more than 1 / `pieces` of the total count.

    There are always fewer than `pieces` such keys, so the result is safe to broadcast.
    """
    fraction = F.col("count") / key_counts_df.select(F.sum("count")).scalar()
    salt_count = F.ceil(fraction * pieces)
    return key_counts_df.select("_key", salt_count.alias("_salts")).where("_salts > 1")
