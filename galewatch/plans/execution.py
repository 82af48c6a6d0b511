"""Helpers for tuning parallelism and avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 4

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Only the DataSource V2 Parquet reader can compute aggregates from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of hash buckets needed to fill the shuffle partitions evenly."""
    return BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)


def ensure_parallelism(df: DataFrame, key: str, enough: float = 1.0) -> DataFrame:
    """Repartition a file scan across all cores if it has fewer than `enough` splits per core.

    Responses compress well and parse slowly, so a few small files can be expensive to process.
    Input that already has enough partitions to use the cluster is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key)
        if df.rdd.getNumPartitions() < enough * n_cores
        else df
    )


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap `column` in a generator to block filter pushdown. Use at most once per `select`.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse a document for each reference. Filters are not pushed through a generator.
    """
    return F.explode(F.array(column))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete an action's shuffle files when it finishes instead of waiting for garbage collection.

    Use for actions that write their result to shared storage, so the files are not needed again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def parquet_aggregate_pushdown(spark: SparkSession) -> Iterator[None]:
    """Enable aggregate pushdown so Parquet tables opened in this context are counted by footer."""
    previous_settings = {
        setting: spark.conf.get(setting) for setting in AGGREGATE_PUSHDOWN_SETTINGS
    }
    for setting, value in AGGREGATE_PUSHDOWN_SETTINGS.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in previous_settings.items():
            spark.conf.set(setting, value)
