"""Detect bursts of timeouts, throttling and server errors in the service's responses.

There are only three failure kinds, so a session window would send all responses to three tasks.
Instead, the stream aggregates per minute. Failures of one kind in the same minute always share a
burst, so bursts are built by merging minutes: first within each day, then across midnight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.extraction.outcomes import NO_ANSWER, is_retryable
from galewatch.schemas import DATE, INT, LONG, STRING, TIME, schema
from galewatch.sources.stored_table import StoredTable
from galewatch.streaming.running import deduplicate_stream, start_update_stream

THROTTLED_STATUS = 429

FAILURE_MINUTES = schema(
    kind=STRING,
    day=DATE,
    minute=INT,
    first_at=TIME,
    last_at=TIME,
    n_replies=LONG,
    lost_ms=LONG,
)
KIND_MINUTE_KEY = ["kind", "day", "minute"]


def _max_burst_gap() -> Column:
    return F.expr("INTERVAL 60 SECONDS")


def _failure_minutes_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, "failure_minutes", FAILURE_MINUTES, "day")


def track_failures(
    replies: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate failures and upsert their time span, count and elapsed time per kind and minute."""
    table = _failure_minutes_table(replies.sparkSession, folder)
    table.create()
    status = F.col("status")
    received_at = F.col("received_at")
    kind = F.when(status.isNull(), NO_ANSWER).when(
        status == THROTTLED_STATUS, "throttled"
    )
    failures = replies.where(is_retryable(status)).select(
        "reply_id", status, received_at, "elapsed_ms"
    )
    totals = (
        deduplicate_stream(failures, "reply_id")
        .groupBy(
            kind.otherwise("server_error").alias("kind"),
            received_at.cast("date").alias("day"),
            (60 * F.hour(received_at) + F.minute(received_at)).alias("minute"),
        )
        .agg(
            F.min(received_at).alias("first_at"),
            F.max(received_at).alias("last_at"),
            F.count("*").alias("n_replies"),
            F.sum("elapsed_ms").alias("lost_ms"),
        )
    )
    return start_update_stream(
        totals, lambda df: table.upsert(df, KIND_MINUTE_KEY), folder, interval
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bursts so far: maximal sequences of same-kind failures at most a minute apart."""
    daily = _merge_adjacent_spans(
        _failure_minutes_table(spark, folder).read(), ["kind", "day"]
    ).drop("day")
    padded_start = F.col("first_at") - _max_burst_gap()
    padded_end = F.col("last_at") + _max_burst_gap()
    near_midnight = padded_start.cast("date") != padded_end.cast("date")
    return daily.where(~near_midnight).union(
        _merge_adjacent_spans(daily.where(near_midnight), ["kind"])
    )


def _merge_adjacent_spans(spans: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge disjoint `spans` separated by no more than the maximum burst gap."""
    window = Window.partitionBy(*partition_cols).orderBy("first_at")
    exceeds_gap = F.col("first_at") > F.lag("last_at").over(window) + _max_burst_gap()
    return (
        spans.withColumn("paused", exceeds_gap)
        .withColumn("burst", F.count_if("paused").over(window))
        .groupBy(*partition_cols, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_replies").alias("n_replies"),
            F.sum("lost_ms").alias("lost_ms"),
        )
        .drop("burst")
    )
