"""Replay an extraction from recorded responses, using joins instead of HTTP requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.extraction.outcomes import (
    BACKOFF_SECONDS,
    MAX_ATTEMPTS,
    NO_ANSWER,
    THROTTLING_STATUSES,
    TIMEOUT_SECONDS,
    classify_replies,
    is_retryable,
)
from galewatch.operators.joins import skew_join

COORDINATE_COLUMNS = ["lat", "lng"]
TIMEOUT_MS = 1000 * TIMEOUT_SECONDS


@dataclass(frozen=True)
class RecordedService:
    """Replays the responses recorded for each city's exact coordinates, in `reply_id` order.

    An attempt times out if no responses remain or the coordinates are null. With `keep_bodies`
    disabled, bodies are validated map-side and never shuffled, which is sufficient for logging.
    """

    replies: DataFrame
    keep_bodies: bool = True

    def __call__(self, cities: DataFrame) -> DataFrame:
        joined = skew_join(
            cities, self._answers(), COORDINATE_COLUMNS, "left", spread_by=["src_pos"]
        )
        return joined.fillna(
            {
                "attempts": MAX_ATTEMPTS,
                "elapsed_ms": MAX_ATTEMPTS * TIMEOUT_MS,
                "outcome": NO_ANSWER,
                "n_days": 0,
            }
        )

    def retry_waits(self, cities: DataFrame) -> DataFrame:
        """Compute the delay before each retry for each city, without sleeping.

        `replies` must have a `retry_after` column containing the Retry-After header.
        """
        responses = self.replies.dropna(subset=COORDINATE_COLUMNS).select(
            "reply_id",
            *COORDINATE_COLUMNS,
            "status",
            _parse_retry_after().alias("asked")
        )
        entries = F.collect_list(F.struct("turn", F.struct("status", "asked")))
        responses_by_attempt = F.map_from_entries(entries).alias("replies")
        location_responses = (
            _get_request_attempts(responses)
            .groupBy(*COORDINATE_COLUMNS, "attempts")
            .agg(responses_by_attempt)
        )
        joined = skew_join(
            cities,
            location_responses,
            COORDINATE_COLUMNS,
            "left",
            spread_by=["src_pos"],
        )
        retries = joined.withColumn(
            "retry_no", F.explode(F.lit(list(range(1, MAX_ATTEMPTS))))
        )
        response = F.try_element_at("replies", F.col("retry_no"))
        has_retry_after = response["asked"] > 0
        backoff = F.element_at(F.lit(list(BACKOFF_SECONDS)), F.col("retry_no"))
        attempted_retries = retries.where(
            F.col("retry_no") < F.coalesce("attempts", F.lit(MAX_ATTEMPTS))
        )
        return attempted_retries.select(
            "src_pos",
            "retry_no",
            response["status"].alias("status"),
            F.when(has_retry_after, "retry_after").otherwise("backoff").alias("reason"),
            F.when(has_retry_after, response["asked"])
            .otherwise(backoff)
            .alias("wait_seconds"),
        )

    def _answers(self) -> DataFrame:
        """Compute the final request outcome once per location, however many cities share it."""
        classified = classify_replies(self.replies.dropna(subset=COORDINATE_COLUMNS))
        result_cols = [
            "status",
            "received_at",
            "outcome",
            "n_days",
            *(["body"] * self.keep_bodies),
        ]
        n_missing_responses = F.col("attempts") - F.count("*")
        return (
            _get_request_attempts(
                classified.select(
                    "reply_id", *COORDINATE_COLUMNS, "elapsed_ms", *result_cols
                )
            )
            .groupBy(*COORDINATE_COLUMNS, "attempts")
            .agg(
                (F.sum("elapsed_ms") + n_missing_responses * TIMEOUT_MS).alias(
                    "elapsed_ms"
                ),
                F.max(
                    F.when(F.col("turn") == F.col("attempts"), F.struct(*result_cols))
                ).alias("last"),
            )
            .select(*COORDINATE_COLUMNS, "attempts", "elapsed_ms", "last.*")
        )


def _get_request_attempts(responses: DataFrame) -> DataFrame:
    """Return the responses consumed per location, with attempt number `turn` and `attempts`."""
    # Spark also applies the row-number filter before the shuffle, which avoids skew on hot keys.
    location_window = Window.partitionBy(*COORDINATE_COLUMNS)
    attempt_no = F.col("turn")
    numbered = responses.distinct().withColumn(
        "turn", F.row_number().over(location_window.orderBy("reply_id"))
    )
    within_limit = numbered.where(attempt_no <= MAX_ATTEMPTS)
    first_non_retryable = F.min(
        F.when(~is_retryable(F.col("status")), attempt_no)
    ).over(location_window)
    with_attempts = within_limit.withColumn(
        "attempts", F.coalesce(first_non_retryable, F.lit(MAX_ATTEMPTS))
    )
    return with_attempts.where("turn <= attempts")


def _parse_retry_after() -> Column:
    """Parse a throttling response's `retry_after` (number or HTTP date) into a delay in seconds."""
    header = F.when(F.col("status").isin(*THROTTLING_STATUSES), F.trim("retry_after"))
    # Independent of the session time zone: the date parses to an instant and `received_at` is UTC.
    retry_at = F.try_to_timestamp(
        F.substring(header, 6, 24), F.lit("dd MMM yyyy HH:mm:ss z")
    )
    received_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    delay_seconds = F.when(header.rlike(r"\A\d+\z"), header.cast("double"))
    is_date = header.rlike(r"\A\w{3}, \d\d \w{3} \d{4} \d\d:\d\d:\d\d GMT\z")
    return delay_seconds.when(
        is_date, (F.unix_micros(retry_at) - received_micros) / 1e6
    )
