"""Cleaning of bronze responses into daily silver rows, using row-level steps with no shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from galewatch.functions.parsing import (
    parse_date,
    parse_timestamp,
    is_finite,
    parse_number_or_nan,
)
from galewatch.functions.responses import VALUE_LISTS, parse_response
from galewatch.operators.joins import anti_join
from galewatch.plans.checkpoints import checkpoint, measure
from galewatch.plans.execution import prevent_filter_pushdown
from galewatch.schemas import BRONZE, DAILY_LISTS, MEASURES

# Default for missing measures. As a temperature, it is cold enough to add risk points.
FILL_VALUE = 0.0


def extract_daily(bronze: DataFrame, lists: Sequence[str] = VALUE_LISTS) -> DataFrame:
    """Add a `daily` struct with the `time` array as strings and the arrays in `lists` as doubles.

    Quoted numbers are accepted, and invalid elements become NaN without affecting the rest of the
    array. This needs per-element string parsing, so it only runs when direct numeric parsing fails.
    """
    response = F.col("raw_response")
    as_doubles = parse_response(response, lists, "double")
    as_strings = F.when(
        F.col("direct.misfit").isNotNull(), parse_response(response, lists, "string")
    )

    def build_numeric_array(name: str) -> Column:
        fallback = F.transform(f"as_text.daily.{name}", parse_number_or_nan)
        return F.coalesce(f"direct.daily.{name}", fallback).alias(name)

    daily = F.struct("direct.daily.time", *map(build_numeric_array, lists))
    return (
        bronze.withColumn("direct", prevent_filter_pushdown(as_doubles))
        .withColumn("as_text", prevent_filter_pushdown(as_strings))
        .select(*bronze.columns, prevent_filter_pushdown(daily).alias("daily"))
    )


def flatten_days(
    bronze: DataFrame, columns: Sequence[str] = tuple(DAILY_LISTS)
) -> DataFrame:
    """Explode `daily.time` into one typed row per element, with unparseable values as null.

    Only the dates determine the row count: shorter value arrays are padded with nulls and longer
    ones are truncated. The parser skips arrays that are not needed for `columns`.
    Malformed dates and timestamps are kept as raw strings in `bad_date` and `bad_timestamp`.
    """
    return _explode_days(_parse_records(bronze, columns), columns)


def _parse_records(
    bronze: DataFrame,
    columns: Sequence[str] = tuple(DAILY_LISTS),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Replace each raw response with its `daily` arrays and parse `extracted_at` into `moment`."""
    timestamp = parse_timestamp(F.col("extracted_at")).alias("moment")
    return extract_daily(bronze, [DAILY_LISTS[name] for name in columns]).select(
        "record_id",
        "run_id",
        "city",
        "lat",
        "lng",
        "extracted_at",
        *extra,
        "daily",
        timestamp,
    )


def _explode_days(
    records_df: DataFrame, columns: Sequence[str] = tuple(DAILY_LISTS)
) -> DataFrame:
    def get_daily_value(name: str) -> Column:
        number = F.get(f"daily.{DAILY_LISTS[name]}", "day_pos")
        if name in MEASURES:
            return F.when(is_finite(number), number).alias(name)
        return F.when(number % 1 == 0, number.try_cast("int")).alias(name)

    daily_df = records_df.select(
        "*", F.posexplode("daily.time").alias("day_pos", "day")
    )
    return daily_df.withColumn("date", parse_date(F.col("day"))).select(
        "record_id",
        "day_pos",
        "run_id",
        "city",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longtitude"),
        "date",
        *map(get_daily_value, columns),
        F.col("moment").alias("extracted_at"),
        F.when(F.isnull("date"), F.col("day")).alias("bad_date"),
        F.when(F.isnull("moment"), F.col("extracted_at")).alias("bad_timestamp"),
    )


def fill_gaps(df: DataFrame, fill_value: float = FILL_VALUE) -> DataFrame:
    """Fill missing measures with `fill_value`. Missing weather codes stay null."""
    return df.fillna(fill_value, [name for name in df.columns if name in MEASURES])


def clean_days(bronze: DataFrame, fill: float = FILL_VALUE) -> DataFrame:
    """Flatten bronze and fill missing measures, keeping `bad_date` and `bad_timestamp`."""
    return fill_gaps(flatten_days(bronze), fill)


@dataclass(frozen=True)
class CleanedRuns:
    """Silver rows from valid runs, and one summary row per failed run."""

    silver: DataFrame
    failed_runs: DataFrame


def clean_runs(
    bronze: DataFrame,
    fill: float = FILL_VALUE,
    name_runs: Callable[[DataFrame], DataFrame] | None = None,
) -> CleanedRuns:
    """Clean whole runs. One malformed date or time fails its run, and the others go on.

    The parsed records are checkpointed so that checking the runs does not cost a second parse.
    The check expands only malformed records into days, and reads nothing if the parse met none.

    `name_runs` fills in missing run ids. It is given that checkpoint, with any columns that
    `bronze` has beyond the usual ones, so it can look for them without reading the source again.
    """
    has_invalid_date = F.exists(
        "daily.time", lambda day: day.isNotNull() & parse_date(day).isNull()
    )
    has_invalid_timestamp = F.isnotnull("extracted_at") & F.isnull("moment")
    extra = bronze.drop(*BRONZE.names).columns if name_runs else ()
    parsed_df = _parse_records(bronze, extra=extra).withColumn(
        "malformed", has_invalid_date | has_invalid_timestamp
    )
    observation = Observation()
    records_df = checkpoint(
        parsed_df.observe(observation, F.count_if("malformed").alias("n_malformed"))
    )
    if name_runs:
        records_df = name_runs(records_df)
    malformed_df = (
        records_df.where("malformed")
        if observation.get["n_malformed"]
        else records_df.limit(0)
    )
    malformed_value = F.coalesce("bad_date", "bad_timestamp")
    failed_runs = measure(
        _explode_days(malformed_df, columns=())
        .where(malformed_value.isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_malformed"),
            F.min("record_id").alias("first_record_id"),
            F.min_by(malformed_value, F.struct("record_id", "day_pos")).alias(
                "first_malformed"
            ),
        )
    )
    valid_df = _explode_days(
        anti_join(records_df, failed_runs, "run_id", spread_by=["record_id"])
    )
    return CleanedRuns(
        fill_gaps(valid_df, fill).drop("bad_date", "bad_timestamp"), failed_runs.rows
    )
