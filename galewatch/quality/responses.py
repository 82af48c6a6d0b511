"""Data quality checks for bronze response defects that cleaning would mask or fail on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.parsing import parse_date, parse_timestamp, is_finite
from galewatch.functions.responses import DAILY_FIELDS, daily_keys, is_json, list_length
from galewatch.functions.risk import risk_level, risk_score
from galewatch.layers.cleaning import FILL_VALUE, extract_daily, flatten_days
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import prevent_filter_pushdown
from galewatch.schemas import DAILY_LISTS, SCORED_MEASURES


def rejects(bronze: DataFrame) -> DataFrame:
    """Return records that yield no days or fail their run, with the first matching reason."""
    response = F.col("raw_response")
    days = F.col("daily.time")
    has_days = list_length(days) > 0
    parse_error = F.when(
        F.exists(days, lambda day: day.isNotNull() & parse_date(day).isNull()),
        "bad_date",
    ).when(parse_timestamp(F.col("extracted_at")).isNull(), "bad_timestamp")
    reason = (
        F.when(has_days, parse_error)
        .when(response.isNull(), "no_response")
        .when(is_json(response), "no_days")
        .otherwise("invalid_json")
    )
    return (
        extract_daily(bronze, lists=())
        .select(
            "record_id",
            "run_id",
            "city",
            reason.alias("reason"),
            has_days.alias("fails_run"),
        )
        .where("reason IS NOT NULL")
    )


def profile_values(bronze: DataFrame) -> DataFrame:
    """Count numeric, null, missing, invalid and surplus values per run and measure.

    Array elements are counted within each record, so only partial aggregates are shuffled.
    """
    n_days = list_length(F.col("daily.time"))
    names = list(DAILY_LISTS.values())
    measure_arrays = F.map_from_arrays(
        F.lit(names), F.array(*(f"daily.{name}" for name in names))
    )
    per_measure = (
        extract_daily(bronze)
        .where(n_days > 0)
        .select(
            "run_id",
            n_days.alias("n_days"),
            F.explode(measure_arrays).alias("measure", "values"),
        )
    )

    used_values = F.slice("values", 1, F.col("n_days"))
    n_used = list_length(used_values)
    n_non_null = list_length(F.array_compact(used_values))
    n_numeric = list_length(F.filter(used_values, is_finite))
    counts = {
        "n_days": F.col("n_days"),
        "n_numeric": n_numeric,
        "n_null": n_used - n_non_null,
        "n_absent": F.col("n_days") - n_used,
        "n_junk": n_non_null - n_numeric,
        "n_surplus": list_length(F.col("values")) - n_used,
    }
    return per_measure.groupBy("run_id", "measure").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )


def profile_field_presence(bronze: DataFrame) -> DataFrame:
    """Count the `daily` objects with and without each expected or observed field, per run."""
    key_counts = checkpoint(
        bronze.select(
            "run_id",
            prevent_filter_pushdown(daily_keys(F.col("raw_response"))).alias("keys"),
        )
        .where("keys IS NOT NULL")
        .groupBy("run_id", "keys")
        .count()
    )
    run_totals = key_counts.groupBy("run_id").agg(F.sum("count").alias("n_records"))
    present_count = F.when(
        F.array_contains("keys", F.col("field")), F.col("count")
    ).otherwise(0)
    field_counts = (
        key_counts.withColumn(
            "field", F.explode(F.array_union("keys", F.lit(list(DAILY_FIELDS))))
        )
        .groupBy("run_id", "field")
        .agg(F.sum(present_count).alias("n_present"))
    )
    return skew_join(field_counts, run_totals, ["run_id"], spread_by=["field"]).select(
        "run_id",
        "field",
        F.col("field").isin(*DAILY_FIELDS).alias("expected"),
        "n_present",
        (F.col("n_records") - F.col("n_present")).alias("n_absent"),
    )


def find_false_cold_days(bronze: DataFrame) -> DataFrame:
    """Score days with no max temperature, with and without the fill value, which counts as cold."""
    days = flatten_days(bronze, SCORED_MEASURES)
    scored = days.where("temperature_max IS NULL").select(
        "record_id",
        "day_pos",
        "city",
        risk_score().alias("unfilled_score"),
        risk_score(temperature=F.lit(FILL_VALUE)).alias("filled_score"),
    )
    return scored.withColumns(
        {
            f"{variant}_level": risk_level(f"{variant}_score")
            for variant in ("unfilled", "filled")
        }
    )
