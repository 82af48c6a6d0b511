"""Filter the serving view by city, date range and risk level.

An empty list disables that filter. The date filter applies only when both bounds are set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.dashboard.view import VIEW_COLUMNS, get_date_range
from galewatch.functions.times import date_literal
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import Measured, measure
from galewatch.plans.execution import run_concurrently
from galewatch.schemas import SELECTIONS
from galewatch.warehouse.star import with_city_names


@dataclass(frozen=True)
class Selection:
    """A user's filter criteria, applied as literals to enable file and partition pruning."""

    cities: Sequence[str] | None = None
    start_date: date | None = None
    end_date: date | None = None
    risk_levels: Sequence[str] | None = None

    def apply(self, view: DataFrame) -> DataFrame:
        """Return the serving view rows that match this selection."""
        if self.cities:
            view = view.where(F.col("city_name").isin(*self.cities))
        if self.start_date and self.end_date:
            start = date_literal(self.start_date)
            end = date_literal(self.end_date)
            view = view.where(F.col("forecast_date").between(start, end))
        if self.risk_levels:
            view = view.where(F.col("risk_level").isin(*self.risk_levels))
        return view


def apply_selections(
    cities: DataFrame, facts: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return each serving view row once per matching selection, with `selection_id` first.

    To avoid a cross join, selections with a city filter are joined on city, and the rest on the
    months they cover. A filter is skipped if its column is missing from `selections`.
    """
    has_date_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    selections = selections.to(SELECTIONS).withColumns(
        {
            bound: F.when(has_date_range, F.col(bound))
            for bound in ("start_date", "end_date")
        }
    )
    city_selections, month_selections, facts = run_concurrently(
        facts.sparkSession,
        lambda: measure(_expand_selections_by_city(selections, cities)),
        lambda: measure(
            _expand_selections_by_month(
                selections.where(_is_empty_filter("cities")), facts
            )
        ),
        lambda: _filter_to_selection_date_range(facts, selections),
    )
    facts_with_month = with_city_names(facts, cities).withColumn(
        "month", F.trunc("forecast_date", "month")
    )
    matches_date = ~has_date_range | F.col("forecast_date").between(
        F.col("start_date"), F.col("end_date")
    )
    matches_level = _is_empty_filter("risk_levels") | F.array_contains(
        "risk_levels", F.col("risk_level")
    )

    def join_selections(
        df: DataFrame, expanded_selections: Measured, join_key: str
    ) -> DataFrame:
        input_df = df if expanded_selections.count else df.limit(0)
        candidates = skew_join(
            input_df, expanded_selections, [join_key], spread_by=["id"]
        )
        return candidates.where(matches_date & matches_level).select(
            "selection_id", *VIEW_COLUMNS
        )

    return join_selections(facts, city_selections, "city_id").union(
        join_selections(facts_with_month, month_selections, "month")
    )


def _filter_to_selection_date_range(
    facts: DataFrame, selections: DataFrame
) -> DataFrame:
    """Filter facts to the selections' overall date range, if every selection has a range."""
    start = F.unix_date("start_date")
    end = F.unix_date("end_date")
    date_stats = selections.agg(F.bool_and(start.isNotNull()), F.min(start), F.max(end))
    all_bounded, *epoch_days = date_stats.first()
    if not all_bounded:
        return facts
    min_date, max_date = (F.date_from_unix_date(F.lit(day)) for day in epoch_days)
    return facts.where(F.col("forecast_date").between(min_date, max_date))


def _expand_selections_by_city(selections: DataFrame, cities: DataFrame) -> DataFrame:
    exploded = selections.withColumn(
        "city_name", F.explode(F.array_distinct("cities"))
    ).drop("cities")
    return exploded.join(cities.select("city_id", "city_name"), "city_name")


def _expand_selections_by_month(selections: DataFrame, facts: DataFrame) -> DataFrame:
    """Explode each selection into one row per month, clamped to the fact table's date range."""
    fact_date_range = (
        get_date_range(facts).select(F.struct("min_date", "max_date")).scalar()
    )
    start = F.trunc(F.greatest("start_date", "stored.min_date"), "month")
    end = F.trunc(F.least("end_date", "stored.max_date"), "month")
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    with_bounds = selections.withColumn("stored", fact_date_range)
    return with_bounds.withColumn("month", F.explode(months)).drop("cities", "stored")


def _is_empty_filter(col_name: str) -> Column:
    return F.coalesce(F.array_size(col_name), F.lit(0)) == 0
