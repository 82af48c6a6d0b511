"""Jobs that publish reports and dashboard KPIs from the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.dashboard.filters import apply_selections
from galewatch.dashboard.indicators import format_kpis, compute_kpis
from galewatch.notices import report
from galewatch.operators.ordering import top_rows
from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import run_concurrently
from galewatch.reports import questions
from galewatch.sources.layer_files import write_parquet
from galewatch.warehouse.store import Warehouse

SUMMARY_ROWS = 5


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: its output folder name, query function and ranking column."""

    name: str
    answer: Callable[[DataFrame, DataFrame], DataFrame]
    value: str
    dated: bool = False

    @property
    def order(self) -> list[Column | str]:
        return questions.descending_order(
            self.value, *(["forecast_date"] if self.dated else [])
        )


REPORTS = (
    ReportSpec("hottest_forecasts", questions.hottest_days, "temp_max"),
    ReportSpec(
        "max_precipitation_by_city", questions.wettest_cities, "precipitation_max"
    ),
    ReportSpec("mean_risk_by_city", questions.riskiest_cities, "risque_moyen"),
    ReportSpec("risk_ranking", questions.city_day_risks, "risk_score", dated=True),
    ReportSpec(
        "peak_risk_day_per_city", questions.peak_risk_days, "risk_score", dated=True
    ),
)


def publish_reports(warehouse: Warehouse, output_folder: str) -> DataFrame:
    """Overwrite each report's folder with its sorted results and return the top rows of each.

    Both tables are read once and checkpointed, so reports stay consistent during a concurrent load.
    Facts are read first: cities are loaded before their facts, so every fact has a matching city.
    """
    fact_cols = (
        "city_id",
        "forecast_date",
        "temp_max",
        "precipitation_sum",
        "risk_score",
        "risk_level",
    )
    facts = checkpoint(warehouse.facts.read().select(*fact_cols))
    cities = checkpoint(warehouse.cities.read().select("city_id", "city_name"))

    def publish_report(report_number: int, spec: ReportSpec) -> DataFrame:
        path = f"{output_folder}/{report_number}_{spec.name}"
        report_df = spec.answer(cities, facts).orderBy(*spec.order)
        report_df.write.mode("overwrite").parquet(path)
        published_df = warehouse.spark.read.schema(report_df.schema).parquet(path)
        forecast_date = (
            F.col("forecast_date") if spec.dated else F.lit(None).cast("date")
        )
        return top_rows(published_df, spec.order, SUMMARY_ROWS).select(
            F.lit(report_number).alias("question"),
            "position",
            "city_name",
            forecast_date.alias("forecast_date"),
            F.col(spec.value).cast("decimal(7,2)").alias("value"),
        )

    tasks = (
        partial(publish_report, *numbered_spec)
        for numbered_spec in enumerate(REPORTS, start=1)
    )
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, *tasks))


def refresh_dashboard(
    warehouse: Warehouse, selections: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite `indicators` with the KPIs and alert for each saved selection, and return them.

    Selections that match no forecasts have no KPIs and are reported in `empty_selections`.
    """
    key_cols = ["selection_id"]
    filtered_df = apply_selections(
        warehouse.cities.read(), warehouse.facts.read(), selections
    )
    kpis_df = checkpoint(format_kpis(compute_kpis(filtered_df, key_cols), key_cols))
    unmatched_df = selections.join(kpis_df, key_cols, "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: write_parquet(kpis_df, f"{output_folder}/indicators"),
        lambda: report(
            unmatched_df,
            "Selections without forecasts",
            f"{output_folder}/empty_selections",
        ),
    )
    return kpis_df
