"""Dashboard queries over a data directory, evaluated for each of its saved selections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.dashboard import view
from galewatch.dashboard.filters import apply_selections
from galewatch.dashboard.indicators import format_kpis, compute_kpis
from galewatch.jobs.publish import refresh_dashboard
from galewatch.plans.checkpoints import new_scratch_path
from galewatch.sources.tables import Tables
from galewatch.warehouse.store import Warehouse

SELECTION_ID_COLUMN = "selection_id"


def forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with their city names, sorted by date and city."""
    tables = Tables(spark, data_dir)
    return view.build_serving_view(tables.cities, tables.facts).orderBy(
        "forecast_date", "city_name"
    )


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city names available in the city filter."""
    tables = Tables(spark, data_dir)
    return view.get_city_options(tables.cities, tables.facts)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates available in the date filter."""
    tables = Tables(spark, data_dir)
    return view.get_period_bounds(tables.cities, tables.facts)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPIs and the alert message to the shared scratch directory."""
    selections = Tables(spark, data_dir).selections
    output_path = new_scratch_path(spark, "dashboard")
    return refresh_dashboard(Warehouse(spark, data_dir), selections, output_path)


def _get_filtered_forecasts(
    spark: SparkSession, data_dir: str, *filter_cols: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    selections = tables.selections.select(SELECTION_ID_COLUMN, *filter_cols)
    return apply_selections(tables.cities, tables.facts, selections)


def filtered_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts matching all three filters, for the detail table."""
    return _get_filtered_forecasts(
        spark, data_dir, "cities", "start_date", "end_date", "risk_levels"
    )


def forecasts_in_selected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts filtered by city only."""
    return _get_filtered_forecasts(spark, data_dir, "cities")


def forecasts_in_selected_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts filtered by date range only."""
    return _get_filtered_forecasts(spark, data_dir, "start_date", "end_date")


def forecasts_at_selected_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts filtered by risk level only."""
    return _get_filtered_forecasts(spark, data_dir, "risk_levels")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five KPIs as unformatted values."""
    kpis = _get_selection_kpis(spark, data_dir)
    return kpis.withColumn("riskiest_city", F.col("riskiest.city_name")).drop(
        "riskiest"
    )


def _get_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per selection. Spark prunes unselected aggregates, so they add no cost."""
    return compute_kpis(filtered_forecasts(spark, data_dir), [SELECTION_ID_COLUMN])


def kpi_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct cities per selection."""
    return _get_selection_kpis(spark, data_dir).select(SELECTION_ID_COLUMN, "n_cities")


def kpi_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per selection."""
    return _get_selection_kpis(spark, data_dir).select(
        SELECTION_ID_COLUMN, "max_temperature"
    )


def kpi_max_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily precipitation per selection."""
    return _get_selection_kpis(spark, data_dir).select(
        SELECTION_ID_COLUMN, "max_precipitation"
    )


def kpi_at_risk_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of at-risk city-days per selection."""
    return _get_selection_kpis(spark, data_dir).select(
        SELECTION_ID_COLUMN, "at_risk_periods"
    )


def riskiest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast with the highest risk score per selection."""
    return (
        _get_selection_kpis(spark, data_dir)
        .where("riskiest IS NOT NULL")
        .select(SELECTION_ID_COLUMN, "riskiest.*")
    )


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display labels for the maximum temperature and precipitation."""
    formatted_kpis = format_kpis(
        _get_selection_kpis(spark, data_dir), [SELECTION_ID_COLUMN]
    )
    return formatted_kpis.select(
        SELECTION_ID_COLUMN, "temp_label", "precipitation_label"
    )


def risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert message per selection."""
    return format_kpis(
        _get_selection_kpis(spark, data_dir), [SELECTION_ID_COLUMN]
    ).select(SELECTION_ID_COLUMN, "alert")
