"""Data-quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from galewatch.quality import city_list, coverage, identity, responses
from galewatch.sources.tables import Tables


def city_list_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city list rows that would waste a request, overwrite another city or block a load."""
    return city_list.find_city_list_issues(Tables(spark, data_dir).city_list)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records that yield no rows or make cleaning fail, with the reason."""
    return responses.rejects(Tables(spark, data_dir).bronze_to_parse)


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, null, missing, malformed and surplus values per run and measure."""
    return responses.profile_values(Tables(spark, data_dir).bronze_to_parse)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that the API added, renamed or omitted in each run."""
    return responses.profile_field_presence(Tables(spark, data_dir).bronze_to_parse)


def zero_fill_risk_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts that score as cold only because a missing temperature is zero-filled."""
    return responses.find_false_cold_days(Tables(spark, data_dir).bronze_to_parse)


def city_coordinate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's coordinate history across runs, which the dimension does not retain."""
    return identity.build_coordinate_history(Tables(spark, data_dir).bronze)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that are duplicated in the dimension because names are matched exactly."""
    return identity.find_name_variants(Tables(spark, data_dir).cities)


def missed_cities_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities missing from each run, with their consecutive missed run count."""
    tables = Tables(spark, data_dir)
    return coverage.find_missing_cities(tables.city_list, tables.bronze)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each city's stored history."""
    tables = Tables(spark, data_dir)
    return coverage.find_date_gaps(tables.cities, tables.facts)


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each city's stored forecast lags behind the freshest city."""
    tables = Tables(spark, data_dir)
    return coverage.compute_freshness(tables.cities, tables.facts, tables.city_list)


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing maximum temperatures from the three nearest cities within 50 km."""
    tables = Tables(spark, data_dir)
    return coverage.estimate_missing_temperatures(tables.cities, tables.facts)
