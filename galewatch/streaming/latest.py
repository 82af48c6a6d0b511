"""Streaming jobs that maintain the latest forecast per city-day and its derived metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.forecasts.city_days import (
    CITY_DAY_KEY,
    extraction_order,
    newest,
    filter_valid_city_days,
)
from galewatch.functions.risk import WARNING_SCORE, risk_score
from galewatch.reports.regions import REGION_KEY, with_city_attributes
from galewatch.schemas import DATE, DOUBLE, INT, LONG, MEASURES, STRING, TIME, schema
from galewatch.sources.stored_table import StoredTable
from galewatch.streaming.running import start_update_stream

LATEST_FORECASTS = schema(
    city=STRING,
    date=DATE,
    seq=LONG,
    extracted_at=TIME,
    **dict.fromkeys(MEASURES, DOUBLE),
    weather_code=INT,
    n_received=LONG,
)
LATEST_SCORES = schema(city=STRING, date=DATE, risk_score=DOUBLE)
REGION_INDICATORS = schema(
    country=STRING,
    admin_name=STRING,
    date=DATE,
    n_cities=LONG,
    n_at_risk=LONG,
    max_score=DOUBLE,
)


def latest_forecasts(spark: SparkSession, folder: str) -> StoredTable:
    """Return the target table of `upsert_latest_forecasts`."""
    return StoredTable(spark, folder, "latest_forecasts", LATEST_FORECASTS, "date")


def region_indicators(spark: SparkSession, folder: str) -> StoredTable:
    """Return the target table of `maintain_region_indicators`."""
    return StoredTable(spark, folder, "region_indicators", REGION_INDICATORS, "date")


def upsert_latest_forecasts(
    silver: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest row per city-day. Late-arriving data never overwrites a newer row."""
    table = latest_forecasts(silver.sparkSession, folder)
    table.create()
    forecast = F.struct("seq", "extracted_at", *MEASURES, "weather_code")
    latest_df = (
        filter_valid_city_days(silver)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.max_by(forecast, extraction_order()).alias("row"),
            F.count("*").alias("n_received"),
        )
        .select(*CITY_DAY_KEY, "row.*", "n_received")
    )
    return start_update_stream(
        latest_df, lambda df: table.upsert(df, CITY_DAY_KEY), folder, interval
    )


def maintain_region_indicators(
    silver: DataFrame, city_list: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each region's daily city count, at-risk count and max score from latest forecasts.

    A maximum cannot be retracted when its source row is replaced, so the latest scores are stored
    and the dates affected by each batch are re-aggregated from them.
    """
    scores_table = StoredTable(
        silver.sparkSession, folder, "latest_scores", LATEST_SCORES, "date"
    )
    indicators_table = region_indicators(silver.sparkSession, folder)
    scores_table.create()
    indicators_table.create()

    def update_indicators(updates_df: DataFrame) -> None:
        current_df = scores_table.read_dates(
            scores_table.upsert(updates_df, CITY_DAY_KEY)
        )
        indicators_df = (
            with_city_attributes(current_df, city_list, name="city")
            .groupBy(*REGION_KEY, "date")
            .agg(
                F.count("*").alias("n_cities"),
                F.count_if(F.col("risk_score") >= WARNING_SCORE).alias("n_at_risk"),
                F.max("risk_score").alias("max_score"),
            )
        )
        indicators_table.write(indicators_df, "overwrite")

    latest_df = newest(
        filter_valid_city_days(silver), CITY_DAY_KEY, risk_score().alias("risk_score")
    )
    return start_update_stream(latest_df, update_indicators, folder, interval)
