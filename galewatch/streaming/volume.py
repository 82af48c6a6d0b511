"""Monitor data volume and quality by extraction hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.functions.times import hour_start
from galewatch.layers.cleaning import FILL_VALUE
from galewatch.schemas import DATE, LONG, STRING, TIME, schema
from galewatch.sources.stored_table import StoredTable
from galewatch.streaming.running import start_update_stream

CITY_HOURS = schema(
    day=DATE,
    hour_start=TIME,
    city=STRING,
    n_rows=LONG,
    n_incomplete=LONG,
    n_zero_temperature=LONG,
)
CITY_HOUR_KEY = ["day", "hour_start", "city"]


def _city_hours_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, "city_hours", CITY_HOURS, "day")


def count_extractions(
    silver: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert row and defect counts per hour and city, as a stream cannot count distinct cities."""
    table = _city_hours_table(silver.sparkSession, folder)
    table.create()
    extracted_at = F.col("extracted_at")
    is_incomplete = F.expr("city IS NULL OR date IS NULL OR weather_code IS NULL")
    totals = (
        silver.withColumn("day", extracted_at.cast("date"))
        .withColumn("hour_start", hour_start(extracted_at))
        .groupBy(*CITY_HOUR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_incomplete).alias("n_incomplete"),
            F.count_if(F.col("temperature_max") == FILL_VALUE).alias(
                "n_zero_temperature"
            ),
        )
    )
    return start_update_stream(
        totals, lambda df: table.upsert(df, CITY_HOUR_KEY), folder, interval
    )


def read_hourly_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly row, distinct city and defect counts from the output of `count_extractions`."""
    counts = _city_hours_table(spark, folder).read()
    return counts.groupBy("hour_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("city").alias("n_cities"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.sum("n_zero_temperature").alias("n_zero_temperature"),
    )
