"""Extraction queries for a data directory's city list, using recorded or live responses."""

from pyspark.sql import DataFrame, SparkSession
from galewatch.extraction.live import (
    PUBLIC_SERVICE_URL,
    SERVICE_URL_SETTING,
    LiveService,
)
from galewatch.extraction.replay import RecordedService
from galewatch.sources.tables import Tables


def _replay_responses(
    spark: SparkSession, data_dir: str, keep_bodies: bool
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return RecordedService(tables.replies, keep_bodies)(tables.city_list)


def forecast_fetch_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch a live response for every listed city, at under ten cities per second.

    Set `spark.galewatch.serviceUrl` to override the public endpoint.
    """
    service = LiveService(spark.conf.get(SERVICE_URL_SETTING, PUBLIC_SERVICE_URL))
    return service(
        Tables(spark, data_dir).city_list.select("src_pos", "city", "lat", "lng")
    )
