"""Fetch forecasts from a live service."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from galewatch.extraction.client import RESULT, PacedClient, Reply, http_get
from galewatch.extraction.outcomes import classify_replies
from galewatch.plans.checkpoints import checkpoint
from galewatch.schemas import schema

PUBLIC_SERVICE_URL = "https://api.open-meteo.com/v1/forecast"
SERVICE_URL_SETTING = "spark.galewatch.serviceUrl"


@dataclass(frozen=True)
class LiveService:
    """Fetches each city's daily measures within the service's rate limit.

    Throughput is bounded by the rate limit rather than cluster size, so cities are split into
    `lanes` partitions (one task each) that share `cities_per_second`. Increase both together for
    a service with a higher limit.
    """

    url: str = PUBLIC_SERVICE_URL
    cities_per_second: float = 9.0
    lanes: int = 3
    backoff_seconds: float = 1.0
    get: Callable[[str, float], Reply] = http_get

    def __call__(self, cities: DataFrame) -> DataFrame:
        """Fetch eagerly and checkpoint the responses so later actions do not repeat requests."""
        request_interval = self.lanes / self.cities_per_second
        client = PacedClient(self.url, request_interval, self.backoff_seconds, self.get)
        partitioned = cities.repartition(self.lanes, "src_pos")
        responses = partitioned.mapInArrow(
            client.fetch_batches, schema(cities.schema, RESULT)
        )
        return classify_replies(checkpoint(responses))
