"""Readers for the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from galewatch import schemas
from galewatch.plans.execution import ensure_parallelism


@dataclass(frozen=True)
class Tables:
    """A folder that stores each table as `<name>.parquet`, either a file or a folder of files.

    Only the tables that a query reads have to exist. A warehouse uses the same layout.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with an explicit schema to avoid reading footers during planning."""
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df.select(*schema.names)

    @property
    def city_list(self) -> DataFrame:
        """The cities to fetch forecasts for, numbered by `src_pos`."""
        return self.read("city_list", schemas.CITY_LIST)

    @property
    def city_files(self) -> DataFrame:
        """Uploaded city lists, one CSV file per row."""
        return self.read("city_files", schemas.BINARY_FILES)

    @property
    def replies(self) -> DataFrame:
        """Forecast API responses from a single run."""
        return self.read("api_replies", schemas.REPLIES)

    @property
    def bronze(self) -> DataFrame:
        """Raw fetched responses, before cleaning."""
        return self.read("bronze_records", schemas.BRONZE)

    @property
    def bronze_to_parse(self) -> DataFrame:
        """The bronze records, partitioned for parallel response parsing."""
        return ensure_parallelism(self.bronze, "record_id")

    @property
    def bronze_files(self) -> DataFrame:
        """Legacy bronze runs, one JSON array per row."""
        return self.read("bronze_files", schemas.TEXT_FILES)

    @property
    def silver(self) -> DataFrame:
        """Cleaned daily forecasts, before scoring and loading."""
        return self.read("silver_forecasts", schemas.SILVER_RUNS)

    @property
    def silver_to_print(self) -> DataFrame:
        """The silver rows, partitioned for parallel serialization to text."""
        return ensure_parallelism(self.silver, "seq")

    @property
    def silver_files(self) -> DataFrame:
        """Legacy silver runs, one CSV file per row."""
        return self.read("silver_files", schemas.TEXT_FILES)

    @property
    def cities(self) -> DataFrame:
        """The warehouse's city dimension."""
        return self.read("dim_cities", schemas.CITIES)

    @property
    def facts(self) -> DataFrame:
        """The warehouse's forecast fact table, with at most one row per city and date."""
        return self.read("fact_weather_forecasts", schemas.FACTS)

    @property
    def selections(self) -> DataFrame:
        """Saved dashboard filters."""
        return self.read("dashboard_selections", schemas.SELECTIONS)
