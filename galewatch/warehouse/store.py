"""Storage layout and access for the warehouse tables."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from galewatch.plans.execution import run_concurrently
from galewatch.schemas import CITIES, FACTS, LONG, schema
from galewatch.sources.stored_table import StoredTable
from galewatch.warehouse.star import with_city_names

CITIES_TABLE = "dim_cities"
FACTS_TABLE = "fact_weather_forecasts"

USED_IDS = schema(id=LONG, city_id=LONG)

# Each load that inserts facts appends a file to `used_ids`, which is compacted above this limit.
MAX_ID_ENTRIES = 32


def _max_id_columns() -> list[Column]:
    return [F.coalesce(F.max(name), F.lit(0)).alias(name) for name in USED_IDS.names]


class Warehouse:
    """A folder containing the city dimension and the date-partitioned forecast fact table.

    Loads keep cities unique by name and facts unique by city and date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.cities = StoredTable(spark, folder, CITIES_TABLE, CITIES)
        self.facts = StoredTable(spark, folder, FACTS_TABLE, FACTS, "forecast_date")
        self._used_ids = StoredTable(spark, folder, "used_ids", USED_IDS)

    def create(self) -> "Warehouse":
        """Create any missing tables and complete any interrupted writes."""
        run_concurrently(
            self.spark, self.cities.create, self.facts.create, self._used_ids.create
        )
        return self

    def seed(self, cities: DataFrame, facts: DataFrame) -> "Warehouse":
        """Create the tables from existing rows, preserving ids. Fails if the tables exist."""
        run_concurrently(
            self.spark,
            lambda: self.cities.write(cities.to(CITIES), "errorifexists"),
            lambda: self.facts.write(facts.to(FACTS), "errorifexists"),
            lambda: self.reserve_ids(facts),
        )
        return self

    def named_facts(self) -> DataFrame:
        """Return stored facts with their city names, dropping facts with no matching city."""
        return with_city_names(self.facts.read(), self.cities.read())

    def highest_in_facts(self) -> Row:
        """Return the highest `id` and `city_id` ever used by a fact, or 0 if there are none.

        These high-water marks are persisted so that loads avoid a full scan. If none are recorded
        because the facts were not written through this class, the facts are scanned once.
        """
        entries = self._used_ids.read().coalesce(1)
        id_stats = entries.agg(
            *_max_id_columns(), F.count("*").alias("entries")
        ).first()
        if not id_stats.entries:
            self.reserve_ids(self.facts.read())
            return self.highest_in_facts()
        if id_stats.entries > MAX_ID_ENTRIES:
            self._used_ids.replace(self._used_ids.read().agg(*_max_id_columns()))
        return id_stats

    def reserve_ids(self, facts: DataFrame) -> None:
        """Record the highest ids in `facts` as used. Call this before writing the facts."""
        self._used_ids.write(facts.agg(*_max_id_columns()).to(USED_IDS), "append")

    def replace_facts(self, facts: DataFrame) -> None:
        """Overwrite the date partitions present in `facts`, reserving their ids before the commit."""
        max_ids = self.facts.prepare(
            facts, **{name: F.max(name) for name in USED_IDS.names}
        )
        id_cols = (
            F.lit(value).cast(LONG).alias(name) for name, value in max_ids.items()
        )
        self.reserve_ids(self.spark.range(1, numPartitions=1).select(*id_cols))
        self.facts.commit()

    def register(self, database: str) -> None:
        """Register both tables in a catalog database for other tools; rerun to add new partitions."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for table in (self.cities, self.facts):
            table.register(f"{database}.{table.name}")

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL in which `dim_cities` and `fact_weather_forecasts` are these tables."""
        for table in (self.cities, self.facts):
            table.read().createOrReplaceTempView(table.name)
        return self.spark.sql(query)
