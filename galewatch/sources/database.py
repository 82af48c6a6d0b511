"""JDBC access to tables in a relational database."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from galewatch.plans.checkpoints import measure, create_temp_folder

SETTINGS_PREFIX = "spark.galewatch.jdbc."
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` (user, password, ...) are passed to Spark unchanged.

    `connections` limits the number of tasks that access the database concurrently.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """The database that the session's `spark.galewatch.jdbc.*` settings describe.

        Without a `url`, either here or among them, a local session gets an embedded one.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        if not (url or configured_url):
            return cls.embedded(spark)
        connections = int(options.pop("connections", cls.connections))
        return cls(url or configured_url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary Derby database. It opens no port, so only this process can use it."""
        # `local-cluster` is rejected too, because its executors run in separate processes.
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        # Stop Derby from writing a log file to the working directory.
        null_stream = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream
        )
        return cls(f"jdbc:derby:{create_temp_folder()}/database;create=true")

    def write(self, df: DataFrame, table: str, key: str) -> int:
        """Overwrite `table`, creating it if needed, and return its row count.

        Tasks commit independently, so a task that fails just after committing inserts duplicates
        on retry. The row count is therefore verified, and the write is retried on a mismatch.
        """
        source = measure(df.repartition(self.connections, key))
        writer = source.rows.write.format("jdbc").mode("overwrite")
        writer = writer.options(
            **self._options(dbtable=table, truncate=True, batchsize=10_000)
        )
        for _ in range(WRITE_ATTEMPTS):
            writer.save()
            if self.count(df.sparkSession, table) == source.count:
                return source.count
        raise RuntimeError(
            f"{table} does not hold the {source.count} rows that were sent to it"
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to `table`, creating the table if needed."""
        options = self._options(
            dbtable=table, batchsize=10_000, numPartitions=self.connections
        )
        df.write.format("jdbc").mode("append").options(**options).save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute `statements` atomically in a single database transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether `table`, as an unquoted identifier, exists in the connection's schema."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column `key`."""
        quoted = (
            f"`{key}`"
            if self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else f'"{key}"'
        )
        bounds_query = (
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}"
        )
        lower_bound, upper_bound = self.query(spark, bounds_query).first()
        partitioning = {
            "partitionColumn": key,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.connections,
        }
        return (
            spark.read.format("jdbc")
            .options(**self._options(dbtable=table, **partitioning))
            .load()
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed by the database."""
        return self.query(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0]

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return spark.read.format("jdbc").options(**self._options(query=sql)).load()

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC connection, rolling back uncommitted changes on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _options(self, **extra_options: object) -> dict[str, object]:
        defaults = {"url": self.url, "preferTimestampNTZ": True, "fetchsize": 10_000}
        return {**defaults, **extra_options, **self.options}
