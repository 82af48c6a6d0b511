import os

import pytest

from galewatch.operators import joins
from galewatch.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "Europe/Paris",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables with nulls, duplicates, malformed data and boundary values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force every join to use the strategy for tables too large to broadcast."""
    monkeypatch.setattr(joins, "MIN_BROADCAST_LIMIT", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", 0)
    spark.conf.set(joins.BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(joins.BROADCAST_LIMIT_SETTING)
