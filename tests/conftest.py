import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastegrid.sources.tables import SCHEMAS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import LARGE_INPUT_CONF, append_table_files

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.driver.memory": "6g",
    # Use a large UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # The remaining settings reduce the overhead of running many tiny Spark jobs.
    "spark.sql.shuffle.partitions": 2,
    "spark.default.parallelism": 2,
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.ui.retainedExecutions": 10,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough ratings for a model to beat the global mean baseline."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of edge-case tables, each split across three files."""
    data_dir = tmp_path_factory.mktemp("odd")
    for part in range(3):
        append_table_files(
            data_dir, **{name: rows[part::3] for name, rows in EDGE_CASE_TABLES.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_table_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session configs for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    configure(LARGE_INPUT_CONF)
