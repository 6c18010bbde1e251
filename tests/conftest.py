"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketbars.queries import discover_queries
from marketbars.runtime import build_session
from marketbars.storage.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables

# The tests run many tiny query plans, so the JVM's optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample inputs at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the directory of sample inputs covering about 100 symbols."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic edge-case inputs and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a function that runs a named query against ``tmp_path`` and collects sorted rows.

    Dates are formatted as ``MM-DD`` and floats are rounded to nine decimal places.
    """

    def normalize(value: object) -> object:
        if isinstance(value, date):
            return f"{value:%m-%d}"
        return round(value, 9) if isinstance(value, float) else value

    def run_query(name: str, columns: str, where: str = "true") -> list[tuple]:
        result_df = discover_queries()[name](spark, str(tmp_path)).filter(where)
        rows = result_df.select(columns.split()).orderBy(columns.split()).collect()
        return [tuple(map(normalize, row)) for row in rows]

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so that small shuffles span multiple partitions, as on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
