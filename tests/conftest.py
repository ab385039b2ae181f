"""Shared Spark session and workspace fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dinemart.session import build_session
from dinemart.settings import Settings
from dinemart.sources.database import get_sandbox_database_url
from dinemart.sources.dumps import DUMP_FORMATS
from dinemart.sources.warehouse import Warehouse
from dinemart.sources.workspace import Workspace, sandbox
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with eight threads, task retries, and a DST time zone that must not affect results."""
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[8,2]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["parquet", "database"])
def warehouse(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path
) -> Warehouse:
    """An empty warehouse for each backend. The database is embedded in the Spark session's process."""
    location = (
        str(tmp_path / "warehouse")
        if request.param == "parquet"
        else get_sandbox_database_url(spark, Settings())
    )
    return Workspace(spark, Settings(warehouse=location, db_connections=3)).warehouse


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory containing the edge-case rows as Parquet tables."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def odd_dumps(spark: SparkSession, odd_snapshot: str) -> str:
    """A directory containing the edge-case rows in the source system's file formats."""
    return sandbox(spark, odd_snapshot, dumps=list(DUMP_FORMATS)).dumps.folder


@pytest.fixture
def workspace(
    spark: SparkSession, odd_snapshot: str, odd_dumps: str, tmp_path
) -> Workspace:
    """A workspace with the edge-case dumps, no stages yet, and a working copy of the edge-case warehouse."""
    locations = {name: str(tmp_path / name) for name in ("stages", "warehouse")}
    return Workspace(
        spark, Settings(dumps=odd_dumps, warehouse_base=odd_snapshot, **locations)
    )
