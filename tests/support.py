"""Helpers for building small test inputs and comparing results against reference SQL or expected rows."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinemart.schemas import ID_LENGTH, TABLES

Rows = Iterable[Sequence | dict]

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def data_folder(name: str) -> str:
    """Return the path of a snapshot under TEST_DATA_DIR, or skip the test if the variable is not set."""
    return str(
        Path(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"))
        / name
    )


def an_id(name: object) -> str:
    """Return a readable ID padded to the length of a real ID."""
    return str(name).ljust(ID_LENGTH, "_")


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a table name or DDL string; omitted columns are null."""
    struct_type = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def write_snapshot(folder: Path, **tables: Rows) -> str:
    """Write the given tables as a Parquet snapshot and return its path. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')"
        )
    return connection


@contextmanager
def session_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_config = spark.conf.getAll
    try:
        for name, value in config.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in config:
            spark.conf.unset(name)
            if name in original_config:
                spark.conf.set(name, original_config[name])


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows read by Parquet scans after predicate pushdown."""
    with session_config(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count shuffled rows, with auto-broadcast disabled to simulate large tables."""
    config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_config(df.sparkSession, config):
        df = df.select("*")
        df.collect()

    def sum_shuffle_records(plan) -> int:
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_approx_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows):][:5]}, missing {expected_rows[len(actual_rows):][:5]}"


def assert_matches_sql(actual: DataFrame, sql: str, sf_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running the SQL on the snapshot in DuckDB."""
    expected = connect_duckdb(sf_dir).sql(sql)
    actual_types = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert actual_types == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{actual_types} differ from {expected.types}"
    assert_rows(actual, expected.fetchall())
