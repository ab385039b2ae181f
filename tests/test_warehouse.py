"""Contract tests for the Parquet and JDBC warehouses: atomic writes, idempotent loads and complete reads."""

from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id, udf, when

from dinemart.errors import WarehouseError
from dinemart.operators.community import friend_bridge, review_table
from dinemart.settings import Settings
from dinemart.sources import parquet_warehouse
from dinemart.sources.database import get_sandbox_database_url
from dinemart.sources.jdbc_warehouse import JdbcWarehouse
from dinemart.sources.parquet_warehouse import ParquetWarehouse
from dinemart.sources.snapshot import read_table
from tests.odd_rows import FACT
from tests.support import (
    assert_rows,
    data_folder,
    make_df,
    physical_plan,
    write_snapshot,
)

COUNTS_SCHEMA = "id string, n bigint"


def inject_row_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error when the row with id ``b`` is evaluated."""
    return df.repartition(3).withColumn(
        "n", when(col("id") == "b", raise_error("id")).otherwise(col("n"))
    )


@pytest.fixture
def database(spark) -> JdbcWarehouse:
    return JdbcWarehouse(
        spark,
        Settings(
            warehouse=get_sandbox_database_url(spark, Settings()), db_connections=4
        ),
    )


def test_overwrite_replaces_and_append_adds(spark, warehouse):
    assert not warehouse.exists("user")
    warehouse.append("user", make_df(spark, COUNTS_SCHEMA, [("old", 0)]))
    warehouse.overwrite("user", make_df(spark, COUNTS_SCHEMA, [("a", 1), (None, None)]))
    warehouse.append("user", make_df(spark, "n bigint, id string", [(1, "a")]))
    assert_rows(warehouse.read("user"), [("a", 1), ("a", 1), (None, None)])


def test_table_can_be_overwritten_from_itself_with_new_column(spark, warehouse):
    warehouse.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    warehouse.overwrite("t", warehouse.read("t").withColumn("half", col("n") / 2))
    assert_rows(warehouse.read("t"), [("a", 1, 0.5)])


def test_append_is_idempotent_per_table_and_load_id(spark, warehouse):
    for table, load_id in [
        ("t", "day/1"),
        ("t", "day/1"),
        ("t", "it's day-2"),
        ("u", "day/1"),
    ]:
        warehouse.append(table, make_df(spark, COUNTS_SCHEMA, [(load_id, 1)]), load_id)
    assert_rows(warehouse.read("t"), [("day/1", 1), ("it's day-2", 1)])
    assert warehouse.has_load("u", "day/1") and not warehouse.has_load(
        "u", "it's day-2"
    )


def test_failed_write_commits_neither_rows_nor_load_id(spark, warehouse):
    warehouse.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    failing_df = inject_row_failure(
        make_df(spark, COUNTS_SCHEMA, [("a", 2), ("b", 2), ("c", 2)])
    )
    for write_fn in (
        warehouse.overwrite,
        warehouse.append,
        partial(warehouse.upsert, key="id"),
    ):
        with pytest.raises(WarehouseError, match="unchanged"):
            write_fn("t", failing_df, load_id="failed")
    assert_rows(warehouse.read("t"), [("a", 1)])
    assert not warehouse.has_load("t", "failed")


def test_update_matches_keys_exactly_and_skips_null_values(spark, warehouse):
    warehouse.overwrite(
        "t",
        make_df(
            spark,
            COUNTS_SCHEMA,
            [("a", 1), ("a", 2), ("a ", 3), ("A", 4), ("b", 5), (None, 6)],
        ),
    )
    warehouse.stage(
        "changes",
        make_df(spark, COUNTS_SCHEMA, [("a", 9), ("b", None), ("unknown", 9)]),
        "id",
    )
    assert warehouse.update("t", "changes", "id", "once") == 3
    assert warehouse.update("t", "changes", "id", "once") == 0
    assert_rows(
        warehouse.read("t"),
        [("a", 9), ("a", 9), ("a ", 3), ("A", 4), ("b", 5), (None, 6)],
    )


def test_update_distinguishes_keys_by_trailing_spaces(spark, warehouse):
    warehouse.overwrite(
        "t", make_df(spark, COUNTS_SCHEMA, [("a", 0), ("a ", 0), ("", 0), (" ", 0)])
    )
    updated_rows = [("a", 1), ("a ", 2), ("", 3), (" ", 4)]
    warehouse.stage("changes", make_df(spark, COUNTS_SCHEMA, updated_rows), "id")
    warehouse.update("t", "changes", "id")
    assert_rows(warehouse.read("t"), updated_rows)


def test_update_and_upsert_support_long_keys(spark, warehouse):
    multibyte_key = "🍕" * 300
    ascii_key = "k" * 3_000
    warehouse.overwrite(
        "t",
        make_df(
            spark,
            COUNTS_SCHEMA,
            [(multibyte_key, 0), (multibyte_key + "x", 0), (ascii_key, 0)],
        ),
    )
    warehouse.stage(
        "changes", make_df(spark, COUNTS_SCHEMA, [(multibyte_key, 1)]), "id"
    )
    assert warehouse.update("t", "changes", "id") == 1
    warehouse.upsert("t", make_df(spark, COUNTS_SCHEMA, [(ascii_key, 2)]), "id")
    assert_rows(
        warehouse.read("t"),
        [(multibyte_key, 1), (multibyte_key + "x", 0), (ascii_key, 2)],
    )


def test_rejects_update_with_duplicate_source_keys(spark, warehouse):
    warehouse.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with pytest.raises(WarehouseError):
        warehouse.stage(
            "changes", make_df(spark, COUNTS_SCHEMA, [("a", 2), ("a", 3)]), "id"
        )
        warehouse.update("t", "changes", "id")
    assert_rows(warehouse.read("t"), [("a", 1)])


def test_upsert_replaces_all_rows_with_matching_keys(spark, warehouse):
    warehouse.upsert(
        "t",
        make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a", 2), ("b", 1), (None, 1)]),
        "id",
    )
    warehouse.upsert(
        "t", make_df(spark, COUNTS_SCHEMA, [("a", 3), ("c", 3), ("c", 3)]), "id"
    )
    warehouse.append("t", make_df(spark, COUNTS_SCHEMA, [("a", 4)]))
    assert_rows(
        warehouse.read("t"),
        [("a", 3), ("a", 4), ("b", 1), ("c", 3), ("c", 3), (None, 1)],
    )
    warehouse.upsert("t", make_df(spark, COUNTS_SCHEMA, [("c", 5), (None, 5)]), "id")
    assert_rows(
        warehouse.read("t"),
        [("a", 3), ("a", 4), ("b", 1), ("c", 5), (None, 1), (None, 5)],
    )


def test_missing_table_raises_error(warehouse):
    with pytest.raises(WarehouseError, match="fact"):
        warehouse.read("fact")


def test_small_changes_to_large_table_are_stored_as_patches_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_warehouse, "MAX_PATCHES", 2)
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.overwrite(
        "t", spark.range(50_000).selectExpr("string(id) AS id", "0L AS n")
    )
    warehouse.stage(
        "changes", make_df(spark, COUNTS_SCHEMA, [("1", 1), ("2", 1)]), "id"
    )
    assert warehouse.update("t", "changes", "id") == 2
    warehouse.upsert("t", make_df(spark, COUNTS_SCHEMA, [("2", 2)]), "id")
    assert warehouse.superseded("t") == []
    assert_rows(warehouse.read("t").groupBy("n").count(), [(0, 49_998), (1, 1), (2, 1)])

    warehouse.upsert("t", make_df(spark, COUNTS_SCHEMA, [("1", 3)]), "id")
    assert len(warehouse.superseded("t")) == 3
    assert_rows(warehouse.read("t").groupBy("n").count(), [(0, 49_998), (2, 1), (3, 1)])


@pytest.mark.parametrize("max_patches", [0, parquet_warehouse.MAX_PATCHES])
def test_patch_and_rewrite_reject_mismatched_columns(
    spark, tmp_path, monkeypatch, max_patches
):
    monkeypatch.setattr(parquet_warehouse, "MAX_PATCHES", max_patches)
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    for write_fn in (warehouse.append, partial(warehouse.upsert, key="id")):
        for schema, mismatched_column in [
            (f"{COUNTS_SCHEMA}, extra int", "extra"),
            ("id string", "n"),
        ]:
            with pytest.raises(WarehouseError, match=f"columns {mismatched_column}$"):
                write_fn("t", make_df(spark, schema, [("a",)]))
    warehouse.upsert("t", make_df(spark, "n int, id string", [(2, "a")]), "id")
    assert warehouse.read("t").dtypes == [("id", "string"), ("n", "bigint")]
    assert_rows(warehouse.read("t"), [("a", 2)])


def test_working_copy_does_not_modify_base_snapshot(spark, tmp_path):
    base_dir = Path(write_snapshot(tmp_path / "base", fact=FACT))
    original_contents = {file: file.read_bytes() for file in base_dir.iterdir()}
    warehouse = ParquetWarehouse(spark, str(tmp_path / "copy"), str(base_dir))
    warehouse.append("fact", make_df(spark, "fact", FACT[:1]))
    assert_rows(warehouse.read("fact"), FACT + FACT[:1])
    warehouse.overwrite("fact", make_df(spark, "fact", []))
    assert {file: file.read_bytes() for file in base_dir.iterdir()} == original_contents


@pytest.mark.parametrize(
    "schema, rows",
    [
        (
            "a bigint, b bigint",
            [
                (None, None),
                (-(2**63), 2**63 - 1),
                *((number, None) for number in range(-9, 9)),
            ],
        ),
        (
            "a string",
            [
                (text,)
                for text in (
                    None,
                    "",
                    " ",
                    "-",
                    "0",
                    "9",
                    "A",
                    "Z",
                    "_",
                    "i",
                    "z",
                    "é",
                    "🍕",
                )
            ],
        ),
        (
            "id string, b string",
            [
                (a, b)
                for a in (None, "it's", "it's ", "it's")
                for b in (None, None, "", "'", "x")
            ],
        ),
        ("a int, b int", [(number // 5, number % 5 or None) for number in range(37)]),
        ("id string", [(None,)] * 9 + [("last",)]),
        ("a boolean", [(None,), (True,), (False,)]),
    ],
)
def test_parallel_read_returns_each_row_exactly_once(spark, database, schema, rows):
    database.overwrite("t", make_df(spark, schema, rows))
    assert_rows(database.read("t"), rows)


@pytest.mark.parametrize(
    "dump, derive", [("users", friend_bridge), ("review", review_table)]
)
def test_parallel_read_balances_partitions_despite_key_skew(spark, dump, derive):
    database = JdbcWarehouse(
        spark, Settings(warehouse=get_sandbox_database_url(spark, Settings()))
    )
    df = derive(read_table(spark, data_folder("sf0.01"), dump))
    database.overwrite(
        "t",
        df.withColumn("user_id", expr("if(pmod(xxhash64(*), 3) = 0, 'hot', user_id)")),
    )
    partition_sizes = [
        row["count"]
        for row in database.read("t").groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == df.count()
        and max(partition_sizes) <= 1.1 * sum(partition_sizes) / database.connections
    )


def test_jdbc_read_is_parallel_and_pushes_down_filters(spark, database):
    database.overwrite("fact", make_df(spark, "fact", FACT))
    assert database.read("fact").rdd.getNumPartitions() == 4
    plan = physical_plan(database.read("fact").filter("nbtip = 8").select("nbchekin"))
    assert "EqualTo(nbtip,8)" in plan and "ReadSchema: struct<nbchekin:bigint>" in plan


def test_retried_tasks_write_rows_exactly_once(spark, warehouse):
    @udf("bigint")
    def fail_on_first_attempt(number):
        if number % 25 == 24 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return number

    warehouse.append(
        "t",
        spark.range(100, numPartitions=4).select(
            fail_on_first_attempt("id").alias("n")
        ),
    )
    assert_rows(warehouse.read("t"), [(number,) for number in range(100)])


def test_reloads_rows_when_task_retry_commits_duplicates(spark, database, monkeypatch):
    original_numbers = database.database.numbers

    def insert_duplicates_and_count(query: str) -> list[int]:
        table = query.rpartition(" ")[2]
        database.database.execute(f"INSERT INTO {table} SELECT * FROM {table}")
        monkeypatch.undo()
        return original_numbers(query)

    monkeypatch.setattr(database.database, "numbers", insert_duplicates_and_count)
    database.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    assert_rows(database.read("t"), [("a", 1)])


def test_writes_preserve_existing_unquoted_column_names(spark, database):
    database.database.execute('CREATE TABLE "t" (id VARCHAR(22), n INTEGER)')
    database.append("t", make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)]))
    database.upsert("t", make_df(spark, COUNTS_SCHEMA, [("b", 2)]), "id")
    database.stage("changes", make_df(spark, COUNTS_SCHEMA, [("a", 3)]), "id")
    assert database.update("t", "changes", "id") == 1
    assert database.read("t").columns == ["ID", "N"]
    assert_rows(database.read("t"), [("a", 3), ("b", 2)])


def test_database_rolls_back_on_constraint_violation(spark, database):
    database.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)]))
    database.database.execute('ALTER TABLE "t" ADD CHECK ("n" < 10)')
    database.stage(
        "changes", make_df(spark, COUNTS_SCHEMA, [("a", 2), ("b", 20)]), "id"
    )
    with pytest.raises(WarehouseError):
        database.update("t", "changes", "id")
    with pytest.raises(WarehouseError):
        database.overwrite("t", make_df(spark, COUNTS_SCHEMA, [("c", 20)]))
    assert_rows(database.read("t"), [("a", 1), ("b", 1)])
