"""Run every query on sample, edge-case and empty tables, and compare it with its equivalent SQL if there is one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dinemart.catalog import discover_queries
from dinemart.sources.scratch import materialize
from dinemart.sql_files import load_equivalent_sql
from tests.support import assert_matches_sql, data_folder, write_snapshot

QUERIES = discover_queries()
STAGE_DEPENDENT_QUERIES = (
    "attribute_flags_stage",
    "ambience_flags_stage",
    "restaurant_listing_build",
    "inferred_listing_build",
    "warehouse_refresh",
)
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def check_plan(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module")
def checked_writes(spark) -> Iterator[None]:
    """Check the plan of every DataFrame on write, since the plan of a materialized result shows only a scan."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "write",
            property(lambda df: DataFrameWriter(check_plan(df))),
        )
        yield


def check(spark: SparkSession, name: str, sf_dir: str) -> None:
    result_df = QUERIES[name](spark, sf_dir)
    sql = load_equivalent_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result_df, sql, sf_dir)
    else:
        result_df.collect()
    check_plan(result_df)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(
    request, spark, odd_snapshot, checked_writes, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Check the selected queries concurrently on one snapshot, since a single query would underutilize the session."""
    empty_snapshot = write_snapshot(tmp_path_factory.mktemp("empty"))
    sf_dir = {"odd": odd_snapshot, "empty": empty_snapshot}.get(
        request.param
    ) or data_folder("sf0.01")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    selected_queries = [
        case["name"] for case in cases if case["checks"] == request.param
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(check, spark, name, sf_dir) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


def test_detects_slow_plan_when_result_is_materialized(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
