"""End-to-end refresh of the star schema, with helpers to report on and preview the result."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from dinemart.errors import WarehouseError
from dinemart.operators.joins import union_all
from dinemart.plans.counters import refresh_counters
from dinemart.plans.dimensions import load_dimension, load_missing_rows
from dinemart.plans.listing import FINAL, build_listing
from dinemart.schemas import DIMENSIONS, GEOGRAPHY, STAR_TABLES
from dinemart.session import run_concurrently
from dinemart.sources.warehouse import Warehouse
from dinemart.sources.workspace import Workspace

log = logging.getLogger(__name__)

REFRESH_STEPS = ("listing", *(dimension.table for dimension in DIMENSIONS), "counters")
PREVIEW_ROWS = 20


def refresh_warehouse(
    workspace: Workspace,
    run_id: str,
    stop_after: str | None = None,
    only_missing: bool = False,
) -> None:
    """Build the listing, append to the three dimensions and refresh both counters.

    Args:
        workspace: The dumps, stages and warehouse to use.
        run_id: Identifier of this refresh, such as the date of its dumps. Rerunning with the same
            id after an interruption at any point resumes the work without repeating an append.
        stop_after: The last of ``REFRESH_STEPS`` to run.
        only_missing: Append only rows missing from a dimension, so that it does not grow with every refresh.
    """
    stages = workspace.stages
    warehouse = workspace.warehouse
    steps = (
        REFRESH_STEPS[: REFRESH_STEPS.index(stop_after) + 1]
        if stop_after
        else REFRESH_STEPS
    )
    # Open all inputs up front to fail fast on a missing one, rather than hours into the run.
    business = workspace.dumps.read("business")
    activity = [
        workspace.dumps.read(name) for name in ("checkin", "tip") if "counters" in steps
    ]
    if not warehouse.exists("fact"):
        raise WarehouseError(
            "there is no table fact to refresh; the bootstrap load creates one"
        )

    # Before this run's first append, stored stages may come from older dumps, so they are rebuilt.
    build_listing(business, stages, resume=warehouse.has_load(GEOGRAPHY.table, run_id))
    load = (
        load_missing_rows if only_missing else partial(load_dimension, load_id=run_id)
    )
    for dimension in DIMENSIONS:
        if dimension.table in steps:
            load(warehouse, dimension, FINAL.stored(stages))
    if "counters" in steps:
        refresh_counters(warehouse, *activity)
    log.info("refresh %s is done up to %s", run_id, steps[-1])


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[str] = STAR_TABLES
) -> dict[str, int]:
    """Return the current row count of each table, defaulting to the star schema tables."""

    def count_rows(table: str) -> int:
        return warehouse.read(table).count() if warehouse.exists(table) else 0

    return dict(zip(tables, run_concurrently(warehouse.spark, count_rows, tables)))


def build_refresh_report(
    warehouse: Warehouse, rows_before: Mapping[str, int]
) -> DataFrame:
    """Report each table's row count before and after a refresh, plus the fact table's counter totals."""
    sums = [
        zeroifnull(F.sum("nbchekin")).alias("checkins"),
        zeroifnull(F.sum("nbtip")).alias("tips"),
    ]
    return union_all(
        warehouse.read(table).select(
            lit(table).alias("table_name"),
            lit(count_before).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
            *(sums if table == "fact" else ()),
        )
        for table, count_before in rows_before.items()
    )


def preview(
    warehouse: Warehouse, table: str = "fact", num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``num_rows`` rows. Raise ``WarehouseError`` immediately if the table is missing or unreadable."""
    return warehouse.read(table).limit(num_rows)
