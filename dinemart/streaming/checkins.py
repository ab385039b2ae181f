"""Streaming jobs for check-in counts and burst detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.activity import checkin_counts, parse_checkin_times, totals
from dinemart.operators.bursts import (
    MIN_CHECKINS,
    find_bursts,
    split_runs_by_week,
    aggregate_time_slots,
)
from dinemart.operators.facts import fact_totals
from dinemart.operators.joins import lookup_join
from dinemart.plans.counters import apply_totals
from dinemart.sources.scratch import materialize, release
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.history import build_date_range_filter
from dinemart.streaming.runner import StreamTarget, is_first_batch

RUNS_TABLE = "checkin_run"

_RUN_COLUMNS = ("business_id", "started_at", "ended_at", "checkins")


def start_checkin_counter(checkin: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Keep the fact table's ``nbchekin`` column equal to the number of check-ins streamed so far.

    The state store holds one running total per business, and each batch emits the updated totals. The
    first batch resets all other businesses' counters in the same write, so readers never see an all-zero table.
    """
    warehouse = target.warehouse

    def write_batch(totals_df: DataFrame, load_id: str) -> None:
        if is_first_batch(load_id):
            totals_df = fact_totals(warehouse.read("fact"), totals_df)
        apply_totals(warehouse, "temp_nbchekin_stream", totals_df, load_id)

    return target.start(totals(checkin_counts(checkin)), write_batch, mode="update")


def start_burst_detection(checkin: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Incrementally maintain a table of check-in bursts per business.

    A late check-in may start, extend or merge bursts, so the table stores check-in runs of any length,
    and :func:`current_bursts` filters out the short ones. It is an append-only changelog: a batch adds a
    +1 row for each new run and a -1 retraction for each superseded run. Rows are written in time order,
    and a batch reads only those that overlap the dates around its own check-ins.
    """
    warehouse = target.warehouse

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        slots_df = materialize(aggregate_time_slots(parse_checkin_times(batch_df)))
        adjacent_df = (
            _read_adjacent_runs(warehouse, slots_df)
            if warehouse.exists(RUNS_TABLE)
            else slots_df.limit(0)
        )
        merged_df = find_bursts(
            slots_df.unionByName(split_runs_by_week(adjacent_df)), min_checkins=1
        )
        changelog_df = merged_df.withColumn("change", lit(1)).unionByName(
            adjacent_df.withColumn("change", lit(-1))
        )
        warehouse.append(
            RUNS_TABLE,
            _with_date_bounds(_compute_net_changes(changelog_df)).sortWithinPartitions(
                "started_at"
            ),
            load_id,
        )
        release(slots_df)

    return target.start(checkin.filter(isnotnull("business_id")), write_batch)


def current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the current bursts, each with its business, start and end times, and check-in count."""
    return _compute_net_changes(
        warehouse.read(RUNS_TABLE).filter(col("checkins") >= MIN_CHECKINS)
    ).drop("change")


def _read_adjacent_runs(warehouse: Warehouse, slots_df: DataFrame) -> DataFrame:
    """Read the stored runs that could merge with the new time slots."""
    candidates_df = warehouse.read(RUNS_TABLE).filter(
        build_date_range_filter(
            _with_date_bounds(slots_df), "first_day", margin=1, last_day="last_day"
        )
    )
    return _compute_net_changes(
        lookup_join(
            candidates_df,
            slots_df.select("business_id").distinct(),
            "business_id",
            "semi",
        )
    )


def _compute_net_changes(changelog_df: DataFrame) -> DataFrame:
    """Sum ``change`` per run and drop runs whose net change is zero."""
    return (
        changelog_df.groupBy(*_RUN_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )


def _with_date_bounds(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.withColumns(
        {"first_day": to_date("started_at"), "last_day": to_date("ended_at")}
    )
