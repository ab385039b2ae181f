"""Detect check-in bursts using gap-based sessionization.

These operators work on *spans*: rows of ``business_id``, ``started_at``, ``ended_at`` and ``checkins``
with no internal gap above ``MAX_GAP_MINUTES``. Spans that overlap or lie within that gap are merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

MAX_GAP_MINUTES = 30
MIN_CHECKINS = 3

_GAP = f"INTERVAL {MAX_GAP_MINUTES} MINUTES"
_MINUTES_PER_WEEK = 7 * 24 * 60
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def aggregate_time_slots(checkin_times: DataFrame) -> DataFrame:
    """Aggregate check-ins into one span per business and half-hour slot, without affecting burst detection."""
    checked_at = col("checked_at")
    spans = checkin_times.withColumns(
        {"started_at": checked_at, "ended_at": checked_at, "checkins": lit(1)}
    )
    return _merge_spans(
        spans.withColumn("slot", _period_index(checked_at, MAX_GAP_MINUTES)), "slot"
    )


def find_bursts(slots: DataFrame, min_checkins: int = MIN_CHECKINS) -> DataFrame:
    """Find runs of at least ``min_checkins`` check-ins in which no gap exceeds ``MAX_GAP_MINUTES``.

    Each span in ``slots`` must lie within one week, as in any union of :func:`aggregate_time_slots`
    results. The first pass partitions by week to spread a busy business across many tasks. The second
    pass merges only a business's runs near a week boundary, of which there are at most two per week.
    """
    week = _period_index(col("started_at"), _MINUTES_PER_WEEK)
    padded_start = col("started_at") - expr(_GAP)
    padded_end = col("ended_at") + expr(_GAP)
    is_within_week = _period_index(padded_start, _MINUTES_PER_WEEK) == _period_index(
        padded_end, _MINUTES_PER_WEEK
    )
    has_min_checkins = col("checkins") >= min_checkins

    weekly_runs = _sessionize_spans(slots, week).filter(
        has_min_checkins | ~is_within_week
    )
    return _sessionize_spans(weekly_runs, when(is_within_week, week)).filter(
        has_min_checkins
    )


def split_runs_by_week(runs: DataFrame) -> DataFrame:
    """Split runs into contiguous spans at week boundaries, assigning all check-ins to each run's first span."""
    first_week, last_week = (
        _period_index(col(column), _MINUTES_PER_WEEK)
        for column in ("started_at", "ended_at")
    )
    week_start = expr(f"{_ORIGIN} + week * INTERVAL {_MINUTES_PER_WEEK} MINUTES")
    week_end = week_start + expr(
        f"INTERVAL {_MINUTES_PER_WEEK} MINUTES - INTERVAL 1 MICROSECOND"
    )
    return runs.withColumn("week", explode(sequence(first_week, last_week))).select(
        "business_id",
        greatest("started_at", week_start).alias("started_at"),
        least("ended_at", week_end).alias("ended_at"),
        when(col("week") == first_week, col("checkins")).otherwise(0).alias("checkins"),
    )


def _sessionize_spans(spans: DataFrame, partition_key: Column) -> DataFrame:
    """Merge spans within the maximum gap, per business and ``partition_key``. Null keys form their own partition."""
    window = Window.partitionBy("business_id", "part").orderBy("started_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("part", partition_key).withColumn(
        "after_pause", col("started_at") > latest_end + expr(_GAP)
    )
    return _merge_spans(
        flagged.withColumn("run", count_if("after_pause").over(window)), "part", "run"
    )


def _merge_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    merged = spans.groupBy("business_id", *group_columns).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("checkins").alias("checkins"),
    )
    return merged.drop(*group_columns)


def _period_index(timestamp: Column, minutes: int) -> Column:
    """Return the index of the period containing a wall-clock timestamp, counted from midnight on a Monday."""
    elapsed = timestamp - expr(_ORIGIN)
    return floor(elapsed.cast("bigint") / (60 * minutes))
