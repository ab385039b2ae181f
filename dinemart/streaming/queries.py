"""Run streaming jobs on a snapshot by replaying its rows into a sandbox, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dinemart.plans.ingest import read_with_quarantine
from dinemart.sources.snapshot import read_table
from dinemart.sources.warehouse import Warehouse
from dinemart.sources.workspace import sandbox
from dinemart.streaming.checkins import (
    current_bursts,
    start_burst_detection,
    start_checkin_counter,
)
from dinemart.streaming.listing import current_listing, start_listing_upsert
from dinemart.streaming.replay import replay
from dinemart.streaming.reviews import REVIEWS_TABLE, start_review_load
from dinemart.streaming.tips import (
    MATCHES,
    WINDOWS,
    start_rolling_counts,
    start_visit_matching,
)


def stream_listing_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw listing lines and return the resulting restaurant listing with its flags."""
    return current_listing(
        _replay_to_warehouse(spark, sf_dir, start_listing_upsert, "business_lines")
    )


def stream_checkin_counter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the check-in lists and return the fact table with updated check-in counts."""
    return _replay_to_warehouse(spark, sf_dir, start_checkin_counter, "checkin").read(
        "fact"
    )


def stream_checkin_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the check-in lists and return runs of three or more check-ins with gaps of at most 30 minutes."""
    return current_bursts(
        _replay_to_warehouse(spark, sf_dir, start_burst_detection, "checkin")
    )


def stream_review_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated streamed reviews with their location and load status or quarantine reason."""
    start_query = partial(
        start_review_load, business=read_table(spark, sf_dir, "business")
    )
    return read_with_quarantine(
        _replay_to_warehouse(spark, sf_dir, start_query, "review"), REVIEWS_TABLE
    )


def stream_tip_rolling_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed restaurant tips per state in seven-day windows that slide by one day."""
    start_query = partial(
        start_rolling_counts, business=read_table(spark, sf_dir, "business")
    )
    return _replay_to_warehouse(spark, sf_dir, start_query, "tip").read(WINDOWS)


def stream_tip_review_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of streamed tips and reviews from the same visit."""
    return _replay_to_warehouse(
        spark, sf_dir, start_visit_matching, "tip", "review"
    ).read(MATCHES)


def _replay_to_warehouse(
    spark: SparkSession,
    sf_dir: str,
    start_query: Callable[..., StreamingQuery],
    *tables: str
) -> Warehouse:
    warehouse = sandbox(spark, sf_dir).warehouse
    replay(spark, sf_dir, tables, start_query, warehouse)
    return warehouse
