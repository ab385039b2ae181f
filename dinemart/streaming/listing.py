"""Streaming upserts of raw listing lines into a restaurant listing with service and ambience flags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.joins import union_all
from dinemart.operators.listing import (
    is_restaurant,
    with_ambience_flags,
    with_service_flags,
)
from dinemart.operators.raw import filter_accepted, parse_listing_lines, filter_rejected
from dinemart.operators.versions import get_latest_versions
from dinemart.plans.ingest import quarantine_table_name
from dinemart.schemas import AMBIENCES, SERVICES
from dinemart.sources.scratch import materialize, release
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import StreamTarget

LISTING_TABLE = "live_listing"

_STORED_COLUMNS = (
    "business_id",
    "line_id",
    "city",
    "etat",
    *SERVICES,
    *AMBIENCES,
    "dumped_at",
    "removed",
)


def start_listing_upsert(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert and soft-delete listing rows as lines arrive, and quarantine invalid lines.

    The state store holds the latest version of each business and emits it for the businesses in each
    batch, so no batch reads the stored listing. A business that is no longer a restaurant is
    soft-deleted. A database warehouse is upserted in place. A Parquet warehouse is appended to,
    since replacing rows would require rewriting others; read either with :func:`current_listing`.
    """
    warehouse = target.warehouse

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_df = materialize(batch_df)
        warehouse.append(
            quarantine_table_name(LISTING_TABLE),
            filter_rejected(batch_df).select(*lines.columns, "status"),
            load_id,
        )
        latest_df = batch_df.filter(isnull("status")).select(*_STORED_COLUMNS)
        if warehouse.changes_in_place:
            warehouse.upsert(LISTING_TABLE, latest_df, "business_id", load_id)
        else:
            warehouse.append(LISTING_TABLE, latest_df, load_id)
        release(batch_df)

    parsed_df = parse_listing_lines(lines)
    rejected_df = filter_rejected(parsed_df).select(*lines.columns, "status")
    return target.start(
        union_all(
            [
                get_latest_versions(_with_listing_flags(filter_accepted(parsed_df))),
                rejected_df,
            ]
        ),
        write_batch,
        mode="update",
    )


def current_listing(warehouse: Warehouse) -> DataFrame:
    """Return each restaurant's latest line ID, location and flags, excluding soft-deleted restaurants."""
    return (
        get_latest_versions(warehouse.read(LISTING_TABLE))
        .filter(~col("removed"))
        .drop("dumped_at", "removed")
    )


def compact_listing(warehouse: Warehouse) -> None:
    """Remove superseded rows from the listing table. Call this only while its stream is stopped."""
    if warehouse.exists(LISTING_TABLE):
        warehouse.overwrite(
            LISTING_TABLE, get_latest_versions(warehouse.read(LISTING_TABLE))
        )


def _with_listing_flags(listings_df: DataFrame) -> DataFrame:
    flagged_df = with_ambience_flags(with_service_flags(listings_df)).withColumnRenamed(
        "state", "etat"
    )
    return flagged_df.withColumn("removed", ~is_restaurant().eqNullSafe(True)).select(
        *_STORED_COLUMNS
    )
