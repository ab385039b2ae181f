"""Incrementally update the star schema from subsequent listing dumps."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.facts import apply_listing_changes
from dinemart.operators.listing import is_restaurant, build_restaurant_listing
from dinemart.operators.raw import filter_accepted, parse_listing_lines, filter_rejected
from dinemart.operators.versions import get_latest_versions
from dinemart.plans.dimensions import extend_dimensions
from dinemart.plans.ingest import quarantine_table_name
from dinemart.plans.refresh import count_table_rows
from dinemart.plans.star import lookup_dimension_ids
from dinemart.schemas import DIMENSIONS
from dinemart.session import cached
from dinemart.sources.scratch import materialize, release
from dinemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_TABLE = "listing_feed"


def apply_listing_feed(
    warehouse: Warehouse, lines: DataFrame, dimensions_only: bool = False
) -> dict[str, int]:
    """Insert, update and delete restaurants in the star schema based on the latest listing line per business.

    Dimensions are extended first and the fact table is then updated in a single write, so an interrupted
    run leaves the star schema consistent and a rerun completes it. ``dimensions_only`` skips the fact
    table update. Invalid lines are quarantined. Returns the number of rows added to each dimension.
    """
    with cached(parse_listing_lines(lines)) as parsed:
        warehouse.overwrite(
            quarantine_table_name(FEED_TABLE),
            filter_rejected(parsed).select(*lines.columns, "status"),
        )
        latest = materialize(
            get_latest_versions(filter_accepted(parsed).drop("line", "hours"))
        )
    listing = materialize(build_restaurant_listing(latest))
    non_restaurants = latest.filter(~is_restaurant().eqNullSafe(True))

    counts_before = count_table_rows(warehouse)
    extend_dimensions(warehouse, listing)
    counts_after = count_table_rows(warehouse)
    rows_added = {
        dimension.table: counts_after[dimension.table] - counts_before[dimension.table]
        for dimension in DIMENSIONS
    }
    log.info("rows gained: %s", rows_added)
    if not dimensions_only:
        updated_fact = apply_listing_changes(
            warehouse.read("fact"),
            materialize(lookup_dimension_ids(warehouse, listing)),
            non_restaurants,
        )
        warehouse.overwrite("fact", updated_fact)
    release(latest, listing)
    return rows_added
