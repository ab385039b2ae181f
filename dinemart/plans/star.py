"""Create, maintain and export the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dinemart.errors import WarehouseError
from dinemart.operators.activity import checkin_counts, tip_counts, with_totals
from dinemart.operators.dimensions import hash_surrogate_key, with_dimension_id
from dinemart.operators.facts import (
    flatten_star,
    merge_restaurants,
    one_row_per_business,
    with_review_measures,
)
from dinemart.operators.listing import build_restaurant_listing
from dinemart.plans.dimensions import extend_dimensions
from dinemart.quality.keys import audit_dimension_keys
from dinemart.schemas import DIMENSIONS, FACT, GEOGRAPHY, Dimension
from dinemart.sources.paths import overwrite_output
from dinemart.sources.scratch import materialize
from dinemart.sources.warehouse import Warehouse


def bootstrap_star(
    warehouse: Warehouse,
    business: DataFrame,
    checkin: DataFrame,
    tip: DataFrame,
    salt: int = 0,
) -> None:
    """Write a new fact table with one row per restaurant, and three dimensions with one row per id.

    The stored tables are audited afterwards. Surrogate keys are 64-bit hashes; if the keys of two
    locations collide, the audit fails. Use a different ``salt`` to generate new keys.
    """
    surrogate_keys = {
        dimension.key: hash_surrogate_key(dimension, salt) for dimension in DIMENSIONS
    }
    listing = materialize(
        build_restaurant_listing(business)
        .drop("address", "postal_code")
        .withColumns(surrogate_keys)
    )
    tables = {
        dimension.table: listing.select(dimension.schema.names).distinct()
        for dimension in DIMENSIONS
    }
    tables["fact"] = with_totals(
        listing, checkin_counts(checkin), tip_counts(tip)
    ).select(FACT.names)
    warehouse.overwrite_each(tables)
    verify_star(warehouse)


def verify_star(warehouse: Warehouse) -> None:
    """Raise ``WarehouseError`` unless every non-null fact table foreign key matches exactly one dimension row."""
    audit = audit_dimension_keys(
        warehouse.read("fact"), _read_stored_dimensions(warehouse)
    )
    violation = audit.filter((col("fact_rows") > 0) & (col("status") != "ok")).first()
    if violation:
        raise WarehouseError(
            f"id {violation.id} of {violation.dimension} is {violation.status}"
        )


def sync_restaurants(warehouse: Warehouse, business: DataFrame) -> None:
    """Sync the fact table with the current restaurants in a single write."""
    merged = merge_restaurants(
        warehouse.read("fact"),
        build_restaurant_listing(business),
        warehouse.read(GEOGRAPHY.table),
    )
    warehouse.overwrite("fact", merged)


def deduplicate_facts(warehouse: Warehouse) -> None:
    """Keep one fact row per business so that aggregates do not double-count."""
    warehouse.overwrite("fact", one_row_per_business(warehouse.read("fact")))


def rekey_facts(warehouse: Warehouse, business: DataFrame) -> int:
    """Update each restaurant's fact rows to reference the dimension rows that match its current listing.

    The dimensions are extended first, so an interruption at any point preserves referential integrity.
    The operation is idempotent. Returns the number of fact rows that belong to a restaurant.
    """
    fact_business_ids = warehouse.read("fact").select("business_id").distinct()
    listing = materialize(
        build_restaurant_listing(business).join(
            fact_business_ids, "business_id", "semi"
        )
    )
    extend_dimensions(warehouse, listing)
    warehouse.stage(
        "temp_dimension_ids", lookup_dimension_ids(warehouse, listing), "business_id"
    )
    return warehouse.update("fact", "temp_dimension_ids", "business_id")


def lookup_dimension_ids(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Look up the three dimension ids that match each listed restaurant's location and flags."""
    for dimension, dimension_df in _read_stored_dimensions(warehouse).items():
        listing = with_dimension_id(listing, dimension, dimension_df)
    return listing.select("business_id", *(dimension.key for dimension in DIMENSIONS))


def refresh_review_measures(warehouse: Warehouse, review: DataFrame) -> None:
    """Add the review measures to the fact table, or recompute them."""
    warehouse.overwrite("fact", with_review_measures(warehouse.read("fact"), review))


def denormalize_star(warehouse: Warehouse) -> DataFrame:
    """Return every stored fact row joined with its location and flags."""
    return flatten_star(warehouse.read("fact"), _read_stored_dimensions(warehouse))


def export_flat(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite ``path`` with the denormalized star schema as Parquet, and return the export."""
    denormalized = denormalize_star(warehouse)
    overwrite_output(denormalized, path, "parquet")
    return warehouse.spark.read.schema(denormalized.schema).parquet(path)


def _read_stored_dimensions(warehouse: Warehouse) -> dict[Dimension, DataFrame]:
    return {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS}
