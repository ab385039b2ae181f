"""Listing versioning: deduplication to the latest version, upserts and change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    some,
    struct,
    when,
)

from dinemart.operators.joins import union_all

TRACKED_COLUMNS = ("name", "city", "state", "is_open")


def get_latest_versions(
    versions: DataFrame, *tie_breakers: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per business, by ``dumped_at`` and then ``line_id``, plus any aggregates.

    Rows with a null ``dumped_at`` are treated as oldest. Partial aggregation keeps one row per business
    in each task before the shuffle, and the result does not depend on input order.
    """
    row = struct(*(name for name in versions.columns if name != "business_id"))
    latest = max_by(row, struct("dumped_at", "line_id", *tie_breakers)).alias("newest")
    grouped = versions.groupBy("business_id").agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select("business_id", "newest.*", *aggregates)


def upsert_listings(business: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert newer listings into the business table, setting each row's ``origin`` to kept, inserted or replaced.

    Rows retain their source line metadata, so merging a late-arriving older dump or replaying the same one
    changes neither a row nor its origin.
    """
    existing = (
        business
        if "origin" in business.columns
        else business.withColumn("origin", lit("kept"))
    )
    versions = union_all(
        [
            existing.withColumn("stored", lit(True)),
            listings.withColumn("stored", lit(False)),
        ]
    )
    latest = get_latest_versions(versions, "stored", known=some("stored"))
    origin = coalesce("origin", when(col("known"), "replaced").otherwise("inserted"))
    return latest.withColumn("origin", origin).drop("stored", "known")


def build_listing_history(business: DataFrame, listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each business's name, location and open status.

    The business table provides the state before the first dump. Lines are first deduplicated per
    business and dump, so the size of a window partition is bounded by the number of dumps.
    """
    snapshots = (
        union_all([listings, business.select("business_id", *TRACKED_COLUMNS)])
        .groupBy("business_id", col("dumped_at").alias("valid_from"))
        .agg(max_by(struct(*TRACKED_COLUMNS), struct("line_id")).alias("tracked"))
    )
    window = Window.partitionBy("business_id").orderBy(asc_nulls_first("valid_from"))
    changes = snapshots.withColumn("before", lag("tracked").over(window)).filter(
        ~equal_null("tracked", "before")
    )
    return changes.select(
        "business_id",
        row_number().over(window).alias("version"),
        "tracked.*",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
