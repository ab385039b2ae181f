"""Derive, resolve and repair dimension rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from dinemart.operators.joins import lookup_join, null_safe_anti_join
from dinemart.operators.ranking import top_per_group
from dinemart.schemas import Dimension


def count_dimension_usage(
    dimension: Dimension, fact: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count fact rows as ``support`` for each combination of dimension id and restaurant attribute values."""
    enriched = lookup_join(
        fact, listing.select("business_id", *dimension.columns), "business_id"
    )
    return enriched.groupBy(dimension.key, *dimension.columns).agg(
        count("*").alias("support")
    )


def build_dimension_rows(
    dimension: Dimension, fact: DataFrame, listing: DataFrame
) -> DataFrame:
    """Derive distinct dimension rows from the fact table and the listing. An id may have multiple rows."""
    return count_dimension_usage(dimension, fact, listing).drop("support")


def resolve_dimension(dimension: Dimension, dimension_rows: DataFrame) -> DataFrame:
    """Return one row per id whose rows all agree, excluding ids that appends have left with conflicting values."""
    values = struct(*dimension.columns)
    bounds = dimension_rows.groupBy(dimension.key).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return (
        bounds.filter(isnotnull(dimension.key))
        .filter("least = greatest")
        .select(dimension.key, "least.*")
    )


def find_unresolved_values(
    dimension: Dimension, dimension_rows: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the distinct attribute values in the listing that no dimension id resolves to."""
    return null_safe_anti_join(
        listing.select(*dimension.columns).distinct(),
        resolve_dimension(dimension, dimension_rows),
    )


def with_dimension_id(
    listing: DataFrame, dimension: Dimension, dimension_rows: DataFrame
) -> DataFrame:
    """Add the smallest dimension id that resolves to each restaurant's exact values, or null if there is none."""
    ids = (
        resolve_dimension(dimension, dimension_rows)
        .groupBy(*dimension.columns)
        .agg(F.min(dimension.key).alias(dimension.key))
    )
    return lookup_join(listing, ids, dimension.columns, "left", nulls_match=True)


def select_most_frequent_variants(
    dimension: Dimension, dimension_rows: DataFrame, fact: DataFrame, listing: DataFrame
) -> DataFrame:
    """Select each id's variant with the most matching fact rows, counted in ``support``. Ties go to the smaller values."""
    candidates = (
        dimension_rows.filter(isnotnull(dimension.key))
        .select(dimension.schema.names)
        .distinct()
    )
    usage = count_dimension_usage(dimension, fact, listing)
    candidate_counts = lookup_join(
        candidates, usage, candidates.columns, "left", nulls_match=True
    ).fillna(0, ["support"])
    order = [desc("support"), *map(asc_nulls_last, dimension.columns)]
    return top_per_group(candidate_counts, [dimension.key], order, 1).drop("position")


def hash_surrogate_key(dimension: Dimension, salt: int = 0) -> Column:
    """Hash a listing's attribute values into a deterministic surrogate key that requires no join.

    Values are serialized as JSON to distinguish nulls from empty strings and preserve column boundaries.
    """
    return xxhash64(lit(salt), to_json(struct(*dimension.columns)))
