"""Approximate aggregates using mergeable sketches, whose shuffle size per group is independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from dinemart.operators.activity import checkin_counts, with_totals
from dinemart.operators.listing import join_restaurants, restaurants
from dinemart.operators.rollups import rollup_by_place

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This sketch size bounds the error of each count at 0.043% of all rows.
MAX_TRACKED_ITEMS = 6_000
# Midpoint of the guaranteed bounds: businesses below 0.1% of rows are never reported; those at 0.2% or more always are.
HEAVY_HITTER_SHARE = 0.0015
SKETCHES_PER_MERGE = 256


def estimate_reviewers_by_place(business: DataFrame, review: DataFrame) -> DataFrame:
    """Count restaurant review rows and estimate distinct reviewers per city, per state and overall."""
    city_sketches = (
        join_restaurants(review.filter(isnotnull("user_id")), business, "state", "city")
        .groupBy("state", "city")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("user_id"), DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    aggregations = [
        zeroifnull(F.sum("rows")).alias("review_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewers"),
    ]
    return rollup_by_place(city_sketches, "state", "city", aggregations)


def estimate_checkin_quantiles(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Count restaurants per state and estimate the ``QUANTILES`` of their check-in totals."""
    estimates = percentile_approx(
        "nbchekin", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_totals(restaurants(business), checkin_counts(checkin))
        .groupBy("state")
        .agg(
            count("*").alias("restaurants"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_most_reviewed(review: DataFrame) -> DataFrame:
    """Find businesses with a large share of review rows (heavy hitters) in one pass with a frequent-items sketch.

    Per-task sketches are merged in two stages so that no single task has to merge all of them.
    """
    sketch = expr(f"approx_top_k_accumulate(business_id, {MAX_TRACKED_ITEMS})")
    partial_sketches = (
        review.filter(isnotnull("business_id"))
        .groupBy(floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    # Group by a constant so that empty input yields no group: Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS}))", "total_rows"
        )
        .toDF("business_id", "review_rows", "total_rows")
        .filter(col("review_rows") >= HEAVY_HITTER_SHARE * col("total_rows"))
    )
