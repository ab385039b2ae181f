"""Restaurant comparison reports: check-in rankings, proximity and reviewer overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from dinemart.operators.activity import checkin_counts, tip_counts, with_totals
from dinemart.operators.listing import restaurants
from dinemart.operators.numbering import Numbering
from dinemart.operators.overlap import find_top_overlaps
from dinemart.operators.proximity import count_neighbours_within
from dinemart.operators.ranking import top_per_group
from dinemart.sources.scratch import materialize


def find_most_visited(
    business: DataFrame, checkin: DataFrame, tip: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` restaurants in each city by check-in count, breaking ties by tip count."""
    activity = with_totals(
        restaurants(business), checkin_counts(checkin), tip_counts(tip)
    )
    activity = activity.withColumnsRenamed({"nbchekin": "checkins", "nbtip": "tips"})
    ranked = top_per_group(
        activity,
        ["state", "city"],
        [desc("checkins"), desc("tips"), "business_id"],
        top_n,
    )
    return ranked.select(
        "business_id", "state", "city", "position", "name", "checkins", "tips"
    )


def competitors(business: DataFrame, radius_m: float = 500) -> DataFrame:
    """Count nearby open competitors of each open restaurant with valid coordinates, with the nearest distance."""
    eligible = restaurants(business).filter(
        (col("is_open") == 1)
        & col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180)
    )
    return count_neighbours_within(eligible, "business_id", radius_m).withColumnRenamed(
        "neighbours", "competitors"
    )


def find_co_reviewed(
    business: DataFrame, review: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each restaurant's top matches by Jaccard similarity of reviewers, requiring at least two in common."""
    numbering = Numbering.of(restaurants(business), "business_id")
    reviewers = numbering.to_numbers(
        review.select("business_id", "user_id").dropna(), "business_id"
    ).distinct()
    memberships = materialize(reviewers.toDF("item", "group"))
    ranked = numbering.to_ids(
        find_top_overlaps(memberships, top_n, jaccard=True), "item", "other"
    )
    return ranked.selectExpr(
        "item AS business_id",
        "other AS other_id",
        "position",
        "shared",
        "score AS similarity",
    )
