"""Member retention and activity reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    year,
)

from dinemart.functions.dates import leading_day
from dinemart.functions.lists import EMPTY_LIST_MARKER, entries
from dinemart.operators.activity import (
    deduplicate_reviews,
    clean_tip_business_ids,
    with_day,
)
from dinemart.operators.joins import union_all


def compute_cohort_retention(
    users: DataFrame, review: DataFrame, tip: DataFrame
) -> DataFrame:
    """Compute the count and share of members who wrote a review or tip, by signup year and years since signup."""
    members = users.select("user_id", year(leading_day("member_since")).alias("cohort"))
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    active_years = union_all(
        with_day(df).select("user_id", year("day").alias("year"))
        for df in (review, tip)
    )
    return (
        active_years.distinct()
        .join(members, "user_id")
        .filter("year >= cohort")
        .groupBy("cohort", (col("year") - col("cohort")).alias("years_since"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def summarize_member_activity(
    users: DataFrame, review: DataFrame, tip: DataFrame
) -> DataFrame:
    """Return each member's friend, review, tip and distinct business counts, and first and last activity dates."""
    reviews = deduplicate_reviews(review, "user_id", "business_id", "day")
    tips = with_day(clean_tip_business_ids(tip)).select("user_id", "business_id", "day")
    activity = (
        union_all([reviews, tips])
        .groupBy("user_id")
        .agg(
            count("review_id").alias("reviews"),
            count_if(isnull("review_id")).alias("tips"),
            count_distinct("business_id").alias("businesses"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    friend_ids = array_except(
        entries("friends"), array(lit(""), lit(EMPTY_LIST_MARKER), "user_id")
    )
    members = users.select(
        "user_id", array_size(friend_ids).cast("bigint").alias("friend_count")
    )
    return members.join(activity, "user_id", "left").fillna(0)
