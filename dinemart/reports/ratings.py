"""Restaurant rating reports. Reviews are pre-aggregated by business or user before any join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    try_divide,
    when,
    year,
)

from dinemart.functions.lists import parse_elite_entries, labels
from dinemart.operators.activity import get_valid_ratings, deduplicate_reviews
from dinemart.operators.listing import restaurants

_STAR_COLUMNS = {stars: f"stars_{stars}" for stars in range(1, 6)}


def aggregate_ratings_by_category(business: DataFrame, review: DataFrame) -> DataFrame:
    """Return the restaurant count, one- to five-star rating counts and mean rating for each category."""
    per_business = (
        deduplicate_reviews(review, "business_id", "stars")
        .groupBy("business_id")
        .agg(
            *(
                count_if(col("stars") == stars).alias(column)
                for stars, column in _STAR_COLUMNS.items()
            )
        )
    )
    per_category = (
        restaurants(business)
        .join(per_business, "business_id", "left")
        .withColumn("category", explode(labels("categories")))
        .groupBy("category")
        .agg(
            count("*").alias("restaurants"),
            *(F.sum(column).alias(column) for column in _STAR_COLUMNS.values()),
        )
        .fillna(0)
    )
    total_stars = sum(stars * col(column) for stars, column in _STAR_COLUMNS.items())
    return per_category.withColumn(
        "mean_stars", try_divide(total_stars, sum(map(col, _STAR_COLUMNS.values())))
    )


def compute_rating_trend(business: DataFrame, review: DataFrame) -> DataFrame:
    """Compute the mean rating per restaurant and year, with the cumulative mean and the prior-year mean."""
    yearly_ratings = (
        get_valid_ratings(review, "business_id")
        .groupBy("business_id", year("day").alias("year"))
        .agg(
            count("*").alias("reviews"),
            F.sum("stars").alias("stars_given"),
            avg("stars").alias("mean_stars"),
        )
        .join(restaurants(business), "business_id", "semi")
    )
    year_window = Window.partitionBy("business_id").orderBy("year")
    is_consecutive_year = lag("year").over(year_window) == col("year") - 1
    return yearly_ratings.select(
        "business_id",
        "year",
        "reviews",
        "mean_stars",
        (
            F.sum("stars_given").over(year_window) / F.sum("reviews").over(year_window)
        ).alias("running_mean"),
        when(is_consecutive_year, lag("mean_stars").over(year_window)).alias(
            "previous_mean"
        ),
    )


def compare_elite_ratings(users: DataFrame, review: DataFrame) -> DataFrame:
    """Aggregate ratings by year and by whether the reviewer had elite status in that year."""
    per_user = (
        get_valid_ratings(review, "user_id")
        .groupBy("user_id", year("day").alias("year"))
        .agg(
            count("*").alias("reviews"),
            F.sum("stars").alias("stars_given"),
            count_if(col("stars").isin(1, 5)).alias("extremes"),
        )
    )
    is_elite = array_contains(
        parse_elite_entries("elite"), col("year").cast("string")
    ).eqNullSafe(True)
    return (
        per_user.join(users, "user_id")
        .groupBy("year", is_elite.alias("is_elite"))
        .agg(
            F.sum("reviews").alias("reviews"),
            count("*").alias("reviewers"),
            (F.sum("stars_given") / F.sum("reviews")).alias("mean_stars"),
            (F.sum("extremes") / F.sum("reviews")).alias("extreme_share"),
        )
    )
