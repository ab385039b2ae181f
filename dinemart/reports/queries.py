"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dinemart.reports import checkins, estimates, members, ratings, restaurants, star
from dinemart.sources.snapshot import read_table, read_tables


def geography_activity_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up stored check-in and tip counts per city, per state and overall."""
    return star.aggregate_activity_by_place(
        *read_tables(spark, sf_dir, "fact", "dim_geographie")
    )


def ambience_popularity_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank ambiences within each state by stored check-in count."""
    return star.rank_ambience_popularity(
        *read_tables(spark, sf_dir, "fact", "dim_geographie", "dim_ambience")
    )


def service_attribute_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stored activity by delivery, take-out, outdoor seating and WiFi, with all subtotals."""
    return star.build_service_cube(
        *read_tables(spark, sf_dir, "fact", "dim_attributes")
    )


def top_restaurants_per_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most visited restaurants in each city."""
    return restaurants.find_most_visited(
        *read_tables(spark, sf_dir, "business", "checkin", "tip")
    )


def nearby_competitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count open competitors within 500 metres of each open restaurant, with the distance to the nearest."""
    return restaurants.competitors(read_table(spark, sf_dir, "business"))


def co_reviewed_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each restaurant's five most similar restaurants by reviewer overlap."""
    return restaurants.find_co_reviewed(
        *read_tables(spark, sf_dir, "business", "review")
    )


def checkin_weekday_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's distribution of restaurant check-ins by weekday and hour."""
    return checkins.build_weekday_hour_profile(
        *read_tables(spark, sf_dir, "business", "checkin")
    )


def checkin_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count restaurant check-ins by state and month, with a moving average and the prior-year count."""
    return checkins.compute_monthly_trend(
        *read_tables(spark, sf_dir, "business", "checkin")
    )


def checkins_outside_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each restaurant's check-ins outside its listed hours, a sign that the hours are stale."""
    return checkins.count_checkins_outside_hours(
        *read_tables(spark, sf_dir, "business", "checkin")
    )


def checkins_around_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count a restaurant's check-ins in the 30 days before and after each of its reviews."""
    return checkins.count_checkins_around_reviews(
        *read_tables(spark, sf_dir, "business", "checkin", "review")
    )


def category_rating_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of one- to five-star ratings for each restaurant category."""
    return ratings.aggregate_ratings_by_category(
        *read_tables(spark, sf_dir, "business", "review")
    )


def restaurant_rating_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each restaurant's year-over-year rating trend."""
    return ratings.compute_rating_trend(
        *read_tables(spark, sf_dir, "business", "review")
    )


def elite_rating_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ratings from elite and non-elite members by year."""
    return ratings.compare_elite_ratings(*read_tables(spark, sf_dir, "users", "review"))


def reviewer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the members of each signup-year cohort who still write reviews or tips in later years."""
    return members.compute_cohort_retention(
        *read_tables(spark, sf_dir, "users", "review", "tip")
    )


def user_activity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one activity summary row per member."""
    return members.summarize_member_activity(
        *read_tables(spark, sf_dir, "users", "review", "tip")
    )


def approx_reviewers_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct restaurant reviewers per city, per state and overall."""
    return estimates.estimate_reviewers_by_place(
        *read_tables(spark, sf_dir, "business", "review")
    )


def approx_checkin_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of check-ins per restaurant in each state."""
    return estimates.estimate_checkin_quantiles(
        *read_tables(spark, sf_dir, "business", "checkin")
    )


def approx_most_reviewed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: all businesses with at least 0.2% of review rows, and none below 0.1%."""
    return estimates.estimate_most_reviewed(read_table(spark, sf_dir, "review"))
