"""Queries that fit and apply the models on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dinemart.models.closure import predict_closure_risk
from dinemart.models.forecast import forecast_daily_checkins
from dinemart.models.offers import (
    find_frequent_itemsets,
    cluster_restaurants,
    fit_service_effects,
)
from dinemart.models.ratings import predict_ratings
from dinemart.models.recommendations import recommend
from dinemart.models.sentiment import score_sentiment
from dinemart.sources.snapshot import read_table, read_tables


def frequent_offer_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the combinations of categories and services shared by at least 5% of restaurants."""
    return find_frequent_itemsets(read_table(spark, sf_dir, "business"))


def restaurant_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster restaurants into six segments by services and ambience."""
    return cluster_restaurants(read_table(spark, sf_dir, "business"))


def checkin_service_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress restaurants' log check-in counts on their offered services."""
    return fit_service_effects(*read_tables(spark, sf_dir, "business", "checkin"))


def checkin_daily_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily restaurant check-ins per state for 2023, with forecasts based on previous years."""
    return forecast_daily_checkins(*read_tables(spark, sf_dir, "business", "checkin"))


def closure_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an out-of-fold closure risk prediction for each restaurant."""
    return predict_closure_risk(
        *read_tables(spark, sf_dir, "business", "checkin", "tip")
    )


def rating_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict star ratings for reviews from 2023 onwards with a model trained on earlier reviews."""
    return predict_ratings(read_table(spark, sf_dir, "review"))


def restaurant_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five restaurants to each reviewer that they had not reviewed before 2023."""
    return recommend(*read_tables(spark, sf_dir, "business", "review"))


def tip_sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the sentiment of all tips and of labelled reviews from 2023 onwards, training on earlier reviews."""
    return score_sentiment(*read_tables(spark, sf_dir, "review", "tip"))
