"""Predict the star rating a user will give a business."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from dinemart.models import NEUTRAL_STARS, TRAINING_CUTOFF
from dinemart.operators.activity import get_valid_ratings
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize_with_metric

# Pseudo-counts that shrink each bias as if the business or user had this many extra ratings with zero residual.
PRIOR_RATINGS = {"business_id": 2, "user_id": 3}


def predict_ratings(review: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Return valid reviews from ``cutoff`` onwards, with star ratings ``predicted`` from earlier reviews.

    The model is the global mean rating plus a business bias and a user bias (Koren, 2008).
    Fitting takes two aggregations. Unseen businesses and users get zero bias.
    """
    is_training = col("day") < cutoff
    ratings = get_valid_ratings(review, "user_id", "business_id").dropna(
        subset=list(PRIOR_RATINGS)
    )
    ratings, global_mean = materialize_with_metric(
        ratings, avg(when(is_training, col("stars")))
    )
    ratings = ratings.withColumn(
        "predicted", lit(NEUTRAL_STARS if global_mean is None else global_mean)
    )

    train_df = ratings.filter(is_training)
    test_df = ratings.filter(~is_training)
    for key, prior in PRIOR_RATINGS.items():
        biases = train_df.groupBy(key).agg(
            (F.sum(expr("stars - predicted")) / (count("*") + prior)).alias("bias")
        )
        train_df = _apply_bias(train_df, biases, key)
        test_df = _apply_bias(test_df, biases, key)
    clipped_prediction = greatest(lit(1.0), least(lit(5.0), "predicted"))
    return test_df.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        clipped_prediction.alias("predicted"),
    )


def _apply_bias(ratings: DataFrame, biases: DataFrame, key: str) -> DataFrame:
    joined = lookup_join(ratings, biases, key, "left")
    return joined.withColumn("predicted", col("predicted") + zeroifnull("bias")).drop(
        "bias"
    )
