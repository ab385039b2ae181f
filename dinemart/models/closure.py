"""Restaurant closure risk model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from dinemart.models import NEUTRAL_STARS
from dinemart.operators.activity import checkin_counts, tip_counts, with_totals
from dinemart.operators.listing import service_flags_by_value, restaurants
from dinemart.session import run_concurrently
from dinemart.sources.scratch import materialize_with_metric


def predict_closure_risk(
    business: DataFrame, checkin: DataFrame, tip: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return each restaurant's ``closed`` status, if known, and its predicted closure ``risk``.

    Predictions are out-of-fold to avoid label leakage: restaurants are assigned to folds by id hash,
    and each fold is scored by a logistic regression fitted on the others.
    """
    features = _build_features(business)
    features_df = with_totals(
        restaurants(business), checkin_counts(checkin), tip_counts(tip)
    ).select(
        "business_id",
        when(col("is_open").isin(0, 1), col("is_open") == 0).alias("closed"),
        pmod(xxhash64("business_id"), num_folds).alias("fold"),
        *(value.alias(name) for name, value in features.items()),
    )
    labelled_fold = when(isnotnull("closed"), col("fold"))
    features_df, labelled_folds = materialize_with_metric(
        features_df, collect_set(labelled_fold)
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    examples = examples.withColumn("label", col("closed").cast("double"))

    def fit_log_odds(fold: int) -> Column:
        if not set(labelled_folds) - {fold}:
            return lit(0.0)
        train_df = examples.filter(labelled_fold != fold)
        model = LogisticRegression(family="binomial", regParam=0.02, tol=1e-4).fit(
            train_df
        )
        terms = (
            col(name).cast("double") * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        return sum(terms, lit(model.intercept))

    fold_log_odds = array(
        *run_concurrently(business.sparkSession, fit_log_odds, range(num_folds))
    )
    return features_df.select(
        "business_id",
        "closed",
        (1 / (1 + exp(-get(fold_log_odds, "fold")))).alias("risk"),
    )


def _build_features(business: DataFrame) -> dict[str, Column]:
    """Build non-null rating, popularity and service features. None derives from the open status or from dates."""
    log_counts = {
        name: log1p(greatest(name, lit(0)))
        for name in ("review_count", "nbchekin", "nbtip")
    }
    stars = when(col("stars").between(1, 5), col("stars")).otherwise(NEUTRAL_STARS)
    return {"stars": stars} | log_counts | service_flags_by_value(business)
