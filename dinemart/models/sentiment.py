"""Sentiment classifier trained on star-rated reviews and applied to tips, which have no rating."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from dinemart.functions.words import words
from dinemart.models import TRAINING_CUTOFF
from dinemart.operators.activity import deduplicate_reviews
from dinemart.operators.joins import lookup_join, union_all
from dinemart.sources.scratch import materialize, materialize_with_metric

# Log-odds are summed in fixed point with this unit, so identical texts score the same in any summation order.
LOG_ODDS_UNIT = 2.0**-32

_OUTPUT_COLUMNS = ("source", "review_id", "business_id", "text", "positive")


def score_sentiment(
    review: DataFrame, tip: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of positive sentiment for tips and held-out labelled reviews from ``cutoff`` onwards.

    Reviews with one or two stars are negative, and those with four or five are positive. The model is
    naive Bayes over the full vocabulary: a table of per-word log-odds joined to the tokenized texts.
    """
    has_text = col("text") != ""
    non_neutral_reviews = review.filter(has_text & col("stars").isin(1, 2, 4, 5))
    labelled = deduplicate_reviews(
        non_neutral_reviews, "business_id", "text", "stars", "day"
    )
    is_training = col("day") < cutoff
    labelled = labelled.withColumns(
        {
            "source": lit("review"),
            "positive": col("stars") > 3,
            "words": when(is_training, words("text")),
            "text": when(~is_training, col("text")),
        }
    )
    positive_rate = avg(when(is_training, col("positive").cast("double")))
    labelled, prior = materialize_with_metric(
        labelled, coalesce(positive_rate, lit(0.5))
    )

    tips = tip.filter(has_text).select(
        lit("tip").alias("source"), "business_id", "text"
    )
    texts = union_all([labelled.filter(~is_training).select(*_OUTPUT_COLUMNS), tips])
    if prior in (0, 1):
        return texts.withColumn("score", lit(prior))

    texts = materialize(texts.withColumn("number", monotonically_increasing_id()))
    tokens = texts.select("number", explode(words("text")).alias("word"))
    scored_tokens = lookup_join(tokens, _word_log_odds(labelled), "word", "left")
    sums = scored_tokens.groupBy("number").agg(F.sum("units").alias("units"))
    log_odds = math.log(prior / (1 - prior)) + zeroifnull("units") * LOG_ODDS_UNIT
    return texts.join(sums, "number", "left").select(
        *_OUTPUT_COLUMNS, (1 / (1 + exp(-log_odds))).alias("score")
    )


def _word_log_odds(labelled: DataFrame) -> DataFrame:
    """Compute each training ``word``'s positive-class log-odds in fixed-point ``units``, with add-one smoothing."""
    counts = labelled.select("positive", explode("words").alias("word")).groupBy("word")
    counts = counts.agg(
        expr("1 + count_if(positive) AS good"),
        expr("1 + count_if(NOT positive) AS bad"),
    )
    counts, (positive_total, negative_total) = materialize_with_metric(
        counts, array(F.sum("good"), F.sum("bad"))
    )
    log_odds = log(col("good") / positive_total) - log(col("bad") / negative_total)
    return counts.select(
        "word", F.round(log_odds / LOG_ODDS_UNIT).cast("bigint").alias("units")
    )
