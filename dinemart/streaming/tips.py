"""Streaming jobs for rolling tip counts and tip-review matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.activity import clean_tip_business_ids, with_day
from dinemart.operators.joins import lookup_join, union_all
from dinemart.operators.listing import join_restaurants
from dinemart.streaming.history import build_date_range_filter, read_table_or_empty
from dinemart.streaming.runner import StreamTarget

WINDOWS = "tip_window"
MATCHES = "tip_review_match"
VISITS = "tip_review_visit"
WINDOW_DAYS = 7
SAME_VISIT_DAYS = 1

_VISIT_KEYS = ["user_id", "business_id", "day"]


def start_rolling_counts(
    tip: DataFrame, business: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain restaurant tip and compliment counts per state in seven-day windows that slide by one day.

    Each batch is pre-aggregated by business and day before the restaurant join, and by state and day
    before it is exploded into windows. The output table has at most one row per state and day.
    """
    warehouse = target.warehouse
    agg_exprs = [F.sum("tips").alias("tips"), F.sum("compliments").alias("compliments")]

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        daily_df = join_restaurants(
            batch_df.groupBy("business_id", "day").agg(*agg_exprs), business, "state"
        )
        daily_df = daily_df.groupBy("state", "day").agg(*agg_exprs)
        increments_df = daily_df.withColumn(
            "window_start", _explode_day_offsets(range(1 - WINDOW_DAYS, 1))
        ).drop("day")
        windows_df = union_all(
            [read_table_or_empty(warehouse, WINDOWS, increments_df), increments_df]
        )
        warehouse.overwrite(
            WINDOWS,
            windows_df.groupBy("state", "window_start").agg(*agg_exprs),
            load_id,
        )

    dated_tips_df = with_day(clean_tip_business_ids(tip)).filter(isnotnull("day"))
    counts_df = dated_tips_df.selectExpr(
        "business_id", "day", "1 AS tips", "zeroifnull(compliment_count) AS compliments"
    )
    return target.start(counts_df, write_batch)


def start_visit_matching(
    tip: DataFrame, review: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append every tip-review pair with the same user and business and dates at most one day apart.

    Either side may arrive first or arbitrarily late, so both are stored in a history table sorted by date.
    A pair is written by the batch in which its second record arrives, which reads history only for nearby dates.
    """
    warehouse = target.warehouse

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        history_df = read_table_or_empty(warehouse, VISITS, batch_df).filter(
            build_date_range_filter(batch_df, "day", SAME_VISIT_DAYS)
        )
        visits_df = history_df.withColumn("new", lit(False)).unionByName(
            batch_df.withColumn("new", lit(True))
        )
        # Write matches first: once the batch is in the history table, a replay would double-count its rows.
        warehouse.append(MATCHES, _find_new_matches(visits_df), load_id)
        warehouse.append(VISITS, batch_df.sortWithinPartitions("day"), load_id)

    tips_df = with_day(clean_tip_business_ids(tip)).select(
        *_VISIT_KEYS, col("text").alias("tip_text")
    )
    reviews_df = with_day(review).select(*_VISIT_KEYS, "review_id")
    return target.start(
        union_all([tips_df, reviews_df]).dropna(subset=_VISIT_KEYS), write_batch
    )


def _find_new_matches(visits_df: DataFrame) -> DataFrame:
    """Return tip-review pairs where at least one side is ``new``. A redelivered review does not count as new.

    The day is part of the join key to avoid comparing all of a user's visits to the same business.
    """
    is_review = isnotnull("review_id")
    reviews_df = (
        visits_df.filter(is_review)
        .groupBy("review_id", *_VISIT_KEYS)
        .agg(bool_and("new").alias("new_review"))
    )
    candidate_day = _explode_day_offsets(range(-SAME_VISIT_DAYS, SAME_VISIT_DAYS + 1))
    tips_df = (
        visits_df.filter(~is_review)
        .drop("review_id")
        .withColumn("tip_day", col("day"))
        .withColumn("day", candidate_day)
    )
    matches_df = (
        lookup_join(tips_df, reviews_df, _VISIT_KEYS)
        .filter("new OR new_review")
        .withColumnRenamed("day", "review_day")
    )
    return matches_df.select(
        "review_id", "user_id", "business_id", "review_day", "tip_day", "tip_text"
    )


def _explode_day_offsets(offsets: range) -> Column:
    return explode(array(*(date_add("day", offset) for offset in offsets)))
