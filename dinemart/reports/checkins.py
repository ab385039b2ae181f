"""Check-in time series reports. Check-in lists are joined to restaurants before being exploded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    month,
    sequence,
    to_date,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from dinemart.functions.hours import has_valid_day, is_open_at, weekly_periods
from dinemart.operators.activity import parse_checkin_times, deduplicate_reviews
from dinemart.operators.joins import lookup_join, union_all
from dinemart.operators.listing import join_restaurants, restaurants
from dinemart.sources.scratch import materialize

DAYS_AROUND_REVIEW = 30


def build_weekday_hour_profile(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Count check-ins by state, weekday (Monday is 1) and hour, with each group's share of the state total."""
    counts = (
        _checkin_times_with_state(business, checkin)
        .groupBy(
            "state",
            (weekday("checked_at") + 1).alias("weekday"),
            hour("checked_at").alias("hour"),
        )
        .agg(count("*").alias("checkins"))
    )
    return counts.withColumn(
        "share", col("checkins") / F.sum("checkins").over(Window.partitionBy("state"))
    )


def compute_monthly_trend(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Compute gap-filled monthly check-ins per state, with a three-month moving average and the prior-year count."""
    month_number = year("checked_at") * 12 + month("checked_at") - 1
    counts = (
        _checkin_times_with_state(business, checkin)
        .groupBy("state", month_number.alias("busy_month"))
        .count()
    )

    # Fill gaps by expanding each active month to include the empty months before the next active one.
    active_month = col("busy_month")
    gap_end = coalesce(
        lead(active_month).over(Window.partitionBy("state").orderBy(active_month)) - 1,
        active_month,
    )
    months = counts.withColumn("until", gap_end).withColumn(
        "number", explode(sequence(active_month, "until"))
    )
    months = months.withColumn(
        "checkins", when(col("number") == active_month, col("count")).otherwise(0)
    )

    month_window = Window.partitionBy("state").orderBy("number")
    return months.select(
        "state",
        expr("make_date(int(number DIV 12), pmod(number, 12) + 1, 1)").alias("month"),
        "checkins",
        avg("checkins").over(month_window.rowsBetween(-2, 0)).alias("moving_mean"),
        lag("checkins", 12).over(month_window).alias("year_before"),
    )


def count_checkins_outside_hours(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Count check-ins outside opening hours for each restaurant with valid hours and check-ins."""
    hours = col("hours")
    with_hours = restaurants(business).filter(has_valid_day(hours))
    schedules = with_hours.select("business_id", weekly_periods(hours).alias("periods"))
    is_outside_hours = ~is_open_at(col("periods"), col("checked_at"))
    return (
        parse_checkin_times(lookup_join(checkin, schedules, "business_id"))
        .groupBy("business_id")
        .agg(count("*").alias("checkins"), count_if(is_outside_hours).alias("outside"))
    )


def count_checkins_around_reviews(
    business: DataFrame, checkin: DataFrame, review: DataFrame
) -> DataFrame:
    """Count check-ins in the 30 days before and after each dated restaurant review.

    To avoid a range join, reviews and check-ins are aggregated to one row per business and day and
    summed over a sliding window. Even a hot key therefore has at most one row per calendar day.
    """
    dated_reviews = deduplicate_reviews(
        join_restaurants(review, business), "business_id", "stars", "day"
    )
    dated_reviews = materialize(dated_reviews.filter(isnotnull("day")))
    visits = parse_checkin_times(join_restaurants(checkin, business))
    visits = visits.select(
        "business_id", to_date("checked_at").alias("day"), lit(1).alias("visit")
    )
    daily_activity = (
        union_all([visits, dated_reviews.select("business_id", "day")])
        .groupBy("business_id", "day")
        .agg(
            count("visit").alias("checkins"), bool_or(isnull("visit")).alias("reviewed")
        )
    )
    day_window = Window.partitionBy("business_id").orderBy("day_number")
    count_before = F.sum("checkins").over(
        day_window.rangeBetween(-DAYS_AROUND_REVIEW, -1)
    )
    count_after = F.sum("checkins").over(day_window.rangeBetween(1, DAYS_AROUND_REVIEW))
    review_days = (
        daily_activity.withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                "checkins_before": zeroifnull(count_before),
                "checkins_after": zeroifnull(count_after),
            }
        )
        .filter("reviewed")
    )
    return lookup_join(dated_reviews, review_days, ["business_id", "day"]).select(
        "review_id",
        "business_id",
        "stars",
        col("day").alias("review_day"),
        "checkins_before",
        "checkins_after",
    )


def _checkin_times_with_state(business: DataFrame, checkin: DataFrame) -> DataFrame:
    return parse_checkin_times(join_restaurants(checkin, business, "state"))
