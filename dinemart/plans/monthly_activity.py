"""Monthly fact table of check-ins, tips and reviews per restaurant.

Stored as Parquet partitioned by month, so reports benefit from partition pruning and reloads overwrite
only the affected partitions.
"""

from dataclasses import dataclass
from datetime import date
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit, trunc, when

from dinemart.operators.activity import (
    parse_checkin_times,
    deduplicate_reviews,
    clean_tip_business_ids,
    with_day,
)
from dinemart.operators.joins import union_all
from dinemart.operators.listing import join_restaurants
from dinemart.sources import paths

_SCHEMA = "business_id string, checkins long, tips long, reviews long, mean_stars double, load_run int, month date"


@dataclass(frozen=True)
class Period:
    """Date range from the first day of the month of ``since`` to ``until`` (exclusive). Both bounds are optional."""

    since: date | None = None
    until: date | None = None

    def has_day(self, day: Column | date) -> Column | bool:
        """Return whether a date, or each value of a date column, falls within the period."""
        return (self.since is None or day >= self.since.replace(day=1)) & (
            self.until is None or day < self.until
        )


def aggregate_monthly_activity(
    business: DataFrame,
    checkin: DataFrame,
    tip: DataFrame,
    review: DataFrame,
    period: Period = Period(),
) -> DataFrame:
    """Aggregate the period's events to one row per restaurant and ``month`` with activity."""
    in_period = isnotnull("day") & period.has_day(col("day"))
    events = union_all(
        [
            parse_checkin_times(checkin).selectExpr(
                "business_id", "date(checked_at) AS day", "true AS checkin"
            ),
            with_day(clean_tip_business_ids(tip)).selectExpr(
                "business_id", "day", "true AS tip"
            ),
            deduplicate_reviews(review, "business_id", "stars", "day"),
        ]
    )
    grouped = events.filter(in_period).groupBy(
        "business_id", trunc("day", "month").alias("month")
    )
    totals = grouped.agg(
        count("checkin").alias("checkins"),
        count("tip").alias("tips"),
        count("review_id").alias("reviews"),
        avg(when(col("stars").between(1, 5), col("stars"))).alias("mean_stars"),
    )
    return join_restaurants(totals, business)


def load_monthly_activity(
    path: str,
    business: DataFrame,
    checkin: DataFrame,
    tip: DataFrame,
    review: DataFrame,
    period: Period,
    run: int,
) -> None:
    """Fully overwrite each month partition in the period, tagging the rows with the run number.

    Other partitions are left unchanged. The load is idempotent, so an interrupted run can be retried.
    """
    df = aggregate_monthly_activity(business, checkin, tip, review, period).withColumn(
        "load_run", lit(run)
    )
    # Rebalance to write few files per month while still splitting months too large for one task.
    untouched_months = paths.overwrite_partitions(
        df.hint("rebalance", "month"), path, "month"
    )
    for month in untouched_months:
        if period.has_day(date.fromisoformat(month)):
            paths.overwrite_output(
                df.drop("month").limit(0), join(path, f"month={month}"), "parquet"
            )


def read_monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly activity table. Filtering on ``month`` enables partition pruning."""
    df = spark.read.schema(_SCHEMA).parquet(path)
    return df.select("business_id", "month", *df.columns[1:-1])
