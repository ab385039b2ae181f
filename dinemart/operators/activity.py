"""Prepare check-ins, tips and reviews for use in counters and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, substring, trim

from dinemart.functions import evaluate_once
from dinemart.functions.dates import leading_day, wall_clock_time
from dinemart.functions.lists import piece_count, pieces
from dinemart.operators.joins import union_all
from dinemart.schemas import ID_LENGTH


def clean_tip_business_ids(tips: DataFrame) -> DataFrame:
    """Truncate business ids to ``ID_LENGTH``, since some ids in the CSV dump have trailing junk characters."""
    return tips.withColumn("business_id", substring("business_id", 1, ID_LENGTH))


def checkin_counts(checkins: DataFrame) -> DataFrame:
    """Count the elements of each check-in list as ``nbchekin``, including unparseable ones."""
    return checkins.select("business_id", piece_count("date").alias("nbchekin"))


def tip_counts(tips: DataFrame) -> DataFrame:
    """Return one row per tip with an ``nbtip`` count of 1."""
    return clean_tip_business_ids(tips).select(
        "business_id", lit(1).cast("bigint").alias("nbtip")
    )


def totals(*counts: DataFrame) -> DataFrame:
    """Sum all counters per business in one shuffle. A counter is null if the business has no rows for it."""
    combined = union_all(counts).filter(isnotnull("business_id"))
    return combined.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in counter_columns(combined))
    )


def counter_columns(counts: DataFrame) -> list[str]:
    """Return the counter column names, which are all columns except ``business_id``."""
    return [name for name in counts.columns if name != "business_id"]


def with_totals(businesses: DataFrame, *counts: DataFrame) -> DataFrame:
    """Add counter totals to a DataFrame with one row per business, filling missing totals with 0."""
    business_totals = totals(*counts)
    return businesses.join(business_totals, "business_id", "left").fillna(
        0, counter_columns(business_totals)
    )


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """Explode check-in lists into one row per trimmed ``piece``, parsed as ``checked_at`` (null if invalid)."""
    exploded = (
        checkins.withColumn("piece", explode(pieces("date")))
        .drop("date")
        .withColumn("piece", trim("piece"))
    )
    return exploded.withColumn(
        "checked_at", evaluate_once(wall_clock_time(col("piece")))
    )


def parse_checkin_times(checkins: DataFrame) -> DataFrame:
    """Return one row per valid check-in timestamp, keeping duplicates."""
    return explode_checkins(checkins).drop("piece").filter(isnotnull("checked_at"))


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column to reviews or tips, null where the date cannot be parsed."""
    return df.withColumn("day", evaluate_once(leading_day("date")))


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return one row per review with its id and the requested columns, which may include ``day``.

    Duplicates of a review are identical in all columns, so only the requested ones need to be shuffled.
    """
    return (
        (with_day(reviews) if "day" in columns else reviews)
        .select("review_id", *columns)
        .distinct()
    )


def get_valid_ratings(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated reviews with a non-null ``day`` and ``stars`` between 1 and 5."""
    deduplicated = deduplicate_reviews(reviews, *columns, "stars", "day")
    return deduplicated.filter(isnotnull("day") & col("stars").between(1, 5))
