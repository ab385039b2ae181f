"""Exactly-once streaming ingestion of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.activity import deduplicate_reviews
from dinemart.operators.joins import lookup_join, union_all
from dinemart.operators.raw import OK, filter_rejected
from dinemart.plans.ingest import quarantine_table_name
from dinemart.session import cached
from dinemart.streaming.history import build_date_range_filter, read_table_or_empty
from dinemart.streaming.runner import StreamTarget

REVIEWS_TABLE = "placed_review"


def start_review_load(
    review: DataFrame, business: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append new reviews with their business's location, and quarantine invalid ones with a rejection reason.

    A duplicate may arrive arbitrarily late, but has the same date as the original. Each batch is therefore
    deduplicated only against stored reviews in its date ranges; writes are sorted by date for data skipping.
    """
    warehouse = target.warehouse

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        incoming_df = deduplicate_reviews(
            batch_df, "user_id", "business_id", "stars", "day"
        )
        incoming_df = incoming_df.withColumnRenamed("day", "review_day")
        existing_df = union_all(
            read_table_or_empty(warehouse, table, incoming_df)
            for table in (REVIEWS_TABLE, quarantine_table_name(REVIEWS_TABLE))
        )
        new_df = incoming_df.join(
            existing_df.filter(build_date_range_filter(incoming_df, "review_day")),
            "review_id",
            "anti",
        )
        with cached(
            validate_reviews(new_df, business).sortWithinPartitions("review_day")
        ) as validated_df:
            warehouse.append(
                REVIEWS_TABLE, validated_df.filter(col("status") == OK), load_id
            )
            warehouse.append(
                quarantine_table_name(REVIEWS_TABLE),
                filter_rejected(validated_df),
                load_id,
            )

    return target.start(review, write_batch)


def validate_reviews(reviews_df: DataFrame, business: DataFrame) -> DataFrame:
    """Add the business's ``etat`` and ``city``, and a ``status`` holding the first failed check or ``ok``."""
    locations_df = business.select(
        "business_id", col("state").alias("etat"), "city", lit(True).alias("known")
    )
    status = (
        when(isnull("known"), "no_business")
        .when(isnull("review_day"), "bad_date")
        .when(col("stars").between(1, 5), OK)
        .otherwise("bad_stars")
    )
    return (
        lookup_join(reviews_df, locations_df, "business_id", "left")
        .withColumn("status", status)
        .drop("known")
    )
