"""Reports on the stored star schema. Fact rows are pre-aggregated by key before being joined to the dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, rank, try_divide, zeroifnull

from dinemart.operators.dimensions import resolve_dimension
from dinemart.operators.joins import lookup_join
from dinemart.operators.rollups import rollup_by_place
from dinemart.schemas import AMBIENCE, AMBIENCES, ATTRIBUTES, GEOGRAPHY

CUBE_FLAGS = ("RestaurantsDelivery", "RestaurantsTakeOut", "OutdoorSeating", "WiFi")


def aggregate_activity_by_place(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up fact rows, check-ins and tips by city, state and overall. Unresolved keys get a null state and city."""
    joined = _aggregate_activity(fact, GEOGRAPHY.key).join(
        resolve_dimension(GEOGRAPHY, geography), GEOGRAPHY.key, "left"
    )
    return rollup_by_place(
        joined, "etat", "city", _sum_columns("fact_rows", "checkins", "tips")
    )


def rank_ambience_popularity(
    fact: DataFrame, geography: DataFrame, ambience: DataFrame
) -> DataFrame:
    """Aggregate fact rows and check-ins by state and ambience, and rank each state's ambiences by check-ins."""
    activity = _aggregate_activity(fact, GEOGRAPHY.key, AMBIENCE.key)
    with_geography = lookup_join(
        activity, resolve_dimension(GEOGRAPHY, geography), GEOGRAPHY.key
    )
    with_ambience = lookup_join(
        with_geography, resolve_dimension(AMBIENCE, ambience), AMBIENCE.key
    )
    per_ambience = (
        with_ambience.unpivot(
            ["etat", "fact_rows", "checkins", "counted"],
            list(AMBIENCES),
            "ambience",
            "applies",
        )
        .filter("applies")
        .groupBy("etat", "ambience")
        .agg(
            *_sum_columns("fact_rows", "checkins"),
            try_divide(F.sum("checkins"), F.sum("counted")).alias("mean_checkins")
        )
    )
    return per_ambience.withColumn(
        "state_rank", rank().over(Window.partitionBy("etat").orderBy(desc("checkins")))
    )


def build_service_cube(fact: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build a cube of fact rows, check-ins and tips over ``CUBE_FLAGS``. A null flag marks a subtotal."""
    joined = _aggregate_activity(fact, ATTRIBUTES.key).join(
        resolve_dimension(ATTRIBUTES, attributes), ATTRIBUTES.key
    )
    return joined.cube(*CUBE_FLAGS).agg(*_sum_columns("fact_rows", "checkins", "tips"))


def _aggregate_activity(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        count("*").alias("fact_rows"),
        count("nbchekin").alias("counted"),
        F.sum("nbchekin").alias("checkins"),
        F.sum("nbtip").alias("tips"),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [zeroifnull(F.sum(column)).alias(column) for column in columns]
