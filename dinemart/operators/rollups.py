"""Aggregation helpers that produce a row for every expected group, even if it is empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit, when


def with_empty_groups(df: DataFrame, **group_keys: Sequence[str]) -> DataFrame:
    """Add a placeholder row per expected group, null except for its keys, so that every group appears in the result.

    Each keyword maps a grouping column to its value for each group. Downstream aggregates
    must ignore nulls, as sums, sketches and column counts do.
    """
    groups = arrays_zip(
        *(lit(list(values)).alias(name) for name, values in group_keys.items())
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(inline(groups))
    return df.unionByName(placeholders, allowMissingColumns=True)


def rollup_by_place(
    df: DataFrame, state_column: str, city_column: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by city, by state and overall. ``level`` identifies the grain, since a location can itself be null.

    Unlike ``DataFrame.rollup``, this returns the grand total row even for empty input.
    """
    level = col("level")
    exploded = df.withColumn(
        "level", explode(lit(["city", "state", "total"]))
    ).withColumns(
        {
            state_column: when(level != "total", col(state_column)),
            city_column: when(level == "city", col(city_column)),
        }
    )
    return (
        with_empty_groups(exploded, level=["total"])
        .groupBy("level", state_column, city_column)
        .agg(*aggregates)
    )
