"""Encode string ids as 8-byte integers, which are several times cheaper to shuffle and group by."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from dinemart.functions import evaluate_once
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize


@dataclass(frozen=True)
class Numbering:
    """A mapping ``table`` from ``id`` to ``number``. It preserves the ids' byte order, so tie-breaking is unchanged."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Numbering":
        """Build the mapping for a unique key, materialized so that task retries cannot change it."""
        sorted_ids = df.select(col(key).alias("id")).orderBy("id")
        return cls(
            materialize(sorted_ids.withColumn("number", monotonically_increasing_id()))
        )

    def to_numbers(self, df: DataFrame, column: str) -> DataFrame:
        """Encode the ids in a column as numbers, dropping rows with a null or unknown id."""
        is_not_null = isnotnull(column)
        return _translated(
            df.filter(is_not_null), column, self.table.toDF(column, "_translated")
        ).filter(is_not_null)

    def to_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Decode the numbers in the given columns back to ids, preserving nulls."""
        for column in columns:
            df = _translated(df, column, self.table.toDF("_translated", column))
        return df


def assign_sequential_ids(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Materialize the rows, add a column of consecutive zero-based ids, and return them with the row count.

    Each task numbers its own rows, and only the partition sizes are collected to the driver.
    """
    # Spark stores the partition id above the lowest 33 bits of this id.
    materialized = materialize(df.withColumn(column, monotonically_increasing_id()))
    partition_id = shiftright(column, 33).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    return (
        materialized.withColumn(
            column, get(lit(offsets), partition_id) + col(column) % 2**33
        ),
        offsets[-1],
    )


def _translated(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    # Block filter pushdown on the mapped values, or Spark converts this to an inner join and may broadcast df.
    mapped_value = evaluate_once(col("_translated"))
    return (
        lookup_join(df, mapping, column, "left")
        .withColumn(column, mapped_value)
        .drop("_translated")
    )
