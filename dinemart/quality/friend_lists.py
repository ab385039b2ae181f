"""Data quality audit of the user references in friend lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    trim,
    when,
)

from dinemart.functions.lists import EMPTY_LIST_MARKER, pieces
from dinemart.operators.joins import lookup_join


def audit_friend_lists(users: DataFrame) -> DataFrame:
    """Count entries, distinct pairs and list owners by kind: placeholder, self, unknown, mutual or one-sided."""
    entries = users.select(
        col("user_id").alias("owner"), explode(pieces("friends")).alias("entry")
    )
    # Group both directions of a pair under one key to find mutual entries without a self-join.
    pairs = (
        entries.withColumn("entry", trim("entry"))
        .groupBy(
            least("owner", "entry").alias("low"),
            greatest("owner", "entry").alias("high"),
        )
        .agg(
            expr("count_if(owner <= entry) AS upward"),
            expr("count_if(owner > entry) AS downward"),
        )
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, low, high, upward, high, low, downward) AS (owner, entry, copies)",
        "upward > 0 AND downward > 0 AS mutual",
    ).filter("copies > 0")

    known_users = users.select(col("user_id").alias("entry"), lit(True).alias("known"))
    kind = (
        when(col("entry").isin("", EMPTY_LIST_MARKER), "placeholder")
        .when(col("entry") == col("owner"), "self")
        .when(isnull("known"), "unknown")
        .when(col("mutual"), "mutual")
        .otherwise("one_sided")
    )
    return (
        lookup_join(directed_pairs, known_users, "entry", "left")
        .groupBy(kind.alias("kind"))
        .agg(
            F.sum("copies").alias("entries"),
            count("*").alias("pairs"),
            count_distinct("owner").alias("owners"),
        )
    )
