"""Key uniqueness and referential integrity audits. Rows are aggregated by key before any join to avoid skew."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from dinemart.operators.activity import clean_tip_business_ids
from dinemart.operators.joins import union_all
from dinemart.operators.rollups import with_empty_groups
from dinemart.schemas import Dimension


def audit_dimension_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each key found in a dimension or the fact table, with row counts on both sides and an audit status."""
    foreign_keys = [
        struct(lit(dim.table).alias("dimension"), col(dim.key).alias("id"))
        for dim in dimensions
    ]
    fact_keys = fact.select(inline(array(*foreign_keys)), lit(1).alias("fact_row"))
    variants = (
        df.groupBy(dimension.schema.names)
        .agg(count("*").alias("copies"))
        .select(
            lit(dimension.table).alias("dimension"),
            col(dimension.key).alias("id"),
            "copies",
        )
        for dimension, df in dimensions.items()
    )
    key_counts = (
        union_all([fact_keys, *variants])
        .filter(isnotnull("id"))
        .groupBy("dimension", "id")
        .agg(
            zeroifnull(F.sum("copies")).alias("dim_rows"),
            count("copies").alias("variants"),
            count("fact_row").alias("fact_rows"),
        )
    )
    status = (
        when(col("dim_rows") == 0, "missing")
        .when(col("variants") > 1, "conflicting")
        .when(col("dim_rows") > 1, "repeated")
        .when(col("fact_rows") == 0, "unused")
        .otherwise("ok")
    )
    return key_counts.withColumn("status", status)


def audit_references(
    parent: DataFrame, key: str, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows in each child table whose foreign ``key`` is null or missing from the parent table."""
    references = {f"{table}.{key}": df for table, df in child_tables.items()}
    foreign_keys = union_all(
        df.select(lit(name).alias("reference"), key) for name, df in references.items()
    )
    parent_keys = parent.select(key, lit(True).alias("known"))
    key_counts = (
        foreign_keys.groupBy("reference", key).count().join(parent_keys, key, "left")
    )

    is_orphan = isnotnull(key) & isnull("known")
    return (
        with_empty_groups(key_counts, reference=list(references))
        .groupBy("reference")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull(key), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
        .fillna(0)
    )


def audit_all_references(
    business: DataFrame,
    users: DataFrame,
    checkin: DataFrame,
    tip: DataFrame,
    review: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Run :func:`audit_references` on every table that references a business or a user."""
    business_refs = {
        "checkin": checkin,
        "tip": clean_tip_business_ids(tip),
        "review": review,
        "fact": fact,
    }
    user_refs = {"tip": tip, "review": review}
    return audit_references(business, "business_id", business_refs).union(
        audit_references(users, "user_id", user_refs)
    )
