"""String column profiling, used to size target columns and detect missing values before a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
)

from dinemart.operators.joins import union_all
from dinemart.operators.rollups import with_empty_groups

_DIGEST_BYTES = 32


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and distinct counts and the length range of every top-level string column.

    Each table is scanned once. Long values are grouped by SHA-256 digest, so review text is never shuffled.
    """
    columns = {
        table: [name for name, dtype in df.dtypes if dtype == "string"]
        for table, df in tables.items()
    }
    unpivoted = union_all(
        tables[table]
        .unpivot([], names, "column_name", "value")
        .withColumn("table_name", lit(table))
        for table, names in columns.items()
    )
    value = col("value")
    digest = unhex(sha2(value, 256))
    value_key = when(
        octet_length(value) < _DIGEST_BYTES, value.cast("binary")
    ).otherwise(digest)
    value_counts = unpivoted.groupBy(
        "table_name",
        "column_name",
        value_key.alias("identity"),
        length(value).alias("length"),
        (trim(value) == "").alias("blank"),
    ).count()

    table_names, column_names = zip(
        *((table, name) for table, names in columns.items() for name in names)
    )
    return (
        with_empty_groups(
            value_counts, table_name=table_names, column_name=column_names
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("length"), col("count"))).alias("null_count"),
            F.sum(when(col("blank"), col("count"))).alias("blank_count"),
            count("length").alias("distinct_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
        .fillna(0, ["row_count", "null_count", "blank_count"])
    )
