"""Column and join helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize_with_metric

# Broadcast threshold for findings, in bytes of serialized JSON.
BROADCAST_BYTES = 32 << 20


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_digest(column: str) -> Column:
    """Return a 128-bit text hash for use as a join key. Unlike an id, it is never null or shared by different texts."""
    return unhex(substring(sha2(sanitize_text(column), 256), 1, 32))


def with_findings(
    docs: DataFrame, digest: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Left join each text's findings as a struct column ``name``, which is null if there are none.

    ``findings`` must have at most one row per ``digest``. It is materialized and, if small enough,
    broadcast to avoid shuffling the texts. Otherwise both sides are shuffled, and adaptive query
    execution splits any partition skewed by a heavily duplicated text.
    """
    join_key = temp_column_name()
    findings_struct = struct(
        *(column for column in findings.columns if column != "digest")
    )
    lookup = findings.select(col("digest").alias(join_key), findings_struct.alias(name))
    lookup, size_bytes = materialize_with_metric(
        lookup, F.sum(octet_length(to_json(struct(join_key, name))))
    )
    if (size_bytes or 0) <= BROADCAST_BYTES:
        lookup = broadcast(lookup)
    return lookup_join(
        docs.withColumn(join_key, digest), lookup, join_key, "left"
    ).drop(join_key)
