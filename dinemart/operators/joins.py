"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from dinemart.functions import evaluate_once


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    No broadcast is forced: Spark broadcasts the lookup if it is small, and otherwise its adaptive
    skew join splits the skewed partitions of ``rows``. Two measures preserve this query plan:

    * Spark can only split a join whose shuffles are not shared, so an aggregation on the same key
      before or after the join would prevent it. A null-safe join is partitioned differently from any
      aggregation, so it is always used, and null keys are filtered out unless ``nulls_match`` is set.
    * An inner join runs as a left join plus a filter so that ``rows`` is never the broadcast side.
      Spark estimates sizes from compressed files and would otherwise send a hot key to a single task.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not nulls_match:
        keys_not_null = reduce(and_, map(isnotnull, key_aliases))
        lookup = lookup.filter(keys_not_null)
        rows = rows.filter(keys_not_null) if how in ("inner", "semi") else rows
    lookup = lookup.withColumnsRenamed(key_aliases)
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if how != "inner":
        return rows.join(lookup, condition, how).drop(*key_aliases.values())
    joined = rows.join(lookup.withColumn("_found", lit(True)), condition, "left")
    return (
        joined.withColumn("_found", evaluate_once(col("_found")))
        .filter("_found")
        .drop("_found", *key_aliases.values())
    )


def update_by_key(
    rows: DataFrame, updates: DataFrame, key: str, mark: str | None = None
) -> DataFrame:
    """Overwrite values in ``rows`` with non-null values from ``updates``, matching on ``key`` like ``UPDATE ... FROM``.

    Unmatched rows and rows with a null key are unchanged. Multiple updates for the same key fail
    the job, since choosing between them would be arbitrary. If set, ``mark`` names an extra
    boolean column that flags the rows with a matching update.
    """
    columns = [column for column in updates.columns if column != key]
    duplicate_key_error = raise_error(
        concat(lit(f"more than one update for {key} "), key)
    )
    update_struct = struct(*(F.max(column).alias(column) for column in columns))
    changes = updates.filter(isnotnull(key)).groupBy(key)
    changes = changes.agg(
        when(count("*") > 1, duplicate_key_error)
        .otherwise(update_struct)
        .alias("_change")
    )

    values = {column: coalesce(f"_change.{column}", column) for column in columns}
    if mark:
        values[mark] = isnotnull("_change")
    return lookup_join(rows, changes, key, "left").withColumns(values).drop("_change")


def null_safe_anti_join(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows with no match in ``existing``, comparing all columns of ``rows`` with null-safe equality."""
    return lookup_join(
        rows,
        existing.select(rows.columns).distinct(),
        rows.columns,
        "anti",
        nulls_match=True,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def symmetrize_pairs(
    pairs: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Emit each row twice in a single pass: once unchanged and once with the two columns swapped."""
    other_columns = [
        column
        for column in pairs.columns
        if column not in (first_column, second_column)
    ]
    swapped = struct(
        col(second_column).alias(first_column), col(first_column).alias(second_column)
    )
    return pairs.select(
        inline(array(struct(first_column, second_column), swapped)), *other_columns
    )


def hash_salt(key: str, salt_count_column: str) -> Column:
    """Compute the salt for one side of a salted join: the hash of ``key`` modulo ``salt_count_column``."""
    return pmod(xxhash64(key), col(salt_count_column))


def explode_salts(salt_count_column: str) -> Column:
    """Replicate each row once per salt value, to join against the side salted by :func:`hash_salt`."""
    return explode(sequence(lit(0), col(salt_count_column) - 1))
