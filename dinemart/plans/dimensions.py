"""Load and repair the dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit

from dinemart.errors import WarehouseError
from dinemart.operators.dimensions import (
    select_most_frequent_variants,
    build_dimension_rows,
    find_unresolved_values,
)
from dinemart.operators.joins import null_safe_anti_join, union_all
from dinemart.operators.numbering import assign_sequential_ids
from dinemart.schemas import DIMENSIONS, STAR_TABLES, Dimension
from dinemart.session import run_concurrently
from dinemart.sources.scratch import materialize, materialize_with_count
from dinemart.sources.warehouse import Warehouse

# New ids start after the highest existing id of at most this many bits, so they fit an INTEGER column where possible.
SMALL_ID_BITS = 30


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    listing: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append the distinct dimension rows for the fact table's restaurants, without checking for existing rows."""
    warehouse.append(
        dimension.table,
        build_dimension_rows(dimension, warehouse.read("fact"), listing),
        load_id,
    )


def load_missing_rows(
    warehouse: Warehouse, dimension: Dimension, listing: DataFrame
) -> DataFrame:
    """Append and return only the derived rows that are missing from the dimension. This load is idempotent."""
    dimension_rows = build_dimension_rows(dimension, warehouse.read("fact"), listing)
    if warehouse.exists(dimension.table):
        dimension_rows = null_safe_anti_join(
            dimension_rows, warehouse.read(dimension.table)
        )
    # Materialize first, because re-evaluating the anti join after the append would return no rows.
    new_rows, count = materialize_with_count(dimension_rows)
    if count:
        warehouse.append(dimension.table, new_rows)
    return new_rows


def extend_dimensions(warehouse: Warehouse, listing: DataFrame) -> None:
    """Append dimension rows for listing values that no id resolves to, assigning consecutive unused ids."""

    def index_new_values(dimension: Dimension) -> tuple[DataFrame, int]:
        return assign_sequential_ids(
            find_unresolved_values(dimension, warehouse.read(dimension.table), listing),
            dimension.key,
        )

    used_ranges = _get_used_id_ranges(warehouse)
    new_rows_by_table = {}
    for dimension, (values, count) in zip(
        DIMENSIONS, run_concurrently(warehouse.spark, index_new_values, DIMENSIONS)
    ):
        if count:
            new_id = col(dimension.key) + _first_free_id(
                used_ranges[dimension.key], count
            )
            new_rows_by_table[dimension.table] = values.select(
                new_id.alias(dimension.key), *dimension.columns
            )
    warehouse.append_each(new_rows_by_table)


def repair_dimension(
    warehouse: Warehouse, dimension: Dimension, listing: DataFrame
) -> DataFrame:
    """Deduplicate a dimension to the most frequent variant per id, and return those rows with their ``support``."""
    deduplicated = materialize(
        select_most_frequent_variants(
            dimension, warehouse.read(dimension.table), warehouse.read("fact"), listing
        )
    )
    warehouse.overwrite(dimension.table, deduplicated.drop("support"))
    return deduplicated


def _get_used_id_ranges(warehouse: Warehouse) -> dict[str, list[tuple[int, int]]]:
    """Return sorted ranges covering the positive ids of each key column, at most one range per power of two.

    Orphaned ids in the fact table also count as used: reusing one would link its fact rows to unrelated values.
    """
    keys = [dimension.key for dimension in DIMENSIONS]
    ids = (
        union_all(map(warehouse.read, STAR_TABLES))
        .unpivot([], keys, "key", "id")
        .filter("id > 0")
    )
    bit_length = greatest(length(F.bin("id")), lit(SMALL_ID_BITS))
    ranges = sorted(
        ids.groupBy("key", bit_length).agg(F.min("id"), F.max("id")).collect()
    )
    return {
        key: [(low, high) for name, _, low, high in ranges if name == key]
        for key in keys
    }


def _first_free_id(used_ranges: list[tuple[int, int]], count: int) -> int:
    """Return the start of the first gap of ``count`` free ids after all used ids that fit in ``SMALL_ID_BITS`` bits."""
    start = 1
    for low, high in [*used_ranges, (2**63, 2**63)]:
        if low >= max(start + count, 2**SMALL_ID_BITS):
            return start
        start = high + 1
    raise WarehouseError(
        f"the ids in use leave no room for {count} consecutive new ones"
    )
