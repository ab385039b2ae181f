"""Helpers for reading only the stored history that a micro-batch needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnull,
    lit,
    trunc,
    unix_date,
)

from dinemart.sources.warehouse import Warehouse


def read_table_or_empty(
    warehouse: Warehouse, table: str, template_df: DataFrame
) -> DataFrame:
    """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return warehouse.read(table) if warehouse.exists(table) else template_df.limit(0)


def build_date_range_filter(
    batch_df: DataFrame, date_col: str, margin: int = 0, last_day: str | None = None
) -> Column:
    """Build a predicate covering stored rows whose ``date_col`` is within ``margin`` days of a date in the batch.

    Null dates match if the batch contains one. Rows spanning ``date_col`` to ``last_day`` match on any overlap.
    The predicate is a short list of date ranges, so it can be pushed down to the scan to skip files and pages.
    At most one row per calendar month is collected to the driver.
    """
    monthly_bounds = (
        batch_df.groupBy(trunc(date_col, "month"))
        .agg(
            unix_date(F.min(date_col)).alias("first"),
            unix_date(F.max(date_col)).alias("last"),
        )
        .collect()
    )
    ranges = sorted(
        (row["first"] - margin, row["last"] + margin)
        for row in monthly_bounds
        if row["first"] is not None
    )
    predicate = isnull(date_col) if len(ranges) < len(monthly_bounds) else lit(False)
    for first, last in _coalesce_ranges(ranges):
        start_date = date_from_unix_date(lit(first))
        end_date = date_from_unix_date(lit(last))
        predicate |= (col(last_day or date_col) >= start_date) & (
            col(date_col) <= end_date
        )
    return predicate


def _coalesce_ranges(
    ranges: Sequence[tuple[int, int]], max_gaps: int = 15
) -> list[tuple[int, int]]:
    """Merge sorted ranges into covering ranges, preserving at most the ``max_gaps`` widest gaps."""
    gap_sizes = {
        index: ranges[index][0] - ranges[index - 1][1]
        for index in range(1, len(ranges))
    }
    split_indices = sorted(
        index
        for index in sorted(gap_sizes, key=gap_sizes.get)[-max_gaps:]
        if gap_sizes[index] > 1
    )
    bounds = [0, *split_indices, len(ranges)] if ranges else []
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in zip(bounds, bounds[1:])
    ]
