"""Partition a database table into evenly sized key ranges, one per JDBC connection.

The boundaries are exact quantiles computed by the database, so they follow its collation, and a
plain index on the first key column supports both finding and reading the ranges. A second column
splits rows that share a skewed key, such as the friends of one user.
"""

from collections.abc import Iterator, Sequence

from dinemart.sources.database import Database


def build_partition_predicates(
    database: Database, table_name: str, key: Sequence[str], num_partitions: int
) -> list[str]:
    """Build at most ``num_partitions`` disjoint, exhaustive predicates on up to two ``key`` expressions.

    Rows whose first expression is null go to the first partition. If the table changes afterwards,
    the predicates still cover every row but may no longer be balanced.
    """
    boundaries = (
        list(_quantile_predicates(database, table_name, key, num_partitions))
        if key and num_partitions > 1
        else []
    )
    if not boundaries:
        return ["1 = 1"]
    upper_bounds, lower_bounds = zip(*boundaries)
    inner_ranges = [
        f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds[1:])
    ]
    return [f"{key[0]} IS NULL OR {upper_bounds[0]}", *inner_ranges, lower_bounds[-1]]


def _quantile_predicates(
    database: Database, table_name: str, key: Sequence[str], num_partitions: int
) -> Iterator[tuple[str, str]]:
    """Yield two predicates per quantile boundary: one for rows below it and one for rows at or above it."""

    def count_rows(predicate: str) -> int:
        return database.numbers(f"SELECT COUNT(*) FROM {table_name} WHERE {predicate}")[
            0
        ]

    def get_value_at(column: str, predicate: str, offset: int) -> str | None:
        return database.literal_at(
            f"SELECT {column} FROM {table_name} WHERE {predicate} ORDER BY 1", offset
        )

    first_key = key[0]
    second_key = key[1] if len(key) > 1 else None
    total_count, non_null_count = database.numbers(
        f"SELECT COUNT(*), COUNT({first_key}) FROM {table_name}"
    )
    # Each search resumes from the previous boundary, so the key is scanned about twice in total.
    lower_bound = f"{first_key} IS NOT NULL"
    rows_before = total_count - non_null_count
    for partition_index in range(1, num_partitions) if non_null_count else ():
        position = max(partition_index * total_count // num_partitions, rows_before)
        value = get_value_at(first_key, lower_bound, position - rows_before)
        rows_before += count_rows(f"{lower_bound} AND {first_key} < {value}")
        lower_bound = f"{first_key} >= {value}"
        if second_key is None or position == rows_before:
            yield f"{first_key} < {value}", lower_bound
        else:
            tiebreaker = get_value_at(
                second_key,
                f"{first_key} = {value} AND {second_key} IS NOT NULL",
                position - rows_before,
            )
            second_key_bound = f"{second_key} IS NULL" + (
                f" OR {second_key} >= {tiebreaker}" if tiebreaker else ""
            )
            upper_bound = f"{first_key} <= {value} AND ({first_key} < {value} OR NOT ({second_key_bound}))"
            yield upper_bound, f"{lower_bound} AND ({first_key} > {value} OR {second_key_bound})"
