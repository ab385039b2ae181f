"""Parse comma-separated lists: friends, elite years, categories and check-in times."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    octet_length,
    replace,
    split,
    transform,
    trim,
    when,
)

from dinemart.functions import ColumnOrName

# Placeholder the dumps use for an empty list.
EMPTY_LIST_MARKER = "None"


def pieces(text: ColumnOrName) -> Column:
    """Split the text on commas without trimming, keeping empty items."""
    return split(text, ",")


def piece_count(text: ColumnOrName) -> Column:
    """Return the number of items, counting commas to avoid splitting long lists."""
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return (comma_count + 1).cast("bigint")


def entries(text: ColumnOrName) -> Column:
    """Return the distinct items after trimming spaces."""
    return array_distinct(transform(pieces(text), lambda item: trim(item)))


def labels(text: ColumnOrName) -> Column:
    """Return the distinct non-empty items after trimming spaces."""
    return array_remove(entries(text), "")


def parse_elite_entries(elite: ColumnOrName) -> Column:
    """Return the distinct entries of an elite list, restoring 2020, which the dump often writes as ``20,20``."""
    return array_distinct(
        transform(
            entries(elite), lambda entry: when(entry == "20", "2020").otherwise(entry)
        )
    )
