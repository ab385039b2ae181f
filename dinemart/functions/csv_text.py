"""Parse records and fields from CSV text stored in a column, where Spark's file reader cannot be used.

Quoting follows RFC 4180, and an unclosed quote extends to the end of the text. The regexes use
possessive quantifiers, so they run in linear time and do not overflow the stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from dinemart.functions import ColumnOrName

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping empty lines and normalizing CRLF to LF."""
    return regexp_extract_all(replace(text, lit("\r\n"), lit("\n")), lit(_RECORD), 0)


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_replace(field, rf'^"({_QUOTED_CONTENT})"?', "$1"),
            lit('""'),
            lit('"'),
        )
        return (
            when(field.isin("", '"', '""'), None)
            .when(field.startswith('"'), content)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), unquote
    )


def whole_number(text: Column) -> Column:
    """Parse the entire string as a 64-bit integer, returning null if it is invalid."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))
