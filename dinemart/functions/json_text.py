"""Helpers for strict JSON parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

# By default Spark silently reads a JSON string of more than 20 million characters as null,
# which would lose the check-in list of a very busy business.
LONG_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **LONG_STRING_OPTIONS,
}

_WHITESPACE = "\t\n\v\f\r" + "".join(filter(str.isspace, map(chr, range(0x20, 0x3001))))
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from a line."""
    is_trimmed = line.startswith("{") & line.endswith("}")
    return when(is_trimmed, line).otherwise(btrim(line, lit(_WHITESPACE)))


def is_json_object(
    text: Column, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> Column:
    """Return whether the text is exactly one complete JSON object. Never null.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text is
    parsed as the first element of a two-element array. The second element, a sentinel holding a hash of
    the text, is reached only if the first element spans the entire text.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"__seal":"'), sentinel, lit('"}]'))
    second_element = get(
        from_json(wrapped_json, "array<struct<__seal: string>>", options), 1
    )
    return coalesce(
        text.rlike(r"^\s*\{") & (second_element["__seal"] == sentinel), lit(False)
    )


def blank_strings(text: Column) -> Column:
    """Replace every string value in valid JSON text with an empty string, preserving field names."""
    return regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )
