"""Parse boolean flags that the listing dump stores as stringified Python literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
)

# Attribute values that mean "offered", after unquoting and lower-casing.
_TRUE_VALUES = ("true",)
_WIFI_TRUE_VALUES = ("true", "free")

# Python literals mapped to their JSON equivalents.
_LITERALS = {"True": "true", "False": "false"}
_LENIENT_LITERALS = _LITERALS | {"None": "null"}

_SPACE = r"[ \t\r\n]*+"
_MEMBER = rf'{_SPACE}"(?:[^"\\]++|\\.)*+"{_SPACE}:{_SPACE}(?:true|false|null){_SPACE}'
_OBJECT_OF_BOOLEANS = (
    rf"^{_SPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}{_SPACE}\z"
)


def offers(service: str, value: Column) -> Column:
    """Return whether the attribute marks the service as offered. Never null.

    Matching is case-insensitive and accepts unquoted, ``'...'`` and ``u'...'`` values.
    """
    true_values = _WIFI_TRUE_VALUES if service == "WiFi" else _TRUE_VALUES
    variants = [
        variant
        for literal in true_values
        for variant in (literal, f"'{literal}'", f"u'{literal}'")
    ]
    # The value is case-insensitive, but the u prefix must be lowercase.
    return coalesce(lower(value).isin(variants) & ~value.startswith("U"), lit(False))


def flag_map(text: Column, lenient: bool = False) -> Column:
    """Text like ``{'casual': True}`` as a map of booleans, or null unless all of it is readable.

    A strict reading gives up on ``None`` values and ``u'...'`` keys; a lenient one accepts both.
    Unreadable text is common, so a pattern rejects it before the JSON parser would by exception.
    """
    if lenient:
        text = regexp_replace(text, _word_start_pattern("u'"), "'")
    text = replace(text, lit("'"), lit('"'))
    for python_literal, json_literal in (
        _LENIENT_LITERALS if lenient else _LITERALS
    ).items():
        text = regexp_replace(
            text, _word_start_pattern(python_literal) + r"\b", json_literal
        )
    return from_json(
        regexp_extract(text, _OBJECT_OF_BOOLEANS, 0), "map<string, boolean>"
    )


def _word_start_pattern(prefix: str) -> str:
    """Build a regex that matches ``prefix`` at the start of a word.

    Matching the prefix first and then using a lookbehind is faster than testing every word boundary.
    """
    return rf"{prefix}(?<=\b{prefix})"
