"""Parse raw listing lines, including fields that are not declared in the schema.

Only the names of undeclared fields are inferred. Their values are stored as variants so that the original
JSON is preserved on write, even when a field holds numbers in some lines and objects in others.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from dinemart.errors import DumpError
from dinemart.functions import evaluate_once
from dinemart.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    strip_whitespace,
)
from dinemart.schemas import BUSINESS, BUSINESS_WITH_FLAGS

# More distinct field names than this indicates that the JSON keys hold data rather than a schema.
MAX_UNDECLARED_FIELDS = 5_000

_NESTED_COLUMNS = [
    field.name for field in BUSINESS if isinstance(field.dataType, StructType)
]
_RESERVED_COLUMNS = (*BUSINESS_WITH_FLAGS.names, "etat", "line_id")


def with_json_objects(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``object``, which holds the line if it is one complete JSON object and null otherwise."""
    line = strip_whitespace(col("line"))
    return lines.filter(line != "").withColumn(
        "object", evaluate_once(when(is_json_object(line), line))
    )


def infer_listings(lines: DataFrame) -> DataFrame:
    """Parse lines with a non-null ``object`` into ``line_id``, the business columns and any undeclared fields.

    All lines are scanned for undeclared fields, both at the top level and within attributes and hours. Fields
    whose names collide case-insensitively with another column are dropped. Non-string categories become null.
    """
    lines = lines.filter(isnotnull("object"))
    names_by_parent = _collect_field_names(lines)

    def extend_schema(
        fields: Iterable[StructField], parent: str, reserved_names: Iterable[str]
    ) -> StructType:
        observed_names = {
            name.lower(): name for name in sorted(names_by_parent[parent], reverse=True)
        }
        new_names = sorted(
            observed_names[name]
            for name in observed_names.keys() - set(map(str.lower, reserved_names))
        )
        return StructType(
            [*fields, *(StructField(name, VariantType()) for name in new_names)]
        )

    type_overrides = {
        name: extend_schema(
            BUSINESS[name].dataType, name, BUSINESS[name].dataType.names
        )
        for name in _NESTED_COLUMNS
    }
    type_overrides["categories"] = VariantType()
    schema = extend_schema(
        (
            StructField(field.name, type_overrides.get(field.name, field.dataType))
            for field in BUSINESS
        ),
        "",
        _RESERVED_COLUMNS,
    )
    # Use a reserved name so that no parsed field is mistaken for Spark's corrupt record column.
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "line_id"}
    listings = lines.select(
        "line_id", inline(array(from_json("object", schema, options)))
    )
    is_string = schema_of_variant("categories") == "STRING"
    return listings.withColumn(
        "categories", when(is_string, col("categories").cast("string"))
    )


def extract_undeclared_values(listings: DataFrame) -> DataFrame:
    """Unpivot non-null undeclared fields into rows of ``line_id``, ``path`` and ``value``.

    A line with no such fields gets one row with a null ``path``. Strings are returned as is, other values as JSON.
    """
    row = struct("*")
    columns_by_path = {
        field.name: row[field.name]
        for field in listings.schema
        if isinstance(field.dataType, VariantType)
    }
    for parent in set(_NESTED_COLUMNS).intersection(listings.columns):
        nested_names = [
            field.name
            for field in listings.schema[parent].dataType
            if isinstance(field.dataType, VariantType)
        ]
        columns_by_path |= {
            f"{parent}.{name}": col(parent)[name] for name in nested_names
        }
    entries = array(
        *(
            struct(lit(path), value.cast("string"))
            for path, value in columns_by_path.items()
        )
    )
    entries = entries.cast("array<struct<path: string, value: string>>")
    return listings.select(
        "line_id",
        inline_outer(F.filter(entries, lambda entry: isnotnull(entry["value"]))),
    )


def _collect_field_names(lines: DataFrame) -> dict[str, list[str]]:
    """Collect distinct field names by parent column, with top-level fields under the empty string."""
    nested = from_json(
        "object",
        ", ".join(f"{name} map<string, string>" for name in _NESTED_COLUMNS),
        STRICT_JSON_OPTIONS,
    )
    keys = map(
        map_keys,
        [
            from_json("object", "map<string, string>", STRICT_JSON_OPTIONS),
            *(nested[name] for name in _NESTED_COLUMNS),
        ],
    )
    names = lines.select(posexplode(array(*keys)).alias("parent", "names")).select(
        "parent", explode("names")
    )
    field_rows = names.distinct().limit(MAX_UNDECLARED_FIELDS + 1).collect()
    if len(field_rows) > MAX_UNDECLARED_FIELDS:
        raise DumpError(
            f"the listing lines have more than {MAX_UNDECLARED_FIELDS} different fields"
        )
    return {
        parent: [name for parent_index, name in field_rows if parent_index == index]
        for index, parent in enumerate(["", *_NESTED_COLUMNS])
    }
