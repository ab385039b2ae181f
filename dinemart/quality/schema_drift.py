"""Schema drift detection: compare the fields in raw JSON lines with a declared schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from dinemart.functions.json_text import (
    STRICT_JSON_OPTIONS,
    blank_strings,
    is_json_object,
    strip_whitespace,
)
from dinemart.operators.joins import lookup_join, union_all
from dinemart.sources.scratch import materialize_with_metric


def infer_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each field ``path`` in the lines that are JSON objects, with its inferred type (``kind``),
    non-null count (``filled``) and whether it is ``declared`` in ``schema``.

    Objects are flattened one nesting level at a time, to any depth. String values are blanked first,
    which makes most nested objects identical, so only the top level is as large as the input.
    """
    line = strip_whitespace(col("line"))
    objects = lines.filter(is_json_object(line)).select(
        lit(None).cast("string").alias("parent"),
        blank_strings(line).alias("object"),
        lit(1).alias("lines"),
    )
    levels = []
    while True:
        fields, nested_count = materialize_with_metric(
            _count_fields(objects), count("object")
        )
        levels.append(fields)
        if not nested_count:
            break
        struct_paths = (
            _aggregate_by_path(fields).filter("kind = 'struct'").select("path")
        )
        objects = lookup_join(
            fields.filter("object IS NOT NULL"), struct_paths, "path", "semi"
        )
        objects = objects.withColumnRenamed("path", "parent")
    return _aggregate_by_path(union_all(levels)).withColumn(
        "declared", col("path").isin(*field_paths(schema))
    )


def field_paths(schema: StructType) -> Iterator[str]:
    """Yield the dotted path of every column and nested struct field."""
    for field in schema:
        yield field.name
        if isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in field_paths(field.dataType))


def _count_fields(objects: DataFrame) -> DataFrame:
    """Count ``lines`` by field path, value type and, for struct values, nested ``object``."""
    value = col("members")[col("name")]
    return (
        objects.withColumn(
            "members", from_json("object", "map<string, string>", STRICT_JSON_OPTIONS)
        )
        .withColumn("name", explode(array_distinct(map_keys("members"))))
        .select(
            concat_ws(".", "parent", "name").alias("path"),
            value.alias("value"),
            "lines",
        )
        .withColumn("kind", _infer_json_type(col("value")))
        .groupBy(
            "path", "kind", when(col("kind") == "struct", col("value")).alias("object")
        )
        .agg(F.sum("lines").alias("lines"))
    )


def _infer_json_type(value: Column) -> Column:
    """Infer a JSON value's type from its text, or return null for null. Strings must already be blanked."""
    return (
        when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+\z") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def _aggregate_by_path(fields: DataFrame) -> DataFrame:
    types = sort_array(collect_set("kind"))
    common_type = when(size(types) == 1, get(types, 0)).when(
        types == lit(["bigint", "double"]), "double"
    )
    non_null_count = F.sum(when(isnotnull("kind"), col("lines")).otherwise(0))
    return fields.groupBy("path").agg(
        common_type.otherwise("string").alias("kind"), non_null_count.alias("filled")
    )
