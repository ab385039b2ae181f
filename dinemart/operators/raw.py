"""Parse raw listing lines and tip files stored in a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from dinemart.functions import evaluate_once
from dinemart.functions.csv_text import parse_csv_fields, csv_records, whole_number
from dinemart.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    strip_whitespace,
)
from dinemart.schemas import BUSINESS, ID_LENGTH, TIP

OK = "ok"
MALFORMED = "malformed"
NO_KEY = "no_key"
BAD = "bad"

# Read the key as a variant to preserve its JSON type; a string field would also accept numbers and objects.
_LINE_SCHEMA = StructType(
    [StructField("business_id", VariantType()), *BUSINESS.fields[1:]]
)


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` as JSON, adding a ``status`` and the business columns.

    The status is ``malformed`` unless the line is one complete JSON object, ``no_key`` if it has no string
    business id, and ``ok`` otherwise. A field of the wrong type becomes null without affecting other fields.
    """
    line = strip_whitespace(col("line"))
    listing = when(
        is_json_object(line), from_json(line, _LINE_SCHEMA, STRICT_JSON_OPTIONS)
    )
    parsed = lines.filter(line != "").withColumn("listing", evaluate_once(listing))

    key = col("listing.business_id")
    status = (
        when(isnull("listing"), MALFORMED)
        .when(schema_of_variant(key) == "STRING", OK)
        .otherwise(NO_KEY)
    )
    non_key_columns = [f"listing.{name}" for name in BUSINESS.names[1:]]
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        key.try_cast("string").alias("business_id"),
        *non_key_columns,
    )


def parse_valid_listings(lines: DataFrame) -> DataFrame:
    """Return the business columns of valid lines, with ``line_id`` and ``dumped_at`` for ordering."""
    return filter_accepted(parse_listing_lines(lines)).drop("line")


def parse_tip_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per non-header ``record``, with a ``status`` and the tip columns.

    A record is ``ok`` if it has exactly five fields and its compliment count is empty or an integer.
    """
    records = files.select(
        "file_id", posexplode(csv_records("body")).alias("number", "record")
    ).filter("number > 0")
    parsed = records.select(
        "file_id", "record", evaluate_once(parse_csv_fields("record")).alias("fields")
    )

    tip_columns = {name: get("fields", index) for index, name in enumerate(TIP.names)}
    raw_count = tip_columns["compliment_count"]
    tip_columns["compliment_count"] = whole_number(raw_count)
    has_valid_count = isnull(raw_count) | isnotnull(tip_columns["compliment_count"])
    status = when((size("fields") == len(TIP)) & has_valid_count, OK).otherwise(BAD)
    return parsed.withColumns({"status": status, **tip_columns}).drop("fields")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Keep rows whose status is ``ok`` and drop the ``status`` column."""
    return parsed.filter(col("status") == OK).drop("status")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Keep rows whose status is not ``ok``."""
    return parsed.filter(col("status") != OK)


def count_tip_lines(files: DataFrame) -> DataFrame:
    """Count tips per business as physical lines with an id-length first field, without relying on CSV quoting."""
    lines = files.select(
        posexplode(split("body", r"\r?\n")).alias("number", "line")
    ).filter("number > 0")
    first_field = regexp_replace(
        substring_index("line", ",", 1), r'(?s)^"(.*)"\z', "$1"
    )
    business_ids = lines.select(first_field.alias("business_id")).filter(
        length("business_id") == ID_LENGTH
    )
    return business_ids.groupBy("business_id").agg(count("*").alias("line_count"))
