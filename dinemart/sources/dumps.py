"""Read and write the site's raw exports: JSON Lines, and CSV for tips."""

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    octet_length,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from dinemart.errors import DumpError
from dinemart.functions import evaluate_once
from dinemart.functions.json_text import (
    LONG_STRING_OPTIONS,
    is_json_object,
    strip_whitespace,
)
from dinemart.schemas import TABLES
from dinemart.sources import paths

FORMAT_OPTIONS = {
    "json": LONG_STRING_OPTIONS,
    # Quoted fields may span lines, quotes are escaped by doubling, and whitespace is significant.
    "csv": {
        "header": "true",
        # Fail if the header's column order differs from the schema, instead of loading the wrong columns.
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}

# The site's own exports, plus the raw text of later deliveries, which is stored as Parquet until it is parsed.
SITE_DUMPS = {
    "business": "json",
    "checkin": "json",
    "tip": "csv",
    "users": "json",
    "review": "json",
}
DUMP_FORMATS = SITE_DUMPS | {"business_lines": "parquet", "tip_files": "parquet"}
JSON_DUMPS = tuple(
    name for name, file_format in SITE_DUMPS.items() if file_format == "json"
)

MALFORMED_LINE_COLUMN = "broken_line"

# Spark populates this column when a line is invalid JSON, but also when one of its values has the wrong type.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_LINE_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **LONG_STRING_OPTIONS,
}


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | None = None
) -> DataFrame:
    """Read a file or a folder of files. Without a schema, Spark infers one at the cost of an extra scan."""
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", "true")
    ).load(path)


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``value`` as exactly one JSON object, returning malformed lines in ``broken_line``.

    Blank lines are skipped. A type mismatch nulls only the affected field. Spark's parser ignores
    trailing content after an object, so a line is validated separately unless it parses cleanly and
    ends with its only closing brace, as nearly all lines of the large dumps do.
    """
    line = strip_whitespace(col("value"))
    record = from_json(
        line,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _LINE_OPTIONS,
    )
    parsed_df = lines_df.filter(line != "").withColumn("record", evaluate_once(record))
    ends_at_first_closing_brace = octet_length(
        substring_index(line, "}", 1)
    ) + 1 == octet_length(line)
    is_valid = (
        isnull(f"record.{_CORRUPT_RECORD_COLUMN}")
        & line.startswith("{")
        & ends_at_first_closing_brace
    ) | is_json_object(line, _LINE_OPTIONS)
    validated_df = parsed_df.withColumn(
        MALFORMED_LINE_COLUMN, evaluate_once(when(~is_valid, col("value")))
    )
    validated_df = validated_df.withColumn(
        "record", when(isnull(MALFORMED_LINE_COLUMN), col("record"))
    )
    return validated_df.select("record.*", MALFORMED_LINE_COLUMN).drop(
        _CORRUPT_RECORD_COLUMN
    )


@dataclass(frozen=True)
class Dumps:
    """A folder with ``business.json``, ``tip.csv`` and so on, each one file or a folder of files.

    CSV with line breaks inside quotes cannot be split, so a large tip dump should come as many files.

    Attributes:
        member_since_field: What the user dump calls the joining date.
        batch_bytes: Most bytes of files that a stream takes in at a time, or 0 for all that have arrived.
    """

    spark: SparkSession
    folder: str
    member_since_field: str = "member_since"
    batch_bytes: int = 0

    def path(self, name: str) -> str:
        """Return the path of a dump."""
        return join(self.folder, f"{name}.{DUMP_FORMATS[name]}")

    def exists(self, name: str) -> bool:
        """Return whether a dump exists."""
        return paths.exists(self.spark, self.path(name))

    def read(self, name: str, infer_schema: bool = False) -> DataFrame:
        """Read a dump with its declared schema, or optionally an inferred one, dropping malformed lines."""
        return _drop_malformed_lines(self.parse(name, infer_schema))

    def parse(self, name: str, infer_schema: bool = False) -> DataFrame:
        """Like :meth:`read`, but keep each malformed JSON line as a row with only ``broken_line`` set."""
        path = self._delivered(name)
        file_format = DUMP_FORMATS[name]
        schema = None if infer_schema else self._schema(name)
        if name not in JSON_DUMPS:
            return read_files(self.spark, path, file_format, schema)
        schema = (
            schema
            or read_files(self.spark, path, file_format)
            .drop(_CORRUPT_RECORD_COLUMN)
            .schema
        )
        df = parse_json_lines(self.spark.read.text(path), schema)
        return (
            df.withColumnRenamed(self.member_since_field, "member_since")
            if name == "users"
            else df
        )

    def stream(self, name: str) -> DataFrame:
        """Read a dump folder as a file stream, dropping malformed lines."""
        return _drop_malformed_lines(self.parse_stream(name))

    def parse_stream(self, name: str) -> DataFrame:
        """Like :meth:`stream`, but keep malformed lines as :meth:`parse` does."""
        reader = self.spark.readStream
        path = self._delivered(name)
        file_format = DUMP_FORMATS[name]
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        if name in JSON_DUMPS:
            return parse_json_lines(reader.text(path), TABLES[name])
        return (
            reader.format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
            .schema(TABLES[name])
            .load(path)
        )

    def export(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a dump, failing if the dump already exists."""
        file_format = DUMP_FORMATS[name]
        df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(
            self.path(name)
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Write a dump, overwriting previous Spark output. Source files from the site are never overwritten."""
        paths.overwrite_output(
            df,
            self.path(name),
            DUMP_FORMATS[name],
            **FORMAT_OPTIONS[DUMP_FORMATS[name]],
        )

    def _delivered(self, name: str) -> str:
        if not self.exists(name):
            raise DumpError(f"there is no {name} dump at {self.path(name)}")
        return self.path(name)

    def _schema(self, name: str) -> StructType:
        renames = {"member_since": self.member_since_field}
        return StructType(
            [
                StructField(renames.get(field.name, field.name), field.dataType)
                for field in TABLES[name]
            ]
        )


def _drop_malformed_lines(df: DataFrame) -> DataFrame:
    return (
        df.filter(isnull(MALFORMED_LINE_COLUMN)).drop(MALFORMED_LINE_COLUMN)
        if MALFORMED_LINE_COLUMN in df.columns
        else df
    )
