"""Read snapshots: folders that store each table as ``<table>.parquet``. ``sf_dir`` is always a snapshot folder."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from dinemart.schemas import DIMENSIONS, TABLES, Dimension


def table_path(sf_dir: str, table: str) -> str:
    """Return the path of a table in a snapshot."""
    return join(sf_dir, f"{table}.parquet")


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns and nested fields missing from the files are null."""
    return spark.read.schema(TABLES[table]).parquet(table_path(sf_dir, table))


def read_tables(spark: SparkSession, sf_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, sf_dir, table) for table in tables]


def read_dimensions(spark: SparkSession, sf_dir: str) -> dict[Dimension, DataFrame]:
    """Read the three dimension tables, keyed by dimension."""
    return {
        dimension: read_table(spark, sf_dir, dimension.table)
        for dimension in DIMENSIONS
    }


def read_with_inferred_schema(
    spark: SparkSession, sf_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect that schema."""
    return spark.read.parquet(table_path(sf_dir, table))
