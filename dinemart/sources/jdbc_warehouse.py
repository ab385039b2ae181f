"""Warehouse backed by an SQL database over JDBC."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import IntegralType, StringType, StructType

from dinemart.errors import WarehouseError
from dinemart.settings import Settings
from dinemart.sources.database import Database
from dinemart.sources.key_ranges import build_partition_predicates
from dinemart.sources.scratch import materialize_with_metric, release
from dinemart.sources.warehouse import Warehouse, reporting

log = logging.getLogger(__name__)

LOAD_LOG_TABLE = "dinemart_loads"
JDBC_BATCH_SIZE = 10_000
COPY_ATTEMPTS = 3

# Derby and Db2 store Spark strings as CLOBs, which they cannot compare; this is their longest comparable type.
_LARGE_TEXT = "CLOB"
_COMPARABLE_TEXT = "VARCHAR(32672)"


class JdbcWarehouse(Warehouse):
    """Warehouse that loads a temporary table in parallel, then applies it to the target in one transaction.

    Spark's JDBC writer commits per task, so writing directly to the target would leave partial
    data after a failed load, and duplicate rows when a task is retried after committing.
    """

    changes_in_place = True

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.database = Database(spark, settings)
        self.connections = settings.db_connections

    def exists(self, table: str) -> bool:
        with reporting(f"could not look for table {table} in the database"):
            return bool(self.database.column_types(table))

    def read(self, table: str) -> DataFrame:
        """Read a table over parallel connections. Filters and projections are pushed down to the database."""
        with reporting(f"could not read table {table} from the database"):
            name = self.database.table_name(table)
            key = self._sort_key(
                table, self._reader().jdbc(self.database.url, name).schema
            )
            predicates = build_partition_predicates(
                self.database, name, key, self.connections
            )
            return self._reader().jdbc(self.database.url, name, predicates=predicates)

    def has_load(self, table: str, load_id: str) -> bool:
        predicate = f"{self.database.quote('digest')} = '{_digest(table, load_id)}'"
        query = f"SELECT COUNT(*) FROM {self.database.table_name(LOAD_LOG_TABLE)} WHERE {predicate}"
        return self.exists(LOAD_LOG_TABLE) and self.database.numbers(query) != [0]

    def stage(self, staging: str, df: DataFrame, key: str) -> None:
        quote = self.database.quote
        with reporting(f"could not write staging table {staging}"):
            df, max_key_bytes = materialize_with_metric(df, F.max(octet_length(key)))
            self._copy(
                staging,
                df,
                createTableColumnTypes=f"`{key}` VARCHAR({max_key_bytes or 1})",
            )
            release(df)
            # Not a unique index, since some databases treat keys that differ only in trailing spaces as equal.
            self.database.execute(
                f"CREATE INDEX {quote(f'{staging}_key')} ON {self.database.table_name(staging)} ({quote(key)})"
            )

    def _change_each(
        self,
        write_fn: Callable[[str, DataFrame], None],
        tables: Mapping[str, DataFrame],
    ) -> None:
        """Write the tables sequentially to stay within the connection limit."""
        for table, df in tables.items():
            write_fn(table, df)

    def _overwrite(self, table: str, df: DataFrame, load_id: str | None) -> None:
        with self._side_table() as temp_table:
            self._copy(temp_table, df)
            self._insert(table, temp_table, load_id, replacing="1 = 1")

    def _append(self, table: str, df: DataFrame, load_id: str | None) -> None:
        with self._side_table() as temp_table:
            self._copy(temp_table, df)
            self._insert(table, temp_table, load_id)

    def _upsert(self, table: str, df: DataFrame, key: str, load_id: str | None) -> None:
        with self._side_table() as temp_table, self._side_table() as keys_table:
            self._copy(temp_table, df)
            self.stage(
                keys_table, self.read(temp_table).select(key).dropna().distinct(), key
            )
            match_query = f"SELECT 1 FROM {self.database.table_name(keys_table)} s WHERE {self._same_key(table, key)}"
            self._insert(
                table, temp_table, load_id, replacing=f"EXISTS ({match_query})"
            )

    def _update(self, table: str, staging: str, key: str, load_id: str | None) -> int:
        target = self.database.table_name(table)
        target_cols = self.database.stored_columns(table)
        source_cols = self.database.stored_columns(staging)
        columns = {
            target_cols.get(name, column): column
            for name, column in source_cols.items()
            if name != key.lower()
        }
        assignments = ", ".join(
            f"{column} = COALESCE(s.{source}, t.{column})"
            for column, source in columns.items()
        )
        merge_sql = (
            f"MERGE INTO {target} t USING {self.database.table_name(staging)} s ON {self._same_key(table, key, 't')} "
            f"WHEN MATCHED THEN UPDATE SET {assignments}"
        )
        return self.database.execute(merge_sql, *self._log_entry(table, load_id))[0]

    def _same_key(self, table: str, key: str, alias: str | None = None) -> str:
        """Build the join condition on ``key`` between the target table and the staging table aliased as ``s``."""
        types = self.database.column_types(table)
        column = next((name for name in types if name.lower() == key.lower()), key)
        target_key = (
            f"{alias or self.database.table_name(table)}.{self.database.quote(column)}"
        )
        source_key = f"s.{self.database.quote(key)}"
        # Compare lengths too, since SQL string equality can ignore trailing spaces.
        return f"{source_key} = {_cast_for_comparison(target_key, types.get(column))} AND LENGTH({source_key}) = LENGTH({target_key})"

    def _insert(
        self,
        table: str,
        temp_table: str,
        load_id: str | None,
        replacing: str | None = None,
    ) -> None:
        """In one transaction, delete rows matching the ``replacing`` predicate and insert from ``temp_table``."""
        source = self.database.table_name(temp_table)
        target = self.database.table_name(table)
        target_cols = self.database.stored_columns(table)
        source_cols = self.database.stored_columns(temp_table)
        insert_cols = ", ".join(
            target_cols.get(name, column) for name, column in source_cols.items()
        )
        self.database.execute(
            *self._make_room(table, temp_table),
            *([f"DELETE FROM {target} WHERE {replacing}"] if replacing else []),
            f"INSERT INTO {target} ({insert_cols}) SELECT {', '.join(source_cols.values())} FROM {source}",
            *self._log_entry(table, load_id),
        )

    @contextmanager
    def _side_table(self) -> Iterator[str]:
        """Yield a unique temporary table name, and drop the table on exit if it was created."""
        table = f"incoming_{uuid4().hex[:16]}"
        try:
            yield table
        finally:
            if self.exists(table):
                self.database.execute(f"DROP TABLE {self.database.table_name(table)}")

    def _copy(self, table: str, df: DataFrame, **options: str) -> None:
        """Load a temporary or staging table, retrying on a row count mismatch (e.g. duplicates from a task retry)."""
        name = self.database.table_name(table)
        # Repartition instead of using the writer's coalesce, which would also reduce upstream parallelism.
        df = df.repartition(self.connections)
        for _ in range(COPY_ATTEMPTS):
            observation = Observation()
            writer = self._writer(df.observe(observation, count("*").alias("rows")))
            writer.options(**options).jdbc(self.database.url, name, mode="overwrite")
            [stored_count] = self.database.numbers(f"SELECT COUNT(*) FROM {name}")
            if stored_count == observation.get["rows"]:
                return
            log.warning(
                "%s holds %d rows but was sent %d; copying again",
                table,
                stored_count,
                observation.get["rows"],
            )
        raise WarehouseError(
            f"table {table} does not hold the rows sent to it after {COPY_ATTEMPTS} attempts"
        )

    def _make_room(self, table: str, temp_table: str) -> list[str]:
        """Build the DDL to create the target table, or add its missing columns, based on ``temp_table``.

        ID columns use a comparable type. A new table is indexed on its first column if that is an ID.
        """
        name = self.database.table_name(table)
        quote = self.database.quote
        target_cols, types = self.database.stored_columns(
            table
        ), self.database.column_types(temp_table)
        types |= {
            column: _COMPARABLE_TEXT
            for column in filter(_is_id, types)
            if types[column] == _LARGE_TEXT
        }
        missing = [
            f"{quote(column)} {dtype}"
            for column, dtype in types.items()
            if column.lower() not in target_cols
        ]
        if target_cols:
            return [f"ALTER TABLE {name} ADD {column}" for column in missing]
        first_col = next(iter(types))
        index_ddl = (
            [f"CREATE INDEX {quote(f'{table}_key')} ON {name} ({quote(first_col)})"]
            if _is_id(first_col)
            else []
        )
        return [f"CREATE TABLE {name} ({', '.join(missing)})", *index_ddl]

    def _log_entry(self, table: str, load_id: str | None) -> list[str]:
        """Build the statements that record a load. The primary key stops a concurrent run from applying it twice."""
        if load_id is None:
            return []
        name = self.database.table_name(LOAD_LOG_TABLE)
        create_sql = f"CREATE TABLE {name} ({self.database.quote('digest')} CHAR(64) NOT NULL PRIMARY KEY)"
        insert_sql = f"INSERT INTO {name} VALUES ('{_digest(table, load_id)}')"
        return [insert_sql] if self.exists(LOAD_LOG_TABLE) else [create_sql, insert_sql]

    def _sort_key(self, table: str, schema: StructType) -> list[str]:
        """Return the first two integer or string columns as comparable SQL expressions."""
        types = self.database.column_types(table)
        columns = [
            field.name
            for field in schema
            if isinstance(field.dataType, IntegralType | StringType)
        ]
        return [
            _cast_for_comparison(self.database.quote(column), types.get(column))
            for column in columns[:2]
        ]

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": JDBC_BATCH_SIZE, "preferTimestampNTZ": True}
        return self.spark.read.options(**options, **self.database.properties)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(batchsize=JDBC_BATCH_SIZE, **self.database.properties)


def _is_id(column: str) -> bool:
    return column.lower().rpartition("_")[2] == "id"


def _cast_for_comparison(column: str, dtype: str | None) -> str:
    return f"CAST({column} AS {_COMPARABLE_TEXT})" if dtype == _LARGE_TEXT else column


def _digest(table: str, load_id: str) -> str:
    return sha256(f"{table}\n{load_id}".encode()).hexdigest()
