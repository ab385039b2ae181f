"""Common interface for warehouses backed by Parquet tables or a SQL database."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dinemart.errors import WarehouseError
from dinemart.session import run_concurrently


class Warehouse(ABC):
    """A collection of named tables with atomic writes. Each table supports one writer at a time.

    A write may include a ``load_id``, which is committed atomically with its rows. Each load ID is
    applied once per table, so writes from a restarted job or a replayed micro-batch are idempotent.

    Attributes:
        changes_in_place: Whether individual rows can be replaced without ever rewriting other rows.
    """

    spark: SparkSession
    changes_in_place = False

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""

    @abstractmethod
    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether a write with this load ID has been committed to the table."""

    @abstractmethod
    def stage(self, staging_table: str, df: DataFrame, key: str) -> None:
        """Overwrite a staging table with ``df``, which must be unique on the string column ``key``."""

    def overwrite(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite a table, creating it if needed. ``df`` may be derived from the same table."""
        if not self._is_repeat(table, load_id):
            with reporting(f"could not overwrite table {table}, which is unchanged"):
                self._overwrite(table, df, load_id)

    def overwrite_each(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        self._change_each(self.overwrite, tables)

    def append_each(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several independent tables concurrently."""
        self._change_each(self.append, tables)

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows to a table, creating it if needed."""
        if not self._is_repeat(table, load_id):
            with reporting(f"could not append to table {table}, which is unchanged"):
                self._append(table, df, load_id)

    def upsert(
        self, table: str, df: DataFrame, key: str, load_id: str | None = None
    ) -> None:
        """Insert rows, replacing all existing rows that match on the string column ``key``.

        Only the incoming rows are written, so a small batch is cheap regardless of table size.
        """
        if not self._is_repeat(table, load_id):
            with reporting(f"could not merge into table {table}, which is unchanged"):
                self._upsert(table, df, key, load_id)

    def update(
        self, table: str, staging_table: str, key: str, load_id: str | None = None
    ) -> int:
        """Update rows matching on ``key`` with a staging table's non-null values; return the matched row count."""
        if self._is_repeat(table, load_id):
            return 0
        with reporting(
            f"could not update table {table}, which is unchanged, from {staging_table}"
        ):
            return self._update(table, staging_table, key, load_id)

    @abstractmethod
    def _overwrite(self, table: str, df: DataFrame, load_id: str | None) -> None: ...

    @abstractmethod
    def _append(self, table: str, df: DataFrame, load_id: str | None) -> None: ...

    @abstractmethod
    def _upsert(
        self, table: str, df: DataFrame, key: str, load_id: str | None
    ) -> None: ...

    @abstractmethod
    def _update(
        self, table: str, staging_table: str, key: str, load_id: str | None
    ) -> int: ...

    def _change_each(
        self,
        write_fn: Callable[[str, DataFrame], None],
        tables: Mapping[str, DataFrame],
    ) -> None:
        run_concurrently(
            self.spark, lambda table: write_fn(table, tables[table]), tables
        )

    def _is_repeat(self, table: str, load_id: str | None) -> bool:
        return load_id is not None and self.has_load(table, load_id)


@contextmanager
def reporting(message: str) -> Iterator[None]:
    """Re-raise Spark and database errors as a :class:`WarehouseError` with the given message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise WarehouseError(message) from error
