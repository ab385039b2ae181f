"""Connections to an SQL database, for the statements that Spark's JDBC reader and writer cannot issue."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import join
from tempfile import gettempdir
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from dinemart.settings import Settings


class Database:
    """JDBC client for ``settings.warehouse``. Runs statements and catalog lookups, never bulk data transfers."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.url = settings.require("warehouse")
        properties = {
            "user": settings.db_user,
            "password": settings.db_password,
            "driver": settings.db_driver,
        }
        self.properties = {name: value for name, value in properties.items() if value}
        self._schema = settings.db_schema
        self._jvm = spark._jvm
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        if settings.db_driver:
            # JARs passed with --jars are invisible to DriverManager until Spark registers the driver class.
            self._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                settings.db_driver
            )

    def quote(self, name: str) -> str:
        """Quote an identifier so that reserved words (``user``) and mixed-case names (``WiFi``) are safe."""
        return self._dialect.quoteIdentifier(name)

    def table_name(self, table: str) -> str:
        """Return the quoted table name, qualified with the schema if one is configured."""
        return ".".join(self.quote(part) for part in (self._schema, table) if part)

    def column_types(self, table: str) -> dict[str, str]:
        """Return the SQL type of each column, or an empty dict if the table does not exist."""
        types = {}
        with self._transaction() as connection:
            schema = self._schema or connection.getSchema()
            with closing(
                connection.getMetaData().getColumns(
                    connection.getCatalog(), schema, table, "%"
                )
            ) as columns:
                while columns.next():
                    if columns.getString("TABLE_NAME") == table:
                        types[columns.getString("COLUMN_NAME")] = columns.getString(
                            "TYPE_NAME"
                        )
        return types

    def stored_columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to their quoted stored names, since databases case-fold unquoted identifiers."""
        return {
            column.lower(): self.quote(column) for column in self.column_types(table)
        }

    def execute(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return the affected row count of each."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            return [
                jdbc_statement.executeLargeUpdate(statement) for statement in statements
            ]

    def numbers(self, query: str) -> list[int]:
        """Run an aggregate query and return its single row as integers, with nulls as 0."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def literal_at(self, query: str, offset: int) -> str | None:
        """Return the value at ``offset`` in a sorted single-column query as an SQL literal, or ``None`` if absent."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(
                f"{query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"
            )
            return (
                str(self._dialect.compileValue(result_set.getObject(1)))
                if result_set.next()
                else None
            )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        properties = self._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            self._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def get_sandbox_database_url(spark: SparkSession, settings: Settings) -> str:
    """Return the JDBC URL of a sandbox database whose tables a trial run may overwrite.

    Uses the ``sandbox_database`` setting. In local mode the setting is optional and defaults to
    a new in-memory database, using the Derby library bundled with Spark.
    """
    if (
        settings.sandbox_database
        or spark.sparkContext.master.partition("[")[0] != "local"
    ):
        return settings.require("sandbox_database")
    log_file = join(
        gettempdir(), f"dinemart-derby-{spark.sparkContext.applicationId}.log"
    )
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", log_file)
    return f"jdbc:derby:memory:{uuid4().hex};create=true"
