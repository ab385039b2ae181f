"""Job configuration. Data locations and credentials are never hardcoded."""

import os
from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

from dinemart.errors import SettingError


@dataclass(frozen=True)
class Settings:
    """Data locations and database connection settings.

    Attributes:
        dumps: Directory containing the raw exports.
        member_since_field: Name of the signup date field in the user dump.
        batch_bytes: Maximum input bytes per streaming micro-batch, or 0 to read all available files.
        stages: Staging directory for listings.
        stage_format: File format of the staged data, ``json`` or ``parquet``.
        warehouse: Parquet warehouse directory or database JDBC URL.
        warehouse_base: Read-only snapshot used as the initial state of a Parquet warehouse.
        sandbox_database: JDBC URL of a disposable database for runs against a snapshot.
        db_user: Database username.
        db_password: Database password.
        db_driver: JDBC driver class, if it cannot be inferred from the URL.
        db_schema: Database schema containing the tables.
        db_connections: Maximum concurrent connections per read or write.
    """

    dumps: str | None = None
    member_since_field: str = "member_since"
    batch_bytes: int = 0
    stages: str | None = None
    stage_format: str = "json"
    warehouse: str | None = None
    warehouse_base: str | None = None
    sandbox_database: str | None = None
    db_user: str | None = None
    db_password: str | None = field(default=None, repr=False)
    db_driver: str | None = None
    db_schema: str | None = None
    db_connections: int = 8

    def __post_init__(self) -> None:
        if self.stage_format not in ("json", "parquet"):
            raise SettingError(
                f"stage_format must be json or parquet, not {self.stage_format}"
            )
        if self.db_connections < 1:
            raise SettingError("db_connections must be at least 1")

    @classmethod
    def load(cls, spark: SparkSession, **overrides: str | None) -> "Settings":
        """Load settings in order of precedence: ``overrides``, ``spark.dinemart.<name>``, ``$DINEMART_<NAME>``."""
        values = {}
        for setting in fields(cls):
            value = (
                overrides.get(setting.name)
                or spark.conf.get(f"spark.dinemart.{setting.name}", None)
                or os.environ.get(f"DINEMART_{setting.name.upper()}")
            )
            if value and setting.type is int and not str(value).isdecimal():
                raise SettingError(
                    f"{setting.name} must be a whole number, not {value}"
                )
            if value:
                values[setting.name] = int(value) if setting.type is int else value
        return cls(**values)

    def require(self, name: str) -> str:
        """Return a required setting, raising ``SettingError`` if it is unset."""
        value = getattr(self, name)
        if not value:
            raise SettingError(
                f"no {name} setting: give spark.dinemart.{name} or DINEMART_{name.upper()}"
            )
        return value
