"""Warehouse backed by plain Parquet folders on shared storage."""

from collections.abc import Mapping
from dataclasses import dataclass
from posixpath import join
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from dinemart.errors import WarehouseError
from dinemart.operators.joins import update_by_key, lookup_join, union_all
from dinemart.sources import paths
from dinemart.sources.scratch import materialize, release
from dinemart.sources.snapshot import table_path
from dinemart.sources.warehouse import Warehouse, reporting

# A table is compacted once its patches reach this count or exceed this fraction of its size in bytes.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.2

_OVERWRITE = "overwrite"
_APPEND = "append"
_PATCH = "patch_"


@dataclass(frozen=True)
class _Write:
    """A committed write to a table, stored as one folder. A patch replaces earlier rows with the same ``key`` value."""

    path: str
    number: int = 0
    mode: str = _OVERWRITE
    load_id: str = ""

    @classmethod
    def named(cls, table_folder: str, name: str) -> "_Write":
        version, mode, _, load_id = name.split("-", 3)
        return cls(join(table_folder, name), int(version), mode, unquote(load_id))

    @property
    def key(self) -> str | None:
        return self.mode.removeprefix(_PATCH) if self.mode.startswith(_PATCH) else None


class ParquetWarehouse(Warehouse):
    """Warehouse that commits each write to a new folder, ``<table>/<number>-<mode>-<attempt>-<load id>``.

    A table consists of its last committed overwrite plus later committed appends and patches, so a failed
    write has no effect and a table can be overwritten from its own data. Until its first overwrite, a
    table starts from ``<base>/<table>.parquet``, which gives a zero-copy clone of a snapshot.
    This class never deletes data; :meth:`superseded` lists the folders a retention job may remove.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark = spark
        self.folder = folder
        self.base = base or folder
        self._schemas: dict[str, StructType] = {}

    def exists(self, table: str) -> bool:
        return bool(self._live(table))

    def read(self, table: str) -> DataFrame:
        active_writes = self._live(table)
        if not active_writes:
            raise WarehouseError(f"there is no table {table} in {self.folder}")
        with reporting(f"could not read table {table} in {self.folder}"):
            reader = self.spark.read.schema(self._schema(active_writes))
            if any(write.key for write in active_writes):
                return _apply_patches(
                    {write: reader.parquet(write.path) for write in active_writes}
                )
            return reader.parquet(*(write.path for write in active_writes))

    def has_load(self, table: str, load_id: str) -> bool:
        return any(write.load_id == load_id for write in self._writes(table))

    def stage(self, staging: str, rows: DataFrame, key: str) -> None:
        self.overwrite(staging, rows)

    def superseded(self, table: str) -> list[str]:
        """List committed folders superseded by a later overwrite. Deleting one also loses the record of its load ID."""
        active_writes = self._live(table)
        return [
            write.path for write in self._writes(table) if write not in active_writes
        ]

    def _overwrite(self, table: str, rows: DataFrame, load_id: str | None) -> None:
        self._commit(table, rows, _OVERWRITE, load_id)

    def _append(self, table: str, rows: DataFrame, load_id: str | None) -> None:
        self._commit(table, self._fitted(table, rows), _APPEND, load_id)

    def _upsert(
        self, table: str, rows: DataFrame, key: str, load_id: str | None
    ) -> None:
        rows = self._fitted(table, rows)
        if not self.exists(table):
            self._commit(table, rows, _OVERWRITE, load_id)
        elif self._takes_patch(table, key):
            self._commit(table, rows, _PATCH + key, load_id)
        else:
            rows = materialize(rows)
            unmatched_df = lookup_join(
                self.read(table), rows.select(key).distinct(), key, "anti"
            )
            self._commit(table, unmatched_df.unionByName(rows), _OVERWRITE, load_id)
            release(rows)

    def _update(self, table: str, staging: str, key: str, load_id: str | None) -> int:
        observation = Observation()
        updated_df = update_by_key(
            self.read(table), self.read(staging), key, mark="_matched"
        )
        updated_df = updated_df.observe(observation, count_if("_matched").alias("rows"))
        if self._takes_patch(table, key, self._bytes(self._live(staging))):
            self._commit(
                table,
                self._fitted(table, updated_df.filter("_matched").drop("_matched")),
                _PATCH + key,
                load_id,
            )
        else:
            self._commit(
                table,
                self._fitted(table, updated_df.drop("_matched")),
                _OVERWRITE,
                load_id,
            )
        return observation.get["rows"]

    def _fitted(self, table: str, rows: DataFrame) -> DataFrame:
        """Align rows with the table's column order and types, raising on missing or extra columns."""
        active_writes = self._live(table)
        if not active_writes:
            return rows
        schema = self._schema(active_writes)
        if mismatched := sorted(
            set(map(str.lower, rows.columns)) ^ set(map(str.lower, schema.names))
        ):
            raise WarehouseError(
                f"table {table} and the rows for it differ in the columns {', '.join(mismatched)}"
            )
        return rows.to(schema)

    def _takes_patch(self, table: str, key: str, incoming_bytes: int = 0) -> bool:
        """Return whether another patch can be added while keeping the table cheap to read."""
        active_writes = self._live(table)
        patches = [write for write in active_writes if write.key]
        is_patchable = len(patches) < MAX_PATCHES and all(
            patch.key == key for patch in patches
        )
        return is_patchable and self._bytes(
            patches
        ) + incoming_bytes <= MAX_PATCH_SHARE * self._bytes(active_writes)

    def _commit(
        self, table: str, rows: DataFrame, mode: str, load_id: str | None
    ) -> None:
        active_writes = self._live(table)
        version = active_writes[-1].number + 1 if active_writes else 1
        path = join(
            self.folder,
            table,
            f"{version:08d}-{mode}-{uuid4().hex[:8]}-{quote(load_id or '', safe='')}",
        )
        rows.write.options(**paths.SUCCESS_MARKER_OPTIONS).parquet(path)
        self._schemas[path] = rows.schema.toNullable()

    def _writes(self, table: str) -> list[_Write]:
        folder = join(self.folder, table)
        return [
            _Write.named(folder, name)
            for name in paths.list_completed_folders(self.spark, folder)
        ]

    def _live(self, table: str) -> list[_Write]:
        """Return the writes that make up the current version of a table, oldest first."""
        writes = self._writes(table)
        overwrite_indices = [
            index for index, write in enumerate(writes) if write.mode == _OVERWRITE
        ]
        if overwrite_indices:
            return writes[overwrite_indices[-1] :]
        base = table_path(self.base, table)
        return [_Write(base), *writes] if paths.exists(self.spark, base) else writes

    def _schema(self, active_writes: list[_Write]) -> StructType:
        path = active_writes[0].path
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def _bytes(self, writes: list[_Write]) -> int:
        return sum(paths.size(self.spark, write.path) for write in writes)


def _apply_patches(dfs_by_write: Mapping[_Write, DataFrame]) -> DataFrame:
    """Union all writes, dropping rows whose key appears in a later patch (merge-on-read)."""
    patches = [write for write in dfs_by_write if write.key]
    # Join on the key as binary so a downstream join on it gets its own shuffle, where skewed keys can be split.
    key = col(patches[0].key).cast("binary")
    versioned_dfs = {
        write: df.withColumns({"_key": key, "_write": lit(write.number)})
        for write, df in dfs_by_write.items()
    }
    latest_patch_df = (
        union_all(versioned_dfs[patch] for patch in patches)
        .groupBy("_key")
        .agg(F.max("_write").alias("_patch"))
    )
    joined_df = lookup_join(
        union_all(versioned_dfs.values()), latest_patch_df, "_key", "left"
    )
    return joined_df.filter("_patch IS NULL OR _write >= _patch").drop(
        "_key", "_write", "_patch"
    )
