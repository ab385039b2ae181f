"""Access to the dumps, stages and warehouse used by a job."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import join

from pyspark.sql import SparkSession

from dinemart.schemas import STAR_TABLES
from dinemart.session import run_concurrently
from dinemart.settings import Settings
from dinemart.sources.dumps import DUMP_FORMATS, Dumps
from dinemart.sources.jdbc_warehouse import JdbcWarehouse
from dinemart.sources.parquet_warehouse import ParquetWarehouse
from dinemart.sources.scratch import new_scratch_path
from dinemart.sources.snapshot import read_table, table_path
from dinemart.sources.stages import Stages
from dinemart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """A job's storage locations. Each is opened lazily, so only those in use need to be configured."""

    spark: SparkSession
    settings: Settings

    @cached_property
    def dumps(self) -> Dumps:
        settings = self.settings
        return Dumps(
            self.spark,
            settings.require("dumps"),
            settings.member_since_field,
            settings.batch_bytes,
        )

    @cached_property
    def stages(self) -> Stages:
        return Stages(
            self.spark, self.settings.require("stages"), self.settings.stage_format
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        location = self.settings.require("warehouse")
        if location.startswith("jdbc:"):
            return JdbcWarehouse(self.spark, self.settings)
        return ParquetWarehouse(self.spark, location, self.settings.warehouse_base)


def take_snapshot(workspace: Workspace, snapshot_dir: str) -> list[str]:
    """Copy the existing dumps and star schema tables to a new snapshot directory and return their names.

    Queries on the snapshot avoid reparsing dumps, benefit from column pruning, and put no load on the warehouse.
    """
    spark = workspace.spark
    dumps = workspace.dumps
    warehouse = workspace.warehouse
    tables = {name: dumps.read(name) for name in DUMP_FORMATS if dumps.exists(name)}
    tables |= {
        name: warehouse.read(name) for name in STAR_TABLES if warehouse.exists(name)
    }
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(table_path(snapshot_dir, name)),
        tables,
    )
    return list(tables)


def sandbox(spark: SparkSession, sf_dir: str, dumps: Sequence[str] = ()) -> Workspace:
    """Create a scratch workspace for running jobs on a snapshot without modifying it.

    Its warehouse is a working copy of the snapshot, and the tables named in ``dumps`` are exported
    in the source system's file formats.
    """
    sandbox_dir = new_scratch_path(spark, "sandbox")
    locations = {
        name: join(sandbox_dir, name) for name in ("dumps", "stages", "warehouse")
    }
    workspace = Workspace(spark, Settings(**locations, warehouse_base=sf_dir))
    run_concurrently(
        spark,
        lambda name: workspace.dumps.export(name, read_table(spark, sf_dir, name)),
        dumps,
    )
    return workspace
