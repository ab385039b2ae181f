"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Iterative jobs cut their lineage by writing a table there. Unlike blocks held by executors it
outlives any of them, and it gives the planner the true size of what was written.
"""

import tempfile
from dataclasses import dataclass
from posixpath import join
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dinemart.errors import SettingError
from dinemart.sources import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"dinemart-{uuid4().hex}"
_run_folder_lock = Lock()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``keys``. Tables stored with the same spec can be joined on those keys without a shuffle."""

    count: int
    keys: list[str]

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def join(self, bucketed_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join a table bucketed with this spec to a lookup with one row per key. Only the lookup is shuffled."""
        return bucketed_df.join(
            self.spread(lookup_df).hint("shuffle_hash"), self.keys, how
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, only local sessions fall back to the system temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise SettingError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    run_folder = join(get_shared_folder(spark), _RUN_FOLDER)
    with _run_folder_lock:
        if not paths.exists(spark, run_folder):
            paths.make_folder(spark, run_folder, temporary=True)
    return join(run_folder, f"{prefix}-{uuid4().hex}")


def materialize(df: DataFrame, bucket_spec: BucketSpec | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    When passing ``bucket_spec``, repartition by it first, or every task writes one file per bucket.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    if bucket_spec:
        materialized_df = _write_bucketed(df, folder, bucket_spec)
    else:
        df.write.parquet(folder)
        materialized_df = spark.read.schema(df.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Accepts only DataFrames returned by :func:`materialize`."""
    for df in dfs:
        paths.remove_folder(df.sparkSession, _table_folders.pop(df))


def write_with_metric(df: DataFrame, folder: str, metric: Column) -> Any:
    """Write ``df`` as Parquet to a new folder and return an aggregate metric computed in the same pass."""
    observation = Observation()
    df.observe(observation, metric.alias("measure")).write.parquet(folder)
    return observation.get["measure"]


def materialize_with_metric(
    df: DataFrame, metric: Column, bucket_spec: BucketSpec | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), bucket_spec
    )
    return materialized_df, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metric(df, F.count("*"))


def _write_bucketed(df: DataFrame, folder: str, bucket_spec: BucketSpec) -> DataFrame:
    """Write via a catalog table, as bucketing requires. The DataFrame keeps its buckets and files after the drop."""
    spark = df.sparkSession
    name = f"dinemart_scratch_{uuid4().hex}"
    try:
        df.write.bucketBy(bucket_spec.count, *bucket_spec.keys).saveAsTable(
            name, format="parquet", path=folder
        )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
