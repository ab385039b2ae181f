"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from dinemart.errors import SettingError

# Spark writes this marker to an output folder once every task has committed. Some clusters disable
# it, so writers that rely on it to signal completion enable it explicitly.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Matches the files that Spark's writers and committers create in an output folder.
_OUTPUT_FILE_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,__magic*,.spark-staging-*}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def completed_at(spark: SparkSession, folder: str) -> int | None:
    """Return the modification time of a folder's success marker in epoch milliseconds, or ``None`` if absent."""
    fs, marker = _get_fs_and_path(spark, join(folder, SUCCESS_MARKER))
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a success marker."""
    fs, pattern = _get_fs_and_path(spark, join(parent, "*", SUCCESS_MARKER))
    return sorted(
        basename(dirname(marker.getPath().toString()))
        for marker in fs.globStatus(pattern) or ()
    )


def overwrite_output(
    rows: DataFrame, folder: str, file_format: str, **options: str
) -> None:
    """Overwrite previous Spark output. Raise if the path holds anything else, so a typo cannot wipe unrelated files."""
    _require_output(rows.sparkSession, folder, _OUTPUT_FILE_GLOB)
    rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS, **options).format(
        file_format
    ).save(folder)


def overwrite_partitions(rows: DataFrame, folder: str, column: str) -> set[str]:
    """Write Parquet with dynamic partition overwrite and return the values of the untouched partitions."""
    spark = rows.sparkSession
    observation = Observation()
    _require_output(spark, folder, f"{{{column}=*,{_OUTPUT_FILE_GLOB}}}")
    existing_partitions = {
        name.removeprefix(f"{column}=")
        for name in _glob_names(spark, folder, f"{column}=*")
    }
    writer = rows.observe(
        observation, collect_set(col(column).cast("string")).alias("values")
    ).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(folder)
    return existing_partitions.difference(observation.get["values"])


def make_folder(spark: SparkSession, folder: str, temporary: bool = False) -> None:
    """Create a new folder. If ``temporary``, it is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def _require_output(spark: SparkSession, folder: str, allowed_pattern: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(_get_fs_and_path(spark, join(folder, pattern))[1]) or ()
        )

    if fs.isFile(hadoop_path) or count_matches("*") > count_matches(allowed_pattern):
        raise SettingError(
            f"{folder} holds files that are not an earlier output, so it is left as it is"
        )
