"""Stages: intermediate results persisted as folders of files, so that a build can be inspected and restarted."""

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinemart.errors import StageError
from dinemart.sources import paths
from dinemart.sources.dumps import read_files


@dataclass(frozen=True)
class Stages:
    """A folder with one subfolder per stage. Each stage is written in parallel and is readable only once complete."""

    spark: SparkSession
    folder: str
    file_format: str = "json"

    def path(self, name: str) -> str:
        """Return the path of a stage."""
        return join(self.folder, name)

    def write(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a stage."""
        paths.overwrite_output(df, self.path(name), self.file_format)

    def completed_at(self, name: str) -> int | None:
        """Return a stage's completion time in epoch milliseconds, or ``None`` if it is missing or incomplete."""
        return paths.completed_at(self.spark, self.path(name))

    def read(
        self, name: str, schema: StructType | None, missing_ok: bool = False
    ) -> DataFrame:
        """Read a stage. If it is missing or incomplete, raise, or return an empty DataFrame when ``missing_ok``.

        If ``schema`` is ``None``, it is inferred from the stored files.
        """
        if self.completed_at(name) is not None:
            return read_files(self.spark, self.path(name), self.file_format, schema)
        if missing_ok:
            return self.spark.createDataFrame([], schema or StructType())
        raise StageError(
            f"stage {name} is missing or half written at {self.path(name)}"
        )

    def read_input(self, name: str, schema: StructType | None) -> DataFrame:
        """Read an upstream stage. Also raise if it is empty, because that would wipe the downstream stages."""
        df = self.read(name, schema)
        if df.isEmpty():
            raise StageError(f"stage {name} is empty at {self.path(name)}")
        return df
