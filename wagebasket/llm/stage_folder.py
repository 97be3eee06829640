"""Checkpoints of completed pipeline stages, so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.files import Folder

_INPUTS = "_inputs"


class StageFolder:
    """A checkpoint folder with one plain Parquet table per stage, tied to its original inputs.

    ``inputs`` are the paths of the Parquet tables that the run reads. If a file containing rows has
    since been added, removed or rewritten, the folder is rejected to avoid reusing stale
    checkpoints. Concurrent runs are not supported, and nothing in the folder is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Sequence[str]) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        fingerprints = "\n".join(_fingerprint_table(spark, table) for table in inputs)
        if not self._folder.has(_INPUTS):
            if self._folder.names():
                raise ValueError(
                    f"{path} holds other files; name a new or empty folder"
                )
            self._folder.write_text(_INPUTS, fingerprints)
        elif self._folder.read_text(_INPUTS) != fingerprints:
            raise ValueError(f"{path} holds a run on other input; name a new folder")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's checkpoint, first computing and atomically committing it if missing."""
        if not self._folder.has(name):
            temp_name = self._folder.draft_name()
            compute().write.parquet(f"{self._folder.path}/{temp_name}")
            self._folder.move(temp_name, name)
        return self._spark.read.parquet(f"{self._folder.path}/{name}")


def _fingerprint_table(spark: SparkSession, table: str) -> str:
    """Hash a table's file paths, sizes and modification times without reading data columns."""
    files = spark.read.parquet(table).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().selectExpr("hex(nvl(bit_xor(xxhash64(*)), 0))").first()[0]
