"""Storage location for job output tables, exports and streaming checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.results import CsvExport, ResultFolder
from wagebasket.sources.scratch import scratch_folder


class Warehouse:
    """A directory of stored tables. Without a ``path``, it is deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or scratch_folder(spark)

    def result(self, name: str) -> ResultFolder:
        """Return a handle to a full-refresh table, which may not exist yet."""
        return ResultFolder(self.spark, self.path, name)

    def export(self, name: str) -> CsvExport:
        """Return a handle to a CSV export, which may not exist yet."""
        return CsvExport(self.spark, self.path, f"exports/{name}")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and read it back."""
        return self.result(name).replace(df).read()
