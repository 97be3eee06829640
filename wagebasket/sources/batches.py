"""Plain Parquet tables with one partition per streaming micro-batch.

A table that is also partitioned by a column uses a Hive-style layout that any tool can read::

    rows/batch=0/year_id=2021/part-....parquet
    rows/batch=0/year_id=2022/part-....parquet
    rows/batch=1/year_id=2022/part-....parquet

Within a table, batches either all append rows, or all write full snapshots of the affected
partitions, in which case the latest snapshot of each partition is current.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from wagebasket.sources.files import Folder

# A page is the smallest unit Parquet can skip, so use small pages for tables queried by ID.
_ROWS_PER_SORTED_PAGE = 2048


def values_in(df: DataFrame, column: str = "year_id") -> list[int]:
    """Collect the distinct non-null values of a column, such as years or bucket IDs."""
    return [
        value
        for (value,) in df.select(column).distinct().collect()
        if value is not None
    ]


class BatchTable:
    """A table of batches cast to ``schema``.

    Each batch is optionally partitioned on ``divided_by`` or sorted on ``sorted_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        divided_by: str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._sorted_by = sorted_by
        self._division = [divided_by] if divided_by else []

    def add(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Write a batch atomically, skipping it if it already exists.

        Without ``rebalance`` there is no shuffle, and each task writes a file per partition value.
        """
        if self.holds(batch_id):
            return
        df = df.to(self._schema)
        staging_dir = self._folder.draft_name()
        if self._sorted_by:
            sorted_df = df.sortWithinPartitions(self._sorted_by)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE
            )
        else:
            # Rebalancing coalesces a small year into one file and splits a large one across tasks.
            should_rebalance = rebalance and self._division
            output_df = (
                df.hint("rebalance", *self._division) if should_rebalance else df
            )
            writer = output_df.write.partitionBy(self._division)
        writer.parquet(f"{self.path}/{staging_dir}")
        self._folder.move(staging_dir, f"batch={batch_id}")

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.has(f"batch={batch_id}")

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(
            (int(name.partition("=")[2]) + 1 for name in self._folder.names()),
            default=0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with an ID below ``before``. Later writes are not visible."""
        return _before(self._numbered_rows(), before).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        df = self._spark.read.schema(self._schema).parquet(
            f"{self.path}/batch={batch_id}"
        )
        return df.select(*self._schema.names)

    def latest(
        self, partition_values: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot of each partition, optionally limited to ``partition_values``.

        Snapshots are resolved from the file listing, so superseded files are never opened.
        """
        df = self._numbered_rows()
        files = self._spark.read.load(self.path, "binaryFile")
        partition_key = concat_ws("/", "batch", *self._division)
        latest_keys = []
        if "batch" in files.columns:
            if partition_values is not None:
                files = files.filter(col(*self._division).isin(list(partition_values)))
            by_partition = _before(files, before).groupBy(*self._division)
            latest_batches = by_partition.agg(F.max("batch").alias("batch"))
            latest_keys = [
                key for (key,) in latest_batches.select(partition_key).collect()
            ]
        return df.filter(partition_key.isin(latest_keys)).drop("batch")

    def _numbered_rows(self) -> DataFrame:
        self._folder.create()
        read_schema = StructType([*self._schema]).add("batch", "long")
        return (
            self._spark.read.schema(read_schema)
            .parquet(self.path)
            .select(*read_schema.names)
        )


def _before(df: DataFrame, batch_id: int | None) -> DataFrame:
    return df if batch_id is None else df.filter(col("batch") < batch_id)
