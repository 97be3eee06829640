"""Deduplication of redelivered records across micro-batches, with no time limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wagebasket.operators.repeats import DuplicateCandidates
from wagebasket.sources import materialize
from wagebasket.sources.files import Folder


class DeduplicationStore:
    """A persistent store of the record IDs seen so far and the batch that first delivered each.

    Without a watermark, ``dropDuplicates`` would keep every ID in executor state forever and
    shuffle all duplicates of an ID to one task. This store keeps the IDs in Parquet and collapses
    duplicates map-side. A duplicate has the same ``received_at`` as the original, so IDs are
    partitioned by arrival quarter, and a batch lists and reads only the partitions for its rows.
    Only duplicate candidates are shuffled.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "price_id") -> None:
        self._folder, self._key = Folder(spark, path), key

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new, deduplicated records and store their IDs. Safe to retry."""
        new_df = materialize(self.unseen(df, batch_id))
        ids_df = new_df.select(
            self._key, expr(f"{batch_id}L AS batch"), _arrival_quarter()
        )
        writer = (
            ids_df.hint("rebalance", "quarter")
            .write.mode("append")
            .partitionBy("quarter")
        )
        writer.parquet(self._folder.path)
        return new_df

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return deduplicated records not seen in earlier batches, without storing their IDs."""
        quarters = df.select(_arrival_quarter()).distinct().collect()
        partitions = filter(
            self._folder.has, (f"quarter={quarter}" for (quarter,) in quarters)
        )
        paths = [f"{self._folder.path}/{name}" for name in partitions]
        reader = df.sparkSession.read.schema(f"{self._key} bigint, batch bigint")
        seen_df = (
            reader.parquet(*paths).filter(col("batch") < batch_id)
            if paths
            else df.limit(0)
        )
        candidates = DuplicateCandidates(df, self._key, seen_df)
        seen_ids_df = candidates.suspects(seen_df.select(self._key))
        deduped_df = (
            candidates.suspects(df).distinct().join(seen_ids_df, self._key, "left_anti")
        )
        return candidates.lone_rows().unionByName(deduped_df)


def _arrival_quarter() -> Column:
    return expr("concat_ws('q', year(received_at), quarter(received_at))").alias(
        "quarter"
    )
