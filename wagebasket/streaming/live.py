"""Base classes for results maintained by streaming queries."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wagebasket.operators.rows import union_with_label
from wagebasket.sources import BatchTable, Sources, Warehouse
from wagebasket.sources.files import Folder


class LiveResult(ABC):
    """A result maintained by a streaming query and stored in the warehouse directory ``name``.

    Spark's file source discovers new files regardless of event time. On restart, the checkpoint
    replays any unfinished batch first, with the same files. Each batch builds on earlier batches
    and is stored under its batch ID. This gives exactly-once results across restarts, even if new
    files arrive in between. Lookup tables come from ``sources``.

    Feeds are read from the source tables unless the first run specifies an *inbox*, a landing
    directory with the same layout. If an ingested source file is modified or deleted, the result
    is rebuilt so that it always matches a run from scratch. Ingested inbox files may be deleted,
    but modifying one is an error.
    """

    name: str
    feeds: tuple[str, ...]
    output_mode: ClassVar[str] = "append"
    # Partition columns that the feeds may have in addition to their declared columns.
    folder_columns: ClassVar[dict[str, str]] = {}
    always_has_inbox: ClassVar[bool] = False
    # Maximum concurrent file writers per task before it falls back to sorting by partition.
    open_files: ClassVar[int] = 0

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        self.sources = sources
        self.spark = sources.spark
        self.warehouse = warehouse
        self.home = Folder(sources.spark, f"{warehouse.path}/{self.name}")

    def prepare(self) -> None:
        """Write the result's initial state. Does nothing by default."""

    @abstractmethod
    def stream(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input feeds."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the inserts and updates from one micro-batch of ``stream``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def catch_up(self, inbox: str | None = None, batches: int = 1) -> None:
        """Process all available files in approximately ``batches`` micro-batches, then stop."""
        self._catch_up(inbox, batches, goes_on=False)

    def follow(self, interval: str, inbox: str | None = None) -> StreamingQuery:
        """Process the backlog, then poll for new files every ``interval``, e.g. ``"5 minutes"``."""
        return (
            self._catch_up(inbox, 1, goes_on=True)
            .trigger(processingTime=interval)
            .start()
        )

    def _table(self, name: str, schema: str, **layout: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.home.path}/{name}", schema, **layout)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batches run in the query's cloned session, so the caller's config is unaffected.
        if self.open_files:
            batch_df.sparkSession.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters", self.open_files
            )
        self.apply(batch_df, batch_id)

    def _catch_up(
        self, inbox: str | None, batches: int, goes_on: bool
    ) -> DataStreamWriter:
        feed_sources = self._settled_feeds(inbox)
        files_df = union_with_label(
            {feed: feed_sources.files(feed) for feed in self.feeds}, "feed"
        )
        states = _get_file_states(self._taken_files(files_df), files_df)
        is_inbox = self.always_has_inbox or feed_sources is not self.sources
        for state in states.values():
            if is_inbox and state.changed:
                raise ValueError(
                    f"{state.changed} has changed since {self.name} took it in"
                )
            if not is_inbox and (state.changed or state.any_removed):
                self.warehouse.result(self.name).set_aside()
                return self._catch_up(inbox, batches, goes_on)

        def read_feed_stream(feed: str) -> DataFrame:
            state = states.get(feed, _FileState())
            files_per_batch = math.ceil(state.n_new / batches) if batches > 1 else None
            sample_path = state.sample if state.n_new or goes_on else None
            return feed_sources.stream(
                feed, sample_path, files_per_batch, self.folder_columns
            )

        self.prepare()
        writer = (
            self.stream(*map(read_feed_stream, self.feeds))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.home.path}/checkpoint")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if any(state.n_new for state in states.values()):
            new_files_df = files_df.subtract(self._taken_files(files_df))
            new_files_df.write.mode("append").parquet(f"{self.home.path}/taken_files")
        return writer

    def _taken_files(self, template_df: DataFrame) -> DataFrame:
        """Read the ingested-file log. It tracks size and mtime because Spark ignores rewrites."""
        self.home.create("taken_files")
        return self.spark.read.schema(template_df.schema).parquet(
            f"{self.home.path}/taken_files"
        )

    def _settled_feeds(self, inbox: str | None) -> Sources:
        """Return the feed sources, pinning their location on the first run.

        Spark tracks files by path, so the same rows in a different inbox would be ingested again.
        """
        if not self.home.has("inbox.txt"):
            self.home.create("checkpoint")
            self.home.write_text("inbox.txt", str(inbox or ""))
        if not self.home.has("checkpoint"):
            raise FileNotFoundError(
                f"{self.name} has lost its checkpoint; use a new warehouse"
            )
        pinned_inbox = self.home.read_text("inbox.txt")
        if inbox is not None and str(inbox).rstrip("/") != pinned_inbox.rstrip("/"):
            raise ValueError(
                f"{self.name} follows {pinned_inbox or 'the sources'} and cannot change"
            )
        return Sources(self.spark, pinned_inbox) if pinned_inbox else self.sources


class FileBasedLiveResult(LiveResult):
    """A live result that receives each micro-batch as file paths and batch-reads those files.

    Every query on a micro-batch of rows decodes all columns of all feeds again. A batch read scans
    only the feed and columns that the query needs.
    """

    def stream(self, *feed_dfs: DataFrame) -> DataFrame:
        metadata_cols = ("_metadata.file_modification_time", "_metadata.file_path")
        file_dfs = (
            df.filter("_metadata.row_index = 0").select(*metadata_cols)
            for df in feed_dfs
        )
        return union_with_label(dict(zip(self.feeds, file_dfs)), "feed")

    def tables_of(self, files_df: DataFrame) -> list[DataFrame]:
        """Read a micro-batch's files into one DataFrame per feed, using its newest file's schema."""
        files = sorted(files_df.collect(), reverse=True)
        feed_sources = self._settled_feeds(None)
        return [
            feed_sources.read_files(
                feed, [file.file_path for file in files if file.feed == feed]
            )
            for feed in self.feeds
        ]


class _FileState(NamedTuple):
    """A feed's file changes since ingestion. ``sample`` is its latest file, preferring new ones."""

    n_new: int = 0
    any_removed: bool = False
    changed: str | None = None
    sample: str | None = None


def _get_file_states(
    ingested_df: DataFrame, current_df: DataFrame
) -> dict[str, _FileState]:
    states_df = (
        union_with_label({True: ingested_df, False: current_df}, "was_taken")
        .groupBy("feed", "path")
        .agg(
            expr("NOT any(was_taken) AS is_new"),
            expr("every(was_taken) AS is_removed"),
            expr(
                "min(length) < max(length) OR min(changed_at) < max(changed_at) AS differs"
            ),
            expr("max(changed_at) AS latest"),
        )
        .groupBy("feed")
        .agg(
            expr("count_if(is_new)"),
            expr("any(is_removed)"),
            expr("min(path) FILTER (WHERE differs)"),
            expr("max_by(path, struct(is_new, latest)) FILTER (WHERE NOT is_removed)"),
        )
    )
    return {feed: _FileState(*state) for feed, *state in states_df.collect()}
