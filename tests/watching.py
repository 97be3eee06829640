"""Test helpers for inspecting Spark jobs, file scans and shuffles."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def corrupt_file(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, so a test can verify it is not read."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@contextmanager
def no_job_started(spark: SparkSession):
    """Assert that the enclosed block does not trigger a Spark job."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup(job_group_id) == []


def collect_scan_metrics(df: DataFrame, folder: str) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the columns and row count of each Parquet scan of ``folder``."""
    fresh_df = df.select("*")
    fresh_df.collect()
    plan = fresh_df._jdf.queryExecution().executedPlan()
    scans = {
        node.id(): node
        for node in _walk_plan(plan)
        if node.nodeName().startswith("Scan parquet")
    }
    return [
        (
            list(scan.requiredSchema().fieldNames()),
            scan.metrics().apply("numOutputRows").value(),
        )
        for scan in scans.values()
        if folder in scan.relation().location().rootPaths().toString()
    ]


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    plan = fresh_df._jdf.queryExecution().executedPlan()
    shuffles = {
        node.id(): node for node in _walk_plan(plan) if node.nodeName() == "Exchange"
    }
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in shuffles.values()
    ]


@contextmanager
def watched_shuffles() -> Iterator[list[int]]:
    """Record shuffle row counts for every DataFrame the enclosed block writes as Parquet."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def count_and_write(writer, *args, **kwargs):
        row_counts.extend(collect_shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield row_counts


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    elif plan.nodeName() == "ReusedExchange":
        yield from _walk_plan(plan.child())
    for subplans in (plan.children(), plan.subqueries()):
        for i in range(subplans.size()):
            yield from _walk_plan(subplans.apply(i))
