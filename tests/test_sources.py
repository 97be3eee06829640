"""Tests for source schema validation, batch tables, exports and checkpoint directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import stopped_after
from tests.watching import corrupt_file
from wagebasket.plans.quality.validation import validate_sources
from wagebasket.plans.study.jobs import growth_vs_gdp
from wagebasket.sources import BatchTable, SchemaError, Sources, materialize
from wagebasket.sources.files import Folder
from wagebasket.sources.schemas import STUDY_COLUMNS
from wagebasket.sources.scratch import get_checkpoint_dir

SCHEMA = "year_id int, v int"


def make_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_missing_and_mistyped_columns_are_reported_in_one_error(sources_of):
    sources = sources_of()
    invalid_table = pa.table({"COUNTRY": ["A"], "year": ["2020"], "population": [1]})
    pq.write_table(invalid_table, f"{sources.data_dir}/economies.parquet")
    with pytest.raises(SchemaError) as exc_info:
        validate_sources(sources)
    assert str(exc_info.value).endswith(
        ": economies.year should be int but is string;"
        " economies.gdp should be decimal(24,2) but is missing"
    )


def test_sources_can_be_catalog_views(spark, awkward_dir):
    for table_name in STUDY_COLUMNS:
        df = (
            Sources(spark, awkward_dir)
            .read(table_name)
            .select(*STUDY_COLUMNS[table_name])
        )
        df.createOrReplaceGlobalTempView(table_name)
    Sources(spark, "catalog:global_temp").check(STUDY_COLUMNS)
    assert_matches_sql(
        growth_vs_gdp(spark, "catalog:global_temp"), "growth_vs_gdp", awkward_dir
    )


@pytest.fixture
def table(spark, warehouse) -> BatchTable:
    return BatchTable(spark, f"{warehouse.path}/t", SCHEMA, divided_by="year_id")


def test_empty_table_returns_no_rows(spark, table):
    for batch_id in range(2):
        assert table.read().collect() == table.latest().collect() == []
        table.add(make_df(spark), batch_id)


def test_reads_are_snapshots_and_batches_are_plain_parquet(spark, table):
    table.add(make_df(spark, (2000, 1)), 0)
    snapshot_df = table.latest()
    table.add(snapshot_df.selectExpr("year_id", "v + 1 AS v"), 1)
    assert (collect_rows(snapshot_df), collect_rows(table.latest())) == (
        [(2000, 1)],
        [(2000, 2)],
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(table.path), "batch", "v"), [(0, 1), (1, 2)]
    )


def test_batch_writes_are_atomic_and_idempotent(spark, table):
    table.add(make_df(spark, (2000, 1)), 0)
    failing_df = spark.range(8).selectExpr(
        "2000 AS year_id", "if(id = 7, raise_error('x'), 1) AS v"
    )
    with pytest.raises(PySparkException):
        table.add(failing_df, 1)
    with stopped_after(0):
        table.add(make_df(spark, (2001, 2)), 1)
    assert collect_rows(table.read()) == [(2000, 1)] and table.next_batch() == 1
    for value in (3, 4):
        table.add(make_df(spark, (2001, value)), 1)
    assert_same_rows(collect_rows(table.read(), "v"), [(1,), (3,)])
    assert collect_rows(table.read(before=1)) == [(2000, 1)]
    assert collect_rows(table.read_batch(1)) == [(2001, 3)]


def test_latest_batch_is_selected_by_numeric_id(spark, warehouse):
    unpartitioned_table = BatchTable(spark, warehouse.path, "id long")
    for batch_id in (2, 9, 10):
        unpartitioned_table.add(spark.range(0, batch_id, numPartitions=1), batch_id)
        assert (
            unpartitioned_table.latest().count(),
            unpartitioned_table.next_batch(),
        ) == (batch_id, batch_id + 1)
    assert [
        unpartitioned_table.latest(before=batch_id).count() for batch_id in (2, 10)
    ] == [0, 9]


def test_concurrent_write_conflict_fails_without_mixing_rows(spark, table, monkeypatch):
    def simulate_concurrent_write(folder: Folder) -> str:
        monkeypatch.undo()
        table.add(make_df(spark, (2000, 1)), 0)
        return folder.draft_name()

    monkeypatch.setattr(Folder, "draft_name", simulate_concurrent_write)
    with pytest.raises(OSError):
        table.add(make_df(spark, (2000, 2)), 0)
    assert collect_rows(table.read()) == [(2000, 1)]


def test_latest_skips_superseded_partition_files(spark, table):
    table.add(make_df(spark, (1, 1), (2001, 2), (2002, 3), (None, 4)), 0)
    table.add(make_df(spark, (2002, 5)), 1)
    assert collect_rows(table.latest([2002], before=1)) == [(2002, 3)]
    (superseded_file,) = Path(table.path, "batch=0/year_id=2002").glob("*.parquet")
    corrupt_file(superseded_file)
    assert_same_rows(
        table.latest().collect(), [(1, 1), (2001, 2), (2002, 5), (None, 4)]
    )


def test_csv_round_trip_preserves_special_characters(spark, warehouse):
    texts = [
        " žluť ",
        "a,b",
        'say "so"',
        '"',
        "one\ntwo",
        "one\r\ntwo\r",
        "\\",
        "#",
        "",
        None,
    ]
    rows = [
        (text, None if index % 2 else index / 4) for index, text in enumerate(texts)
    ]
    export = warehouse.export("awkward")
    for _ in range(2):
        export.replace(spark.createDataFrame(rows, "name string, `avg. rate` double"))
    assert_same_rows(export.read().collect(), rows)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        checkpoint_dir in Path(file.removeprefix("file://")).parents
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
