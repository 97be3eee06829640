from __future__ import annotations

import pytest

from wagebasket.llm.stage_folder import StageFolder


@pytest.fixture
def table(spark, tmp_path) -> str:
    path = str(tmp_path / "table")
    spark.range(4).write.parquet(path)
    return path


def test_rerun_skips_completed_stages_and_retries_failed_stage(spark, tmp_path, table):
    df = spark.read.parquet(table)
    path = str(tmp_path / "a run")
    stages = StageFolder(spark, path, [table])
    stages.result("first", lambda: df)
    failing_df = df.selectExpr("if(id = 3, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        stages.result("second", lambda: failing_df)

    stages = StageFolder(spark, path, [table])
    first = stages.result("first", lambda: pytest.fail("A finished stage ran again"))
    second = stages.result("second", lambda: first)
    assert sorted(row.id for row in second.collect()) == [0, 1, 2, 3]


def test_rejects_folder_when_input_has_changed(spark, tmp_path, table):
    StageFolder(spark, str(tmp_path / "run"), [table])
    spark.range(1).write.mode("append").parquet(table)
    with pytest.raises(ValueError, match="other input"):
        StageFolder(spark, str(tmp_path / "run"), [table])


def test_rejects_folder_with_unrelated_files(spark, tmp_path, table):
    with pytest.raises(ValueError, match="other files"):
        StageFolder(spark, str(tmp_path), [table])
