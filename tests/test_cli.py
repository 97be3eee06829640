"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.tables import economy, price, write_rows
from wagebasket.cli import main


def test_list_shows_jobs_with_their_options(capsys):
    main(["list"])
    assert "price_audit_sample [size=3] [seed=0]" in capsys.readouterr().out


def test_run_passes_options_and_writes_the_result(spark, sources_of, tmp_path):
    sources = sources_of(
        economies=[economy("10 Isles", 2020, 5), economy("Czechland", 2020, 6)]
    )
    output_dir = str(tmp_path / "out")
    args = ["--data", sources.data_dir, "--set", "prefix=10", "--output", output_dir]
    main(["run", "country_gdp_check", *args, "--format", "csv"])
    assert collect_rows(spark.read.csv(output_dir, header=True)) == [
        ("10 Isles", "2020", "5.0")
    ]


@pytest.mark.parametrize(
    ("setting", "message"),
    [("colour=1", "its options are: size, seed"), ("size=x", "like 3")],
)
def test_invalid_options_exit_with_usage_hint(setting, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "price_audit_sample", "--data", "unused", "--set", setting])


def test_sql_queries_warehouse_tables(spark, awkward_dir, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_dir = str(tmp_path / "out")
    for job_name in ("primary_table_build", "secondary_table_build"):
        main(["run", job_name, "--data", awkward_dir, *warehouse_args])
    main(
        [
            "sql",
            "SELECT * FROM growth_vs_lagged_gdp",
            *warehouse_args,
            "--output",
            output_dir,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), "growth_vs_lagged_gdp", awkward_dir
    )
    assert all(
        str(tmp_path) in file
        for file in spark.table("growth_vs_lagged_gdp").inputFiles()
    )


def test_folders_lists_output_written_by_follow(spark, sources_of, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / "prices.parquet" / "1.parquet",
        "prices",
        [price(1, 2020, 1)],
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    input_args = ["--data", sources_of().data_dir, "--inbox", str(tmp_path / "inbox")]
    main(["follow", "live_late_prices", *input_args, *warehouse_args])
    main(["folders", "live_late_prices", *warehouse_args])
    (output_dir,) = capsys.readouterr().out.splitlines()
    assert Path(output_dir).is_dir()
    assert collect_rows(spark.read.parquet(f"{output_dir}/rows"), "n_observations") == [
        (1,)
    ]
