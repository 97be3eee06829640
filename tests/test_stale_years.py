"""Tests for re-registering stored tables in the catalog and refreshing only stale years."""

from __future__ import annotations

import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.tables import category, economy, industry, price, wage, write_rows
from tests.watching import corrupt_file
from wagebasket.plans.publishing import stale_years
from wagebasket.plans.publishing.named import NamedStudy
from wagebasket.plans.publishing.stale_years import (
    refresh_panel,
    compute_source_fingerprints,
    read_stored_fingerprints,
)
from wagebasket.plans.study import pairs, panel
from wagebasket.sources import Database, Sources, Warehouse
from wagebasket.sources.schemas import YEAR_COLUMNS

YEARS = range(2018, 2023)
TABLES = {
    "categories": [category(1, "Salt")],
    "industries": [industry("A", "Mill")],
    "prices": [price(1, year, 2) for year in (None, *YEARS)],
    "payroll": [wage("A", year, 9) for year in (None, *YEARS, 2023)],
    "economies": [economy("Czechland", 2020, 5)],
}


@pytest.fixture
def database(warehouse, tmp_path) -> Database:
    return Database(warehouse, tmp_path.name)


@pytest.fixture
def study(database, sources_of) -> NamedStudy:
    catalog = NamedStudy(database)
    catalog.publish(sources_of(**TABLES))
    return catalog


def write_fact_file(
    sources: Sources, fact_table: str, year: int, amount: int, name: str = "first"
) -> Path:
    file = Path(
        sources.data_dir,
        f"{fact_table}.parquet/{YEAR_COLUMNS[fact_table]}={year}/{name}.parquet",
    )
    row = price(1, year, amount) if fact_table == "prices" else wage("A", year, amount)
    write_rows(file, fact_table, [row])
    if fact_table == "payroll":
        pq.write_table(pq.ParquetFile(file).read().drop_columns("payroll_year"), file)
    return file


@pytest.fixture
def yearly(spark, tmp_path, database) -> Sources:
    """Create sources with one file per fact table and year, and build the panel from them."""
    sources = Sources(spark, str(tmp_path / "yearly files"))
    for lookup_table in ("categories", "industries"):
        write_rows(
            Path(sources.location(lookup_table)), lookup_table, TABLES[lookup_table]
        )
    for year in YEARS:
        write_fact_file(sources, "prices", year, 2)
        write_fact_file(sources, "payroll", year, 9)
    write_fact_file(sources, "payroll", 2023, 9)
    refresh_panel(database, sources)
    return sources


def get_stale_years(database: Database, sources: Sources) -> list[int] | None:
    return stale_years.find_stale_years(
        read_stored_fingerprints(database), compute_source_fingerprints(sources)
    )


def test_added_modified_and_deleted_files_refresh_only_affected_years(database, yearly):
    write_fact_file(yearly, "prices", 2023, 7)
    write_fact_file(yearly, "prices", 2022, 5, "late")
    write_fact_file(yearly, "payroll", 2021, 11)
    write_fact_file(yearly, "payroll", 2020, 9).unlink()
    assert get_stale_years(database, yearly) == [2020, 2021, 2022, 2023]
    expected = collect_rows(panel.read_panel(yearly))
    for file in Path(yearly.data_dir).glob("*/*=201?/*.parquet"):
        corrupt_file(file)
    refreshed_df = refresh_panel(database, yearly)
    assert_same_rows(collect_rows(refreshed_df), expected)
    prices = collect_rows(
        refreshed_df.filter("avg_price IS NOT NULL"), "year_id", "avg_price"
    )
    assert dict(prices) == {2018: 2, 2019: 2, 2021: 2, 2022: 3.5, 2023: 7}


def test_refresh_is_noop_when_sources_are_unchanged(database, yearly):
    for file in filter(Path.is_file, Path(yearly.data_dir).rglob("*.parquet")):
        corrupt_file(file)
    assert refresh_panel(database, yearly).count() == 2 * len(YEARS)
    assert database.warehouse.result("primary").unused_folders() == []


def test_lookup_change_triggers_full_refresh(database, yearly):
    write_rows(
        Path(yearly.location("categories")), "categories", [category(1, "Sea salt")]
    )
    assert get_stale_years(database, yearly) is None
    assert refresh_panel(database, yearly).filter(
        "food_category = 'Sea salt'"
    ).count() == len(YEARS)


def test_failed_refresh_leaves_table_unchanged_and_year_stale(database, yearly):
    original_rows = collect_rows(database.read("primary_table"))
    corrupt_file(write_fact_file(yearly, "prices", 2018, 4, "late"))
    with pytest.raises(Exception, match="late.parquet"):
        refresh_panel(database, yearly)
    assert_same_rows(collect_rows(database.read("primary_table")), original_rows)
    assert get_stale_years(database, yearly) == [2018]
    write_fact_file(yearly, "prices", 2018, 4, "late")
    assert_same_rows(
        collect_rows(refresh_panel(database, yearly)),
        collect_rows(panel.read_panel(yearly)),
    )


def test_published_study_refreshes_years_with_appended_rows(study, sources_of):
    late_sources = sources_of(prices=[price(1, year, 4) for year in (None, 2019, 2023)])
    study.add_rows({"prices": late_sources.prices})
    assert get_stale_years(study.database, study.sources) == [2019, 2023]
    study.refresh()
    assert_same_rows(
        collect_rows(study.read("primary_table")),
        collect_rows(study.read("primary_view")),
    )
    assert get_stale_years(study.database, study.sources) == []


@pytest.mark.parametrize("kind", ["VIEW {}", "TABLE {} USING orc"])
def test_non_parquet_source_is_always_stale(spark, study, kind):
    table_name = study.database.qualified("industries")
    spark.sql(f"DROP TABLE {table_name}")
    spark.sql(
        f"CREATE {kind.format(table_name)} AS SELECT 'A' AS code, 'Forge' AS name"
    )
    refreshed_df = refresh_panel(study.database, study.sources)
    assert refreshed_df.filter("industry = 'Forge'").count() == len(YEARS)
    assert get_stale_years(study.database, study.sources) is None


def test_attaching_copied_warehouse_reads_no_data_and_preserves_layout(
    spark, study, tmp_path
):
    copy_dir = shutil.copytree(tmp_path / "ware house", tmp_path / "copy")
    contents = {file: file.read_bytes() for file in copy_dir.rglob("part-*.parquet")}
    for file in contents:
        corrupt_file(file)
    attached_study = NamedStudy(
        Database(Warehouse(spark, str(copy_dir)), f"{study.database.name}_later")
    )
    attached_study.attach()
    for file, content in contents.items():
        file.write_bytes(content)
    assert_same_rows(
        collect_rows(attached_study.yearly_summary()),
        collect_rows(study.yearly_summary()),
    )
    assert attached_study.sources.stored_years("prices") == set(YEARS)
    pairs_df = pairs.series_pairs(attached_study.read("primary_table"))
    assert "Exchange" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_separate_application_can_query_published_tables(study, warehouse):
    query = "SELECT 'n=' || count(*) FROM study.primary_view JOIN study.PRICES USING (year_id)"
    options = ["--warehouse", warehouse.path, "--database", "study"]
    command = [sys.executable, "-m", "wagebasket", "sql", query, *options]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )
    assert f"n={2 * len(YEARS)}" in stdout.decode()


def test_attach_requires_stored_table_and_does_not_replace_managed_table(
    spark, database
):
    with pytest.raises(FileNotFoundError, match="publish it first"):
        NamedStudy(database).attach()
    database.store("ours", spark.range(2), properties={"it's": "a \\ 'note'"})
    assert database.properties("ours") == {"it's": "a \\ 'note'"}
    spark.range(3).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="managed"):
        database.attach("theirs", "ours")
    assert database.read("theirs").count() == 3
