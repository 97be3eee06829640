"""Test lazy views, catalog tables, and storage layouts that avoid shuffles and prune files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import category, economy, industry, price, wage, write_rows
from tests.watching import no_job_started, collect_scan_metrics, corrupt_file
from wagebasket.plans.publishing.named import NamedStudy
from wagebasket.plans.publishing.stale_years import store_bucketed_panel
from wagebasket.plans.steps import jobs as steps
from wagebasket.plans.study import jobs, pairs, panel, workflow
from wagebasket.plans.study.observations import with_price_year
from wagebasket.sources import Database, Sources
from wagebasket.sources.schemas import YEAR_COLUMNS

TABLES = {
    "categories": [category(1, "Salt")],
    "industries": [industry("A", "Mill")],
    "prices": [price(1, year, 2) for year in (None, 2018, 2020, 2021)],
    "payroll": [wage("A", year, 9) for year in (None, 2020, 2022)]
    + [wage("?", 2021, 1)],
    "economies": [economy("Czechland", 2020, 5), economy("Czechland", 2021, None)],
}
EXPECTED_MEANS = [(2020, 2.0, None), (2021, 2.0, None), (2020, None, 9.0)]


def collect_means(df) -> list[tuple]:
    return collect_rows(df, "year_id", "avg_price", "avg_wages")


@pytest.fixture
def database(warehouse, tmp_path) -> Database:
    return Database(warehouse, tmp_path.name)


@pytest.fixture
def study(database, sources_of) -> NamedStudy:
    catalog = NamedStudy(database)
    catalog.publish(sources_of(**TABLES))
    return catalog


def corrupt_non_common_years(folder: Path) -> None:
    for file in folder.glob("*/*=*/*.parquet"):
        if not file.parent.name.endswith(("=2020", "=2021")):
            corrupt_file(file)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_view_is_lazy_and_scans_each_fact_table_once(spark, sample_dir, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    sources = Sources(session, sample_dir)
    with no_job_started(session):
        steps.primary_view_rows(session, sample_dir)
        workflow.secondary_view(sources)
    for query_body in (
        "* FROM primary_view",
        "max(avg_wages) FROM PRIMARY_VIEW WHERE year_id = 2010",
    ):
        df = session.sql(f"SELECT {query_body}")
        for fact in YEAR_COLUMNS:
            ((_, n_scanned),) = collect_scan_metrics(df, f"/{fact}.parquet")
            assert n_scanned == sources.read(fact).count()


def test_views_reflect_source_changes_and_tables_require_rebuild(
    spark, study, sources_of
):
    with no_job_started(spark):
        study.define_views()
    late_sources = sources_of(
        prices=[price(1, 2022, 4)], economies=[economy(None, None, 7)]
    )
    study.add_rows({"prices": late_sources.prices, "economies": late_sources.economies})
    updated_means = [*EXPECTED_MEANS, (2022, 4.0, None), (2022, None, 9.0)]
    assert_same_rows(collect_means(study.read("Primary_View")), updated_means)
    assert_same_rows(collect_means(study.read("PRIMARY_TABLE")), EXPECTED_MEANS)
    assert [study.read(f"secondary_{kind}").count() for kind in ("view", "table")] == [
        2,
        1,
    ]

    study.rebuild()
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(study.database.name)
    for name in ("primary_view", "Primary_Table"):
        assert_same_rows(
            collect_means(new_session.sql(f"SELECT * FROM {name}")), updated_means
        )
    assert [
        new_session.table(name).count() for name in ("secondary_table", "PRICES")
    ] == [2, 5]


def test_publish_is_idempotent(spark, study, sources_of):
    def snapshot_catalog() -> tuple:
        tables_df = spark.sql(f"SHOW TABLES IN {study.database.name}").filter(
            "NOT isTemporary"
        )
        return sorted(collect_rows(tables_df, "tableName")), sorted(
            collect_rows(study.yearly_summary())
        )

    before = snapshot_catalog()
    study.publish(sources_of(**TABLES))
    assert snapshot_catalog() == before and len(before[0]) == 9
    assert workflow.run_analysis(study.database.warehouse, "price_changes").count() == 1


def test_catalog_sources_are_published_in_place_regardless_of_column_types(
    spark, study, warehouse
):
    db_name = study.database.name
    retyped_query = "SELECT 1 CATEGORY_CODE, TIMESTAMP '2020-12-31 23:00:00Z' date_from, 1.005D value"
    study.database.store("prices", spark.sql(retyped_query))
    target_catalog = NamedStudy(Database(warehouse, f"{db_name}_2"))
    target_catalog.publish(Sources(spark, f"catalog:{db_name}"))
    assert_same_rows(
        collect_means(target_catalog.read("primary_table")),
        [(2020, 1.01, None), EXPECTED_MEANS[-1]],
    )
    assert not spark.catalog.tableExists(f"{db_name}_2.prices")


def test_table_is_readable_by_name_after_rerun_and_failed_write(
    spark, database, sources_of
):
    options = {"warehouse": database.warehouse.path, "database": database.name}
    for amount in (9, 11):
        data_dir = sources_of(
            **TABLES | {"payroll": [wage("A", 2020, amount)]}
        ).data_dir
        steps.stored_annual_wages(spark, data_dir, **options)
    stored_df = database.read("annual_wages")
    with pytest.raises(Exception, match="on purpose"):
        database.store(
            "annual_wages",
            stored_df.selectExpr("string(raise_error('on purpose')) AS x"),
        )
    assert collect_rows(spark.table(f"{database.name}.annual_wages")) == [
        (2020, "Mill", 11)
    ]
    assert collect_rows(
        database.store("annual_wages", stored_df.select("industry"))
    ) == [("Mill",)]
    assert len(database.warehouse.result("annual_wages").unused_folders()) == 2


def test_managed_table_is_not_overwritten(spark, database):
    spark.range(3).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="managed"):
        database.store("theirs", spark.range(1))
    assert database.read("theirs").count() == 3


def test_add_rows_rejects_mismatched_column_types(study, sources_of):
    higher_precision_df = sources_of(**TABLES).economies.selectExpr(
        "country", "year", "gdp / 3 AS gdp"
    )
    with pytest.raises(ValueError, match="holds"):
        study.add_rows({"economies": higher_precision_df})


def test_bucketed_panel_builds_year_pairs_without_shuffle(spark, database, awkward_dir):
    bucketed_df = store_bucketed_panel(
        database, panel.read_panel(Sources(spark, awkward_dir))
    )
    for build_pairs in (pairs.price_pairs, pairs.wage_pairs, pairs.series_pairs):
        plan = build_pairs(bucketed_df)._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange" not in plan
    for name in ("wage_trends", "price_changes", "price_wage_gap"):
        assert_matches_sql(
            workflow.PANEL_ANALYSES[name](bucketed_df), name, awkward_dir
        )
    for file in Path(database.warehouse.path.removeprefix("file:"), "primary").glob(
        "*.parquet"
    ):
        rows = (
            pq.read_table(file, columns=["industry", "year_id"]).drop_null().to_pylist()
        )
        assert rows == sorted(rows, key=lambda row: tuple(row.values()))


@pytest.fixture
def divided(spark, sources_of, tmp_path):
    """Return a source factory that partitions the given facts by year and corrupts non-common years."""

    def write_partitioned_sources(*facts: str) -> str:
        sources = sources_of(**TABLES)
        folder = tmp_path / "divided"
        for table in TABLES.keys() - facts:
            write_rows(folder / f"{table}.parquet", table, TABLES[table])
        for fact in facts:
            df = (
                with_price_year(sources.prices) if fact == "prices" else sources.payroll
            )
            df.write.partitionBy(YEAR_COLUMNS[fact]).parquet(f"{folder}/{fact}.parquet")
        corrupt_non_common_years(folder)
        return str(folder)

    return write_partitioned_sources


@pytest.mark.parametrize("facts", [["prices"], ["payroll"], ["prices", "payroll"]])
def test_non_common_year_partitions_are_pruned(spark, divided, facts):
    data_dir = divided(*facts)
    assert_same_rows(
        collect_means(jobs.primary_table_build(spark, data_dir)), EXPECTED_MEANS
    )
    assert sorted(collect_rows(jobs.annual_prices(spark, data_dir), "year_id")) == [
        (2020,),
        (2021,),
    ]
    assert collect_rows(jobs.annual_wages(spark, data_dir)) == [(2020, "Mill", 9)]


def test_listing_years_of_partitioned_fact_reads_no_data_columns(spark, divided):
    data_dir = divided("prices", "payroll")
    assert collect_scan_metrics(
        jobs.annual_prices(spark, data_dir), "payroll.parquet"
    ) == [([], 2)]
    assert collect_scan_metrics(
        jobs.annual_wages(spark, data_dir), "prices.parquet"
    ) == [([], 2)]


def test_year_with_only_empty_files_is_excluded_from_common_years(spark, divided):
    data_dir = divided("prices", "payroll")
    pq.write_table(
        pq.read_table(
            f"{data_dir}/prices.parquet/year_id=2021", partitioning=None
        ).slice(0, 0),
        file := next(Path(data_dir, "prices.parquet/year_id=2021").glob("*.parquet")),
    )
    file.with_name(f".{file.name}.crc").unlink()
    assert_same_rows(
        collect_means(jobs.primary_table_build(spark, data_dir)), EXPECTED_MEANS[::2]
    )


def test_published_view_reads_data_columns_only_for_common_years(study):
    df = study.read("primary_view")
    for fact in YEAR_COLUMNS:
        assert [
            n for columns, n in collect_scan_metrics(df, f"{fact}.parquet") if columns
        ] == [2]


def test_name_lookup_resolves_sources_views_tables_and_analyses(
    spark, sources_of, warehouse
):
    def read_by_name(name: str):
        return steps.source_rows(
            spark, sources.data_dir, table=name, warehouse=warehouse.path
        )

    sources = sources_of(**TABLES)
    with pytest.raises(FileNotFoundError, match="no source, no view and no table"):
        read_by_name("primary_table_of_none")
    workflow.store_study_tables(sources, warehouse)
    spark.range(6).createOrReplaceTempView("theirs")
    expected_counts = {
        "PRICES": 4,
        "Secondary_View": 1,
        "secondary": 1,
        "price_changes": 1,
        "theirs": 6,
    }
    assert {
        name: read_by_name(name).count() for name in expected_counts
    } == expected_counts
    for name in ("primary_view", "Primary_Table"):
        assert_same_rows(collect_means(read_by_name(name)), EXPECTED_MEANS)
