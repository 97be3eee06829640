"""Reruns in the same warehouse match a fresh run while processing only new data."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stopped_after
from tests.tables import category, economy, industry, price, revision, wage, write_rows
from tests.watching import collect_scan_metrics, corrupt_file
from wagebasket.plans.study import jobs as study
from wagebasket.plans.study import workflow
from wagebasket.plans.upkeep import jobs as upkeep
from wagebasket.plans.upkeep.ingest import DeliveryIngest
from wagebasket.plans.upkeep.revisions import revisions_to_versions
from wagebasket.sources import Database, Sources
from wagebasket.streaming import jobs as streaming
from wagebasket.streaming.deliveries import DeduplicationStore
from wagebasket.streaming.prices import LiveRevisedPrices

LOOKUPS = {"categories": [category(1, "Salt")], "industries": [industry("A", "Mill")]}


@pytest.mark.parametrize(
    "job",
    [
        upkeep.price_store_by_year,
        upkeep.panel_incremental_refresh,
        upkeep.price_revisions_merge,
        upkeep.delivery_ingest,
        streaming.stream_price_jumps,
    ],
)
def test_repeated_failures_between_deliveries_lose_no_data(spark, land, warehouse, job):
    def write_delivery(n: int) -> str:
        day = f"2021-01-0{n}"
        return land(
            day,
            prices=[price(1, 2020, 2**n, received=day, price_id=n)],
            payroll=[wage("A", 2020, 3**n, received=day)],
            price_revisions=[revision(n, 2 * n, "upsert", day, 1, 2020, n)],
        )

    job(spark, write_delivery(1), warehouse=warehouse.path)
    for n, fail_after in ((2, 0), (3, 0), (4, 1)):
        data_dir = write_delivery(n)
        with stopped_after(fail_after):
            job(spark, data_dir, warehouse=warehouse.path)
    expected = job(spark, data_dir).collect()
    assert expected
    assert_same_rows(job(spark, data_dir, warehouse=warehouse.path).collect(), expected)


def test_ingests_same_timestamp_and_late_rows_without_reading_old_files(
    spark, land, warehouse
):
    def run_jobs() -> tuple[list, list]:
        panel_df = upkeep.panel_incremental_refresh(
            spark, data_dir, warehouse=warehouse.path
        )
        store_df = upkeep.price_store_by_year(spark, data_dir, warehouse=warehouse.path)
        means = collect_rows(panel_df.orderBy("avg_wages"), "avg_price", "avg_wages")
        return means, collect_rows(store_df, "n_rows")

    received_in_june = {"received": "2021-06-10"}
    data_dir = land(
        "a",
        prices=[price(1, 2020, 1, **received_in_june)],
        payroll=[wage("A", 2020, 100)],
    )
    assert run_jobs() == ([(1, None), (None, 100)], [(1,)])

    for file in Path(data_dir).glob("*/a.parquet"):
        corrupt_file(file)
    late_wage = wage("A", 2020, 300, received="2021-06-09")
    land("b [1]", prices=[price(1, 2020, 4, **received_in_june)], payroll=[late_wage])
    with stopped_after(1):
        run_jobs()
    assert run_jobs() == run_jobs() == ([(2.5, None), (None, 200)], [(2,)])

    land("a", prices=[price(1, 2020, 7)] * 2, payroll=[])
    assert run_jobs() == ([(6, None), (None, 300)], [(3,)])


def test_catalog_table_changes_are_tracked_by_file(spark, sources_of, warehouse):
    database = Database(warehouse, "followed")
    prices_df = sources_of(prices=[price(1, 2020, 1)]).prices
    for expected_count, write in enumerate((database.store, database.append), 1):
        write("prices", prices_df)
        store_df = upkeep.price_store_by_year(
            spark, "catalog:followed", warehouse=warehouse.path
        )
        assert collect_rows(store_df, "n_rows") == [(expected_count,)]


def test_inbox_allows_deleted_files_but_rejects_modified_files(spark, land, warehouse):
    def run_job(inbox: str) -> list:
        store_df = upkeep.price_store_by_year(
            spark, "nowhere", warehouse=warehouse.path, inbox=inbox
        )
        return collect_rows(store_df, "n_rows")

    inbox = land("a", prices=[price(1, 2020, 1)])
    run_job(inbox)
    Path(inbox, "prices.parquet/a.parquet").unlink()
    assert run_job(land("b", prices=[price(1, 2020, 1)])) == [(2,)]
    with pytest.raises(ValueError, match="b.parquet has changed"):
        run_job(land("b", prices=[]))


def test_price_jump_in_new_file_triggers_alert_with_same_timestamp(
    spark, land, warehouse
):
    def ingest_and_get_alerts(file_name: str, value: int) -> list:
        data_dir = land(file_name, prices=[price(1, 2020, value, price_id=value)])
        alerts_df = streaming.stream_price_jumps(
            spark, data_dir, warehouse=warehouse.path
        )
        return collect_rows(alerts_df, "price_id", "change_pct")

    assert ingest_and_get_alerts("a", 10) == []
    assert ingest_and_get_alerts("b", 20) == [(20, 100)]


def test_single_file_source_is_reprocessed_when_its_size_changes(
    spark, sources_of, warehouse
):
    wage_rows = [wage("A", 2020, 100), wage("A", 2021, 90), wage("A", 2021, 50)]
    data_dir = sources_of(**LOOKUPS).data_dir
    for rows, expected_mean in (
        (wage_rows[:2], 90),
        (wage_rows, 70),
        (wage_rows[::2], 50),
    ):
        write_rows(f"{data_dir}/payroll.parquet", "payroll", rows)
        declines_df = streaming.stream_wage_declines(
            spark, data_dir, warehouse=warehouse.path
        )
        assert collect_rows(declines_df, "avg_wages") == [(expected_mean,)]


def test_direct_file_reads_return_only_latest_result(spark, sources_of, warehouse):
    for country in ("Old", "New"):
        data_dir = sources_of(economies=[economy(country, 2020, 1)]).data_dir
        stored_df = study.secondary_table_build(
            spark, data_dir, warehouse=warehouse.path
        )
        export = warehouse.export("gdp").replace(stored_df)
    with pytest.raises(Exception, match="on purpose"):
        warehouse.store(
            "secondary", stored_df.selectExpr("string(raise_error('on purpose')) x")
        )
    assert collect_rows(spark.read.parquet(f"{warehouse.path}/secondary")) == [
        ("New", 2020, 1)
    ]
    assert collect_rows(spark.read.csv(export.path, header=True), "country") == [
        ("New",)
    ]
    assert collect_rows(
        spark.read.csv(export.unused_folders(), header=True), "country"
    ) == [("Old",)]


def test_analyses_run_from_stored_tables_without_sources(spark, sources_of, warehouse):
    def get_answers(data_dir: str, rebuild: bool) -> list:
        job = study.answer_from_stored_tables
        return collect_rows(
            job(spark, data_dir, warehouse=warehouse.path, rebuild=rebuild)
        )

    with pytest.raises(FileNotFoundError, match="build it first"):
        get_answers("nowhere", False)
    fact_tables = {"prices": [price(1, 2020, 4)], "payroll": [wage("A", 2020, 10)]}
    sources = sources_of(
        **LOOKUPS | {"categories": [category(1, "Mléko")]}, **fact_tables
    )
    workflow.store_study_tables(sources, warehouse)
    expected_row = ("purchasing_power", "Mléko", 2020, "units per avg. wage", 2.5)
    assert expected_row in get_answers("nowhere", False)
    assert (
        expected_row[3]
        in workflow.run_analysis_with_headings(warehouse, "purchasing_power").columns
    )


def test_merge_writes_only_revisions_newer_than_stored_version(spark, land, warehouse):
    def merge_and_list_files(file_name: str, **tables) -> set[str]:
        upkeep.price_revisions_merge(
            spark, land(file_name, **tables), warehouse=warehouse.path
        )
        return set(map(str, Path(warehouse.path).glob("*/*/batch=*/*.parquet")))

    initial_files = merge_and_list_files(
        "a",
        prices=[price(1, 2020, 1, price_id=n) for n in range(60)],
        price_revisions=[
            revision(n, n, "upsert", "2021-01-01", 1, 2020, 5) for n in range(40)
        ],
    )
    assert merge_and_list_files("nothing") == initial_files
    late_revisions = [
        revision(50, 7, "delete", "2021-02-01"),
        revision(51, 8, "delete", "2020-02-01"),
    ]
    new_files = (
        merge_and_list_files("b", price_revisions=late_revisions) - initial_files
    )
    assert collect_rows(spark.read.schema("price_id long").parquet(*new_files)) == [
        (7,)
    ]
    merged_df = upkeep.price_revisions_merge(
        spark, land("nothing"), warehouse=warehouse.path
    )
    assert_same_rows(
        merged_df.groupBy("revised").count().collect(), [(True, 39), (False, 20)]
    )


def test_sparse_revisions_skip_most_stored_prices(spark, land, warehouse):
    n_prices = 1_500_000
    deleted_ids = random.Random(0).sample(range(n_prices), 100)
    data_dir = land(
        "a",
        price_revisions=[revision(n, n, "delete", "2021-01-01") for n in deleted_ids],
    )
    seed_df = Sources(
        spark, land("lookups", prices=[price(1, 2020, 1, price_id=0)])
    ).prices
    id_exprs = (
        f"explode(sequence(1L, {n_prices - 1})) AS n",
        f"n * 7919 % {n_prices} AS price_id",
    )
    prices_df = seed_df.selectExpr(*seed_df.columns[1:], id_exprs[0]).selectExpr(
        id_exprs[1], *seed_df.columns[1:]
    )
    prices_df.write.mode("append").parquet(f"{data_dir}/prices.parquet")

    stream = LiveRevisedPrices(Sources(spark, data_dir), warehouse)
    stream.prepare()
    changes_df = stream.taking_effect(
        revisions_to_versions(stream.sources.price_revisions), 0
    )
    assert (
        100
        <= sum(n_rows for _, n_rows in collect_scan_metrics(changes_df, "originals"))
        < n_prices / 5
    )
    for file in Path(data_dir, "prices.parquet").glob("*.parquet"):
        corrupt_file(file)
    stream.catch_up()
    assert collect_rows(stream.read()) == [("Salt", 2020, n_prices - 100, 1)]


def test_deduplication_scan_does_not_grow_with_history(spark, sources_of, warehouse):
    dedup_store = DeduplicationStore(spark, warehouse.path)
    for year in range(2010, 2016):
        prices_df = sources_of(
            prices=[price(1, year, 1, received=f"{year}-07-01")]
        ).prices
        assert (
            dedup_store.admit(prices_df, year).count()
            == dedup_store.unseen(prices_df, year).count()
            == 1
        )
        unseen_df = dedup_store.unseen(prices_df, year + 1)
        assert unseen_df.isEmpty() and len(unseen_df.inputFiles()) == 2


@pytest.mark.parametrize("stop", [1, 2])
def test_record_is_attributed_to_earliest_delivery(spark, warehouse, tmp_path, stop):
    def write_delivery(feed: str, delivery_start: str, rows: list) -> Path:
        file = (
            tmp_path
            / f"inbox/{feed}.parquet/delivery_start={delivery_start}/rows.parquet"
        )
        write_rows(file, feed, rows)
        return file

    ingest = DeliveryIngest(Sources(spark, str(tmp_path / "inbox")), warehouse)
    early_row = price(1, 2020, 2)
    late_row = price(None, None, None)
    ingested_files = [
        write_delivery("prices", "2020-01-01", [early_row] * 2),
        write_delivery("payroll", "2020-01-01", []),
    ]
    ingest.take_in()
    for file in ingested_files:
        corrupt_file(file)
    write_delivery("prices", "2020-04-01", [early_row, late_row])
    write_delivery("prices", "2020-07-01", [late_row])
    with stopped_after(stop):
        ingest.take_in()
    ingest.take_in()
    assert collect_rows(
        ingest.ledger().orderBy("delivery_start").drop("feed", "delivery_start")
    ) == [
        (2, 1, 1, 2, 1),
        (2, 1, 1, None, 2),
        (1, 0, 1, None, 2),
    ]
    assert ingest.feeds["prices"].read().count() == 2

    write_delivery("prices", "2019-10-01", [early_row])
    ingest.take_in()
    ledger_rows = collect_rows(
        ingest.ledger().orderBy("delivery_start"), "n_new", "new_value_sum"
    )
    assert ledger_rows == [(1, 2), (0, None), (1, None), (0, None)]
    assert ingest.feeds["prices"].read().count() == 2
