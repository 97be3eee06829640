"""Tests for streaming results across deliveries, query restarts and mid-batch failures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import stopped_after
from tests.tables import (
    make_edge_case_tables,
    category,
    industry,
    price,
    revision,
    wage,
    write_rows,
)
from tests.watching import watched_shuffles
from wagebasket.sources import Sources
from wagebasket.streaming import jobs
from wagebasket.streaming.monitors import LiveLatePrices, LivePriceJumps
from wagebasket.streaming.prices import LiveRevisedPrices, LiveRollingPrices
from wagebasket.streaming.wages import LivePanel, LivePurchasingPower, LiveWageDeclines

parametrize_table_failure_points = pytest.mark.parametrize("stop", [1, 2])
parametrize_ids_or_result_failure = pytest.mark.parametrize("stop", [0, 1])


@pytest.fixture
def deliver(sources_of, warehouse, tmp_path):
    """Return a helper that writes rows to a stream's inbox, processes them and reads the result."""
    sources = sources_of(
        categories=[category(1, "Mléko"), category(2, "Salt")],
        industries=[industry("A", "Mill")],
        prices=[price(1, 2020, 10, price_id=1), price(1, 2020, 20, price_id=2)],
    )

    def process_delivery(stream_cls, stop=None, **feeds):
        stream = stream_cls(sources, warehouse)
        inbox = str(tmp_path / "inbox")
        for table in stream_cls.feeds:
            file = f"{inbox}/{table}.parquet/{uuid.uuid4().hex}.parquet"
            write_rows(file, table, feeds.get(table, []))
        if stop is not None:
            with stopped_after(stop):
                stream_cls(sources, warehouse).catch_up(inbox)
        stream.catch_up(inbox)
        return stream.read()

    return process_delivery


@parametrize_table_failure_points
def test_panel_includes_year_once_present_in_both_feeds(deliver, stop):
    assert deliver(LivePanel, prices=[price(2, 2020, 4)]).isEmpty()
    panel_df = deliver(
        LivePanel, stop, prices=[price(2, 2020, 1)], payroll=[wage("A", 2020, 9)]
    )
    assert_same_rows(
        collect_rows(panel_df, "avg_price", "avg_wages"), [(2.5, None), (None, 9.0)]
    )


@pytest.mark.parametrize("stop", [0, 1])
def test_wage_decline_is_inserted_updated_and_retracted(deliver, stop):
    initial_df = deliver(
        LiveWageDeclines, payroll=[wage("A", 2020, 100), wage("A", 2021, 90)]
    )
    assert collect_rows(initial_df) == [("Mill", 2021, 90, 100, 0.9)]
    updated_df = deliver(LiveWageDeclines, stop, payroll=[wage("A", 2020, 140)])
    assert collect_rows(updated_df) == [("Mill", 2021, 90, 120, 0.75)]
    assert deliver(LiveWageDeclines, payroll=[wage("A", 2021, 150)]).isEmpty()


def test_purchasing_power_updates_from_either_feed(deliver):
    assert deliver(LivePurchasingPower, prices=[price(1, "2020-02-01", 4)]).isEmpty()
    deliver(LivePurchasingPower, stop=1, payroll=[wage(None, 2020, 100)])
    quarterly_df = deliver(
        LivePurchasingPower, stop=1, prices=[price(1, "2020-03-31", 2)]
    )
    assert collect_rows(quarterly_df) == [("milk", 2020, 1, 3, 100, 33.33)]


@parametrize_ids_or_result_failure
def test_rolling_means_deduplicate_redelivered_rows(deliver, stop):
    old_price = price(2, "2020-03-31", 1, received="2020-04-01 02:00:00.000001")
    deliver(LiveRollingPrices, prices=[old_price, old_price])
    new_price = price(2, "2020-10-01", 2, received="2024-01-01")
    means_df = deliver(LiveRollingPrices, stop, prices=[old_price, new_price]).orderBy(
        "period_start"
    )
    assert (
        collect_rows(means_df, "n_values", "avg_price")
        == [(1, 1)] * 3 + [(2, 1.5)] + [(1, 2)] * 3
    )


def test_quarter_is_not_shuffled_once_per_rolling_window(spark, sources_of):
    codes = range(2000)
    sources = sources_of(
        categories=[category(code, f"Food {code}") for code in codes],
        prices=[price(code, 2020, 1, price_id=code) for code in codes],
    )
    with watched_shuffles() as shuffle_row_counts:
        means_df = jobs.stream_rolling_prices(spark, sources.data_dir)
    assert sum(shuffle_row_counts) < 4 * len(codes)
    assert collect_rows(means_df, "n_values", "avg_price") == [(1, 1)] * 4 * len(codes)


@parametrize_ids_or_result_failure
def test_late_prices_are_counted_by_arrival_week(deliver, stop):
    late_price = price(1, "2020-12-04", 1, received="2021-01-04")
    deliver(
        LiveLatePrices, prices=[late_price, price(1, None, 1, received="2021-01-05")]
    )
    on_time_price = price(None, "2020-12-11", None, received="2021-01-10 23:59:59")
    (weekly_row,) = collect_rows(
        deliver(LiveLatePrices, stop, prices=[late_price, on_time_price])
    )
    assert (str(weekly_row[0]), *weekly_row[1:]) == ("2021-01-04", 3, 1, 1, 1, 31)


@parametrize_table_failure_points
def test_jump_detection_retains_last_price_across_restarts(deliver, warehouse, stop):
    def make_price(day, value, price_id):
        return price(1, 2020, value, received=f"2021-01-0{day}", price_id=price_id)

    first_batch = [make_price(1, 125, 2), make_price(1, 100, 1), make_price(2, 200, 3)]
    deliver(LivePriceJumps, prices=first_batch)
    alerts_df = deliver(
        LivePriceJumps, stop, prices=[*first_batch, make_price(3, 149.99, 4)]
    )
    assert_same_rows(
        collect_rows(alerts_df, "price_id", "prev_value", "change_pct"),
        [(3, 125.0, 60.0), (4, 200.0, -25.01)],
    )
    quarantined_df = warehouse.result("live_price_jumps/quarantine").read()
    assert_same_rows(collect_rows(quarantined_df, "price_id"), [(1,), (2,), (3,)])


@parametrize_table_failure_points
def test_stale_revisions_do_not_overwrite_updates_or_undo_deletes(deliver, stop):
    upsert = revision(5, 1, "upsert", "2021-05-01", 2, 2019, 7)
    means_df = deliver(LiveRevisedPrices, price_revisions=[upsert])
    assert_same_rows(
        means_df.collect(), [("Salt", 2019, 1, 7.0), ("Mléko", 2020, 1, 20.0)]
    )

    deletion = revision(6, 2, "delete", "2021-05-01")
    deliver(LiveRevisedPrices, stop, price_revisions=[upsert, deletion])
    stale_revisions = [
        revision(7 + n, n, "upsert", "2021-04-01", 1, 2020, 99) for n in (1, 2)
    ]
    assert collect_rows(
        deliver(LiveRevisedPrices, price_revisions=stale_revisions)
    ) == [("Salt", 2019, 1, 7)]


def test_running_query_ingests_files_of_any_age(sources_of, warehouse, tmp_path):
    stream = LiveLatePrices(sources_of(), warehouse)
    inbox = tmp_path / "inbox"
    write_rows(inbox / "prices.parquet" / "new.parquet", "prices", [price(1, 2020, 1)])
    query = stream.follow("100 milliseconds", str(inbox))
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "old.parquet", "prices", [price(1, 2020, 1)])
        os.utime(tmp_path / "old.parquet", (1e9, 1e9))
        Path(tmp_path / "old.parquet").rename(inbox / "prices.parquet" / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(stream.read(), "n_observations") == [(2,)]


@pytest.fixture
def folders_dir(tmp_path):
    """Write each edge-case table as unordered part files, with duplicates split across files."""
    for table, rows in make_edge_case_tables().items():
        for part in range(3):
            write_rows(
                tmp_path / f"data/{table}.parquet/{part}.parquet", table, rows[part::3]
            )
    return str(tmp_path / "data")


def test_partitioned_feed_preserves_partition_column(sources_of, warehouse, tmp_path):
    sources = sources_of(
        industries=[industry("A", "Mill")],
        payroll=[wage("A", 2020, 100), wage("A", 2021, 90)],
    )
    sources.payroll.write.partitionBy("payroll_year").parquet(
        f"{tmp_path}/inbox/payroll.parquet"
    )
    stream = LiveWageDeclines(sources, warehouse)
    stream.catch_up(f"{tmp_path}/inbox")
    assert collect_rows(stream.read()) == [("Mill", 2021, 90, 100, 0.9)]


def test_rerun_ingests_new_files_but_rejects_different_inbox(
    spark, folders_dir, warehouse
):
    def run_and_count_observations() -> int:
        weekly_df = jobs.stream_late_prices(
            spark, folders_dir, warehouse=warehouse.path
        )
        return sum(row.n_observations for row in weekly_df.collect())

    initial_count = run_and_count_observations()
    write_rows(
        f"{folders_dir}/prices.parquet/new.parquet", "prices", [price(1, 2020, 1)]
    )
    assert run_and_count_observations() == initial_count + 1
    with pytest.raises(ValueError, match="cannot change"):
        LiveLatePrices(Sources(spark, folders_dir), warehouse).catch_up("/elsewhere")


def test_restart_fails_when_checkpoint_is_missing(sources_of, warehouse):
    sources = sources_of()
    stream = LiveLatePrices(sources, warehouse)
    stream.home.write_text("inbox.txt", "")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream.catch_up()


def test_deleting_price_added_after_initial_snapshot_leaves_result_unchanged(
    sources_of, warehouse
):
    initial_price = price(1, 2020, 10)
    new_price = price(1, 2020, 30, received="2022-01-01")
    deletion = revision(1, new_price["price_id"], "delete", "2022-02-01")
    categories = [category(1, "Salt")]
    LiveRevisedPrices(
        sources_of(categories=categories, prices=[initial_price]), warehouse
    ).prepare()
    updated_sources = sources_of(
        categories=categories,
        prices=[initial_price, new_price],
        price_revisions=[deletion],
    )
    stream = LiveRevisedPrices(updated_sources, warehouse)
    stream.catch_up()
    assert collect_rows(stream.read()) == [("Salt", 2020, 1, 10)]


def test_unordered_files_produce_same_alerts_after_failure(
    spark, land, sources_of, warehouse
):
    prices = make_edge_case_tables()["prices"]
    *_, data_dir = (land(str(part), prices=prices[part::3]) for part in range(3))
    with stopped_after(1):
        jobs.stream_price_jumps(spark, data_dir, warehouse=warehouse.path)
    for _ in range(2):
        alerts_df = jobs.stream_price_jumps(spark, data_dir, warehouse=warehouse.path)
        assert_matches_sql(
            alerts_df, "stream_price_jumps", sources_of(prices=prices).data_dir
        )
