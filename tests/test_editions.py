"""Tests for publishing study editions from incremental feeds with revisions."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.stopping import stopped_after
from tests.tables import make_edge_case_tables, price, revision, wage
from tests.watching import corrupt_file, watched_shuffles
from wagebasket.crosscheck import corrected_answers_sql
from wagebasket.plans.study.workflow import compute_key_metrics, store_study_tables
from wagebasket.plans.upkeep.editions import CorrectedPanel, Editions, diff_results
from wagebasket.sources import Sources

FIRST_EDITION_TABLES = {
    "prices": [price(1, 2020, 10, price_id=1), price(1, 2021, 11, price_id=2)],
    "payroll": [wage("A", 2020, 100), wage("A", 2021, 90)],
}


@pytest.fixture
def editions(warehouse) -> Editions:
    return Editions(warehouse)


def collect_changes(editions: Editions, edition: int, analysis: str) -> list[tuple]:
    changes_df = editions.read(edition, "changes").filter(f"analysis = '{analysis}'")
    return collect_rows(changes_df, "change_kind", "old_figure", "new_figure")


def test_revisions_update_and_remove_results_but_preserve_prior_editions(
    spark, land, editions
):
    sources = Sources(spark, land("a", **FIRST_EDITION_TABLES))
    assert editions.publish(sources) == editions.publish(sources) == 1
    first_edition_rows = editions.read(1, "answers").collect()
    for file in Path(sources.data_dir).glob("*/a.parquet"):
        corrupt_file(file)

    land(
        "b",
        **FIRST_EDITION_TABLES,
        price_revisions=[revision(1, 2, "upsert", "2022-01-01", 1, 2021, 12)],
    )
    with stopped_after(1):
        editions.publish(sources)
    land("c", payroll=[wage("A", 2021, 130)] * 2)
    with stopped_after(3):
        editions.publish(sources)
    with stopped_after(0):
        editions.publish(sources)
    assert editions.numbers() == [1] and editions.publish(sources) == 2
    assert collect_changes(editions, 2, "price_changes") == [("changed", 110, 120)]
    assert collect_changes(editions, 2, "wage_trends") == [("changed", 0.9, 1.1)]
    assert collect_changes(editions, 2, "declining_industries") == [
        ("removed", None, None)
    ]

    # Deleting the only 2021 price makes that year non-comparable, so its wages are dropped too.
    land("d", price_revisions=[revision(2, 2, "delete", "2022-02-01")])
    assert editions.publish(sources) == 3
    assert collect_changes(editions, 3, "wage_trends") == [("removed", 1.1, None)]
    assert_same_rows(editions.read(1, "answers").collect(), first_edition_rows)


def test_explicit_edition_is_published_once_even_without_new_data(
    spark, land, editions
):
    sources = Sources(spark, land("a", **FIRST_EDITION_TABLES))
    assert [editions.publish(sources, edition=n) for n in (1, 3)] == [1, 3]
    land("b", prices=[price(1, 2021, 99)])
    assert editions.publish(sources, edition=3) == 3
    assert collect_rows(editions.history().select("edition").distinct()) == [(1,)]
    with pytest.raises(ValueError, match="after 3"):
        editions.publish(sources, edition=2)


def test_edition_matches_full_rebuild_for_out_of_order_data(
    spark, land, editions, awkward_dir
):
    tables = make_edge_case_tables()
    feeds = {
        feed: tables.pop(feed) for feed in ("prices", "payroll", "price_revisions")
    }
    land("lookups", **tables)
    for batch_id in (0, 1):
        data_dir = land(
            str(batch_id), **{feed: rows[batch_id::2] for feed, rows in feeds.items()}
        )
        editions.publish(Sources(spark, data_dir))
    _, expected = run_sql(corrected_answers_sql(), awkward_dir)
    assert_same_rows(editions.read(2, "answers").collect(), expected)


def test_prices_without_duplicates_or_revisions_are_not_shuffled(
    spark, land, warehouse
):
    prices = [price(1, 2020, 10, price_id=n) for n in range(4000)]
    revisions = [revision(1, 7, "upsert", "2022-01-01", 1, 2020, 4010)]
    feeds = {"prices": prices + prices[:3], "payroll": FIRST_EDITION_TABLES["payroll"]}
    data_dir = land("a [1] {50%}+", **feeds, price_revisions=revisions)
    panel = CorrectedPanel(Sources(spark, data_dir), warehouse)
    with watched_shuffles() as shuffle_row_counts:
        panel.catch_up()
    assert sum(shuffle_row_counts) < len(prices) / 4
    assert collect_rows(panel.read().filter("food_category = 'Salt'"), "avg_price") == [
        (11,)
    ]


def test_key_metrics_plan_has_no_global_sort(spark, land, warehouse):
    sources = Sources(spark, land("a", **FIRST_EDITION_TABLES))
    store_study_tables(sources, warehouse)
    plan = (
        compute_key_metrics(warehouse)._jdf.queryExecution().executedPlan().toString()
    )
    assert "rangepartitioning" not in plan


def test_diff_uses_null_safe_equality_for_keys_and_values(spark):
    def make_results_df(*metrics):
        rows = [(analysis, None, None, value) for analysis, value in metrics]
        schema = "analysis string, subject string, year_id int, figure int"
        return spark.createDataFrame(rows, schema)

    old_df = make_results_df(("a", None), ("b", None), ("c", 1))
    new_df = make_results_df(("a", None), ("b", 2), ("d", None))
    assert_same_rows(
        diff_results(old_df, new_df).drop("subject", "year_id").collect(),
        [
            ("b", "changed", None, 2),
            ("c", "removed", 1, None),
            ("d", "added", None, None),
        ],
    )
