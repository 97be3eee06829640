"""Tests for the study on a small synthetic dataset with hand-calculated expected results."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.tables import category, economy, industry, price, wage, write_tables
from wagebasket.plans.study import fits, growth, jobs, prices, wages, workflow
from wagebasket.plans.study.gdp import build_gdp
from wagebasket.plans.study.panel import read_panel
from wagebasket.sources import Sources, materialize

YEARS = range(2006, 2011)
LABELS = ("decline", "flat", "growth")


def make_study_tables() -> dict[str, list[dict]]:
    """Build tables with 2006 rounding ties (bread, farming), no 2008 wine price and no 2009 wage growth."""
    prices_by_category = {
        1: [16, 18, 22, 20, 21],
        2: [14, 15, 18, 18, 18.9],
        3: [20, 19, 19.5, 20, 15],
    }
    wages_by_industry = {
        "A": [20000, 21000, 22000, 22000, 23100],
        "B": [30000, 33000, 34000, 33990, 33000],
    }
    czech_gdp = zip(range(2005, 2012), [1000, 1060, 1113, 1140, 1083, 1110, None])
    return {
        "categories": [
            category(1, "Chléb"),
            category(2, "Mléko", unit="l"),
            category(3, "Cukr"),
            category(4, "Víno", 0.75, "l"),
        ],
        "prices": [
            *(
                price(code, *point)
                for code, values in prices_by_category.items()
                for point in zip(YEARS, values)
            ),
            *(
                price(4, year, value)
                for year, value in ((2007, 90), (2009, 99), (2010, 100))
            ),
            price(1, 2005, 15),
            price(1, "2006-12-31", 16.01),
            price(1, 2007, None),
            price(9, 2006, 5),
        ],
        "industries": [industry("A", "Farming"), industry("B", "Mining")],
        "payroll": [
            *(
                wage(code, *point)
                for code, values in wages_by_industry.items()
                for point in zip(YEARS, values)
            ),
            wage("A", 2006, 20001),
            wage("A", 2011, 24000),
            wage("A", 2007, 500, kind=1),
            wage("A", 2007, 99999, basis=2),
            wage(None, 2007, 25000),
        ],
        "economies": [
            *(economy("Czech Republic", *point) for point in czech_gdp),
            economy("Czech Republic", 2008, 1140),
            economy("Austria", 2006, 2000),
            economy("Austria", 2007, 2050),
            economy("Japan", 2006, 5000),
        ],
    }


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return Sources(
        spark, write_tables(tmp_path_factory.mktemp("economy"), **make_study_tables())
    )


@pytest.fixture(scope="module")
def panel(sources):
    return materialize(read_panel(sources))


@pytest.fixture(scope="module")
def gdp(sources):
    return build_gdp(sources.economies)


def test_means_round_half_up_and_cover_only_common_years(panel):
    first_year_rows = collect_rows(panel.filter("year_id = 2006"))
    assert ("Chléb", 1.0, "kg", 16.01, 2006, None, None) in first_year_rows
    assert (None, None, None, None, 2006, "Farming", 20001) in first_year_rows
    assert {year for (year,) in collect_rows(panel, "year_id")} == set(YEARS)
    assert panel.count() == 28


def test_wage_trends_label_by_wage_and_sort_by_ratio(panel):
    assert collect_rows(
        wages.wage_trends(panel, LABELS), "industry", "y_y_koef", "wage_trend"
    ) == [
        ("Mining", 0.971, "decline"),
        ("Farming", 1.0, "flat"),
        ("Mining", 1.0, "decline"),
        ("Mining", 1.03, "growth"),
        ("Farming", 1.048, "growth"),
        ("Farming", 1.05, "growth"),
        ("Farming", 1.05, "growth"),
        ("Mining", 1.1, "growth"),
    ]
    assert collect_rows(wages.declining_industries(panel)) == [("Mining",)]


def test_purchasing_power_in_first_and_last_year(panel):
    assert_same_rows(
        wages.purchasing_power(panel).collect(),
        [
            ("Chléb", 16.01, "kg", 2006, 25000.5, 1561.56),
            ("Mléko", 14.0, "l", 2006, 25000.5, 1785.75),
            ("Chléb", 21.0, "kg", 2010, 28050.0, 1335.71),
            ("Mléko", 18.9, "l", 2010, 28050.0, 1484.13),
        ],
    )


def test_yearly_mean_and_cumulative_price_changes(panel):
    yearly_changes = collect_rows(
        prices.price_changes(panel), "food_category", "year_id", "y_y_koef_pct"
    )
    assert yearly_changes[:2] == [("Cukr", 2010, 75.0), ("Chléb", 2009, 90.91)]
    assert [row for row in yearly_changes if row[0] == "Víno"] == [
        ("Víno", 2010, 101.01)
    ]
    mean_changes = collect_rows(prices.mean_price_change(panel))
    assert mean_changes == [("Cukr", 94), ("Víno", 101), ("Chléb", 108), ("Mléko", 108)]
    total_changes = collect_rows(
        prices.cumulative_price_change(panel), "food_category", "total_pct_change"
    )
    assert total_changes == [("Cukr", -25.0), ("Chléb", 31.17), ("Mléko", 35.0)]


def test_gap_over_rising_series_excludes_year_without_wage_growth(panel):
    assert collect_rows(growth.price_wage_gap(panel)) == [
        (2010, 105.0, 103.7, -1.3),
        (2007, 107.5, 109.8, 2.3),
        (2008, 103.9, 115.0, 11.1),
    ]


def test_gap_over_all_series(panel):
    gaps = collect_rows(
        growth.price_wage_gap(panel, rising_only=False), "year_id", "y_y_w_p_diff_pct"
    )
    assert gaps == [(2010, -4.5), (2007, -2.6), (2009, -2.2), (2008, 11.1)]


@pytest.mark.parametrize(("threshold", "flagged"), [(10, True), (11.1, False)])
def test_gap_is_flagged_only_when_strictly_above_threshold(panel, threshold, flagged):
    flags = collect_rows(
        growth.flag_gaps_above_threshold(growth.compute_yearly_gaps(panel), threshold),
        "year_id",
        "exceeds",
    )
    assert flags == [(2007, False), (2008, flagged), (2010, False)]


@pytest.mark.parametrize(
    ("lag", "gdp_growth"), [(0, [5.0, 2.4, 2.5]), (1, [6.0, 5.0, -5.0])]
)
def test_growth_vs_gdp_with_and_without_lag(panel, gdp, lag, gdp_growth):
    wage_price_growth = [(2007, 7.5, 9.8), (2008, 3.9, 15.0), (2010, 5.0, 3.7)]
    assert collect_rows(growth.growth_vs_gdp(panel, gdp, lag=lag)) == [
        (*row, rate, "Czech Republic")
        for row, rate in zip(wage_price_growth, gdp_growth)
    ]


def test_fits_are_ranked_by_explained_variance(panel, gdp):
    assert_same_rows(
        fits.compare_fits(growth.build_growth_points(panel, gdp))
        .drop("country")
        .collect(),
        [
            ("wages", 0, 3, 1.2074, 1.4823, 0.9295, 1),
            ("prices", 1, 3, 0.7878, 7.9243, 0.7179, 2),
            ("wages", 1, 3, 0.0905, 5.2856, 0.0891, 3),
            ("prices", 0, 3, 0.0461, 9.3479, 0.0001, 4),
        ],
        tolerance=5e-5,
    )


def test_any_payroll_row_counts_toward_common_years(sources_of):
    tables = make_study_tables()
    tables["payroll"].append(wage("A", 2005, 500, kind=1))
    panel = materialize(read_panel(sources_of(**tables)))
    assert ("Chléb", 15.0, "kg", 2005, None, None) in collect_rows(
        wages.purchasing_power(panel)
    )
    total_changes = collect_rows(
        prices.cumulative_price_change(panel), "food_category", "total_pct_change"
    )
    assert total_changes == [("Chléb", 40.0)]


def test_categories_with_same_name_are_averaged_over_all_rows(sources_of):
    tables = make_study_tables()
    tables["categories"].append(category(5, "Chléb", 500, "g"))
    tables["prices"] += [price(5, 2007, 21), price(5, 2007, 21)]
    bread_df = read_panel(sources_of(**tables)).filter(
        "food_category = 'Chléb' AND year_id = 2007"
    )
    assert collect_rows(bread_df, "price_volume", "price_unit", "avg_price") == [
        (1.0, "kg", 20.0)
    ]


def test_null_price_and_wage_rows_are_deduplicated_per_year(sources_of):
    sources = sources_of(
        categories=[category(1, None, None, None)],
        industries=[industry("A", None)],
        prices=[price(1, 2006, None), price(1, 2007, 3)],
        payroll=[wage("A", 2006, None), wage("A", 2007, None)],
    )
    assert_same_rows(
        collect_rows(read_panel(sources), "year_id", "avg_price", "avg_wages"),
        [(2006, None, None), (2007, 3.0, None), (2007, None, None)],
    )


def test_food_and_industry_with_same_name_remain_separate_series(sources_of):
    sources = sources_of(
        categories=[category(1, "Salt")],
        industries=[industry("1", "Salt")],
        prices=[price(1, 2006, 10), price(1, 2007, 12)],
        payroll=[wage("1", 2006, 100), wage("1", 2007, 105)],
    )
    panel = materialize(read_panel(sources))
    assert panel.count() == 4
    assert collect_rows(growth.price_wage_gap(panel)) == [(2007, 105.0, 120.0, 15.0)]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("country_gdp_check", "country"),
        ("wage_trends", "y_y_koef"),
        ("declining_industries", "industry"),
        ("price_changes", "y_y_koef_pct"),
        ("mean_price_change", "avg_y_y_pct"),
        ("cumulative_price_change", "total_pct_change"),
    ],
)
def test_reports_are_sorted_ascending_with_nulls_first(spark, sample_dir, name, column):
    values = [row[column] for row in getattr(jobs, name)(spark, sample_dir).collect()]
    assert values == [None] * values.count(None) + sorted(
        v for v in values if v is not None
    )


def test_rerun_after_failure_overwrites_stale_results(
    spark, sources, awkward_dir, warehouse, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setitem(workflow.PANEL_ANALYSES, "price_changes", raise_interrupted)
        with pytest.raises(InterruptedError):
            workflow.run_study(Sources(spark, awkward_dir), warehouse)

    row_counts = dict(
        jobs.full_study_run(spark, sources.data_dir, warehouse=warehouse.path).collect()
    )
    assert row_counts == {
        "primary_table_build": 28,
        "secondary_table_build": 10,
        "country_gdp_check": 7,
        "wage_trends": 8,
        "declining_industries": 1,
        "purchasing_power": 4,
        "price_changes": 13,
        "mean_price_change": 4,
        "cumulative_price_change": 3,
        "price_wage_gap": 3,
        "growth_vs_gdp": 3,
        "growth_vs_lagged_gdp": 3,
    }
    assert spark.read.parquet(f"{warehouse.path}/primary").count() == 28
    assert spark.table(workflow.PRIMARY_VIEW).count() == 28
    assert spark.table(workflow.SECONDARY_VIEW).count() == 10

    (export_dir,) = warehouse.export("growth_vs_lagged_gdp").folders()
    (file,) = Path(export_dir).glob("*.csv")
    header, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
    assert header[3] == "py_gdp_growth_pct"
    assert rows[-1] == ["2010", "5.0", "3.7", "-5.0", "Czech Republic"]
