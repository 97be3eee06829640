"""Test jobs against hand-computed results on small synthetic tables."""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np

from tests.comparing import assert_same_rows
from tests.tables import category, economy, industry, price, revision, wage
from tests.test_jobs import check_jobs

YEARS = range(2000, 2005)
MILL = [100, 90, 81, 81, 100]
SHOP = [100, 110, None, 120, 132]
MILK = [10, 12, 12, 15, 15]
SALT = [4, 2, None, 2.01, 4.02]
MEAN_WAGES = [100, 100, 81, 100.5, 116]

LOOKUPS = {
    "categories": [category(1, "Mléko", 0.5, "l"), category(2, "Salt")],
    "industries": [industry("A", "Mill"), industry("B", "Shop")],
}


def assert_results(
    subtests, sources, expected: dict[str, list], where: str = "true"
) -> None:
    def check_job(name, job):
        actual_df = job(sources.spark, sources.data_dir).filter(where)
        assert_same_rows(actual_df.collect(), expected[name], tolerance=1e-7)

    check_jobs(subtests, expected, check_job)


def test_five_year_series_with_tie_gap_and_null_wage(subtests, sources_of):
    payroll = [wage("A", *row) for row in zip(YEARS, MILL)]
    payroll += [wage("B", *row) for row in zip(YEARS, SHOP)]
    payroll += [wage("A", 2001, 10, kind=7310), wage("B", 2001, 30, kind=7310)]
    prices = [price(1, *row) for row in zip(YEARS, MILK)]
    prices += [price(2, year, value) for year, value in zip(YEARS, SALT) if value]
    price_indexes = {
        2001: [("Salt", 50.0), ("Mléko", 120.0)],
        2002: [("Mléko", 100.0)],
        2003: [("Mléko", 125.0)],
        2004: [("Mléko", 100.0), ("Salt", 200.0)],
    }
    levels = [
        (2001, 100, 85),
        (2002, 90, 85),
        (2003, 90, 106.25),
        (2004, 105.03, 159.375),
    ]
    expected = {
        "wage_trend_breadth": [
            (2001, 1, 0, 1, 0, False),
            (2002, 1, 0, 0, 1, False),
            (2003, 0, 1, 0, 1, False),
            (2004, 0, 0, 2, 0, True),
        ],
        "wage_decline_spells": [("Mill", 2001, 2002, 2, 100, 81, -19)],
        "wage_recovery": [
            ("Mill", 2001, 90, 100, 2004, 100, 3),
            ("Mill", 2002, 81, 90, 2004, 100, 2),
        ],
        "employment_weighted_wages": [(2001, 2, 40, 100, 105)],
        "wage_rank_changes": [
            ("Mill", 2000, 100, 1, 2, None),
            ("Shop", 2000, 100, 1, 2, None),
            ("Mill", 2001, 90, 2, 2, -1),
            ("Shop", 2001, 110, 1, 2, 0),
            ("Mill", 2002, 81, 1, 1, 1),
            ("Mill", 2003, 81, 2, 2, -1),
            ("Shop", 2003, 120, 1, 2, None),
            ("Mill", 2004, 100, 2, 2, 0),
            ("Shop", 2004, 132, 1, 2, 0),
        ],
        "real_wage_growth": [
            ("Mill", 2001, 85, -10, 5.88, False),
            ("Mill", 2002, 100, -10, -10, False),
            ("Mill", 2003, 125, 0, -20, False),
            ("Mill", 2004, 150, 23.46, -17.7, True),
            ("Shop", 2001, 85, 10, 29.41, False),
            ("Shop", 2004, 150, 10, -26.67, True),
        ],
        "chained_indexes": [(year, 2000, w, p, 100 * w / p) for year, w, p in levels],
        "industry_purchasing_power": [
            (name, year, "milk", mean_wage, milk_price, units)
            for name, wages, quantities in (
                ("Mill", MILL, [10, 7.5, 6.75, 5.4, 6.67]),
                ("Shop", SHOP, [10, 9.17, None, 8, 8.8]),
            )
            for year, mean_wage, milk_price, units in zip(
                YEARS, wages, MILK, quantities
            )
            if mean_wage
        ],
        "unit_purchasing_power": [
            (name, unit, year, value / pack_size, mean_wage * pack_size / value)
            for name, unit, pack_size, values in (
                ("Mléko", "l", 0.5, MILK),
                ("Salt", "kg", 1, SALT),
            )
            for year, value, mean_wage in zip(YEARS, values, MEAN_WAGES)
            if value
        ],
        "foods_outpacing_industry": [
            ("Mill", 2001, 90, 2, 1),
            ("Shop", 2001, 110, 2, 0),
            ("Mill", 2002, 90, 1, 0),
            ("Mill", 2003, 100, 1, 1),
            ("Mill", 2004, 123.5, 2, 1),
            ("Shop", 2004, 110, 2, 1),
        ],
        "price_movers_by_year": [
            (year, direction, rank, *food)
            for year, foods in price_indexes.items()
            for direction, ranked_foods in (("lowest", foods), ("highest", foods[::-1]))
            for rank, food in enumerate(ranked_foods, 1)
        ],
        "compound_price_growth": [
            ("Mléko", 2000, 10, 2004, 15, 5, 100 * 1.5**0.25),
            ("Salt", 2000, 4, 2004, 4.02, 4, 100 * 1.005**0.25),
        ],
        "price_gap_fill": [
            *(("Mléko", year, value, False) for year, value in zip(YEARS, MILK)),
            *(
                ("Salt", year, value or 2.01, not value)
                for year, value in zip(YEARS, SALT)
            ),
        ],
        "regional_price_changes": [
            ("Mléko", "R01", 2001, 12, 10, 120, "growth"),
            ("Mléko", "R01", 2002, 12, 12, 100, "flat"),
            ("Mléko", "R01", 2003, 15, 12, 125, "growth"),
            ("Mléko", "R01", 2004, 15, 15, 100, "flat"),
            ("Salt", "R01", 2001, 2, 4, 50, "decline"),
            ("Salt", "R01", 2004, 4.02, 2.01, 200, "growth"),
        ],
        "monthly_food_inflation": [
            (region, date(year, 6, 1), n, 100 * product ** (1 / n))
            for region in (None, "R01")
            for year, n, product in (
                (2001, 2, 0.6),
                (2002, 1, 1),
                (2003, 1, 1.25),
                (2004, 2, 2),
            )
        ],
        "common_years": [
            (2000, 2, 2, 2, True, True),
            (2001, 2, 4, 2, True, False),
            (2002, 1, 2, 2, True, False),
            (2003, 2, 2, 2, True, False),
            (2004, 2, 2, 2, True, True),
        ],
        "series_gaps": [
            ("food", "Salt", 2002, 2002, 1),
            ("industry", "Shop", 2002, 2002, 1),
        ],
        "slowest_rising_food": [
            ("single_year", "Salt", 2001, 50),
            ("mean_yearly", "Mléko", None, 111),
            ("cumulative", "Salt", None, 0.5),
        ],
        "purchasing_power_loose_match": [
            ("milk", "Mléko", 2000, 10, 10),
            ("milk", "Mléko", 2004, 15, 7.73),
        ],
        "study_answers": [
            (1, "declining industries", None, 1),
            (2, "Mléko", 2000, 10),
            (2, "Mléko", 2004, 7.73),
            (3, "Salt", None, 0.5),
            (4, "largest gap", 2004, 83.3),
        ],
    }
    assert_results(
        subtests, sources_of(prices=prices, payroll=payroll, **LOOKUPS), expected
    )


def test_raw_rows_with_duplicates_conflicts_and_revisions(subtests, sources_of):
    # The median is 10 and the median absolute deviation is 1, so 4 is on the outlier threshold.
    values = [4, 9, 9, 10, 10, 11, 11, 16.01]
    sources = sources_of(
        categories=[
            category(1, "Salt", 2.0),
            category(2, "Salt", None),
            category(3, "Tea"),
        ],
        industries=[industry("A", "Mill"), industry("B", "Mill")],
        prices=[
            price(1, 2020, value, price_id=price_id)
            for price_id, value in enumerate(values)
        ],
        payroll=[
            wage("A", 2019, 100, quarter=4, received="2020-01-31 23:59:59"),
            wage("B", 2019, 101, quarter=4, received="2020-02-01"),
            wage("A", 2020, 0, quarter=1, received="2021-01-05"),
            wage("A", 2020, 50, quarter=2, received="2021-01-05"),
            wage("A", 2020, 202, quarter=4, received="2021-01-05"),
        ],
        economies=[
            economy("Aland", 2020, 7, 1),
            economy("Aland", 2020, 5, 2),
            economy("Aland", 2021, None),
            *[economy("Bland", 2020, 9, 3)] * 2,
        ],
        countries=[
            {"country": "Aland", "continent": "Europe"},
            {"country": "Bland", "continent": "europe "},
        ],
        price_revisions=[
            revision(1, 7, "upsert", "2021-01-01", 3, 2020, 8),
            revision(2, 0, "delete", "2021-01-01"),
            revision(3, 1, "upsert", "2021-01-01", 1, 2020, 15),
        ],
    )
    expected = {
        "median_annual_prices": [("Salt", 2020, 8, 9, 10, 11)],
        "price_outliers": [(7, 1, 2020, 16.01, 10, 1)],
        "quarterly_wage_growth": [
            ("Mill", 2019, 4, 101, None, None),
            ("Mill", 2020, 1, 0, 0, None),
            ("Mill", 2020, 2, 50, None, None),
            ("Mill", 2020, 4, 202, None, 2),
        ],
        "wage_vintages": [
            ("Mill", 2019, date(2020, 1, 1), 1, 100, 1),
            ("Mill", 2019, date(2020, 2, 1), 2, 101, 0),
            ("Mill", 2020, date(2021, 1, 1), 3, 84, 0),
        ],
        "pooled_name_audit": [
            ("food", "Salt", 2, 1, 8, 2),
            ("industry", "Mill", 2, 2, 5, None),
        ],
        "gdp_one_row_per_year": [
            ("Aland", 2020, 5, 2, 2, True),
            ("Bland", 2020, 9, 3, 2, False),
        ],
        "european_gdp_table": [("Aland", 2020, 7), ("Aland", 2020, 5)],
        "revision_impact": [
            ("Salt", 2020, 10, 11, 8, 6, "changed"),
            ("Tea", 2020, None, 8, 0, 1, "added"),
        ],
        "food_packs": [("Salt", 2, "kg"), ("Tea", 1, "kg")],
    }
    assert_results(subtests, sources, expected)


def test_regressions_with_gdp_linear_wage_growth_and_constant_price_growth(
    subtests, sources_of
):
    def compound_growth(rates: list[int]) -> enumerate:
        levels = itertools.accumulate(
            rates, lambda acc, rate: acc * (1 + rate / 100), initial=1e6
        )
        return enumerate(levels, 2000)

    gdp_rates = [1, 3, 2, 5, 4, 7, 6, 9, 8, 10]
    wage_rates = [2 * rate + 1 for rate in gdp_rates]
    tables = {
        "economies": [economy("Czechia", *row) for row in compound_growth(gdp_rates)],
        "prices": [price(2, *row) for row in compound_growth([5] * 10)],
        **LOOKUPS,
    }
    expected_zero_lag = {
        "compare_fits_all_countries": [
            ("Czechia", "wages", 0, 10, 2, 1, 1, 1),
            ("Czechia", "prices", 0, 10, 0, 5, 1, 1),
        ],
        "gdp_boom_response": [
            ("Czechia", 0, False, 5, 7, 5),
            ("Czechia", 0, True, 5, 17, 5),
        ],
        "gdp_fit_cross_validation": [
            ("Czechia", "wages", 0, 10, 0, 10 / 9 * 33**0.5),
            ("Czechia", "prices", 0, 10, 0, 0),
        ],
        "series_gdp_sensitivity": [
            ("industry", "Mill", "Czechia", 0, 10, 2, 1, 1),
            ("food", "Salt", "Czechia", 0, 10, 0, 5, 1),
        ],
        "gdp_trend_line": [
            ("Czechia", response, 0, year, rate, growth, growth)
            for year, rate in enumerate(gdp_rates, 2001)
            for response, growth in (("wages", 2 * rate + 1), ("prices", 5))
        ],
    }
    sources = sources_of(
        payroll=[wage("A", *row) for row in compound_growth(wage_rates)], **tables
    )
    assert_results(subtests, sources, expected_zero_lag, where="lag_years = 0")

    noisy_rates = [4, 2, 7, 3, 9, 9, 12, 10, 20, 15]
    design_matrix = np.column_stack([np.ones(9), noisy_rates[:-1], gdp_rates[:-1]])
    (_, (rss_restricted,), *_), (coefficients, (rss_full,), *_) = (
        np.linalg.lstsq(design_matrix[:, :n], noisy_rates[1:]) for n in (2, 3)
    )
    expected_lead = [
        (
            "Mill",
            "Czechia",
            9,
            coefficients[2],
            (rss_restricted - rss_full) * 6 / rss_full,
        )
    ]
    sources = sources_of(
        payroll=[wage("A", *row) for row in compound_growth(noisy_rates)], **tables
    )
    assert_results(subtests, sources, {"gdp_lead_test": expected_lead})


def test_handles_extreme_years_and_ratios(subtests, sources_of):
    days_to_year_10000 = 2_932_897
    sources = sources_of(
        prices=[price(2, None, 3) | {"date_from": days_to_year_10000}],
        payroll=[wage("A", 10_000, 7)],
        economies=[economy("Aland", 2000, "0.01"), economy("Aland", 2001, 9 * 10**21)],
        **LOOKUPS,
    )
    panel = [
        ("Salt", 1, "kg", 3, 10_000, None, None),
        (None, None, None, None, 10_000, "Mill", 7),
    ]
    expected = {
        "annual_prices": [panel[0][:5]],
        "primary_table_build": panel,
        "panel_incremental_refresh": panel,
        "mean_gdp_index": [(2001, 9e25)],
    }
    assert_results(subtests, sources, expected)
