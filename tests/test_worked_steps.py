"""Test every step against hand-computed results. All names and values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import collect_rows
from tests.tables import (
    category,
    economy,
    industry,
    price,
    revision,
    wage,
    write_tables,
)
from tests.test_jobs import list_package_jobs
from tests.test_worked_examples import assert_results
from wagebasket.plans.steps.jobs import wages_lowest_first
from wagebasket.sources import Sources

FELL, STOOD, GREW = "decline", "flat", "growth"
JUNE = {year: date(year, 6, 1) for year in range(1999, 2003)} | {None: None}

CATEGORIES = [
    (1, "Mléko", 1.0, "l"),
    (2, "Mléko", 0.5, "l"),
    (3, "Chléb", 1.0, "kg"),
    (4, "Salt", None, "kg"),
    (5, "Chléb malý", 1.0, "l"),
]
# ID -> (code, year, value, region). Covers a rounding tie, a zero, nulls and an unmatched code.
PRICES = {
    1: (1, 2000, 10, "R01"),
    2: (2, 2000, 10.01, "R01"),
    3: (1, 2001, 15, "R01"),
    4: (1, 2002, 15, None),
    5: (4, 2000, 0, "R01"),
    6: (4, 2001, 3, "R01"),
    7: (4, 2002, 2, "R01"),
    8: (3, 2002, None, "R01"),
    9: (9, 2001, 99, "R01"),
    10: (1, None, 7, "R01"),
    11: (1, 1999, 8, "R01"),
}
# ID -> (code, year, value, value type, basis). Only 2000 to 2002 overlap with the price data.
PAYROLL = {
    1: ("A", 2000, 99, 5958, 100),
    2: ("A", 2000, 100, 5958, 100),
    3: ("A", 2001, 120, 5958, 100),
    4: ("A", 2002, 110, 5958, 100),
    5: ("B", 2000, 100, 5958, 100),
    6: ("B", 2001, None, 5958, 100),
    7: ("B", 2002, 200, 5958, 100),
    8: ("A", 2001, 7, 7310, 100),
    9: ("A", 2001, 500, 5958, 250),
    10: ("A", 2003, 130, 5958, 100),
}
ECONOMIES = [
    ("Czechia", 1999, 100, 10),
    ("Czechia", 2000, 110, 0),
    ("Czechia", 2001, 99, 9),
    ("Czechia", 2002, None, 5),
    ("Peru", 1999, 50, None),
    ("Peru", 2000, 75, 25),
    ("Peru", 2002, 80, 20),
]
PRICE_ROWS = [price(*row, price_id=i) for i, row in PRICES.items()]

MILL = [(2000, "Mill", 100), (2001, "Mill", 120), (2002, "Mill", 110)]
SHOP = [(2000, "Shop", 100), (2001, "Shop", None), (2002, "Shop", 200)]
WAGE_ROWS = [(None, None, None, None, *row) for row in MILL + SHOP]
FOOD_ROWS = [
    ("Mléko", 1, "l", 10.01, 2000, None, None),
    ("Mléko", 1, "l", 15, 2001, None, None),
    ("Mléko", 1, "l", 15, 2002, None, None),
    ("Salt", None, "kg", 0, 2000, None, None),
    ("Salt", None, "kg", 3, 2001, None, None),
    ("Salt", None, "kg", 2, 2002, None, None),
    ("Chléb", 1, "kg", None, 2002, None, None),
]
DOMESTIC_GDP = [("Czechia", 1999, 100), ("Czechia", 2000, 110), ("Czechia", 2001, 99)]
CODE_PRICES = [
    *(
        (1, year, mean)
        for year, mean in {None: 7, 1999: 8, 2000: 10, 2001: 15, 2002: 15}.items()
    ),
    *((4, year, mean) for year, mean in {2000: 0, 2001: 3, 2002: 2}.items()),
    (2, 2000, 10.01),
    (3, 2002, None),
    (9, 2001, 99),
]
IDS_BY_NAME = {"Mléko": (1, 2, 3, 4, 10, 11), "Salt": (5, 6, 7), "Chléb": (8,)}

EXPECTED_BUILD_STEPS = {
    "source_rows": [tuple(row.values()) for row in PRICE_ROWS],
    "payroll_figures": [(*row[:2], *row[3:], row[2]) for row in PAYROLL.values()],
    "analysed_wage_figures": [(i, *PAYROLL[i][:3]) for i in (1, 2, 3, 4, 5, 6, 7, 10)],
    "comparable_payroll": [(i, *PAYROLL[i][1:3]) for i in range(1, 10)],
    "complete_prices": [
        (i, code, JUNE[year], value)
        for i, (code, year, value, _) in PRICES.items()
        if i not in (8, 10)
    ],
    "price_years": [(i, JUNE[year], year) for i, (_, year, _, _) in PRICES.items()],
    "priced_code_years": [row[:2] for row in CODE_PRICES],
    "prices_with_names": [
        (i, name, JUNE[PRICES[i][1]], PRICES[i][2])
        for name, ids in IDS_BY_NAME.items()
        for i in ids
    ],
    "code_prices": CODE_PRICES,
    "unit_prices": [
        *(
            ("Mléko", "l", *mean)
            for mean in ((1999, 8), (2000, 15.01), (2001, 15), (2002, 15))
        ),
        ("Chléb", "kg", 2002, None),
    ],
    "food_packs": [row[1:] for row in CATEGORIES[1:]],
    "mentioned_code_regions": [
        *((code, "R01") for code in (1, 2, 3, 4, 9)),
        (1, None),
        (5, None),
    ],
    "stored_annual_wages": MILL + SHOP,
    "padded_wage_rows": WAGE_ROWS,
    "primary_rows": FOOD_ROWS + WAGE_ROWS,
    "primary_view_rows": FOOD_ROWS + WAGE_ROWS,
    "secondary_rows": [
        *DOMESTIC_GDP,
        ("Peru", 1999, 50),
        ("Peru", 2000, 75),
        ("Peru", 2002, 80),
    ],
    "country_gdp_rows": DOMESTIC_GDP,
}
EXPECTED_LEVELS = {
    "staple_prices": [
        ("Mléko", 2000, 10.01),
        ("Mléko", 2001, 15),
        ("Mléko", 2002, 15),
        ("Chléb", 2002, None),
    ],
    "staples_in_whole_units": [(1, "Mléko", 1, "l"), (3, "Chléb", 1, "kg")],
    "comparable_period": [(2000, 2002)],
    "end_year_wages": MILL[::2] + SHOP[::2],
    "first_and_last_wages": [
        ("Mill", 2000, 100, 2002, 110),
        ("Shop", 2000, 100, 2002, 200),
    ],
    "mean_wages": [(2000, 2, 100), (2001, 1, 120), (2002, 2, 155)],
    "relative_wages": [
        ("Mill", 2000, 1),
        ("Shop", 2000, 1),
        ("Mill", 2001, 1),
        ("Shop", 2001, None),
        ("Mill", 2002, 110 / 155),
        ("Shop", 2002, 200 / 155),
    ],
    "wages_lowest_first": [SHOP[1], MILL[0], SHOP[0], MILL[2], MILL[1], SHOP[2]],
    "best_paid_industries": [MILL[0], SHOP[0], MILL[1], SHOP[2]],
    "latest_gdp": [("Czechia", 2001, 99), ("Peru", 2002, 80)],
    "gdp_per_head": [
        (*row[:2], per_capita)
        for row, per_capita in zip(ECONOMIES, [10, None, 11, None, None, 3, 4])
    ],
}
EXPECTED_CHANGES = {
    "consecutive_prices": [
        ("Mléko", 2001, 15, 10.01),
        ("Mléko", 2002, 15, 15),
        ("Salt", 2001, 3, 0),
        ("Salt", 2002, 2, 3),
    ],
    "price_directions": [
        ("Mléko", 2001, GREW),
        ("Mléko", 2002, STOOD),
        ("Salt", 2001, GREW),
        ("Salt", 2002, FELL),
    ],
    "rounded_price_ratios": [
        ("Mléko", 2001, 1, 1.5, 1.5, 1.499, 1.4985),
        ("Mléko", 2002, 1, 1, 1, 1, 1),
        ("Salt", 2001, None, None, None, None, None),
        ("Salt", 2002, 1, 0.7, 0.67, 0.667, 0.6667),
    ],
    "exported_mean_price_changes": [("Mléko", 125), ("Salt", 67)],
    "wage_rises": [("Mill", 2001, 120, 100)],
    "wage_falls": [("Mill", 2002, 110, 120)],
    "gdp_changes": [
        ("Czechia", 2000, 110, 10, None),
        ("Czechia", 2001, 90, -10, -20),
        ("Peru", 2000, 150, 50, None),
    ],
    "mean_gdp_index": [(2000, 130), (2001, 90)],
    "yearly_overview": [(2001, 120, 120, 149.9)],
    "gdp_and_next_wages": [("Czechia", 2001, 10, 120), ("Peru", 2001, 50, 120)],
    "wage_slopes": [("Mill", 3, 5, -9895, 0.25), ("Shop", 2, 50, -99900, 1)],
    "wages_against_trend": [
        (*row, fitted)
        for row, fitted in zip(MILL + SHOP, [105, 110, 115, 100, 150, 200])
    ],
}
EXPECTED = EXPECTED_BUILD_STEPS | EXPECTED_LEVELS | EXPECTED_CHANGES


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("steps"),
        categories=[category(*row) for row in CATEGORIES],
        prices=PRICE_ROWS,
        industries=[industry("A", "Mill"), industry("B", "Shop")],
        payroll=[
            wage(*row[:3], 1, *row[3:]) | {"payroll_id": i}
            for i, row in PAYROLL.items()
        ],
        economies=[economy(*row) for row in ECONOMIES],
        price_revisions=[
            revision(code, 1, "upsert", "2016-01-01", code) for code in (1, 5)
        ],
    )
    return Sources(spark, data_dir)


def test_every_step_returns_expected_rows(subtests, sources):
    assert sorted(EXPECTED) == sorted(list_package_jobs("wagebasket.plans.steps"))
    assert_results(subtests, sources, EXPECTED)


def test_wages_sort_nulls_first_and_break_ties_by_name(spark, sources):
    assert (
        collect_rows(wages_lowest_first(spark, sources.data_dir))
        == EXPECTED["wages_lowest_first"]
    )
