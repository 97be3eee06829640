"""Extract time series from the panel and pair each year with the prior year.

These functions accept the panel, or just annual prices or wages if they need no other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagebasket.operators.series import with_prior_period

# The columns by which a stored panel may be bucketed.
SERIES_KEYS = ("food_category", "industry")


def filter_positive_prices(panel: DataFrame) -> DataFrame:
    """Return the positive annual prices of named foods, for use in ratios and logarithms."""
    positive_prices = panel.filter("food_category IS NOT NULL AND avg_price > 0")
    return positive_prices.select("food_category", "year_id", "avg_price")


def filter_positive_wages(panel: DataFrame) -> DataFrame:
    """Return the positive annual wages of named industries."""
    positive_wages = panel.filter("industry IS NOT NULL AND avg_wages > 0")
    return positive_wages.select("industry", "year_id", "avg_wages")


def price_pairs(panel: DataFrame) -> DataFrame:
    """Pair each food's ``avg_price`` with ``py_avg_price`` from exactly one year earlier."""
    return _pair_with_prior_year(panel, "food_category", "avg_price")


def wage_pairs(panel: DataFrame) -> DataFrame:
    """Pair each industry's ``avg_wages`` with ``py_avg_wages`` from exactly one year earlier."""
    return _pair_with_prior_year(panel, "industry", "avg_wages")


def select_named_series(panel: DataFrame, *extra_cols: str) -> DataFrame:
    """Return panel rows with a non-null name, keyed by ``kind`` (food or industry) and ``name``."""
    return panel.selectExpr(
        "if(industry IS NULL, 'food', 'industry') AS kind",
        "coalesce(food_category, industry) AS name",
        "year_id",
        "avg_price",
        "avg_wages",
        *extra_cols,
    ).filter("name IS NOT NULL")


def series_pairs(panel: DataFrame) -> DataFrame:
    """Return year-over-year price and wage pairs in a single pass over the panel."""
    paired = with_prior_period(
        panel, [], "year_id", ["avg_price", "avg_wages"], SERIES_KEYS
    )
    return select_named_series(paired, "py_avg_price", "py_avg_wages")


def _pair_with_prior_year(panel: DataFrame, key_col: str, value_col: str) -> DataFrame:
    bucket_cols = SERIES_KEYS if set(SERIES_KEYS) <= set(panel.columns) else ()
    paired = with_prior_period(panel, [key_col], "year_id", [value_col], bucket_cols)
    return paired.select(key_col, "year_id", value_col, f"py_{value_col}")
