"""Analyse wage trends by industry and purchasing power for staple foods (milk and bread)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import compare_ratio, rounded_quotient
from wagebasket.functions.text import prefix_label
from wagebasket.functions.trends import TrendLabels, classify_trend
from wagebasket.operators.aggregates import mean_of_means
from wagebasket.operators.joins import join_yearly
from wagebasket.operators.rows import filter_prefix, sort_by_amount
from wagebasket.operators.series import filter_boundary_periods
from wagebasket.plans.study.pairs import wage_pairs
from wagebasket.settings import STAPLES, WAGE_TREND_LABELS


def wage_trends(panel: DataFrame, labels: TrendLabels = WAGE_TREND_LABELS) -> DataFrame:
    """Return each industry's year-over-year wage ratio and trend label, steepest decline first.

    The label compares the wages, not the rounded ratio, so a ratio of 1.000 can be a decline.
    """
    trends = wage_pairs(panel).select(
        "industry",
        "year_id",
        "avg_wages",
        expr("year_id - 1 AS prev_year_id"),
        "py_avg_wages",
        rounded_quotient("avg_wages", "py_avg_wages", 3).alias("y_y_koef"),
        classify_trend("avg_wages", "py_avg_wages", labels).alias("wage_trend"),
    )
    return sort_by_amount(trends, "y_y_koef", "industry", "year_id")


def wage_falls(panel: DataFrame) -> DataFrame:
    """Return the pairs of consecutive years whose unrounded wage ratio is below 1."""
    return wage_pairs(panel).filter(compare_ratio("avg_wages", "py_avg_wages") < 0)


def declining_industries(panel: DataFrame) -> DataFrame:
    """Return the industries whose wage declined in at least one year, sorted by name."""
    return wage_falls(panel).select("industry").distinct().orderBy("industry")


def purchasing_power(
    panel: DataFrame, staples: Mapping[str, str] = STAPLES, loose: bool = False
) -> DataFrame:
    """Return how many packs of each staple the mean wage buys in the panel's first and last year.

    ``cum_avg_wages`` is the unweighted mean of the industries' wages. Pack size is ignored.
    """
    boundary_rows = filter_boundary_periods(panel, "year_id")
    wages = mean_of_means(boundary_rows, ["year_id"], "avg_wages", "cum_avg_wages")
    staple_prices = filter_prefix(
        boundary_rows, "food_category", staples.values(), loose
    )
    return join_yearly(staple_prices, wages).select(
        "food_category",
        "avg_price",
        "price_unit",
        "year_id",
        "cum_avg_wages",
        rounded_quotient("total", "n_values * avg_price", 2).alias(
            "units_per_avg_wage"
        ),
    )


def purchasing_power_by_normalised_name(
    panel: DataFrame, staples: Mapping[str, str] = STAPLES
) -> DataFrame:
    """Return ``purchasing_power`` labelled by staple, ignoring case and accents in food names."""
    return purchasing_power(panel, staples, loose=True).select(
        prefix_label("food_category", staples, loose=True).alias("staple"),
        "food_category",
        "year_id",
        "avg_price",
        "units_per_avg_wage",
    )
