"""Find the food with the slowest price growth using three metrics, each sorted ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import (
    percent_change,
    percent_index,
    rounded_quotient,
)
from wagebasket.operators.aggregates import totals
from wagebasket.operators.joins import join_endpoints
from wagebasket.operators.ranking import filter_extreme_rows
from wagebasket.operators.rows import sort_by_amount, union_with_label
from wagebasket.operators.series import filter_boundary_periods
from wagebasket.plans.study.pairs import price_pairs


def compute_price_indexes(panel: DataFrame) -> DataFrame:
    """Return each price as a percentage of the prior year's, to two decimal places, unsorted."""
    return price_pairs(panel).select(
        "food_category",
        expr("year_id - 1 AS prev_year_id"),
        "py_avg_price",
        "year_id",
        "avg_price",
        percent_index("avg_price", "py_avg_price", 2).alias("y_y_koef_pct"),
    )


def price_changes(panel: DataFrame) -> DataFrame:
    """Return the sorted year-over-year price indexes, where 100 means no change."""
    return sort_by_amount(
        compute_price_indexes(panel), "y_y_koef_pct", "food_category", "year_id"
    )


def mean_price_change(panel: DataFrame) -> DataFrame:
    """Return each food's mean year-over-year price index, where 100 means no change.

    The indexes are rounded to whole percent before averaging, and the mean is rounded likewise.
    """
    return sort_by_amount(compute_mean_indexes(panel), "avg_y_y_pct", "food_category")


def cumulative_price_change(panel: DataFrame) -> DataFrame:
    """Return each food's cumulative price change in percent, where 0 means no change.

    Compares the first and last year of the whole panel; foods missing from either are excluded.
    """
    return sort_by_amount(
        compute_total_changes(panel), "total_pct_change", "food_category"
    )


def slowest_rising_food(panel: DataFrame) -> DataFrame:
    """Return the foods with the lowest value for each metric, including ties."""
    metrics = {
        "single_year": compute_price_indexes(panel).withColumnRenamed(
            "y_y_koef_pct", "figure"
        ),
        "mean_yearly": compute_mean_indexes(panel).withColumnRenamed(
            "avg_y_y_pct", "figure"
        ),
        "cumulative": compute_total_changes(panel).withColumnRenamed(
            "total_pct_change", "figure"
        ),
    }
    lowest_by_metric = {
        metric: filter_extreme_rows(df, "figure") for metric, df in metrics.items()
    }
    return union_with_label(lowest_by_metric, "measure").select(
        "measure", "food_category", "year_id", "figure"
    )


def compute_mean_indexes(panel: DataFrame) -> DataFrame:
    """Return the rows of ``mean_price_change``, unsorted."""
    indexes = price_pairs(panel).withColumn(
        "index", percent_index("avg_price", "py_avg_price", 0)
    )
    return totals(indexes, ["food_category"], "index").select(
        "food_category", rounded_quotient("total", "n_values", 0).alias("avg_y_y_pct")
    )


def compute_total_changes(panel: DataFrame) -> DataFrame:
    """Return the rows of ``cumulative_price_change``, unsorted."""
    prices = panel.selectExpr(
        "food_category", "price_unit", "year_id AS year", "avg_price AS price"
    )
    first = filter_boundary_periods(prices, "year", "first")
    last = filter_boundary_periods(prices, "year", "last")
    return join_endpoints(first, last, ["food_category"]).select(
        "food_category",
        expr("first_price_unit AS price_unit"),
        "first_year",
        "first_price",
        "last_year",
        "last_price",
        percent_change("last_price", "first_price", 2).alias("total_pct_change"),
    )
