"""Real wages and purchasing power relative to food prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import (
    percent_change,
    percent_index,
    rounded_mean,
    rounded_quotient,
)
from wagebasket.functions.text import prefix_label
from wagebasket.operators.aggregates import mean_of_means, totals
from wagebasket.operators.joins import join_yearly
from wagebasket.operators.ranking import count_above
from wagebasket.operators.rows import filter_not_null, filter_prefix
from wagebasket.operators.series import collect_histories
from wagebasket.plans.study import growth
from wagebasket.plans.study.observations import HAS_PACK, with_price_year
from wagebasket.plans.study.pairs import filter_positive_wages, wage_pairs
from wagebasket.plans.study.prices import compute_price_indexes
from wagebasket.settings import GAP_THRESHOLD, STAPLES


def real_wage_growth(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute nominal and real percent wage growth per industry, deflated by the all-food index."""
    food_index = (
        growth.compute_price_growth_index(prices, modes=[False])
        .selectExpr("year_id", "y_y_price_pct AS food_index")
        .filter("food_index > 0")
    )
    rates = join_yearly(wage_pairs(filter_positive_wages(wages)), food_index).select(
        "industry",
        "year_id",
        "food_index",
        percent_change("avg_wages", "py_avg_wages", 2).alias("nominal_growth_pct"),
        percent_change("100 * avg_wages", "food_index * py_avg_wages", 2).alias(
            "real_growth_pct"
        ),
    )
    is_offset_by_inflation = "nominal_growth_pct > 0 AND real_growth_pct < 0"
    return rates.selectExpr("*", f"{is_offset_by_inflation} AS eaten_by_prices")


def chained_indexes(panel: DataFrame) -> DataFrame:
    """Chain the all-series indexes into wage, price and real wage levels (``base_year`` = 100).

    A year missing either index breaks the chain, and the next chain starts from a new base year.
    """
    yearly_indexes = growth.compute_yearly_indexes(panel, rising_only=False).filter(
        "y_y_wages_pct > 0 AND y_y_price_pct > 0"
    )
    # The indexes have one row per calendar year, so they fit in a single array.
    history = collect_histories(
        yearly_indexes, [], "year_id", ["y_y_wages_pct", "y_y_price_pct"]
    )
    is_in_chain = (
        "(other, i) -> i <= position AND now.year_id - other.year_id = position - i"
    )
    chains = history.selectExpr(
        "*", "posexplode(history) AS (position, now)"
    ).selectExpr("now.year_id", f"filter(history, {is_in_chain}) AS chain")
    compounding_args = "100D, (level, pct) -> level * pct / 100"
    return chains.selectExpr(
        "year_id",
        "year_id - size(chain) AS base_year",
        f"aggregate(chain.y_y_wages_pct, {compounding_args}) AS wage_level",
        f"aggregate(chain.y_y_price_pct, {compounding_args}) AS price_level",
        "100 * try_divide(wage_level, price_level) AS real_wage_level",
    )


def industry_purchasing_power(
    wages: DataFrame, prices: DataFrame, staples: Mapping[str, str] = STAPLES
) -> DataFrame:
    """Compute the packs of each staple an industry's wage buys at the mean price of its foods."""
    foods = filter_prefix(prices, "food_category", staples.values()).filter(
        "avg_price > 0"
    )
    labelled_foods = foods.withColumn("staple", prefix_label("food_category", staples))
    staple_prices = (
        totals(labelled_foods, ["year_id", "staple"], "avg_price")
        .withColumn("staple_price", rounded_mean(2))
        .select("year_id", "staple", "staple_price")
    )
    joined = filter_not_null(wages, "industry", "avg_wages").join(
        staple_prices, "year_id"
    )
    return joined.select(
        "industry",
        "year_id",
        "staple",
        "avg_wages",
        "staple_price",
        rounded_quotient("avg_wages", "staple_price", 2).alias("units_per_wage"),
    )


def unit_purchasing_power(
    wages: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the quantity of each food, in its own unit, that each year's mean wage buys.

    ``prices`` holds raw observations. Each price is normalised by the pack size of its category
    code, which handles foods whose codes have different pack sizes.
    """
    pack_sizes = categories.filter(f"name IS NOT NULL AND {HAS_PACK}").selectExpr(
        "code AS category_code", "name AS food_category", "price_value", "price_unit"
    )
    unit_prices = (
        totals(
            with_price_year(prices).filter("value > 0"), ["category_code", "year_id"]
        )
        .join(pack_sizes, "category_code")
        .groupBy("food_category", "price_unit", "year_id")
        .agg(expr("sum(total / price_value) / sum(n_values) AS unit_price"))
    )
    mean_wages = mean_of_means(wages, ["year_id"], "avg_wages", "mean_wage").filter(
        "n_values > 0"
    )
    return join_yearly(unit_prices, mean_wages).selectExpr(
        *unit_prices.columns, "try_divide(mean_wage, unit_price) AS quantity_per_wage"
    )


def find_foods_outpacing_wages(
    wages: DataFrame, prices: DataFrame, threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Count the foods whose price growth outpaced wage growth, per industry and year.

    A food counts if its index exceeds the wage index by more than ``threshold`` percentage points.
    """
    indexes = wage_pairs(wages).select(
        "industry",
        "year_id",
        percent_index("avg_wages", "py_avg_wages", 1).alias("y_y_wages_pct"),
    )
    cutoffs = filter_not_null(indexes, "y_y_wages_pct").selectExpr(
        "*", f"y_y_wages_pct + {threshold}BD AS y_y_koef_pct"
    )
    counts = count_above(
        cutoffs, compute_price_indexes(prices), ["year_id"], "y_y_koef_pct", "industry"
    )
    return counts.selectExpr(
        *indexes.columns, "n_population AS n_foods", "n_above AS n_outpacing"
    )
