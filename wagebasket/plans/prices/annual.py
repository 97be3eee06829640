"""Annual price analyses: top movers, compound growth and gap interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import safe_ratio
from wagebasket.operators.ranking import top_k_per_group
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import fill_gaps
from wagebasket.plans.study.pairs import filter_positive_prices
from wagebasket.plans.study.prices import compute_price_indexes


def find_top_movers_by_year(prices: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` lowest- and ``k`` highest-index foods per year, breaking ties by name."""
    stacked = filter_not_null(compute_price_indexes(prices), "y_y_koef_pct").selectExpr(
        "*",
        "stack(2, 'lowest', y_y_koef_pct, 'highest', -y_y_koef_pct) AS (direction, score)",
    )
    top_movers = top_k_per_group(
        stacked, ["year_id", "direction"], ["score", "food_category"], k
    )
    return top_movers.select(
        "year_id", "direction", "place", "food_category", "y_y_koef_pct"
    )


def compute_compound_growth(prices: DataFrame) -> DataFrame:
    """Compute each food's compound annual growth index between its first and last price."""
    endpoints = (
        filter_positive_prices(prices)
        .groupBy("food_category")
        .agg(
            expr("min(year_id) AS first_year"),
            expr("min_by(avg_price, year_id) AS first_price"),
            expr("max(year_id) AS last_year"),
            expr("max_by(avg_price, year_id) AS last_price"),
            expr("count(*) AS n_years"),
        )
        .filter("n_years > 1")
    )
    growth_factor = F.pow(
        safe_ratio("last_price", "first_price"), expr("1 / (last_year - first_year)")
    )
    return endpoints.withColumn("compound_index_pct", growth_factor * 100)


def interpolate_missing_years(prices: DataFrame) -> DataFrame:
    """Linearly interpolate missing prices between each food's first and last observed year."""
    observed = filter_not_null(prices, "food_category", "avg_price")
    return fill_gaps(observed, ["food_category"], "year_id", "avg_price")
