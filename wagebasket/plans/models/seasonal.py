"""Seasonal adjustment, so that partially observed years are comparable with complete years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.dates import month_number, month_start
from wagebasket.operators.aggregates import mean_of_means
from wagebasket.operators.smoothing import decompose_seasonal
from wagebasket.plans.study.observations import get_named_observations


def seasonally_adjust_monthly(
    prices: DataFrame, categories: DataFrame, season_years: int = 6
) -> DataFrame:
    """Decompose each food's mean positive price per observed month into three factors.

    ``avg_price`` equals ``trend_price * seasonal_factor * remainder_factor``, and
    ``adjusted_price`` is ``avg_price`` with seasonality removed. The seasonal pattern may change
    over about ``season_years`` years, and the factor stays near 1 for foods with too few months to
    estimate it. Outliers such as data entry errors are absorbed by the remainder.
    """
    observations = get_named_observations(prices.filter("value > 0"), categories)
    with_month = observations.withColumn("month", month_number("date_from"))
    monthly_prices = mean_of_means(
        with_month, ["food_category", "month"], "value", "avg_price"
    )
    log_prices = monthly_prices.drop("total").selectExpr(
        "*", "ln(avg_price) AS log_price"
    )
    decomposed = decompose_seasonal(
        log_prices, ["food_category"], "month", "log_price", season_years
    )
    return decomposed.withColumn("month_start", month_start("month")).selectExpr(
        "food_category",
        "month_start",
        "n_values",
        "avg_price",
        "exp(trend) AS trend_price",
        "exp(season) AS seasonal_factor",
        "exp(log_price - trend - season) AS remainder_factor",
        "exp(log_price - season) AS adjusted_price",
    )


def seasonally_adjust_annual(monthly_prices: DataFrame) -> DataFrame:
    """Average the raw and adjusted prices from ``seasonally_adjust_monthly`` by food and year."""
    return monthly_prices.groupBy(
        "food_category", expr("year(month_start) AS year_id")
    ).agg(
        expr("count(*) AS n_months"),
        expr("avg(avg_price) AS avg_price"),
        expr("avg(adjusted_price) AS adjusted_price"),
    )
