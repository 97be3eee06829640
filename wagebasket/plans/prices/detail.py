"""Analyses of raw price observations at a finer grain than food and year.

At this grain, pre-aggregating by code would barely reduce the row count. Names are therefore
joined first, and the rows are split into partitions of bounded size before aggregation.
All years are included, whether or not they have payroll data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import percent_index
from wagebasket.functions.trends import classify_trend
from wagebasket.operators.aggregates import period_mean
from wagebasket.operators.quantiles import exact_percentiles, count_values
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import with_prior_period
from wagebasket.operators.skew import apply_with_skew_handling
from wagebasket.plans.study.observations import get_named_observations

QUARTILES = {"p25": 25, "median_price": 50, "p75": 75}

_REGIONAL_COLUMNS = ("category_code", "region_code", "date_from", "value")


def compute_regional_changes(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the annual mean price and its year-on-year change for each food and region."""
    series_keys = ["food_category", "region_code"]

    def compute_means_with_prior_year(
        df: DataFrame, _is_partitioned: bool
    ) -> DataFrame:
        means = period_mean(df, series_keys, "year_id", "value", 2, "avg_price")
        return with_prior_period(
            means, series_keys, "year_id", ["avg_price"], stored_by=series_keys
        )

    regional_prices = filter_not_null(prices, "region_code").select(*_REGIONAL_COLUMNS)
    observations = get_named_observations(regional_prices, categories, reused=True)
    return apply_with_skew_handling(
        observations.select(*series_keys, "year_id", "value"),
        series_keys,
        compute_means_with_prior_year,
    ).withColumns(
        {
            "y_y_koef_pct": percent_index("avg_price", "py_avg_price", 2),
            "price_trend": classify_trend("avg_price", "py_avg_price"),
        }
    )


def compute_monthly_inflation(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute a monthly index as the geometric mean of the foods' year-on-year price ratios.

    A null ``region_code`` marks the national index, which includes all observations.
    """
    # Treat each calendar month as a separate annual series.
    series_keys = ["food_category", "area", "month_of_year"]

    def compute_means_with_prior_year(
        df: DataFrame, _is_partitioned: bool
    ) -> DataFrame:
        # The area key is empty at the national level and '/' plus the code for a region. A null
        # region yields a null key, which belongs to no series and never matches a prior year.
        area_prices = df.selectExpr(
            "*", "stack(2, '', concat('/', region_code)) AS area"
        )
        monthly_means = area_prices.groupBy(*series_keys, "year_id").agg(
            expr("avg(value) AS price")
        )
        return with_prior_period(
            monthly_means, series_keys, "year_id", ["price"], stored_by=series_keys
        )

    positive_prices = prices.filter("value > 0").select(*_REGIONAL_COLUMNS)
    observations = get_named_observations(
        positive_prices, categories, reused=True
    ).selectExpr(
        "food_category",
        "region_code",
        "year_id",
        "month(date_from) AS month_of_year",
        "double(value) AS value",
    )
    return (
        apply_with_skew_handling(
            observations,
            ["food_category", "month_of_year"],
            compute_means_with_prior_year,
        )
        .groupBy("area", "year_id", "month_of_year")
        .agg(expr("count(*) AS n_foods"), expr("avg(ln(price / py_price)) AS change"))
        .selectExpr(
            "if(area = '', NULL, substr(area, 2)) AS region_code",
            "make_date(year_id, month_of_year, 1) AS month_start",
            "n_foods",
            "100 * exp(change) AS y_y_price_pct",
        )
    )


def compute_annual_quartiles(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the exact price median and quartiles for each food and year."""
    group_keys = ["food_category", "year_id"]

    def compute_quartiles(df: DataFrame, is_partitioned: bool) -> DataFrame:
        value_counts = count_values(df, group_keys, "value", is_partitioned)
        return exact_percentiles(
            value_counts, group_keys, "value", QUARTILES, is_partitioned
        )

    projected_prices = prices.select("category_code", "date_from", "value")
    observations = get_named_observations(projected_prices, categories, reused=True)
    return apply_with_skew_handling(
        observations.select(*group_keys, "value"), group_keys, compute_quartiles
    )
