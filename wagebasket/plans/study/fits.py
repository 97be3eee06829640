"""Regressions of wage and price growth on GDP growth, using ``build_growth_points`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from wagebasket.operators.regression import fit_linear_regression, with_fitted_values

FIT_KEYS = ("country", "response", "lag_years")


def unpivot_responses(points: DataFrame) -> DataFrame:
    """Unpivot wage and price growth into ``response`` and ``growth_pct``, two rows per point."""
    stack_expr = "stack(2, 'wages', double(wages_growth_pct), 'prices', double(price_growth_pct))"
    return points.selectExpr("*", f"{stack_expr} AS (response, growth_pct)").selectExpr(
        *FIT_KEYS, "year_id", "double(gdp_growth_pct) AS gdp_growth_pct", "growth_pct"
    )


def fit_gdp_regressions(points: DataFrame) -> DataFrame:
    """Fit a linear regression of ``growth_pct`` on GDP growth per country, response and lag."""
    return fit_linear_regression(
        unpivot_responses(points), "growth_pct", "gdp_growth_pct", FIT_KEYS
    )


def rank_gdp_fits(points: DataFrame) -> DataFrame:
    """Rank the results of ``fit_gdp_regressions`` by descending ``r2`` within each country.

    ``r2`` is compared at nine decimal places so that floating-point noise does not break ties.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.round("r2", 9).desc_nulls_last(), "lag_years", "response"
    )
    return fit_gdp_regressions(points).withColumn(
        "fit_rank", row_number().over(rank_window)
    )


def compare_fits(points: DataFrame) -> DataFrame:
    """Return the results of ``rank_gdp_fits`` sorted by country, best fit first."""
    return rank_gdp_fits(points).orderBy("country", "fit_rank")


def gdp_trend_line(points: DataFrame) -> DataFrame:
    """Return the observed and fitted values of each regression for plotting."""
    return with_fitted_values(
        unpivot_responses(points), "growth_pct", "gdp_growth_pct", FIT_KEYS
    )
