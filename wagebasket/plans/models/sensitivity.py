"""Sensitivity of individual industries and foods to the home country's GDP."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from wagebasket.functions.arithmetic import percent_index, safe_ratio
from wagebasket.operators.joins import join_lookup, shift_years
from wagebasket.operators.regression import fit_linear_regression, fit_two_regressors
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import with_prior_period
from wagebasket.operators.smoothing import fit_robust_regression
from wagebasket.plans.study.gdp import gdp_growth
from wagebasket.plans.study.pairs import filter_positive_wages, series_pairs, wage_pairs
from wagebasket.settings import GDP_LAGS, HOME_COUNTRY_PREFIX

# A residual sum of squares below this is a perfect fit, for which the F statistic is undefined.
PERFECT_FIT_TOLERANCE = 1e-6


def fit_series_sensitivity(
    panel: DataFrame,
    gdp: DataFrame,
    prefix: str = HOME_COUNTRY_PREFIX,
    lags: Sequence[int] = GDP_LAGS,
    min_years: int = 5,
) -> DataFrame:
    """Regress each series' growth, rounded as the study reports it, on GDP growth at each lag."""
    yoy_index = coalesce(
        percent_index("avg_wages", "py_avg_wages", 1),
        percent_index("avg_price", "py_avg_price", 2),
    )
    series_growth = series_pairs(panel).withColumn(
        "growth", (yoy_index - 100).cast("double")
    )
    points = _join_lagged_gdp(series_growth, gdp, prefix, lags)
    fits = fit_linear_regression(
        points, "growth", "gdp_growth_pct", ["kind", "name", "country", "lag_years"]
    )
    return fits.filter(f"n >= {min_years:d} AND slope IS NOT NULL")


def run_granger_test(
    wages: DataFrame,
    gdp: DataFrame,
    prefix: str = HOME_COUNTRY_PREFIX,
    min_years: int = 8,
) -> DataFrame:
    """Test whether GDP growth Granger-causes each industry's wage growth at a one-year lag."""
    wage_growth = wage_pairs(wages).select(
        "industry",
        "year_id",
        (percent_index("avg_wages", "py_avg_wages", 1) - 100).alias("growth"),
    )
    points = _join_lagged_gdp(
        with_prior_period(wage_growth, ["industry"], "year_id", ["growth"]),
        gdp,
        prefix,
        [1],
    )
    fits = fit_two_regressors(
        points, "growth", "py_growth", "gdp_growth_pct", ["industry", "country"]
    )
    is_testable = f"residual_squares >= {PERFECT_FIT_TOLERANCE}"
    return fits.filter(col("n") >= min_years).selectExpr(
        "industry",
        "country",
        "n",
        f"if({is_testable}, second_slope, NULL) AS gdp_coefficient",
        f"if({is_testable}, gained_squares * (n - 3) / residual_squares, NULL) AS f_statistic",
    )


def fit_robust_sensitivity(
    wages: DataFrame,
    gdp: DataFrame,
    prefix: str = HOME_COUNTRY_PREFIX,
    scale: float = 2,
    min_years: int = 8,
) -> DataFrame:
    """Regress each industry's wage growth on prior-year GDP growth.

    Residuals larger than ``scale`` are downweighted.
    """
    growth = safe_ratio("avg_wages", "py_avg_wages") * 100 - 100
    wage_growth = wage_pairs(filter_positive_wages(wages)).withColumn("growth", growth)
    points = _join_lagged_gdp(wage_growth, gdp, prefix, [1])
    keys = ["industry", "country"]
    return fit_robust_regression(
        points, "growth", "gdp_growth_pct", keys, "year_id", scale, min_years
    )


def _join_lagged_gdp(
    series: DataFrame, gdp: DataFrame, prefix: str, lags: Sequence[int]
) -> DataFrame:
    valid_gdp_growth = filter_not_null(
        gdp_growth(gdp, prefix), "gdp_growth_pct"
    ).selectExpr("country", "year_id", "double(gdp_growth_pct) AS gdp_growth_pct")
    return join_lookup(series, shift_years(valid_gdp_growth, lags), "year_id")
