"""Response of aggregate yearly wage and price growth to GDP, and GDP trend-cycle decomposition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wagebasket.operators.ordered import number_rows
from wagebasket.operators.regression import predict_leave_one_out
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import number_runs
from wagebasket.operators.smoothing import with_hp_trend
from wagebasket.plans.study.fits import FIT_KEYS, fit_gdp_regressions, unpivot_responses
from wagebasket.plans.study.gdp import deduplicate_gdp
from wagebasket.plans.study.growth import build_growth_points
from wagebasket.sources import materialize


def rank_all_country_fits(
    panel: DataFrame,
    gdp: DataFrame,
    lags: Sequence[int] = (0, 1, 2, 3),
    min_years: int = 5,
) -> DataFrame:
    """Regress domestic growth on every country's GDP growth at each lag, and rank the fits.

    ``r2`` is compared to six decimal places; ties are broken by shorter lag, then by country.
    """
    fits = fit_gdp_regressions(build_growth_points(panel, gdp, prefix="", lags=lags))
    valid_fits = materialize(fits.filter(f"n >= {min_years:d} AND slope IS NOT NULL"))
    sort_order = [F.round("r2", 6).desc(), "lag_years", "country"]
    return number_rows(valid_fits, ["response"], sort_order, "fit_rank")


def compare_growth_by_gdp_median(points: DataFrame) -> DataFrame:
    """Return mean wage and price growth for years with above-median GDP growth and for the rest.

    ``points`` is the output of ``build_growth_points``.
    """
    median = expr(
        "median(double(gdp_growth_pct)) OVER (PARTITION BY country, lag_years)"
    )
    return (
        filter_not_null(points, "gdp_growth_pct")
        .withColumn("strong_gdp", col("gdp_growth_pct") > median)
        .groupBy("country", "lag_years", "strong_gdp")
        .agg(
            expr("count(*) AS n_years"),
            expr("double(sum(wages_growth_pct)) / count(*) AS mean_wages_growth_pct"),
            expr("double(sum(price_growth_pct)) / count(*) AS mean_price_growth_pct"),
        )
    )


def cross_validate(points: DataFrame) -> DataFrame:
    """Return the leave-one-year-out RMSE of each GDP regression and of a mean-only baseline.

    A fit needs at least four rows from ``build_growth_points`` and three distinct GDP growth
    values, so that the regression is defined in every fold.
    """
    valid_points = filter_not_null(unpivot_responses(points), "gdp_growth_pct")
    return (
        predict_leave_one_out(
            valid_points, "growth_pct", "gdp_growth_pct", FIT_KEYS, "year_id"
        )
        .groupBy(*FIT_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("sqrt(avg(pow(growth_pct - line_of_others, 2))) AS model_rmse"),
            expr("sqrt(avg(pow(growth_pct - mean_of_others, 2))) AS baseline_rmse"),
            expr("count(DISTINCT gdp_growth_pct) AS n_different"),
        )
        .filter("n >= 4 AND n_different >= 3")
        .drop("n_different")
    )


def decompose_gdp_trend_cycle(
    gdp: DataFrame, stiffness: float = 100, min_years: int = 5
) -> DataFrame:
    """Apply the Hodrick-Prescott filter to log GDP over each run of consecutive years.

    A ``cycle_index`` of 100 means GDP is on trend.
    """
    levels = number_runs(deduplicate_gdp(gdp).filter("gdp > 0"), ["country"], "year")
    runs = levels.select(
        "country",
        F.min("year").over(Window.partitionBy("country", "run")).alias("run_start"),
        "year",
        "gdp",
        expr("ln(gdp) AS log_gdp"),
    )
    trends = with_hp_trend(
        runs, ["country", "run_start"], "year", "log_gdp", stiffness, min_years
    )
    return trends.selectExpr(
        "country",
        "year",
        "run_start",
        "gdp",
        "exp(trend) AS trend_gdp",
        "100 * exp(log_gdp - trend) AS cycle_index",
    )
