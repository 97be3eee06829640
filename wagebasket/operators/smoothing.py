"""Per-series model fits that cannot be expressed as Spark aggregates.

Each series is collected into one row, whose size is bounded by the number of calendar periods.
Spark passes thousands of these rows to NumPy in each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, pandas_udf, size

from wagebasket.operators.series import collect_histories
from wagebasket.operators.solvers import (
    fit_robust_lines,
    fit_hp_trends,
    fit_trend_and_season,
)


def with_hp_trend(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    stiffness: float,
    min_periods: int = 1,
) -> DataFrame:
    """Add the Hodrick-Prescott ``trend`` of each contiguous series with at least ``min_periods``.

    The trend minimises the squared residuals from ``value_col`` (a double column) plus the
    smoothing parameter ``stiffness`` times the trend's squared second differences.
    """

    @pandas_udf("array<double>")
    def hp_trend_udf(series: pd.Series) -> pd.Series:
        return pd.Series(fit_hp_trends(list(series), stiffness))

    series_df = _collect_series_rows(df, keys, period_col).where(
        size("history") >= min_periods
    )
    smoothed = series_df.withColumn("trend", hp_trend_udf(f"history.{value_col}"))
    return _explode_periods(smoothed, keys, "trend")


def decompose_seasonal(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    value_col: str,
    season_years: int = 6,
) -> DataFrame:
    """Add the additive ``trend`` and ``season`` of each monthly series, which may have gaps.

    ``month_col`` is a sequential month index that is a multiple of 12 in January, and ``value_col``
    holds log values. The seasonal pattern can change over about ``season_years`` years.
    """

    @pandas_udf("trend array<double>, season array<double>")
    def decompose_udf(months: pd.Series, values: pd.Series) -> pd.DataFrame:
        components = [
            fit_trend_and_season(m, v, season_years) for m, v in zip(months, values)
        ]
        return pd.DataFrame(components, columns=["trend", "season"])

    series_df = _collect_series_rows(df, keys, month_col)
    decomposed = series_df.withColumn(
        "parts", decompose_udf(f"history.{month_col}", f"history.{value_col}")
    )
    return _explode_periods(decomposed.select("*", "parts.*"), keys, "trend", "season")


def fit_robust_regression(
    df: DataFrame,
    y: str,
    x: str,
    keys: Sequence[str],
    period_col: str,
    scale: float,
    min_periods: int = 2,
) -> DataFrame:
    """Return ``n``, ``slope`` and ``intercept`` per series, fitted with the pseudo-Huber loss.

    The loss is quadratic for residuals well below ``scale`` and linear well above it, so a single
    outlier cannot dominate the fit. Series with constant ``x`` are excluded.
    """

    @pandas_udf("slope double, intercept double")
    def robust_fit_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            fit_robust_lines(list(xs), list(ys), scale), columns=["slope", "intercept"]
        )

    points = df.selectExpr(
        *keys, period_col, f"double({x}) AS _x", f"double({y}) AS _y"
    )
    series_df = collect_histories(
        points.dropna(subset=["_x", "_y"]), keys, period_col, ["_x", "_y"]
    ).where(
        f"size(history) >= {min_periods:d} AND array_min(history._x) < array_max(history._x)"
    )
    fitted = series_df.withColumn("line", robust_fit_udf("history._x", "history._y"))
    return fitted.selectExpr(*keys, "bigint(size(history)) AS n", "line.*")


def _collect_series_rows(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*keys, period_col)]
    return collect_histories(df, keys, period_col, value_cols)


def _explode_periods(
    series_df: DataFrame, keys: Sequence[str], *array_cols: str
) -> DataFrame:
    exploded = series_df.select(*keys, inline(arrays_zip("history", *array_cols)))
    return exploded.select(*keys, "history.*", *array_cols)
