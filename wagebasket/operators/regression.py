"""Least-squares regression from aggregated moments, scaling to millions of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, nvl, try_divide
from pyspark.sql.types import DataType, DecimalType, IntegerType

from wagebasket.operators.joins import attach
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import series_window

# Two regressors are treated as collinear when 1 - R^2 between them is below this tolerance.
COLLINEARITY_TOLERANCE = 1e-13

# Decimal precision is capped at 38 digits, and a sum needs 10 more than its inputs.
_EXACT_PRODUCT_DIGITS = 28


def fit_linear_regression(
    df: DataFrame, y: str, x: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``n``, ``slope``, ``intercept`` and ``r2``.

    Rows with a null ``x`` or ``y`` are excluded. If ``x`` is constant, all three estimates are
    null; otherwise a constant ``y`` gives slope 0 and ``r2`` 1. Constant columns are detected by
    comparing min and max, because merged variances of equal values may not be exactly zero.
    """
    points = filter_not_null(df, y, x).selectExpr(
        "*", f"double({y}) AS _y", f"double({x}) AS _x"
    )
    moments = _aggregate(
        points,
        by,
        "count(*) AS n",
        "avg(_x) AS mean_x",
        "avg(_y) AS mean_y",
        "if(min(_x) < max(_x), var_pop(_x), NULL) AS xx",
        "if(min(_y) < max(_y), var_pop(_y), 0) AS yy",
        f"if(min(_y) < max(_y), {_covariance_sql(df, y, x)}, 0) AS xy",
    )
    return moments.withColumn("slope", try_divide("xy", "xx")).selectExpr(
        *by,
        "n",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "CASE WHEN slope IS NOT NULL THEN least(try_divide(slope * xy, yy), 1) END AS r2",
    )


def with_fitted_values(
    df: DataFrame, y: str, x: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``fitted``, the group's ``fit_linear_regression`` prediction at each row's ``x``."""
    coefficients = fit_linear_regression(df, y, x, by).selectExpr(
        *by, "slope AS _slope", "intercept AS _intercept"
    )
    return attach(df, coefficients, by).selectExpr(
        *df.columns, f"_intercept + _slope * {x} AS fitted"
    )


def fit_two_regressors(
    df: DataFrame, y: str, x1: str, x2: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x1`` and ``x2`` per group.

    Returns ``n``, ``intercept``, ``first_slope``, ``second_slope``, ``residual_squares`` (the
    residual sum of squares) and ``gained_squares`` (its reduction from adding ``x2``). All but
    ``n`` are null if the fit is not unique.
    """
    points = filter_not_null(df, y, x1, x2).selectExpr(
        *by, f"double({y}) AS _y", f"double({x1}) AS _a", f"double({x2}) AS _b"
    )
    moments = _aggregate(
        points,
        by,
        "count(*) AS n",
        *(f"avg(_{v}) AS mean_{v}" for v in "yab"),
        *(
            f"if(min(_{v}) < max(_{v}), nullif(var_pop(_{v}), 0), NULL) AS {v}_{v}"
            for v in "ab"
        ),
        *(f"covar_pop(_{v}, _{w}) AS {v}_{w}" for v, w in ("yy", "ay", "by", "ab")),
    )
    # Residual moments of x2 and y after partialling out x1.
    residual_moments = moments.selectExpr(
        "*",
        "b_b - a_b * a_b / a_a AS rest_b_b",
        "b_y - a_b * a_y / a_a AS rest_b_y",
        "y_y - a_y * a_y / a_a AS rest_y_y",
    )
    return residual_moments.selectExpr(
        *by,
        "n",
        f"if(rest_b_b > {COLLINEARITY_TOLERANCE} * b_b, rest_b_y / rest_b_b, NULL) AS second_slope",
        "(a_y - second_slope * a_b) / a_a AS first_slope",
        "mean_y - first_slope * mean_a - second_slope * mean_b AS intercept",
        "n * second_slope * rest_b_y AS gained_squares",
        "n * rest_y_y - gained_squares AS residual_squares",
    )


def predict_leave_one_out(
    df: DataFrame, y: str, x: str, keys: Sequence[str], period: str
) -> DataFrame:
    """Compute leave-one-out predictions for each point in a series.

    Adds ``line_of_others``, the least-squares prediction at ``x`` from the other points, and
    ``mean_of_others``, their mean ``y``. Merging the moments of the preceding and following rows
    stays accurate for outliers, whereas subtracting the point from the totals would lose precision.
    """
    window = series_window(keys, period)
    frames = {
        "1": window.rowsBetween(Window.unboundedPreceding, -1),
        "2": window.rowsBetween(1, Window.unboundedFollowing),
    }
    regr_args = f"double({y}), double({x})"
    moments = {
        f"_{moment}{suffix}": nvl(
            expr(f"regr_{moment}({regr_args})").over(frame), lit(0)
        )
        for suffix, frame in frames.items()
        for moment in ("count", "avgx", "avgy", "sxx", "sxy")
    }
    merged = df.withColumns(moments).selectExpr(
        "*",
        "nullif(_count1 + _count2, 0) AS _count",
        "(_count1 * _avgx1 + _count2 * _avgx2) / _count AS _avgx",
        "(_count1 * _avgy1 + _count2 * _avgy2) / _count AS _avgy",
        "(_avgx2 - _avgx1) * _count1 * _count2 / _count AS _apart",
        "_sxx1 + _sxx2 + _apart * (_avgx2 - _avgx1) AS _sxx",
        "_sxy1 + _sxy2 + _apart * (_avgy2 - _avgy1) AS _sxy",
    )
    return merged.selectExpr(
        *df.columns,
        f"_avgy + try_divide(_sxy, _sxx) * ({x} - _avgx) AS line_of_others",
        "_avgy AS mean_of_others",
    )


def _covariance_sql(df: DataFrame, y: str, x: str) -> str:
    """Build covariance SQL, using exact decimals where types allow to avoid cancellation error."""
    decimal_types = [_as_decimal(df.schema[column].dataType) for column in (y, x)]
    if (
        None in decimal_types
        or sum(data_type.precision for data_type in decimal_types)
        > _EXACT_PRODUCT_DIGITS
    ):
        return "covar_pop(_x, _y)"
    scaled_sum_of_products = f"try_multiply(count(*), try_sum(1BD * {x} * {y}))"
    product_of_sums = f"try_multiply(sum(1BD * {x}), sum(1BD * {y}))"
    exact_covariance = f"try_divide(double(try_subtract({scaled_sum_of_products}, {product_of_sums})), pow(count(*), 2))"
    return f"coalesce({exact_covariance}, covar_pop(_x, _y))"


def _as_decimal(data_type: DataType) -> DecimalType | None:
    """Return the decimal type for an int (year) or a decimal of scale <= 2 (money), else None."""
    if isinstance(data_type, IntegerType):
        return DecimalType(10, 0)
    return (
        data_type
        if isinstance(data_type, DecimalType) and data_type.scale <= 2
        else None
    )


def _aggregate(df: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(expr, aggregates))
