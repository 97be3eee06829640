"""Time series operators for tables with at most one row per key and integer period.

Each window partition holds one series, so its size is bounded by the number of calendar periods
regardless of the source data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wagebasket.functions.arithmetic import rounded_quotient
from wagebasket.operators.rows import filter_not_null


def series_window(keys: Sequence[str], period: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period``."""
    return Window.partitionBy(*keys).orderBy(period)


def prepartitioned_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-group window for rows that are already partitioned by ``keys``.

    Spark sorts on an eight-byte prefix of the first column before it compares whole rows. Names
    often share a prefix, so a hash of the keys goes first.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def lag_by_period(
    value: str, keys: Sequence[str], period: str, offset: int = 1
) -> Column:
    """Return the value exactly ``offset`` periods earlier, or null if that period is missing."""
    window = series_window(keys, period)
    if offset == 1:
        is_consecutive = lag(period).over(window) + 1 == col(period)
        return when(is_consecutive, lag(value).over(window))
    return first(value).over(window.rangeBetween(-offset, -offset))


def later(value: str, keys: Sequence[str], period: str) -> Column:
    """Return the value exactly one period later, or null if that period is missing."""
    window = series_window(keys, period)
    return when(lead(period).over(window) - 1 == col(period), lead(value).over(window))


def with_prior_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    values: Sequence[str],
    stored_by: Sequence[str] = (),
) -> DataFrame:
    """Add the values from exactly one period earlier as ``py_<value>`` columns.

    Drops the first period of each series, periods that follow a gap, and rows with null keys.
    Equivalent to an inner self-join, but with one scan and one shuffle.

    ``stored_by`` lists columns that identify the same series as ``keys`` but may contain nulls. If
    the table is bucketed by them, no shuffle is needed.
    """
    window = prepartitioned_window(stored_by or keys).orderBy(period)
    lag_columns = {
        f"py_{column}": lag(column).over(window) for column in (period, *values)
    }
    non_null_df = filter_not_null(df, *keys, period)
    lagged = (non_null_df if stored_by else non_null_df.repartition(*keys)).withColumns(
        lag_columns
    )
    return lagged.filter(f"py_{period} + 1 = {period}").drop(f"py_{period}")


def get_period_bounds(df: DataFrame, period: str) -> DataFrame:
    """Return one row with the ``first`` and ``last`` period of the whole table."""
    return df.agg(F.min(period).alias("first"), F.max(period).alias("last"))


def filter_boundary_periods(
    df: DataFrame, period: str, which: Literal["first", "last", "both"] = "both"
) -> DataFrame:
    """Keep rows in the whole table's first period, last period or both."""
    bounds = get_period_bounds(df, period)
    bound_names = ("first", "last") if which == "both" else (which,)
    return df.filter(
        col(period).isin([bounds.select(name).scalar() for name in bound_names])
    )


def number_runs(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Add ``run``, an ID for each run of consecutive periods in a series (gaps and islands)."""
    row_number = F.row_number().over(series_window(keys, period))
    return df.withColumn("run", col(period).cast("long") - row_number)


def find_gaps(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Return each range of missing periods within a series as ``gap_start`` and ``gap_end``."""
    lagged = df.withColumn("_before", lag(period).over(series_window(keys, period)))
    return lagged.filter(f"bigint({period}) - _before > 1").selectExpr(
        *keys, "_before + 1 AS gap_start", f"{period} - 1 AS gap_end"
    )


def fill_gaps(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Fill missing periods within each series by linear interpolation.

    ``value`` must be a non-null decimal column, and interpolated values are rounded to its scale.
    ``is_filled`` marks the added rows.
    """
    window = series_window(keys, period)
    data_type = df.schema[value].dataType
    segments = df.withColumns(
        {
            "_span": coalesce(lead(period).over(window) - col(period), lit(1)),
            "_next": coalesce(lead(value).over(window), value),
        }
    )
    interpolated = rounded_quotient(
        f"{value} * (_span - _step) + _next * _step", "_span", data_type.scale
    )
    return segments.selectExpr("*", "explode(sequence(0, _span - 1)) AS _step").select(
        *keys,
        expr(f"{period} + _step AS {period}"),
        interpolated.cast(data_type).alias(value),
        expr("_step > 0 AS is_filled"),
    )


def collect_histories(
    df: DataFrame, keys: Sequence[str], period: str, values: Sequence[str]
) -> DataFrame:
    """Return one row per series, with its periods and values in a sorted ``history`` array."""
    history = sort_array(collect_list(struct(period, *values)))
    return df.groupBy(*keys).agg(history.alias("history"))
