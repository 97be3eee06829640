"""Running totals, row numbers and lagged values for groups of any size.

A Spark window sorts each group in a single task. These operators range-partition the rows into
roughly equal slices, apply the window within each slice, and propagate one summary row per slice
across the boundaries. The slices are materialized to shared storage first, because the boundaries
are sampled and must be identical for every reader. Rows that tie on ``order`` stay in one slice,
so ``order`` should be close to unique.

Small groups from ``apply_with_skew_handling`` are ``prepartitioned`` and use a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from wagebasket.operators.series import prepartitioned_window
from wagebasket.sources.scratch import materialize

Order = Sequence[str | Column]

# Identifies one group's rows within one slice. Wrapping the group keys in a struct makes a regular
# equi-join null-safe, so the join can reuse the window's shuffle.
_PARTITION_COLUMNS = ["_slice", "_group"]


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    weight: str,
    prepartitioned: bool = False,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``."""
    if prepartitioned:
        return _with_totals(df, prepartitioned_window(by).orderBy(*order), weight)

    sliced = _slice(df, by, order)
    slice_totals = sliced.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum(weight).alias("_weight")
    )
    offsets = _with_totals(slice_totals, _across_slices_window(), "_weight").selectExpr(
        *_PARTITION_COLUMNS, "running_total - _weight AS _carried", "group_total"
    )
    local_totals = sliced.withColumn(
        "running_total",
        F.sum(weight).over(_cumulative_window(_within_slice_window(order))),
    )
    return (
        local_totals.join(offsets, _PARTITION_COLUMNS)
        .withColumn("running_total", expr("running_total + _carried"))
        .drop(*_PARTITION_COLUMNS, "_carried")
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Order, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = running_total(df.withColumn("_one", lit(1)), by, order, "_one")
    return numbered.select(*df.columns, col("running_total").alias(output_column))


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    output_column: str,
    prepartitioned: bool = False,
) -> DataFrame:
    """Add the previous row's value within each group, or null for the group's first row."""
    if prepartitioned:
        return df.withColumn(
            output_column, lag(value).over(prepartitioned_window(by).orderBy(*order))
        )

    sliced = _slice(df, by, order)
    slice_window = _within_slice_window(order)
    last_values = sliced.groupBy(*_PARTITION_COLUMNS).agg(
        max_by(value, struct(*order)).alias("_last")
    )
    boundary_values = last_values.withColumn(
        "_carried", lag("_last").over(_across_slices_window())
    ).drop("_last")
    lagged = sliced.withColumns(
        {
            "_before": lag(value).over(slice_window),
            "_opens": row_number().over(slice_window) == 1,
        }
    )
    joined = lagged.join(
        boundary_values.filter("_carried IS NOT NULL"), _PARTITION_COLUMNS, "left"
    )
    return joined.select(
        *df.columns, expr("if(_opens, _carried, _before)").alias(output_column)
    )


def _slice(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    sliced = df.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(sliced).withColumn("_group", struct(*by))


def _within_slice_window(order: Order) -> WindowSpec:
    return Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_totals(df: DataFrame, window: WindowSpec, weight: str) -> DataFrame:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(weight)
    return df.withColumns(
        {
            "running_total": total.over(_cumulative_window(window)),
            "group_total": total.over(unbounded_window),
        }
    )
