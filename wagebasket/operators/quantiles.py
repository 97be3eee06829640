"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory. These
operators instead find each value's position with a running total over the sorted values.
``prepartitioned`` is the small-group flag passed by ``skew.apply_with_skew_handling``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wagebasket.operators.joins import attach
from wagebasket.operators.ordered import running_total
from wagebasket.operators.series import prepartitioned_window
from wagebasket.sources.scratch import materialize


def count_values(
    df: DataFrame, keys: Sequence[str], value: str, prepartitioned: bool = False
) -> DataFrame:
    """Return each key's values with their frequency in ``copies``.

    Aggregating reduces a large group to its distinct values. Small, ``prepartitioned`` groups would
    barely shrink, so they skip the aggregation and each row gets a count of 1.
    """
    if prepartitioned:
        return df.selectExpr(*keys, value, "1L AS copies")
    return df.groupBy(*keys, value).agg(expr("count(*) AS copies"))


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    prepartitioned: bool = False,
) -> DataFrame:
    """Compute ``n_values`` and the named percentiles per key from non-null ``count_values`` output.

    With the sorted values at positions 0 to n - 1, percentile p is linearly interpolated at
    position p / 100 * (n - 1). Decimal values give exact decimal results.
    """
    cumulative = running_total(counts, keys, [value], "copies", prepartitioned)
    bounds = (
        bound.alias(name)
        for name, bound in _percentile_bound_aggregates(value, percentiles).items()
    )
    group_bounds = cumulative.groupBy(*keys).agg(
        expr("max(group_total) AS group_total"), *bounds
    )
    return group_bounds.selectExpr(
        *keys, "group_total AS n_values", *_interpolation_exprs(percentiles)
    )


def with_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    prepartitioned: bool = False,
) -> DataFrame:
    """Add each key's ``exact_percentiles`` to its rows in ``counts``."""
    if not prepartitioned:
        materialized = materialize(counts)
        return attach(
            materialized,
            exact_percentiles(materialized, keys, value, percentiles),
            keys,
        )
    window = prepartitioned_window(keys)
    bounds = {
        name: bound.over(window)
        for name, bound in _percentile_bound_aggregates(value, percentiles).items()
    }
    cumulative = running_total(
        counts, keys, [value], "copies", prepartitioned
    ).withColumns(bounds)
    return cumulative.selectExpr(
        *counts.columns, "group_total AS n_values", *_interpolation_exprs(percentiles)
    )


def _percentile_bound_aggregates(
    value: str, percentiles: Mapping[str, int]
) -> dict[str, Column]:
    """Build aggregates for the lower and upper interpolation bounds of each percentile."""
    first_position = "100 * (running_total - copies)"
    conditions = {}
    for name, percentile in percentiles.items():
        target_position = f"{percentile:d} * (group_total - 1)"
        conditions[f"_low_{name}"] = f"{first_position} <= {target_position}"
        conditions[f"_high_{name}"] = f"{first_position} < {target_position} + 100"
    return {
        name: expr(f"max(if({condition}, {value}, NULL))")
        for name, condition in conditions.items()
    }


def _interpolation_exprs(percentiles: Mapping[str, int]) -> Iterator[str]:
    for name, percentile in percentiles.items():
        fraction = f"tinyint({percentile:d} * (group_total - 1) % 100) * 0.01"
        yield f"_low_{name} + {fraction} * (_high_{name} - _low_{name}) AS {name}"
