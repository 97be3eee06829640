"""Mergeable mean aggregates and deduplication by key.

A mean is represented as a ``total`` and a count ``n_values`` until it is rounded. Both support
map-side partial aggregation, so even a skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct
from pyspark.sql.types import DecimalType, DoubleType, IntegralType, NumericType

from wagebasket.functions.arithmetic import rounded_quotient, safe_ratio
from wagebasket.operators.exact_means import exact_mean


def totals(
    df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute the sum (``total``) and count (``n_values``) of non-null values per key."""
    return df.groupBy(*keys).agg(
        F.sum(value_column).alias("total"), count(value_column).alias("n_values")
    )


def merge_totals(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Merge partial totals and counts by key, and compute any extra aggregates."""
    return df.groupBy(*keys).agg(
        expr("sum(total) AS total"), expr("sum(n_values) AS n_values"), *extra_aggs
    )


def sum_totals_by_name(
    facts: DataFrame, dimension: DataFrame, code_column: str, keys: Sequence[str]
) -> DataFrame:
    """Compute totals of ``value`` per name and key, combining codes that share a name.

    ``dimension`` must be unique on ``code_column``; its other columns make up the name. Facts with
    a null or unmatched code are dropped. ``lowest_code`` is the minimum code among a group's facts.

    Facts are pre-aggregated by code before the join. This avoids shuffling raw rows, prevents skew
    from a frequent code, and works even if ``dimension`` is too large to broadcast.
    """
    name_columns = [column for column in dimension.columns if column != code_column]
    joined = totals(facts, [code_column, *keys]).join(dimension, code_column)
    return merge_totals(
        joined, [*name_columns, *keys], F.min(code_column).alias("lowest_code")
    )


def period_mean(
    df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    value_column: str,
    scale: int,
    output_column: str,
) -> DataFrame:
    """Compute the correctly rounded mean per key and period, or null if all values are null.

    Floating-point input returns a double, and other numeric types return a decimal. Amounts in
    cents use a plain sum; everything else uses ``exact_mean``.
    """
    dtype = df.schema[value_column].dataType
    group_keys = [*keys, period_column]
    if not isinstance(dtype, NumericType):
        raise TypeError(f"{value_column} must be a number, not {dtype.simpleString()}")
    if isinstance(dtype, IntegralType):
        dtype = DecimalType(19, 0)
    if not isinstance(dtype, DecimalType):
        return exact_mean(
            df, group_keys, value_column, scale, output_column, DoubleType()
        )
    integer_digits = dtype.precision - dtype.scale + (scale < dtype.scale)
    output_type = DecimalType(min(integer_digits + scale, 38), scale)
    if dtype.scale > 2 or dtype.precision > 20 or scale > 4:
        return exact_mean(
            df, group_keys, value_column, scale, output_column, output_type
        )
    mean = rounded_quotient("total", "n_values", scale).cast(output_type)
    return totals(df, group_keys, value_column).select(
        *group_keys, mean.alias(output_column)
    )


def mean_of_means(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the unweighted, unrounded mean per key, with its exact total and count."""
    return totals(df, keys, value_column).withColumn(
        output_column, safe_ratio("total", "n_values")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), last: bool = False
) -> DataFrame:
    """Keep the first or last row per key, sorted by ``order_by`` with nulls first.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    agg_func = F.max if last else F.min
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tiebreakers)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)


def select_min_attributes(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Select the minimum attribute tuple per key, from a single row, with nulls sorting last."""
    sort_key = struct(
        *(field for name in attributes for field in (isnull(name), col(name)))
    )
    rows = df.select(*keys, *attributes, sort_key.alias("_order"))
    return deduplicate_by_key(rows, keys, ["_order"]).drop("_order")
