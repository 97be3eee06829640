"""Correctly rounded means of doubles and of decimals of any precision.

Summing doubles depends on row order, and summing high-precision decimals overflows. To avoid both,
each value is parsed into an integer significand and a base-10 exponent. Significands are summed
exactly per exponent in the JVM, with map-side aggregation. Only those few partial sums per group
are sent to Python, where they are combined with arbitrary-precision arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.types import DataType, DoubleType, FloatType

from wagebasket.functions.arithmetic import shortest_decimal
from wagebasket.functions.text import quoted

# High and low digits are summed separately, so each sum can take 10^18 rows without overflow.
_LOW_DIGITS = 19


def exact_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    scale: int,
    output_column: str,
    output_type: DataType,
) -> DataFrame:
    """Compute the mean per key, rounded to ``scale`` decimal places and cast to ``output_type``.

    Ties round away from zero. Doubles are read as their shortest decimal representation. Nulls are
    ignored, and an all-null group returns null. NaN and infinities propagate as in floating point.
    """
    value_sql = quoted(value_column)
    is_floating_point = isinstance(
        df.schema[value_column].dataType, DoubleType | FloatType
    )
    is_finite_sql = f"abs(double({value_sql})) < double('Infinity')"
    text_sql = (
        shortest_decimal(value_sql) if is_floating_point else f"string({value_sql})"
    )
    parsed = df.selectExpr(
        *map(quoted, keys),
        f"if({is_finite_sql}, NULL, double({value_sql})) AS _boundless",
        f"if({is_finite_sql}, upper({text_sql}), NULL) AS _text",
        "split_part(_text, 'E', 1) AS _mantissa",
        "lpad(translate(_mantissa, '-.', ''), 39, '0') AS _digits",
        "if(startswith(_text, '-'), '-', '') AS _sign",
        """nvl(try_cast(split_part(_text, 'E', 2) AS INT), 0)
           - length(split_part(_mantissa, '.', 2)) AS _power""",
    )
    sums_by_exponent = parsed.groupBy(*keys, "_power").agg(
        expr(
            f"sum(CAST(_sign || left(_digits, {39 - _LOW_DIGITS}) AS DECIMAL(28))) AS _high"
        ),
        expr(
            f"sum(CAST(_sign || right(_digits, {_LOW_DIGITS}) AS DECIMAL(28))) AS _low"
        ),
        expr("count(_text) AS _count"),
        expr("sum(_boundless) AS _boundless"),
    )

    def compute_rounded_mean(partial_sums: list[dict]) -> str | None:
        if not (count := sum(partial["_count"] for partial in partial_sums)):
            return None
        total = sum(
            (int(partial["_high"]) * 10**_LOW_DIGITS + int(partial["_low"]))
            * Fraction(10) ** (partial["_power"] + scale)
            for partial in partial_sums
            if partial["_count"]
        )
        unscaled = (2 * abs(total) + count) // (2 * count)
        return format(Decimal(f"{unscaled if total > 0 else -unscaled}E{-scale}"), "f")

    @arrow_udf("string")
    def rounded_mean_udf(groups: pa.Array) -> pa.Array:
        return pa.array(map(compute_rounded_mean, groups.to_pylist()), pa.string())

    sums_by_key = sums_by_exponent.groupBy(*keys).agg(
        expr("collect_list(struct(_power, _high, _low, _count)) AS _sums"),
        expr("string(sum(_boundless)) AS _boundless"),
    )
    mean = coalesce("_boundless", rounded_mean_udf("_sums"))
    return sums_by_key.select(*keys, mean.cast(output_type).alias(output_column))
