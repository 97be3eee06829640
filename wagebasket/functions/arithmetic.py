"""Exact arithmetic on monetary amounts.

Operands are SQL expressions, usually column names, that evaluate to integers or decimals with a
scale of at most 2. A null operand or zero divisor yields null. Rounding is half away from zero.

For an unchanged value, an *index* is 100 and a *change* or *growth* is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, every, expr, try_divide, when


def rounded_quotient(dividend: str, divisor: str, scale: int) -> Column:
    """Return ``dividend / divisor`` correctly rounded to ``scale`` decimal places (at most 4)."""
    return expr(quotient_sql(dividend, divisor, scale))


def quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build the SQL expression for ``rounded_quotient``.

    Rounding the result of a decimal division would round twice. Instead, the quotient is truncated
    to ``scale + 1`` places, which is all that rounding depends on. Typical amounts use 64-bit
    integer division, several times faster than the decimal fallback needed for the largest ones.
    """
    if not 0 <= scale <= 4:
        raise ValueError(f"places must be between 0 and 4, not {scale}")
    numerator = f"({dividend})"
    denominator = f"({divisor})"
    quantum = f"1E-{scale + 1}BD"
    bigint_sql = (
        f"(try_cast({numerator} * {10 ** (scale + 3)}BD AS BIGINT)"
        f" div nullif(try_cast({denominator} * 100BD AS BIGINT), 0)) * {quantum}"
    )
    decimal_sql = (
        f"CAST(try_divide({numerator} - try_mod({numerator}, {denominator} * {quantum}), {denominator})"
        f" AS DECIMAL(36, {scale + 1}))"
    )
    return f"round(coalesce({bigint_sql}, {decimal_sql}), {scale})"


def rounded_mean(scale: int, total: str = "total", count: str = "n_values") -> Column:
    """Compute a mean price or wage from a sum and a count, as a decimal that fits in 64 bits."""
    return expr(mean_sql(scale, total, count))


def mean_sql(scale: int, total: str, count: str, in_cents: bool = True) -> str:
    """Build the SQL expression for ``rounded_mean``.

    If ``in_cents`` is false, the total may have any scale. It is truncated to ``scale + 1`` places
    first, which never changes the result.
    """
    if not in_cents:
        total = (
            f"CAST({total} - {total} % 1E-{scale + 1}BD AS DECIMAL(30, {scale + 1}))"
        )
    return f"CAST({quotient_sql(total, count, scale)} AS DECIMAL(18, {scale}))"


def shortest_decimal(number: str) -> str:
    """Build SQL for the shortest decimal string that round-trips to the same double or float.

    Java versions before 19 sometimes emit more digits than necessary, for example for 2e23.
    """
    candidates = (
        f"format_string('%.{precision}e', {number})" for precision in (14, 15, 16)
    )
    when_clauses = " ".join(
        f"WHEN double({text}) = {number} THEN {text}" for text in candidates
    )
    cast_sql = f"string({number})"
    return f"CASE WHEN nvl(length({cast_sql}), 0) < 17 THEN {cast_sql} {when_clauses} ELSE {cast_sql} END"


def percent_index(current: str, previous: str, scale: int) -> Column:
    """Return ``current`` as a percentage of ``previous``."""
    return rounded_quotient(f"100BD * ({current})", previous, scale)


def percent_change(current: str, previous: str, scale: int) -> Column:
    """Return the percentage change from ``previous`` to ``current``.

    This differs from the rounded index minus 100: for a decrease, ties round in opposite directions.
    """
    return percent_index(f"({current}) - ({previous})", previous, scale)


def safe_ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient as a double."""
    return expr(f"try_divide(double({dividend}), double({divisor}))")


def compare_ratio(current: str, previous: str, threshold: float = 1) -> Column:
    """Compare ``current / previous`` to ``threshold`` without dividing.

    Return -1 if the ratio is lower, 0 if it is equal and 1 if it is higher.
    """
    numerator = f"({current})"
    denominator = f"({previous})"
    scaled_threshold = (
        denominator if threshold == 1 else f"{threshold}BD * {denominator}"
    )
    return expr(
        f"(int({numerator} > {scaled_threshold}) - int({numerator} < {scaled_threshold}))"
        f" * CASE WHEN {denominator} > 0 THEN 1 WHEN {denominator} < 0 THEN -1 END"
    )


def mean_ratio(current: str, previous: str, rising_only: bool = False) -> Column:
    """Aggregate ratios into their unweighted mean, as an index with one decimal place.

    If ``rising_only`` is true, only ratios above 1 are included.

    Ratios are summed as decimals, so the result is independent of row order. The last two digits
    of the mean are rounded off first, so repeating decimals such as 4/3 and 5/3 can produce an
    exact rounding tie. Groups with a ratio of 1e12 or more are summed at a smaller scale to avoid
    overflow.
    """
    is_included = _is_counted(current, previous, rising_only)
    ratio = when(is_included, expr(f"try_divide({current}, {previous})"))
    fits_high_scale = F.abs(ratio) < 10**12
    n = count_if(is_included)
    high_scale_mean = F.round(
        try_divide(F.sum(when(fits_high_scale, ratio).cast("decimal(38, 18)")), n), 16
    )
    low_scale_mean = try_divide(F.sum(ratio.cast("decimal(38, 6)")), n)

    def to_index(mean: Column) -> Column:
        return (F.round(mean, 3) * 100).cast("decimal(28, 1)")

    return when(every(fits_high_scale), to_index(high_scale_mean)).otherwise(
        to_index(low_scale_mean)
    )


def count_ratios(current: str, previous: str, rising_only: bool = False) -> Column:
    """Count the ratios in each group that ``mean_ratio`` includes."""
    return count_if(_is_counted(current, previous, rising_only))


def _is_counted(current: str, previous: str, rising_only: bool) -> Column:
    comparison = compare_ratio(current, previous)
    return comparison > 0 if rising_only else comparison.isNotNull()
