"""Calendar periods for dates and arrival timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def month_number(date: str) -> Column:
    """Return the number of months since January 1970, so a one-year lag is an offset of 12."""
    return expr(f"(year({date}) - 1970) * 12 + month({date}) - 1")


def month_start(epoch_month: str) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return expr(f"add_months(DATE '1970-01-01', {epoch_month})")


def week_start(timestamp: str) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return expr(f"date_sub(date({timestamp}), weekday(date({timestamp})))")
