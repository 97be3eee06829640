"""Labels for the direction of a change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TrendLabels = tuple[str, str, str]


def classify_trend(
    current: str, previous: str, labels: TrendLabels = ("decline", "flat", "growth")
) -> Column:
    """Label a value as lower than, equal to or higher than the previous value.

    The last label is the fallback, so it also applies when either value is null.
    """
    decline, flat, growth = labels
    current_col = col(current)
    previous_col = col(previous)
    return (
        when(current_col < previous_col, decline)
        .when(current_col == previous_col, flat)
        .otherwise(growth)
    )
