"""A computed lookup array of bounded size that column expressions can index directly.

Looking up every word with a join requires exploding the texts and aggregating them again. Holding
one copy of the array per task avoids both steps, so no words are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from wagebasket.llm.columns import bind
from wagebasket.llm.frames import unique_column_name, with_struct_fields
from wagebasket.sources.scratch import materialize

_SLOTS_PER_PAGE = 1024


@dataclass(frozen=True)
class SharedArray:
    """A numeric array stored as ``pages`` of consecutive ``values``. The caller bounds its size."""

    pages: DataFrame

    @classmethod
    def of(cls, values: DataFrame, size: int) -> SharedArray:
        """Build an array with each ``value`` at its zero-based ``slot``, filling gaps with 0."""
        slots = (
            values.sparkSession.range(size)
            .toDF("slot")
            .join(values, "slot", "left")
            .fillna(0)
        )
        page = expr(f"slot DIV {_SLOTS_PER_PAGE} AS page")
        return cls(
            materialize(
                slots.groupBy(page).agg(
                    _collect_ordered("value", "slot").alias("values")
                )
            )
        )

    def with_column(
        self, df: DataFrame, name: str, func: Callable[[Column], Column]
    ) -> DataFrame:
        """Add column ``name`` by applying ``func`` to the array, evaluated once per row."""
        array = self.pages.agg(flatten(_collect_ordered("values", "page")))
        temp_column = unique_column_name(df)
        # Subqueries are not allowed in higher-order functions, but the optimizer inlines a column
        # referenced only once, so the array is not copied into every row. The explode keeps other
        # computed columns out of that projection, where they would prevent the inlining.
        with_array = df.withColumn(temp_column, explode(lit([0]))).withColumn(
            temp_column, array.scalar()
        )
        computed = with_array.withColumn(temp_column, bind(col(temp_column), func))
        return with_struct_fields(computed, struct(col(temp_column).alias(name))).drop(
            temp_column
        )


def _collect_ordered(value_column: str, order_column: str) -> Column:
    return sort_array(collect_list(struct(order_column, value_column)))[value_column]
