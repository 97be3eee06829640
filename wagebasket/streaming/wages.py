"""Streaming results computed from the payroll feed, alone or combined with prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from wagebasket.functions.arithmetic import rounded_mean, rounded_quotient
from wagebasket.functions.text import prefix_label
from wagebasket.operators.joins import join_lookup
from wagebasket.operators.rows import (
    filter_not_null,
    filter_prefix,
    stack,
    union_with_label,
)
from wagebasket.plans.study.observations import (
    with_price_year,
    filter_named_industries,
    filter_reported_wages,
)
from wagebasket.plans.upkeep.refresh import IncrementalPanel
from wagebasket.settings import STAPLES
from wagebasket.sources import Sources, Warehouse, materialize, values_in
from wagebasket.streaming.live import LiveResult

_QUARTER_TOTAL_COLUMNS = ("price_total", "n_prices", "wage_total", "n_wages")


class LivePanel(IncrementalPanel):
    """Maintain the primary table by applying each batch of the two feeds as an incremental load."""

    name = "live_primary"


class LiveWageDeclines(LiveResult):
    """Track year-over-year declines in each industry's mean wage, based on the data so far.

    Each wage updates the aggregation state of its own year and, as the prior-year wage, that of
    the next. A batch therefore emits only the comparisons it affects, each with both years' means.
    """

    name = "live_wage_declines"
    feeds = ("payroll",)
    output_mode = "update"

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        schema = (
            "industry string, year_id int, avg_wages decimal(18,0), py_avg_wages decimal(18,0),"
            " y_y_koef decimal(21,3), is_listed boolean"
        )
        self.table = self._table("rows", schema, divided_by="year_id")

    def stream(self, payroll: DataFrame) -> DataFrame:
        industries_df = filter_named_industries(self.sources.industries)
        wages_df = join_lookup(
            filter_reported_wages(payroll), industries_df, "industry_branch_code"
        )
        stacked_df = wages_df.selectExpr(
            "industry",
            """stack(2, year_id, value, NULL, try_add(year_id, 1), NULL, value)
               AS (year_id, wage, earlier_wage)""",
        )
        return (
            filter_not_null(stacked_df, "year_id")
            .groupBy("industry", "year_id")
            .agg(
                rounded_mean(0, "sum(wage)", "count(wage)").alias("avg_wages"),
                rounded_mean(0, "sum(earlier_wage)", "count(earlier_wage)").alias(
                    "py_avg_wages"
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its streaming state. This must happen once, even on replay.
        updates_df = materialize(batch_df)
        stored_df = self.table.latest(values_in(updates_df), batch_id)
        merged_df = (
            union_with_label({False: stored_df, True: updates_df}, "is_new")
            .groupBy("industry", "year_id")
            .agg(
                expr("max_by(avg_wages, is_new) AS avg_wages"),
                expr("max_by(py_avg_wages, is_new) AS py_avg_wages"),
            )
        )
        comparison_columns = {
            "y_y_koef": rounded_quotient("avg_wages", "py_avg_wages", 3),
            "is_listed": expr("py_avg_wages > 0 AND avg_wages < py_avg_wages"),
        }
        self.table.add(merged_df.withColumns(comparison_columns), batch_id)

    def read(self) -> DataFrame:
        return self.table.latest().filter("is_listed").drop("is_listed")


class LivePurchasingPower(LiveResult):
    """Track how many units of each staple the mean wage buys, by quarter.

    Both feeds update the same stored row for each staple and quarter, which avoids a stream-stream
    join. A quarter appears in the output once it has both a price and a wage.
    """

    name = "live_purchasing_power"
    feeds = ("prices", "payroll")

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        staples: Mapping[str, str] = STAPLES,
    ) -> None:
        super().__init__(sources, warehouse)
        self.staples = staples
        schema = (
            "staple string, year_id int, quarter_id int, avg_price decimal(18,2),"
            " avg_wages decimal(18,0), units_per_avg_wage decimal(22,2),"
            " price_total decimal(38,2), n_prices bigint, wage_total decimal(38,2), n_wages bigint"
        )
        self.table = self._table("rows", schema)

    def stream(self, prices: DataFrame, payroll: DataFrame) -> DataFrame:
        feeds = {
            False: with_price_year(prices).selectExpr(
                "category_code", "year_id", "quarter(date_from) AS quarter_id", "value"
            ),
            True: filter_reported_wages(payroll).selectExpr(
                "year_id", "payroll_quarter AS quarter_id", "value"
            ),
        }
        return union_with_label(feeds, "is_wage").filter(
            "value > 0 AND quarter_id IN (1, 2, 3, 4)"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quarterly_df = (
            stack(self.table.latest(before=batch_id), self._added_totals(batch_df))
            .groupBy("staple", "year_id", "quarter_id")
            .agg(
                *(
                    expr(f"sum({column}) AS {column}")
                    for column in _QUARTER_TOTAL_COLUMNS
                )
            )
            .withColumn("avg_price", rounded_mean(2, "price_total", "n_prices"))
            .withColumn("avg_wages", rounded_mean(0, "wage_total", "n_wages"))
            .withColumn(
                "units_per_avg_wage", rounded_quotient("avg_wages", "avg_price", 2)
            )
        )
        self.table.add(quarterly_df, batch_id)

    def read(self) -> DataFrame:
        return filter_not_null(self.table.latest(), "avg_price", "avg_wages").drop(
            *_QUARTER_TOTAL_COLUMNS
        )

    def _added_totals(self, batch_df: DataFrame) -> DataFrame:
        """Return increments to the totals: prices apply to their own staple, wages to every staple."""
        staple_codes_df = filter_prefix(
            self.sources.categories, "name", self.staples.values()
        ).select(
            expr("code AS category_code"),
            prefix_label("name", self.staples).alias("staple"),
        )
        prices_df = join_lookup(
            batch_df.filter("NOT is_wage"), staple_codes_df, "category_code"
        )
        wages_df = batch_df.filter("is_wage").withColumn(
            "staple", explode(lit(list(self.staples)))
        )
        return stack(
            prices_df.selectExpr("*", "value AS price_total", "1L AS n_prices"),
            wages_df.selectExpr("*", "value AS wage_total", "1L AS n_wages"),
        )
