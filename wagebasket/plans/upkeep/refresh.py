"""Incremental refresh of the primary table.

Rounded means cannot be updated incrementally, so their sums and counts are stored as well, even
for years that are not yet comparable. Each year of the primary table depends only on that year's
totals, so a batch recomputes just the affected years and never rereads earlier source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wagebasket.operators.aggregates import merge_totals
from wagebasket.operators.rows import stack, union_with_label
from wagebasket.plans.study import panel
from wagebasket.plans.study.observations import (
    with_payroll_year,
    with_price_year,
    matches_measure,
)
from wagebasket.sources import BatchTable, Sources, Warehouse, materialize, values_in
from wagebasket.streaming.live import LiveResult

_CODE_YEAR_KEYS = ["is_price", "category_code", "wage_code", "year_id"]
_TOTALS_SCHEMA = (
    "is_price boolean, category_code bigint, wage_code string, year_id int,"
    " total decimal(38,2), n_values bigint, n_rows bigint"
)
_PANEL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in panel.PANEL_COLUMNS.items()
)


def union_feeds(
    prices: DataFrame, payroll: DataFrame, price_sign: str = "1"
) -> DataFrame:
    """Union both feeds, batch or streaming, into one schema: code, year, value and ``sign``.

    Payroll rows other than the analysed wages are kept with a null code, because they still count
    towards year coverage. A price with sign -1 retracts a previously counted price.
    """
    wage_code = when(matches_measure(), col("industry_branch_code")).alias("wage_code")
    feeds = {
        True: with_price_year(prices).select(
            "category_code", "year_id", "value", expr(price_sign)
        ),
        False: with_payroll_year(payroll).select(wage_code, "year_id", "value", lit(1)),
    }
    signed_feeds = {
        label: df.toDF(*df.columns[:-1], "sign") for label, df in feeds.items()
    }
    return union_with_label(signed_feeds, "is_price").filter("year_id IS NOT NULL")


class CodeTotals:
    """Stored price and payroll totals per code and year."""

    def __init__(self, sources: Sources, path: str) -> None:
        self._sources = sources
        self.table = BatchTable(
            sources.spark, path, _TOTALS_SCHEMA, divided_by="year_id"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of ``union_feeds`` rows into the totals of the affected years."""
        row_deltas = batch_df.selectExpr(
            "*",
            "if(sign > 0, value, -value) AS total",
            "nvl2(value, sign, 0) AS n_values",
            "sign AS n_rows",
        )
        deltas = materialize(_merge_code_totals(row_deltas))
        self.table.add(
            _merge_code_totals(
                stack(self.table.latest(values_in(deltas), batch_id), deltas)
            ),
            batch_id,
        )

    def panel(self, batch_id: int | None = None) -> DataFrame:
        """Build the primary table for all years, or only for those updated by ``batch_id``."""
        stored_totals = (
            self.table.latest() if batch_id is None else self.table.read_batch(batch_id)
        )
        totals = stored_totals.filter("n_rows > 0")
        return panel.panel_from_totals(
            totals.filter("is_price").withColumnRenamed("category_code", "code"),
            self._sources.categories,
            totals.filter("NOT is_price").withColumnRenamed("wage_code", "code"),
            self._sources.industries,
        )


class IncrementalPanel(LiveResult):
    """An incremental primary table that always matches a full rebuild from the ingested files."""

    name = "refreshed_primary"
    feeds = ("prices", "payroll")

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        self.totals = CodeTotals(sources, f"{self.home.path}/totals")
        self.table = self._table("rows", _PANEL_SCHEMA, divided_by="year_id")

    def stream(self, prices: DataFrame, payroll: DataFrame) -> DataFrame:
        return union_feeds(prices, payroll)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_df, batch_id)
        self.table.add(self.totals.panel(batch_id), batch_id)

    def read(self) -> DataFrame:
        return self.table.latest()


def _merge_code_totals(totals: DataFrame) -> DataFrame:
    return merge_totals(totals, _CODE_YEAR_KEYS, expr("sum(n_rows) AS n_rows"))
