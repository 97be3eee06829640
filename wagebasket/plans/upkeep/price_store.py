"""Raw price storage, partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from wagebasket.plans.study.observations import with_price_year
from wagebasket.sources import Sources, Warehouse
from wagebasket.sources.schemas import get_schema_ddl
from wagebasket.streaming.live import LiveResult


class PriceStore(LiveResult):
    """All price rows, including duplicates. Each batch appends only to its own year partitions."""

    name = "prices_by_year"
    feeds = ("prices",)

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        schema = f"{get_schema_ddl('prices')}, year_id int"
        self.table = self._table("rows", schema, divided_by="year_id")

    def stream(self, prices: DataFrame) -> DataFrame:
        return with_price_year(prices)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_year(self, year: int | None) -> DataFrame:
        """Read one year's rows, or undated rows if ``year`` is None, using partition pruning."""
        return self.read().filter(col("year_id").eqNullSafe(year))

    def summary(self, added_from: str | None) -> DataFrame:
        """Return each year's row count, value sum and count received since ``added_from``."""
        is_recent = col("received_at") >= lit(added_from).cast("timestamp_ntz")
        by_year = self.read().groupBy("year_id")
        return by_year.agg(
            expr("count(*) AS n_rows"),
            expr("sum(value) AS value_sum"),
            count_if(is_recent).alias("added_rows"),
        )
