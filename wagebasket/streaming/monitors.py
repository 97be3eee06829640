"""Streaming monitors for the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from wagebasket.functions.arithmetic import percent_change
from wagebasket.functions.dates import week_start
from wagebasket.operators.aggregates import deduplicate_by_key
from wagebasket.operators.joins import join_lookup
from wagebasket.operators.ordered import with_previous
from wagebasket.operators.rows import filter_not_null, stack
from wagebasket.operators.skew import apply_with_skew_handling
from wagebasket.sources import Sources, Warehouse, values_in
from wagebasket.streaming.deliveries import DeduplicationStore
from wagebasket.streaming.live import LiveResult

JUMP_THRESHOLD_PERCENT = 25
LATE_THRESHOLD_DAYS = 30
SERIES_BUCKETS = 16

_SERIES_KEYS = ["category_code", "region_code"]
_ARRIVAL_ORDER_COLUMNS = ["received_at", "price_id"]


def _with_previous_price(prices: DataFrame, gathered: bool) -> DataFrame:
    """Add the previous price in each series as ``prev_value``.

    Only skewed keys need deduplication. Otherwise, a duplicate sorts directly after its original
    and shows no price change.
    """
    input_df = prices if gathered else prices.distinct()
    return with_previous(
        input_df, _SERIES_KEYS, _ARRIVAL_ORDER_COLUMNS, "value", "prev_value", gathered
    )


class LivePriceJumps(LiveResult):
    """Alert on large changes between consecutive prices in a series (food code and region).

    Across batches, each series must arrive ordered by ``received_at`` and ``price_id``; files within
    a batch may be in any order. A row at or before its series' high-water mark is treated as a
    redelivery and raises no alert. It is quarantined so that out-of-order feeds can be detected.

    The latest price of each series is stored in a table rather than in per-key streaming state,
    which would send all rows of a skewed series through one task. A batch reads and rewrites only
    the buckets that contain its series. ``buckets`` must not change for an existing warehouse.
    """

    name = "live_price_jumps"
    feeds = ("prices",)

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        percent: float = JUMP_THRESHOLD_PERCENT,
        buckets: int = SERIES_BUCKETS,
    ) -> None:
        super().__init__(sources, warehouse)
        self.percent, self.buckets = percent, buckets
        base_schema = "price_id bigint, category_code bigint, region_code string, value decimal(18,2)"
        received_schema = f"{base_schema}, received_at timestamp_ntz"
        alert_schema = (
            f"{base_schema}, prev_value decimal(18,2), change_pct decimal(24,2)"
        )
        self.last = self._table(
            "last_prices", f"{received_schema}, bucket int", divided_by="bucket"
        )
        self.quarantine = self._table("quarantine", received_schema)
        self.table = self._table("rows", alert_schema)

    def stream(self, prices: DataFrame) -> DataFrame:
        valid_df = filter_not_null(prices, *_SERIES_KEYS).filter("value > 0")
        bucket = pmod(F.hash(*_SERIES_KEYS), lit(self.buckets)).alias("bucket")
        return valid_df.select(*_SERIES_KEYS, *_ARRIVAL_ORDER_COLUMNS, "value", bucket)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.last.latest(values_in(batch_df, "bucket"), batch_id)
        new_df = (
            self._newer_than(stored_df, batch_df, batch_id) if batch_id else batch_df
        )
        lagged_df = apply_with_skew_handling(
            stack(stored_df, new_df), _SERIES_KEYS, _with_previous_price
        )
        alerts_df = lagged_df.filter(
            f"100 * abs(value - prev_value) > {self.percent}BD * prev_value"
        )
        change_pct = percent_change("value", "prev_value", 2)
        self.table.add(alerts_df.withColumn("change_pct", change_pct), batch_id)
        self.last.add(
            deduplicate_by_key(
                stack(stored_df, new_df),
                _SERIES_KEYS,
                _ARRIVAL_ORDER_COLUMNS,
                last=True,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _newer_than(
        self, stored_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        series_key = struct(*_SERIES_KEYS).alias("series")
        arrival_order = struct(*_ARRIVAL_ORDER_COLUMNS)
        high_water_marks_df = stored_df.select(
            series_key, arrival_order.alias("reached")
        )
        joined_df = join_lookup(
            batch_df.select("*", series_key),
            high_water_marks_df,
            "series",
            "left",
            reused=True,
        )
        stale_df = joined_df.filter(arrival_order <= col("reached"))
        if not stale_df.isEmpty():
            self.quarantine.add(stale_df, batch_id)
        new_df = joined_df.filter(
            col("reached").isNull() | (arrival_order > col("reached"))
        )
        return new_df.select(*batch_df.columns)


class LiveLatePrices(LiveResult):
    """Count late-arriving observations, including those for an earlier year, by arrival week."""

    name = "live_late_prices"
    feeds = ("prices",)

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        late_days: int = LATE_THRESHOLD_DAYS,
    ) -> None:
        super().__init__(sources, warehouse)
        self.counted = {
            "n_observations": "true",
            "n_undated": "date_from IS NULL",
            "n_late": f"delay > {late_days:d}",
            "n_reopening": f"delay > {late_days:d} AND year(date_from) < year(received_at)",
        }
        self.seen = DeduplicationStore(self.spark, f"{self.home.path}/seen")
        count_columns_ddl = ", ".join(f"{name} bigint" for name in self.counted)
        self.table = self._table(
            "rows", f"week_start date, {count_columns_ddl}, max_delay_days int"
        )

    def stream(self, prices: DataFrame) -> DataFrame:
        return prices.select("price_id", "received_at", "date_from")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delays_df = self.seen.admit(batch_df, batch_id).selectExpr(
            "*", "datediff(date(received_at), date_from) AS delay"
        )
        increments_df = delays_df.select(
            week_start("received_at").alias("week_start"),
            *(
                expr(f"if({condition}, 1L, 0L) AS {name}")
                for name, condition in self.counted.items()
            ),
            expr("delay AS max_delay_days"),
        )
        grouped_by_week = stack(
            self.table.latest(before=batch_id), increments_df
        ).groupBy("week_start")
        sum_exprs = (F.sum(name).alias(name) for name in self.counted)
        self.table.add(
            grouped_by_week.agg(
                *sum_exprs, expr("max(max_delay_days) AS max_delay_days")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.latest()
