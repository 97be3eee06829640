"""Streaming mean price aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from wagebasket.functions.arithmetic import rounded_mean
from wagebasket.operators.aggregates import merge_totals, totals
from wagebasket.operators.rows import filter_not_null, stack
from wagebasket.plans.study.observations import filter_named_foods
from wagebasket.plans.upkeep import revisions
from wagebasket.sources import Sources, Warehouse, values_in
from wagebasket.streaming.deliveries import DeduplicationStore
from wagebasket.streaming.live import LiveResult

_SENTINEL_BATCH_ID = -1
_MEAN_COLUMNS_DDL = (
    "year_id int, n_values bigint, avg_price decimal(18,2), total decimal(38,2)"
)


def _update_means(
    stored_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge deltas into the stored means. Groups left with no values are kept with a count of 0."""
    return merge_totals(stack(stored_df, deltas_df), keys).withColumn(
        "avg_price", rounded_mean(2)
    )


def _explode_rolling_periods(df: DataFrame) -> DataFrame:
    """Explode each quarterly row into the four twelve-month periods that contain it.

    Rows that already have a ``period_start`` keep it and are not replicated.
    """
    month_offsets = (
        "explode(if(period_start IS NULL, array(0, -3, -6, -9), array(0))) AS months"
    )
    period_start = expr("nvl(period_start, add_months(quarter_start, months))")
    exploded_df = df.selectExpr("*", month_offsets).withColumn(
        "period_start", period_start
    )
    return exploded_df.withColumn("year_id", year("period_start"))


class LiveRollingPrices(LiveResult):
    """Maintain each food's mean price over twelve-month windows that start every quarter."""

    name = "live_rolling_prices"
    feeds = ("prices",)
    open_files = 32

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        self.seen = DeduplicationStore(self.spark, f"{self.home.path}/seen")
        schema = f"food_category string, period_start date, {_MEAN_COLUMNS_DDL}"
        self.table = self._table("rows", schema, divided_by="year_id")

    def stream(self, prices: DataFrame) -> DataFrame:
        return filter_not_null(
            prices, "category_code", "date_from", "value"
        ).selectExpr(
            "price_id",
            "received_at",
            "category_code",
            "trunc(date_from, 'quarter') AS quarter_start",
            "value",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = self.seen.admit(batch_df, batch_id)
        affected_quarters_df = deduplicated_df.selectExpr(
            "quarter_start", "date(NULL) AS period_start"
        ).distinct()
        affected_years = values_in(_explode_rolling_periods(affected_quarters_df))
        quarterly_totals_df = totals(
            deduplicated_df, ["category_code", "quarter_start"]
        )
        food_totals_df = quarterly_totals_df.join(
            filter_named_foods(self.sources.categories), "category_code"
        )
        keys = ["food_category", "period_start", "year_id"]
        # Each food has at most one row per code and quarter. Repartition by food before exploding
        # these into periods, so that the merge and write need no further shuffle.
        repartitioned_df = stack(
            food_totals_df, self.table.latest(affected_years, batch_id)
        ).repartition("food_category")
        period_totals_df = merge_totals(
            _explode_rolling_periods(repartitioned_df), keys
        )
        self.table.add(
            period_totals_df.withColumn("avg_price", rounded_mean(2)),
            batch_id,
            rebalance=False,
        )

    def read(self) -> DataFrame:
        return self.table.latest().selectExpr(
            "food_category",
            "period_start",
            "add_months(period_start, 12) AS period_end",
            "n_values",
            "avg_price",
        )


class LiveRevisedPrices(LiveResult):
    """Maintain each food's annual mean price as revisions arrive in any order.

    Each batch first records the effective revisions along with the versions they replace. The
    means are then updated incrementally from the deltas and are never fully recomputed.
    The initial price snapshot and the revisions are stored sorted by ``price_id``, so a small
    batch reads only the data pages that contain its IDs.
    """

    name = "live_revised_prices"
    feeds = ("price_revisions",)

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        self.originals = self._table(
            "originals", revisions.VERSION_SCHEMA, sorted_by="price_id"
        )
        self.changes = self._table(
            "changes", revisions.CHANGE_SCHEMA, sorted_by="price_id"
        )
        schema = f"food_category string, {_MEAN_COLUMNS_DDL}"
        self.table = self._table("rows", schema, divided_by="year_id")

    def prepare(self) -> None:
        """Write the initial price snapshot and its unrevised means, unless they already exist."""
        if self.table.holds(_SENTINEL_BATCH_ID):
            return
        versions_df = revisions.prices_to_versions(self.sources.in_cents("prices"))
        self.originals.add(
            versions_df.repartitionByRange("price_id"), _SENTINEL_BATCH_ID
        )
        totals_df = revisions.compute_original_totals(
            self.originals.read(), self.sources.categories
        )
        self.table.add(
            totals_df.withColumn("avg_price", rounded_mean(2)), _SENTINEL_BATCH_ID
        )

    def stream(self, price_revisions: DataFrame) -> DataFrame:
        return revisions.revisions_to_versions(price_revisions)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.add(self.taking_effect(batch_df, batch_id), batch_id)
        deltas_df = revisions.compute_total_deltas(
            self.changes.read_batch(batch_id), self.sources.categories
        )
        stored_df = self.table.latest(values_in(deltas_df), batch_id)
        self.table.add(
            _update_means(stored_df, deltas_df, revisions.FOOD_YEAR_KEYS), batch_id
        )

    def taking_effect(self, versions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the versions that supersede all those stored before the given batch."""
        stored_df = stack(
            self.originals.read(), self.changes.read(batch_id).drop("replaces")
        )
        return revisions.compute_effective_changes(stored_df, versions_df)

    def read(self) -> DataFrame:
        return self.table.latest().filter("n_values > 0").drop("total")
