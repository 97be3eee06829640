"""Streaming jobs that process new files into a stored result and then stop.

Files are read in place, from the source table directories or from an ``inbox`` (a landing directory
with the same layout). ``batches`` sets the approximate number of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.sources import Sources, Warehouse
from wagebasket.streaming.live import LiveResult
from wagebasket.streaming.monitors import LiveLatePrices, LivePriceJumps
from wagebasket.streaming.prices import LiveRevisedPrices, LiveRollingPrices
from wagebasket.streaming.wages import LivePanel, LivePurchasingPower, LiveWageDeclines

LIVE_RESULTS = {
    result_cls.name: result_cls
    for result_cls in (
        LivePanel,
        LiveWageDeclines,
        LivePurchasingPower,
        LiveRollingPrices,
        LiveRevisedPrices,
        LivePriceJumps,
        LiveLatePrices,
    )
}


def _catch_up_and_read(
    result: LiveResult, inbox: str | None, batches: int = 1
) -> DataFrame:
    result.catch_up(inbox, batches)
    return result.read()


@job
def stream_primary_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Incrementally update the primary table from the price and payroll streams."""
    result = LivePanel(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)


@job
def stream_wage_declines(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Track wage declines, retracting any that later records invalidate."""
    result = LiveWageDeclines(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)


@job
def stream_purchasing_power(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Track how much milk and bread the mean wage buys in each quarter."""
    result = LivePurchasingPower(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)


@job
def stream_rolling_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Average deduplicated prices over twelve-month windows that slide by one quarter."""
    result = LiveRollingPrices(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)


@job
def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit an alert when a price differs by more than 25% from the previous one in its region."""
    result = LivePriceJumps(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox)


@job
def stream_late_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Compute weekly counts of prices that arrive late or affect an earlier year."""
    result = LiveLatePrices(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)


@job
def stream_revised_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Update annual mean prices from a stream of revisions that may arrive out of order."""
    result = LiveRevisedPrices(Sources(spark, data_dir), Warehouse(spark, warehouse))
    return _catch_up_and_read(result, inbox, batches)
