"""Table maintenance jobs. Each reads a source directory and returns a maintained table's rows.

Each job ingests the files added since its last run against the same warehouse. Files are read
from the source table directories, or from an ``inbox`` directory with the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.upkeep import revisions
from wagebasket.plans.upkeep.editions import Editions
from wagebasket.plans.upkeep.ingest import DeliveryIngest
from wagebasket.plans.upkeep.price_store import PriceStore
from wagebasket.plans.upkeep.refresh import IncrementalPanel
from wagebasket.settings import HOME_COUNTRY_PREFIX, RECENT_START_TIMESTAMP
from wagebasket.sources import Sources, Warehouse


@job
def price_store_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    added_from: str = RECENT_START_TIMESTAMP,
) -> DataFrame:
    """Incrementally load raw prices by year and count rows received since ``added_from``."""
    store = PriceStore(Sources(spark, data_dir), Warehouse(spark, warehouse))
    store.catch_up(inbox)
    return store.summary(added_from)


@job
def panel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally refresh the primary table without rereading previously ingested rows."""
    panel = IncrementalPanel(Sources(spark, data_dir), Warehouse(spark, warehouse))
    panel.catch_up(inbox)
    return panel.read()


@job
def delivery_ingest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Ingest and deduplicate price and payroll records, and return the delivery audit log."""
    ingest = DeliveryIngest(Sources(spark, data_dir), Warehouse(spark, warehouse))
    ingest.take_in()
    return ingest.ledger()


@job
def price_revisions_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge revisions into the stored prices and return each observation's current state."""
    table = revisions.RevisedPrices(
        Sources(spark, data_dir), Warehouse(spark, warehouse)
    )
    table.catch_up(inbox)
    return table.read()


@job
def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual food prices that change when revisions are applied."""
    sources = Sources(spark, data_dir)
    return revisions.revision_impact(
        sources.prices, sources.price_revisions, sources.categories
    )


@job
def publish_edition(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    edition: int = 0,
    prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Publish the next or a specified edition of the study and return the full change history."""
    editions = Editions(Warehouse(spark, warehouse))
    editions.publish(Sources(spark, data_dir), inbox, edition or None, prefix)
    return editions.history()
