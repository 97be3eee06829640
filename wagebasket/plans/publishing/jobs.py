"""Jobs that ingest the sources, optimise their layout, and publish the study to the catalog.

``database`` defaults to the name of the warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagebasket.catalog import job
from wagebasket.functions.arithmetic import percent_change
from wagebasket.plans.publishing.named import NamedStudy
from wagebasket.plans.publishing.stale_years import refresh_panel, store_bucketed_panel
from wagebasket.plans.study import panel
from wagebasket.plans.study.pairs import series_pairs
from wagebasket.sources import Database, Sources, Warehouse, materialize


@job
def published_study(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the sources, views and tables to the catalog and return a yearly summary."""
    study = NamedStudy(Database(Warehouse(spark, warehouse), database))
    study.publish(Sources(spark, data_dir))
    return study.yearly_summary()


@job
def series_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Bucket the primary table by series and compute year-on-year changes without a shuffle."""
    panel_df = panel.read_panel(Sources(spark, data_dir))
    bucketed_panel = store_bucketed_panel(
        Database(Warehouse(spark, warehouse), database), panel_df
    )
    amounts = series_pairs(bucketed_panel).selectExpr(
        "kind",
        "name",
        "year_id",
        "coalesce(avg_price, avg_wages) AS amount",
        "coalesce(py_avg_price, py_avg_wages) AS py_amount",
    )
    return amounts.withColumn("change_pct", percent_change("amount", "py_amount", 2))


@job
def primary_from_yearly_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Partition the fact tables by year and build the primary table, scanning only common years."""
    sources = Sources(spark, data_dir)
    study = NamedStudy(Database(Warehouse(spark, warehouse), database))
    study.load({table: sources.read(table) for table in panel.PANEL_SOURCES})
    return store_bucketed_panel(study.database, panel.read_panel(study.sources))


@job
def refreshed_primary_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Incrementally refresh the primary table, recomputing only the years whose files changed."""
    return refresh_panel(
        Database(Warehouse(spark, warehouse), database), Sources(spark, data_dir)
    )


@job
def imported_means(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Write the primary table from exports with any column types and return means with counts."""
    lookup_sources = Sources(spark, data_dir)
    fact_sources = Sources(spark, exports or data_dir)
    price_totals, wage_totals = map(
        materialize,
        panel.compute_code_totals(*panel.read_comparable_facts(fact_sources)),
    )
    panel_inputs = (
        price_totals,
        lookup_sources.categories,
        wage_totals,
        lookup_sources.industries,
    )
    Warehouse(spark, warehouse).store("primary", panel.panel_from_totals(*panel_inputs))
    unpivot_expr = "stack(2, 'price', n_prices, avg_price, 'wage', n_wages, avg_wages)"
    decimal_casts = {
        column: col(column).cast("decimal(20,2)")
        for column in ("avg_price", "avg_wages")
    }
    return (
        panel.means_from_totals(*panel_inputs)
        .withColumns(decimal_casts)
        .selectExpr("*", f"{unpivot_expr} AS (kind, n_values, mean_value)")
        .filter("is_common AND n_values IS NOT NULL")
        .select("kind", "name", "year_id", "n_values", "mean_value")
    )
