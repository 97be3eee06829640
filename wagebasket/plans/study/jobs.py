"""Jobs for the core study. Each reads a source directory and returns one DataFrame.

Jobs with a ``warehouse`` argument rebuild the warehouse tables and compute their results from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.study import (
    fits,
    gdp,
    growth,
    panel,
    prices,
    report,
    wages,
    workflow,
)
from wagebasket.settings import GAP_THRESHOLD, HOME_COUNTRY_PREFIX
from wagebasket.sources import Sources, Warehouse, materialize


def _build_and_store_panel(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    return workflow.store_primary(Sources(spark, data_dir), Warehouse(spark, warehouse))


def _build_and_store_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> list[DataFrame]:
    return workflow.store_study_tables(
        Sources(spark, data_dir), Warehouse(spark, warehouse)
    )


@job
def full_study_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Run the full study, store all outputs, and return their row counts."""
    outputs = workflow.run_study(
        Sources(spark, data_dir), Warehouse(spark, warehouse), prefix
    )
    return workflow.count_output_rows(spark, outputs)


@job
def primary_table_build(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store annual mean food prices and industry wages for the years that both sources cover."""
    return _build_and_store_panel(spark, data_dir, warehouse)


@job
def secondary_table_build(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store all non-null GDP values by country and year."""
    return workflow.store_secondary(
        Sources(spark, data_dir), Warehouse(spark, warehouse)
    )


@job
def european_gdp_table(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store GDP for European countries only."""
    sources = Sources(spark, data_dir)
    european_gdp = gdp.filter_gdp_by_continent(
        gdp.build_gdp(sources.economies), sources.countries, "Europe"
    )
    return Warehouse(spark, warehouse).store("european_gdp", european_gdp)


@job
def country_gdp_check(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Spot-check the secondary table's view by listing the home country's GDP."""
    return gdp.country_gdp(workflow.secondary_view(Sources(spark, data_dir)), prefix)


@job
def annual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per food and comparable year."""
    sources = Sources(spark, data_dir)
    prices_df, payroll_df = panel.read_comparable_facts(sources)
    return panel.annual_prices(prices_df, sources.categories, payroll_df)


@job
def annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wage per industry and comparable year."""
    return panel.read_annual_wages(Sources(spark, data_dir))


@job
def wage_trends(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Classify each industry's year-over-year wage trend as falling, flat or rising."""
    return wages.wage_trends(_build_and_store_panel(spark, data_dir, warehouse))


@job
def declining_industries(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the industries with at least one year-over-year wage decrease."""
    return wages.declining_industries(
        _build_and_store_panel(spark, data_dir, warehouse)
    )


@job
def purchasing_power(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute the milk and bread packs the mean wage buys in the first and last comparable year."""
    return wages.purchasing_power(_build_and_store_panel(spark, data_dir, warehouse))


@job
def purchasing_power_loose_match(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute purchasing power with case- and accent-insensitive matching of milk and bread."""
    return wages.purchasing_power_by_normalised_name(
        _build_and_store_panel(spark, data_dir, warehouse)
    )


@job
def price_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute each food's yearly price index (prior year = 100), sorted ascending."""
    return prices.price_changes(_build_and_store_panel(spark, data_dir, warehouse))


@job
def mean_price_change(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute each food's mean yearly price index, sorted ascending."""
    return prices.mean_price_change(_build_and_store_panel(spark, data_dir, warehouse))


@job
def cumulative_price_change(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute each food's price change from the first to last comparable year, sorted ascending."""
    return prices.cumulative_price_change(
        _build_and_store_panel(spark, data_dir, warehouse)
    )


@job
def slowest_rising_food(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the foods with the lowest single-year, mean and cumulative price growth."""
    return prices.slowest_rising_food(
        _build_and_store_panel(spark, data_dir, warehouse)
    )


@job
def wage_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly wage index with and without the rising-only filter to show its bias."""
    return growth.compute_wage_growth_index(
        panel.read_annual_wages(Sources(spark, data_dir))
    )


@job
def price_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly price index with and without the rising-only filter to show its bias."""
    return growth.compute_price_growth_index(
        panel.read_annual_prices(Sources(spark, data_dir))
    )


@job
def gdp_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly GDP index (prior year = 100)."""
    return gdp.compute_gdp_growth_index(Sources(spark, data_dir).economies)


@job
def price_wage_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rising_only: bool = True,
) -> DataFrame:
    """Compute yearly food price growth minus wage growth in percentage points, sorted ascending."""
    return growth.price_wage_gap(
        _build_and_store_panel(spark, data_dir, warehouse), rising_only
    )


@job
def gap_exceeds(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = GAP_THRESHOLD,
    rising_only: bool = True,
) -> DataFrame:
    """Flag the years in which food price growth exceeded wage growth by more than the threshold."""
    gaps = growth.compute_yearly_gaps(
        panel.read_means(Sources(spark, data_dir)), rising_only
    )
    return growth.flag_gaps_above_threshold(gaps, threshold)


@job
def growth_vs_gdp(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    prefix: str = HOME_COUNTRY_PREFIX,
    rising_only: bool = True,
) -> DataFrame:
    """Compare wage and food price growth with same-year GDP growth."""
    tables = _build_and_store_tables(spark, data_dir, warehouse)
    return growth.growth_vs_gdp(*tables, prefix, lag=0, rising_only=rising_only)


@job
def growth_vs_lagged_gdp(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    prefix: str = HOME_COUNTRY_PREFIX,
    rising_only: bool = True,
) -> DataFrame:
    """Compare wage and food price growth with prior-year GDP growth."""
    tables = _build_and_store_tables(spark, data_dir, warehouse)
    return growth.growth_vs_gdp(*tables, prefix, lag=1, rising_only=rising_only)


@job
def growth_export_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Export both growth tables to CSV for use in a spreadsheet, and read them back."""
    points = materialize(growth.read_growth_points(Sources(spark, data_dir), prefix))
    return workflow.export_growth(points, Warehouse(spark, warehouse))


@job
def compare_fits(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = HOME_COUNTRY_PREFIX,
    rising_only: bool = True,
) -> DataFrame:
    """Regress wage and price growth on same-year and prior-year GDP growth, and rank the fits."""
    points = growth.read_growth_points(Sources(spark, data_dir), prefix, rising_only)
    return fits.compare_fits(points)


@job
def gdp_trend_line(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Return the observed and fitted values of the GDP regressions for plotting."""
    points = materialize(growth.read_growth_points(Sources(spark, data_dir), prefix))
    return fits.gdp_trend_line(points)


@job
def study_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Summarise the key results for all five research questions in one table."""
    return report.study_answers(
        *_build_and_store_tables(spark, data_dir, warehouse), prefix
    )


@job
def answer_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rebuild: bool = True,
    prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Return the key metric for each row of the nine analyses. Sources are read only on rebuild."""
    study_warehouse = Warehouse(spark, warehouse)
    if rebuild:
        workflow.store_study_tables(Sources(spark, data_dir), study_warehouse)
    return workflow.compute_key_metrics(study_warehouse, prefix)
