"""Data quality jobs. Each reads a directory of source tables and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.quality import (
    audits,
    coverage,
    exclusions,
    name_matching,
    validation,
)
from wagebasket.plans.quality.food_links import link_foods
from wagebasket.plans.study.panel import read_annual_prices, read_annual_wages
from wagebasket.settings import DEFAULT_SEED
from wagebasket.sources import Sources, Warehouse


@job
def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas before a build and count the rows that violate each rule."""
    return validation.validate_sources(Sources(spark, data_dir))


@job
def excluded_observations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the price and wage rows excluded from the primary table, with the reason."""
    return exclusions.quarantine_excluded(
        Sources(spark, data_dir), Warehouse(spark, warehouse)
    )


@job
def common_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the years covered by prices and payroll, flagging those common to both."""
    sources = Sources(spark, data_dir)
    return coverage.common_years(sources.prices, sources.payroll)


@job
def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years that prevent year-on-year comparisons in price, wage or GDP series."""
    sources = Sources(spark, data_dir)
    prices = read_annual_prices(sources)
    wages = read_annual_wages(sources)
    return coverage.series_gaps(prices, wages, sources.economies)


@job
def approx_survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many foods and food-days were priced per year and region, with totals."""
    return coverage.estimate_price_coverage(Sources(spark, data_dir).prices)


@job
def gdp_one_row_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate GDP by country and year, flagging conflicting values."""
    return audits.gdp_one_row_per_year(Sources(spark, data_dir).economies)


@job
def pooled_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report food and industry names whose means combine multiple codes or pack sizes."""
    sources = Sources(spark, data_dir)
    return audits.audit_shared_names(
        sources.prices, sources.categories, sources.payroll, sources.industries
    )


@job
def price_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 6
) -> DataFrame:
    """Find price outliers per food code and year using the median absolute deviation."""
    return audits.price_outliers(Sources(spark, data_dir).prices, deviations)


@job
def price_audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible sample, stratified by food code and year, for spot checks."""
    return audits.price_audit_sample(Sources(spark, data_dir).prices, size, seed)


@job
def category_name_matching(
    spark: SparkSession, data_dir: str, *, extra: bool = True
) -> DataFrame:
    """Link food codes with equal names, or names one edit apart and successive sales periods."""
    sources = Sources(spark, data_dir)
    read_table = sources.with_extra if extra else sources.read
    return link_foods(read_table("categories"), read_table("prices"))


@job
def priced_name_matching(
    spark: SparkSession, data_dir: str, *, extra: bool = False
) -> DataFrame:
    """Link food codes into one series if they are spelling variants or relisted at a similar price."""
    sources = Sources(spark, data_dir)
    read_table = sources.with_extra if extra else sources.read
    return name_matching.match_names(read_table("categories"), read_table("prices"))


@job
def linked_annual_prices(
    spark: SparkSession, data_dir: str, *, extra: bool = True
) -> DataFrame:
    """Compute continuous annual price series across changes in spelling, code and pack size."""
    sources = Sources(spark, data_dir)
    read_table = sources.with_extra if extra else sources.read
    matches = name_matching.match_names(read_table("categories"), read_table("prices"))
    return name_matching.compute_linked_annual_prices(matches, read_table("prices"))
