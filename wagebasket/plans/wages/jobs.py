"""Wage analysis jobs. Each reads a directory of source tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.study.panel import (
    read_annual_prices,
    read_annual_wages,
    read_means,
)
from wagebasket.plans.wages import affordability, declines, levels
from wagebasket.settings import GAP_THRESHOLD
from wagebasket.sources import Sources


@job
def wage_trend_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the industries with declining, flat or growing wages in each year."""
    return declines.count_industries_by_trend(
        read_annual_wages(Sources(spark, data_dir))
    )


@job
def wage_decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive annual wage declines, with their length and percent change."""
    return declines.find_decline_runs(read_annual_wages(Sources(spark, data_dir)))


@job
def wage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each decline, find the year in which the industry's wage regained its prior level."""
    return declines.get_wage_recoveries(read_annual_wages(Sources(spark, data_dir)))


@job
def quarterly_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year wage ratios per industry."""
    sources = Sources(spark, data_dir)
    return levels.compute_quarterly_growth(sources.payroll, sources.industries)


@job
def wage_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly vintages of each annual wage and their difference from the final value."""
    sources = Sources(spark, data_dir)
    return levels.compute_wage_vintages(sources.payroll, sources.industries)


@job
def employment_weighted_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount-weighted and unweighted mean wage across industries per year."""
    sources = Sources(spark, data_dir)
    wages = read_annual_wages(sources)
    return levels.compute_employment_weighted_wages(
        wages, sources.payroll, sources.industries
    )


@job
def wage_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by wage in each year and compute the year-over-year rank change."""
    return levels.compute_rank_changes(read_annual_wages(Sources(spark, data_dir)))


@job
def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wage quantiles per year to show how representative the mean is."""
    return levels.compute_approx_quantiles(Sources(spark, data_dir).payroll)


@job
def real_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's annual wage growth, adjusted for food price inflation."""
    sources = Sources(spark, data_dir)
    return affordability.real_wage_growth(
        read_annual_wages(sources), read_annual_prices(sources)
    )


@job
def chained_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the annual wage and price indexes into wage, price and real wage levels."""
    return affordability.chained_indexes(read_means(Sources(spark, data_dir)))


@job
def industry_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many packs of milk and bread each industry's wage buys in each year."""
    sources = Sources(spark, data_dir)
    wages = read_annual_wages(sources)
    prices = read_annual_prices(sources)
    return affordability.industry_purchasing_power(wages, prices)


@job
def unit_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the litres, kilograms, grams or pieces of each food that a year's mean wage buys."""
    sources = Sources(spark, data_dir)
    wages = read_annual_wages(sources)
    return affordability.unit_purchasing_power(
        wages, sources.prices, sources.categories
    )


@job
def foods_outpacing_industry(
    spark: SparkSession, data_dir: str, *, threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Count foods whose prices outpaced wages by more than the threshold, per industry and year."""
    sources = Sources(spark, data_dir)
    wages = read_annual_wages(sources)
    prices = read_annual_prices(sources)
    return affordability.find_foods_outpacing_wages(wages, prices, threshold)
