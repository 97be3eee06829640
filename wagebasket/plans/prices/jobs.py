"""Price jobs. Each reads a directory of source tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.prices import annual, detail
from wagebasket.plans.study.panel import read_annual_prices
from wagebasket.sources import Sources


@job
def price_movers_by_year(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Find the foods with the lowest and highest price changes in each year."""
    return annual.find_top_movers_by_year(
        read_annual_prices(Sources(spark, data_dir)), places
    )


@job
def compound_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each food's compound annual index over its own years, to include short series."""
    return annual.compute_compound_growth(read_annual_prices(Sources(spark, data_dir)))


@job
def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual prices with each food's missing years interpolated from neighbouring years."""
    return annual.interpolate_missing_years(
        read_annual_prices(Sources(spark, data_dir))
    )


@job
def regional_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual mean prices and year-on-year trends for each food and region."""
    sources = Sources(spark, data_dir)
    return detail.compute_regional_changes(sources.prices, sources.categories)


@job
def monthly_food_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year food inflation for each month, by region and nationally."""
    sources = Sources(spark, data_dir)
    return detail.compute_monthly_inflation(sources.prices, sources.categories)


@job
def median_annual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and quartiles per food and year, which are robust to entry errors."""
    sources = Sources(spark, data_dir)
    return detail.compute_annual_quartiles(sources.prices, sources.categories)
