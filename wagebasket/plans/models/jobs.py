"""Modelling jobs. Each reads a directory of source tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagebasket.catalog import job
from wagebasket.plans.models import (
    gdp_response,
    price_models,
    seasonal,
    sensitivity,
    wage_models,
)
from wagebasket.plans.models.forecasting import forecast
from wagebasket.plans.study.growth import read_growth_points
from wagebasket.plans.study.panel import (
    read_annual_prices,
    read_annual_wages,
    read_means,
)
from wagebasket.settings import DEFAULT_SEED, HOME_COUNTRY_PREFIX
from wagebasket.sources import Sources


@job
def compare_fits_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank how well each country's GDP, lagged 0-3 years, explains domestic wage and price growth."""
    sources = Sources(spark, data_dir)
    return gdp_response.rank_all_country_fits(read_means(sources), sources.economies)


@job
def gdp_boom_response(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Check whether wages and prices grow faster in or after years of above-median GDP growth."""
    return gdp_response.compare_growth_by_gdp_median(
        read_growth_points(Sources(spark, data_dir), prefix)
    )


@job
def gdp_fit_cross_validation(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Compare the GDP regressions with a mean-only baseline by leave-one-out cross-validation."""
    return gdp_response.cross_validate(
        read_growth_points(Sources(spark, data_dir), prefix)
    )


@job
def gdp_trend_cycle(
    spark: SparkSession, data_dir: str, *, stiffness: float = 100
) -> DataFrame:
    """Decompose each country's GDP into trend and cycle components."""
    return gdp_response.decompose_gdp_trend_cycle(
        Sources(spark, data_dir).economies, stiffness
    )


@job
def series_gdp_sensitivity(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Regress each industry's and food's growth on current-year and on prior-year GDP growth."""
    sources = Sources(spark, data_dir)
    return sensitivity.fit_series_sensitivity(
        read_means(sources), sources.economies, prefix
    )


@job
def gdp_lead_test(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Test whether prior-year GDP growth Granger-causes each industry's wage growth."""
    sources = Sources(spark, data_dir)
    return sensitivity.run_granger_test(
        read_annual_wages(sources), sources.economies, prefix
    )


@job
def robust_gdp_sensitivity(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Regress each industry's wage growth on prior-year GDP growth, downweighting outliers."""
    sources = Sources(spark, data_dir)
    return sensitivity.fit_robust_sensitivity(
        read_annual_wages(sources), sources.economies, prefix
    )


@job
def wage_growth_model(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Predict industry wage growth for the last three years, training on earlier years."""
    return wage_models.predict_growth(
        _read_wage_features(Sources(spark, data_dir), prefix)
    )


@job
def wage_decline_classifier(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Predict industry wage decline probabilities for the last three years from earlier years."""
    return wage_models.predict_declines(
        _read_wage_features(Sources(spark, data_dir), prefix)
    )


@job
def price_index_bootstrap(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap a 90% confidence interval for the yearly price index by resampling foods."""
    return price_models.bootstrap_index_intervals(
        read_annual_prices(Sources(spark, data_dir)), seed=seed
    )


@job
def two_way_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index that controls for foods entering, leaving or skipping years."""
    return price_models.compute_fixed_effects_index(
        read_annual_prices(Sources(spark, data_dir))
    )


@job
def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each food's price for the next year, with a backtest over the last five years."""
    return forecast(read_annual_prices(Sources(spark, data_dir)))


@job
def price_path_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster foods by their year-over-year price changes."""
    return price_models.cluster_price_paths(
        read_annual_prices(Sources(spark, data_dir)), k, seed
    )


@job
def price_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each food's monthly prices into trend, slowly varying seasonality and remainder."""
    sources = Sources(spark, data_dir)
    return seasonal.seasonally_adjust_monthly(sources.prices, sources.categories)


@job
def adjusted_annual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted annual prices, so that partially observed years are comparable."""
    sources = Sources(spark, data_dir)
    return seasonal.seasonally_adjust_annual(
        seasonal.seasonally_adjust_monthly(sources.prices, sources.categories)
    )


def _read_wage_features(sources: Sources, prefix: str) -> DataFrame:
    return wage_models.build_wage_features(
        read_annual_wages(sources), sources.economies, prefix
    )
