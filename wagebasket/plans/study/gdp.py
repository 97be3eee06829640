"""The secondary table: GDP by country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from wagebasket.functions.arithmetic import percent_index
from wagebasket.operators.joins import join_lookup
from wagebasket.operators.rows import filter_codes, filter_not_null, filter_prefix
from wagebasket.operators.series import with_prior_period
from wagebasket.settings import HOME_COUNTRY_PREFIX


def build_gdp(economies: DataFrame) -> DataFrame:
    """Select rows with non-null GDP, keeping duplicates and conflicting values."""
    return filter_not_null(economies, "gdp").select("country", "year", "gdp")


def country_gdp(gdp: DataFrame, prefix: str = HOME_COUNTRY_PREFIX) -> DataFrame:
    """Return GDP for countries whose name starts with ``prefix``, sorted by country and year."""
    # The partition id salts the sort key to avoid skew when many rows are identical.
    sort_keys = ["country", "year", spark_partition_id()]
    return filter_prefix(gdp, "country", [prefix]).orderBy(*sort_keys)


def filter_gdp_by_continent(
    gdp: DataFrame, countries: DataFrame, continent: str
) -> DataFrame:
    """Return GDP for countries whose continent exactly matches ``continent``."""
    matching_countries = filter_codes(countries, {"continent": continent}).select(
        "country"
    )
    return join_lookup(gdp, matching_countries, "country")


def deduplicate_gdp(gdp: DataFrame) -> DataFrame:
    """Deduplicate by country and year, keeping the minimum GDP."""
    non_null_df = filter_not_null(gdp, "country", "year", "gdp")
    return non_null_df.groupBy("country", "year").agg(expr("min(gdp) AS gdp"))


def with_prior_year_gdp(gdp: DataFrame) -> DataFrame:
    """Deduplicate GDP and add ``py_gdp``, the country's GDP from exactly one year earlier."""
    return with_prior_period(deduplicate_gdp(gdp), ["country"], "year", ["gdp"])


def compute_gdp_growth_index(gdp: DataFrame) -> DataFrame:
    """Compute each country's GDP index (prior year = 100) to one decimal, including declines."""
    index = percent_index("gdp", "py_gdp", 1)
    return with_prior_year_gdp(gdp).select(
        "country", "year", index.alias("y_y_gdp_pct")
    )


def gdp_growth(gdp: DataFrame, prefix: str = HOME_COUNTRY_PREFIX) -> DataFrame:
    """Compute ``gdp_growth_pct`` (the index minus 100) per matching country and ``year_id``."""
    return compute_gdp_growth_index(filter_prefix(gdp, "country", [prefix])).selectExpr(
        "country", "year AS year_id", "y_y_gdp_pct - 100 AS gdp_growth_pct"
    )
