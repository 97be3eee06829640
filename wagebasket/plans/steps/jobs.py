"""Jobs for individual study steps. Each reads a source directory and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagebasket.catalog import job
from wagebasket.functions import arithmetic
from wagebasket.functions.text import starts_with
from wagebasket.functions.trends import classify_trend
from wagebasket.operators import aggregates, joins, ranking, regression, rows, series
from wagebasket.plans.study import gdp, growth, panel, prices, wages, workflow
from wagebasket.plans.study.observations import (
    HAS_PACK,
    with_payroll_year,
    with_price_year,
    select_food_names,
)
from wagebasket.plans.study.pairs import price_pairs, wage_pairs
from wagebasket.settings import (
    ANALYSED_BASIS,
    HOME_COUNTRY_PREFIX,
    STAPLES,
    WAGE_VALUE_TYPE,
)
from wagebasket.sources import Database, Sources, Warehouse, materialize

RELATIVE_WAGES_SQL = """
    WITH yearly AS (
        SELECT year_id, double(sum(avg_wages)) / count(avg_wages) AS mean_wage
        FROM {wages} WHERE avg_wages IS NOT NULL GROUP BY year_id)
    SELECT industry, year_id, try_divide(avg_wages, mean_wage) AS relative_wage
    FROM {wages} JOIN yearly USING (year_id)
"""


# Reading, writing and exporting


@job
def source_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "prices",
    warehouse: str | None = None,
) -> DataFrame:
    """Read a source, view or warehouse table by name, as other jobs would load it."""
    return workflow.read_by_name(
        Sources(spark, data_dir), Warehouse(spark, warehouse), table
    )


@job
def primary_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the primary table's view for use in SQL, and read it by name."""
    return workflow.primary_view(Sources(spark, data_dir))


@job
def stored_annual_wages(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    database: str = "wagebasket",
) -> DataFrame:
    """Save annual wages as the annual_wages table in the Spark catalog, and read it back."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return Database(Warehouse(spark, warehouse), database).store(
        "annual_wages", wages_df
    )


@job
def exported_mean_price_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Export each food's mean yearly price index to CSV, and read it back."""
    indexes = prices.compute_mean_indexes(
        panel.read_annual_prices(Sources(spark, data_dir))
    )
    return (
        Warehouse(spark, warehouse).export("mean_price_change").replace(indexes).read()
    )


# Building the primary and secondary tables


@job
def payroll_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payroll columns used by the study, with descriptive aliases."""
    return Sources(spark, data_dir).payroll.selectExpr(
        "industry_branch_code AS industry_code",
        "payroll_year AS year_id",
        "value_type_code AS measure",
        "calculation_code AS basis",
        "value AS `wage or no. of staff`",
    )


@job
def analysed_wage_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter payroll to wage rows with the calculation basis used by the study."""
    codes = {"value_type_code": WAGE_VALUE_TYPE, "calculation_code": ANALYSED_BASIS}
    wages_df = rows.filter_codes(Sources(spark, data_dir).payroll, codes)
    return wages_df.select(
        "payroll_id", "industry_branch_code", "payroll_year", "value"
    )


@job
def complete_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows with a non-null code, date and value."""
    required_cols = ["category_code", "date_from", "value"]
    complete_df = rows.filter_not_null(Sources(spark, data_dir).prices, *required_cols)
    return complete_df.select("price_id", *required_cols)


@job
def price_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year assigned to each price row."""
    prices_df = with_price_year(Sources(spark, data_dir).prices)
    return prices_df.select("price_id", "date_from", "year_id")


@job
def priced_code_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct food code and year pairs in the price data."""
    prices_df = with_price_year(Sources(spark, data_dir).prices)
    return prices_df.select("category_code", "year_id").distinct()


@job
def prices_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join price rows to food names, dropping unmatched codes."""
    sources = Sources(spark, data_dir)
    joined = joins.join_lookup(
        sources.prices, select_food_names(sources.categories), "category_code"
    )
    return joined.select("price_id", "food_category", "date_from", "value")


@job
def comparable_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter payroll to the years that also have price data."""
    sources = Sources(spark, data_dir)
    years = materialize(joins.get_distinct_years(with_price_year(sources.prices)))
    payroll_df = joins.join_lookup(with_payroll_year(sources.payroll), years, "year_id")
    return payroll_df.select("payroll_id", "year_id", "value")


@job
def code_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual mean price per code, before codes with the same name are merged."""
    prices_df = with_price_year(Sources(spark, data_dir).prices)
    return aggregates.period_mean(
        prices_df, ["category_code"], "year_id", "value", 2, "avg_price"
    )


@job
def unit_prices(spark: SparkSession, data_dir: str, *, places: int = 6) -> DataFrame:
    """Compute each food's annual mean unit price. The result is exact regardless of row order."""
    sources = Sources(spark, data_dir)
    pack_sizes = sources.categories.filter(HAS_PACK).selectExpr(
        "code AS category_code", "name AS food_category", "price_value", "price_unit"
    )
    prices_df = rows.filter_not_null(with_price_year(sources.prices), "year_id")
    per_unit = joins.join_lookup(prices_df, pack_sizes, "category_code").withColumn(
        "unit_price", arithmetic.safe_ratio("value", "price_value")
    )
    keys = ["food_category", "price_unit"]
    return aggregates.period_mean(
        per_unit, keys, "year_id", "unit_price", places, "avg_unit_price"
    )


@job
def food_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one pack size per food name: the smallest quantity, with its corresponding unit."""
    categories = Sources(spark, data_dir).categories
    return aggregates.select_min_attributes(
        categories, ["name"], ["price_value", "price_unit"]
    )


@job
def padded_wage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align annual wages to the primary table's schema, filling missing columns with nulls."""
    return rows.null_pad(
        panel.read_annual_wages(Sources(spark, data_dir)), panel.PANEL_COLUMNS
    )


@job
def primary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the primary table without writing it to the warehouse."""
    return panel.read_panel(Sources(spark, data_dir))


@job
def secondary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the secondary table without writing it to the warehouse."""
    return gdp.build_gdp(Sources(spark, data_dir).economies)


@job
def country_gdp_rows(
    spark: SparkSession, data_dir: str, *, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Read GDP for countries matching the prefix directly from the source, bypassing the view."""
    return gdp.country_gdp(gdp.build_gdp(Sources(spark, data_dir).economies), prefix)


@job
def mentioned_code_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct food code and region pairs across prices and price revisions."""
    sources = Sources(spark, data_dir)
    keys = ["category_code", "region_code"]
    return rows.union_distinct(
        sources.prices.select(keys), sources.price_revisions.select(keys)
    )


# Annual values


@job
def staple_prices(
    spark: SparkSession, data_dir: str, *, loose: bool = False
) -> DataFrame:
    """Return annual prices for all milk and bread products."""
    prices_df = panel.read_annual_prices(Sources(spark, data_dir))
    return rows.filter_prefix(prices_df, "food_category", STAPLES.values(), loose)


@job
def staples_in_whole_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories for milk sold in 1 l packs and bread sold in 1 kg packs."""
    is_milk = starts_with("name", [STAPLES["milk"]]) & (col("price_unit") == "l")
    is_bread = starts_with("name", [STAPLES["bread"]]) & (col("price_unit") == "kg")
    return Sources(spark, data_dir).categories.filter(
        (is_milk | is_bread) & (col("price_value") == 1)
    )


@job
def comparable_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year in the primary table."""
    bounds = series.get_period_bounds(
        panel.read_means(Sources(spark, data_dir)), "year_id"
    )
    return bounds.toDF("first_year", "last_year")


@job
def end_year_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual wages for the first and last year with wage data."""
    wages_df = materialize(panel.read_annual_wages(Sources(spark, data_dir)))
    return series.filter_boundary_periods(wages_df, "year_id")


@job
def first_and_last_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each industry's first-year wage to its final-year wage."""
    wages_df = materialize(panel.read_annual_wages(Sources(spark, data_dir)))
    first, last = (
        series.filter_boundary_periods(wages_df, "year_id", bound)
        for bound in ("first", "last")
    )
    return joins.join_endpoints(first, last, ["industry"])


@job
def mean_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean wage across industries for each year."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return aggregates.mean_of_means(
        wages_df, ["year_id"], "avg_wages", "mean_wage"
    ).drop("total")


@job
def relative_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each industry's wage to that year's mean wage."""
    return spark.sql(
        RELATIVE_WAGES_SQL, wages=panel.read_annual_wages(Sources(spark, data_dir))
    )


@job
def wages_lowest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort annual wages in ascending order, so nulls and implausibly low values appear first."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return wages_df.orderBy("avg_wages", "industry", "year_id")


@job
def best_paid_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industries with the highest wage in each year."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return ranking.filter_extreme_rows(
        wages_df, "avg_wages", largest=True, by=["year_id"]
    )


@job
def latest_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest GDP record for each country."""
    gdp_df = gdp.deduplicate_gdp(Sources(spark, data_dir).economies)
    return aggregates.deduplicate_by_key(gdp_df, ["country"], ["year"], last=True)


@job
def gdp_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita, which is null if GDP or population is missing."""
    per_capita = arithmetic.safe_ratio("gdp", "population").alias("gdp_per_head")
    return Sources(spark, data_dir).economies.select("country", "year", per_capita)


# Year-over-year changes


@job
def consecutive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each annual price with the price from exactly one year earlier."""
    return price_pairs(panel.read_annual_prices(Sources(spark, data_dir)))


@job
def price_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each food's price as falling, flat or rising, where both years have a price."""
    prices_df = rows.filter_not_null(
        panel.read_annual_prices(Sources(spark, data_dir)), "avg_price"
    )
    trend = classify_trend("avg_price", "py_avg_price").alias("price_trend")
    return price_pairs(prices_df).select("food_category", "year_id", trend)


@job
def rounded_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round year-over-year price ratios to 0-4 decimal places to show the effect of rounding."""
    pairs = price_pairs(panel.read_annual_prices(Sources(spark, data_dir)))
    ratios = (
        arithmetic.rounded_quotient("avg_price", "py_avg_price", places).alias(
            f"places_{places}"
        )
        for places in range(5)
    )
    return pairs.select("food_category", "year_id", *ratios)


@job
def wage_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly wage increases by industry, the only rows used in the study's wage index."""
    pairs = wage_pairs(panel.read_annual_wages(Sources(spark, data_dir)))
    return rows.filter_ratio(pairs, "avg_wages", "py_avg_wages")


@job
def wage_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly wage decreases by industry, with the current and prior-year wage."""
    return wages.wage_falls(panel.read_annual_wages(Sources(spark, data_dir)))


@job
def gdp_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly GDP index, growth and percentage-point change in growth."""
    index = gdp.compute_gdp_growth_index(Sources(spark, data_dir).economies)
    delta = col("y_y_gdp_pct") - series.lag_by_period(
        "y_y_gdp_pct", ["country"], "year"
    )
    return index.withColumns(
        {"growth_pct": col("y_y_gdp_pct") - 100, "points_gained": delta}
    )


@job
def mean_gdp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean GDP index across countries for each year."""
    pairs = gdp.with_prior_year_gdp(Sources(spark, data_dir).economies)
    return pairs.groupBy("year").agg(
        arithmetic.mean_ratio("gdp", "py_gdp").alias("y_y_gdp_pct")
    )


@job
def yearly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mean wage, wage index and price index for the years that have all three."""
    sources = Sources(spark, data_dir)
    wages_df = panel.read_annual_wages(sources)
    prices_df = panel.read_annual_prices(sources)
    metrics = {
        "mean_wage": aggregates.mean_of_means(
            wages_df, ["year_id"], "avg_wages", "mean_wage"
        ),
        "y_y_wages_pct": growth.compute_wage_growth_index(wages_df, modes=[True]),
        "y_y_price_pct": growth.compute_price_growth_index(prices_df, modes=[True]),
    }
    return joins.align_years(
        [df.select("year_id", metric) for metric, df in metrics.items()]
    )


@job
def gdp_and_next_wages(
    spark: SparkSession, data_dir: str, *, lag: int = 1
) -> DataFrame:
    """Join the yearly wage index to each country's GDP growth, lagged by one year by default."""
    sources = Sources(spark, data_dir)
    wage_index = growth.compute_wage_growth_index(
        panel.read_annual_wages(sources), modes=[True]
    )
    joined = joins.join_lagged(
        gdp.gdp_growth(sources.economies, prefix=""), wage_index, [lag]
    )
    return joined.select("country", "year_id", "gdp_growth_pct", "y_y_wages_pct")


@job
def wage_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of wage on year for each industry."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return regression.fit_linear_regression(
        wages_df, "avg_wages", "year_id", ["industry"]
    )


@job
def wages_against_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual wages with fitted values from each industry's linear trend."""
    wages_df = panel.read_annual_wages(Sources(spark, data_dir))
    return regression.with_fitted_values(wages_df, "avg_wages", "year_id", ["industry"])
