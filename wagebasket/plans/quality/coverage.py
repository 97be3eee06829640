"""Source coverage by year, region and food, and gap detection in annual series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.operators.joins import attach
from wagebasket.operators.rows import filter_not_null, stack, union_with_label
from wagebasket.operators.series import find_gaps, get_period_bounds
from wagebasket.operators.sketches import approx_distinct_cube
from wagebasket.plans.study.gdp import deduplicate_gdp
from wagebasket.plans.study.observations import (
    with_payroll_year,
    with_price_year,
    matches_measure,
)


def common_years(prices: DataFrame, payroll: DataFrame) -> DataFrame:
    """Count rows per source and year, flagging the common years and the first and last of them."""
    combined_df = stack(
        with_price_year(prices).selectExpr("year_id", "true AS is_price"),
        with_payroll_year(payroll).select(
            "year_id", expr("false AS is_price"), matches_measure().alias("is_wage")
        ),
    )
    row_counts = (
        filter_not_null(combined_df, "year_id")
        .groupBy(*combined_df.columns)
        .agg(expr("count(*) AS n"))
    )
    yearly_counts = (
        row_counts.groupBy("year_id")
        .agg(
            expr("sum(if(is_price, n, 0)) AS price_rows"),
            expr("sum(if(is_price, 0, n)) AS payroll_rows"),
            expr("sum(if(is_wage, n, 0)) AS wage_rows"),
        )
        .selectExpr("*", "price_rows > 0 AND payroll_rows > 0 AS is_common")
    )
    return attach(
        yearly_counts,
        get_period_bounds(yearly_counts.filter("is_common"), "year_id"),
        [],
    ).selectExpr(
        *yearly_counts.columns, "is_common AND year_id IN (first, last) AS is_boundary"
    )


def series_gaps(prices: DataFrame, wages: DataFrame, gdp: DataFrame) -> DataFrame:
    """Find ranges of missing years within the annual price, wage and GDP series."""
    series_by_kind = {
        "food": filter_not_null(prices, "avg_price").select("food_category", "year_id"),
        "industry": filter_not_null(wages, "avg_wages").select("industry", "year_id"),
        "country": deduplicate_gdp(gdp).select("country", "year"),
    }
    series = union_with_label(
        {kind: df.toDF("name", "year") for kind, df in series_by_kind.items()}, "kind"
    )
    gaps = find_gaps(filter_not_null(series, "name"), ["kind", "name"], "year")
    return gaps.selectExpr("*", "bigint(gap_end) - gap_start + 1 AS missing_years")


def estimate_price_coverage(prices: DataFrame) -> DataFrame:
    """Estimate distinct food codes and food-days per year and region; a null key marks a total."""
    valid_prices = filter_not_null(
        with_price_year(prices), "category_code", "date_from", "region_code"
    )
    columns_by_metric = {
        "approx_foods": ["category_code"],
        "approx_food_days": ["category_code", "date_from"],
    }
    return approx_distinct_cube(
        valid_prices, ["year_id", "region_code"], columns_by_metric
    )
