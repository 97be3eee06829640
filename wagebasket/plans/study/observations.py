"""Normalise source rows to the dimensions shared by all analyses: ``year_id``, food and industry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wagebasket.operators.joins import join_lookup
from wagebasket.operators.rows import filter_not_null
from wagebasket.settings import ANALYSED_BASIS, WAGE_VALUE_TYPE

# SQL predicate for categories whose pack size has a unit and a finite, positive quantity.
HAS_PACK = (
    "price_unit IS NOT NULL AND price_value > 0 AND price_value < double('Infinity')"
)


def with_price_year(prices: DataFrame) -> DataFrame:
    """Add each price observation's calendar year as ``year_id``, unless the column exists."""
    if "year_id" in prices.columns:
        return prices
    return prices.selectExpr("*", "year(date_from) AS year_id")


def with_payroll_year(payroll: DataFrame) -> DataFrame:
    """Add the payroll year as ``year_id``."""
    return payroll.withColumn("year_id", col("payroll_year"))


def matches_measure(
    value_type: int = WAGE_VALUE_TYPE, basis: int = ANALYSED_BASIS
) -> Column:
    """Return a predicate for payroll rows of the given measure (default: the analysed wage)."""
    return expr(matches_measure_sql(value_type, basis))


def matches_measure_sql(
    value_type: int = WAGE_VALUE_TYPE, basis: int = ANALYSED_BASIS
) -> str:
    """Return the ``matches_measure`` predicate as a SQL string."""
    return f"value_type_code = {value_type:d} AND calculation_code = {basis:d}"


def filter_reported_wages(payroll: DataFrame) -> DataFrame:
    """Return rows of the analysed wage measure with a non-null year and value."""
    return filter_not_null(
        with_payroll_year(payroll).filter(matches_measure()), "year_id", "value"
    )


def select_food_names(categories: DataFrame) -> DataFrame:
    """Return a lookup from ``category_code`` to ``food_category``."""
    return categories.selectExpr("code AS category_code", "name AS food_category")


def select_industry_names(industries: DataFrame) -> DataFrame:
    """Return a lookup from ``industry_branch_code`` to ``industry``."""
    return industries.selectExpr("code AS industry_branch_code", "name AS industry")


def filter_named_foods(categories: DataFrame) -> DataFrame:
    """Return the ``select_food_names`` lookup, excluding null names."""
    return select_food_names(categories).filter("food_category IS NOT NULL")


def filter_named_industries(industries: DataFrame) -> DataFrame:
    """Return the ``select_industry_names`` lookup, excluding null names."""
    return select_industry_names(industries).filter("industry IS NOT NULL")


def get_named_observations(
    prices: DataFrame, categories: DataFrame, reused: bool = False
) -> DataFrame:
    """Return price observations with a non-null date, value and food name."""
    valid_prices = filter_not_null(
        with_price_year(prices), "category_code", "date_from", "value"
    )
    return join_lookup(
        valid_prices, filter_named_foods(categories), "category_code", reused=reused
    )
