"""Find and quarantine the price and wage rows excluded from the primary table's means."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagebasket.operators.joins import get_distinct_years, join_lookup
from wagebasket.operators.rows import filter_not_null, union_with_label
from wagebasket.plans.study.observations import (
    with_payroll_year,
    with_price_year,
    matches_measure,
)
from wagebasket.session import run_concurrently
from wagebasket.sources import Sources, Warehouse, materialize


def find_excluded_rows(
    facts: DataFrame, code_column: str, lookup: DataFrame, other_facts: DataFrame
) -> DataFrame:
    """Return the fact rows excluded from the means, each with the first ``reason`` that applies.

    Both fact tables must have a ``year_id``. Joining to the few codes missing from ``lookup``,
    rather than to the full lookup, avoids shuffling the facts even when the lookup is too large
    to broadcast.
    """
    used_codes = filter_not_null(facts, code_column).select(code_column).distinct()
    unmatched_codes = used_codes.join(
        lookup.selectExpr(f"code AS {code_column}"), code_column, "left_anti"
    )
    unknown_code_flags = materialize(unmatched_codes).selectExpr(
        code_column, "true AS is_unknown"
    )
    common_year_flags = get_distinct_years(other_facts).selectExpr(
        "year_id", "true AS is_common"
    )
    reason_expr = f"""
        CASE WHEN {code_column} IS NULL THEN 'null_code'
             WHEN is_unknown THEN 'unknown_code'
             WHEN year_id IS NULL THEN 'null_year'
             WHEN is_common IS NULL THEN 'year_not_common'
             WHEN value IS NULL THEN 'null_value'
        END AS reason"""
    flagged_facts = join_lookup(
        join_lookup(facts, unknown_code_flags, code_column, "left"),
        common_year_flags,
        "year_id",
        "left",
    )
    return flagged_facts.selectExpr(*facts.columns, reason_expr).filter(
        "reason IS NOT NULL"
    )


def quarantine_excluded(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite each quarantine table with the full excluded rows and return IDs and reasons."""
    prices = with_price_year(sources.prices)
    payroll = with_payroll_year(sources.payroll)

    def quarantine_prices() -> DataFrame:
        excluded_df = find_excluded_rows(
            prices, "category_code", sources.categories, payroll
        )
        return warehouse.store("quarantine/prices", excluded_df).withColumnRenamed(
            "price_id", "row_id"
        )

    def quarantine_wages() -> DataFrame:
        wages = payroll.filter(matches_measure())
        excluded_df = find_excluded_rows(
            wages, "industry_branch_code", sources.industries, prices
        )
        return warehouse.store("quarantine/payroll", excluded_df).withColumnRenamed(
            "payroll_id", "row_id"
        )

    quarantined_dfs = run_concurrently(
        sources.spark, quarantine_prices, quarantine_wages
    )
    combined_df = union_with_label(
        dict(zip(("prices", "payroll"), quarantined_dfs)), "source_table"
    )
    return combined_df.select("source_table", "row_id", "year_id", "reason")
