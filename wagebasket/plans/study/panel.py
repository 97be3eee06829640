"""Build the primary table (the panel) of annual mean food prices and industry wages.

Foods and industries are grouped by name, so rows whose codes share a name are averaged together.
Duplicates, zeros and negatives are included, null values are ignored, and null names form their
own group. A year is comparable if both sources have at least one row in it, valid or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagebasket.functions.arithmetic import mean_sql
from wagebasket.operators.aggregates import sum_totals_by_name
from wagebasket.operators.joins import filter_common_years, prune_to_years_of
from wagebasket.operators.rows import stack
from wagebasket.plans.study.observations import (
    with_payroll_year,
    with_price_year,
    select_food_names,
    select_industry_names,
    matches_measure,
    matches_measure_sql,
)
from wagebasket.settings import ANALYSED_BASIS, WAGE_VALUE_TYPE
from wagebasket.sources import Sources

PANEL_COLUMNS = {
    "food_category": "string",
    "price_volume": "double",
    "price_unit": "string",
    "avg_price": "decimal(18,2)",
    "year_id": "int",
    "industry": "string",
    "avg_wages": "decimal(18,0)",
}
PANEL_SOURCES = ("prices", "categories", "payroll", "industries")

# The panel is defined in SQL so that catalog views and DataFrames share one definition.
# Each source is pre-aggregated by code and year, so raw rows are never shuffled or joined. Rows
# that contribute to no mean are kept as unnamed totals because they count towards year coverage.
_PRICE_TOTALS_SQL = """
    SELECT category_code AS code, year_id, sum(value) AS total, count(value) AS n_values
    FROM {prices} GROUP BY ALL"""
_WAGE_TOTALS_SQL = f"""
    SELECT if({matches_measure_sql()}, industry_branch_code, NULL) AS code,
        year_id, sum(value) AS total, count(value) AS n_values
    FROM {{payroll}} GROUP BY ALL"""

# Two checks are deliberately redundant: `common` references every aggregate of a source although
# its flag would suffice, and `is_common` tests the flags although one is always set. This prevents
# column pruning, so both references to `pooled` have identical exchanges and Spark reuses them.
_MEANS_SQL = """
    WITH named AS (
        SELECT name, year_id, 1 AS in_prices, listed.code AS lowest_code,
            nvl2(listed.code, total, NULL) AS price_total,
            nvl2(listed.code, n_values, NULL) AS n_prices,
            NULL AS in_payroll, NULL AS wage_total, NULL AS n_wages
        FROM {prices} AS totals LEFT JOIN {categories} AS listed ON totals.code = listed.code
        UNION ALL
        SELECT name, year_id, NULL, NULL, NULL, NULL,
            1, nvl2(listed.code, total, NULL), nvl2(listed.code, n_values, NULL)
        FROM {payroll} AS totals LEFT JOIN {industries} AS listed ON totals.code = listed.code),
    pooled AS (
        SELECT name, year_id, max(in_prices) AS in_prices, min(lowest_code) AS lowest_code,
            sum(price_total) AS price_total, sum(n_prices) AS n_prices,
            max(in_payroll) AS in_payroll, sum(wage_total) AS wage_total, sum(n_wages) AS n_wages
        FROM named GROUP BY name, year_id),
    common AS (
        SELECT array_intersect(
            collect_set(year_id)
                FILTER (WHERE coalesce(in_prices, lowest_code, price_total, n_prices) IS NOT NULL),
            collect_set(year_id)
                FILTER (WHERE coalesce(in_payroll, wage_total, n_wages) IS NOT NULL)) AS years
        FROM pooled)
    SELECT name, year_id,
        array_contains((SELECT years FROM common), year_id)
            AND coalesce(in_prices, in_payroll) = 1 AS is_common,
        lowest_code, n_prices, {avg_price} AS avg_price, n_wages, {avg_wages} AS avg_wages
    FROM pooled"""

# Each mean takes the pack size of the lowest code in its group. Industries need no pack size, so
# they use a hash of the name as the join key to avoid skew. The only possible duplicates are a
# price row and a wage row that are null except for the year. Dropping one avoids a DISTINCT.
_PANEL_ROWS_SQL = f"""
    SELECT panel.{", panel.".join(PANEL_COLUMNS)}
    FROM ({_MEANS_SQL}) AS means
        LEFT JOIN (SELECT code, price_value, price_unit FROM {{categories}}) AS packs
        ON coalesce(lowest_code, xxhash64(name)) = packs.code
    LATERAL VIEW stack(2,
        is_common AND n_prices IS NOT NULL,
        name, price_value, price_unit, avg_price, year_id, NULL, NULL,
        is_common AND n_wages IS NOT NULL AND NOT (
            n_prices IS NOT NULL AND coalesce(name, price_unit) IS NULL
            AND coalesce(price_value, avg_price, avg_wages) IS NULL),
        NULL, NULL, NULL, NULL, year_id, name, avg_wages
    ) panel AS present, {", ".join(PANEL_COLUMNS)}
    WHERE present"""


def annual_prices(
    prices: DataFrame, categories: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Return the mean price (two decimal places) and pack size per food and comparable year."""
    means = _compute_price_means(prices, categories, payroll).join(
        _build_pack_lookup(categories), "lowest_code"
    )
    return means.select(
        "food_category", "price_volume", "price_unit", "avg_price", "year_id"
    )


def annual_wages(
    payroll: DataFrame,
    industries: DataFrame,
    prices: DataFrame,
    value_type: int = WAGE_VALUE_TYPE,
    basis: int = ANALYSED_BASIS,
) -> DataFrame:
    """Return the mean wage per industry and comparable year, rounded to whole units."""
    wages = with_payroll_year(payroll).filter(matches_measure(value_type, basis))
    totals = sum_totals_by_name(
        wages, select_industry_names(industries), "industry_branch_code", ["year_id"]
    )
    comparable_totals = filter_common_years(totals, with_price_year(prices))
    return _with_mean(comparable_totals, 0, "avg_wages").select(
        "year_id", "industry", "avg_wages"
    )


def _compute_price_means(
    prices: DataFrame, categories: DataFrame, payroll: DataFrame
) -> DataFrame:
    food_names = select_food_names(categories)
    totals = sum_totals_by_name(
        with_price_year(prices), food_names, "category_code", ["year_id"]
    )
    return _with_mean(
        filter_common_years(totals, with_payroll_year(payroll)), 2, "avg_price"
    )


def _build_pack_lookup(categories: DataFrame) -> DataFrame:
    """Build the pack size lookup, joined on the lowest category code in each group.

    Joining it after aggregation keeps strings out of the aggregation buffers, where they would
    force a sort aggregate instead of a hash aggregate.
    """
    return categories.selectExpr(
        "code AS lowest_code", "price_value AS price_volume", "price_unit"
    )


def build_panel(
    prices: DataFrame, categories: DataFrame, payroll: DataFrame, industries: DataFrame
) -> DataFrame:
    """Return the union of ``annual_prices`` and ``annual_wages``, with missing columns as null.

    Evaluation is lazy, and each fact table is scanned once.
    """
    price_totals, wage_totals = compute_code_totals(prices, payroll)
    return panel_from_totals(price_totals, categories, wage_totals, industries)


def build_panel_query(
    prices: str,
    categories: str,
    payroll: str,
    industries: str,
    cent_precision: bool = True,
) -> str:
    """Return ``build_panel`` as SQL over tables or subqueries. Fact tables need ``year_id``."""
    return _PANEL_ROWS_SQL.format(
        prices=f"({_PRICE_TOTALS_SQL.format(prices=prices)})",
        categories=categories,
        payroll=f"({_WAGE_TOTALS_SQL.format(payroll=payroll)})",
        industries=industries,
        **_rounded_mean_exprs(cent_precision),
    )


def compute_code_totals(
    prices: DataFrame, payroll: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate prices and wages separately to ``total`` and ``n_values`` per ``code`` and year."""
    return (
        prices.sparkSession.sql(_PRICE_TOTALS_SQL, prices=with_price_year(prices)),
        payroll.sparkSession.sql(_WAGE_TOTALS_SQL, payroll=with_payroll_year(payroll)),
    )


def panel_from_totals(
    price_totals: DataFrame,
    categories: DataFrame,
    wage_totals: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """Build the panel from the output of ``compute_code_totals`` instead of the fact tables."""
    return _run_totals_query(
        _PANEL_ROWS_SQL, price_totals, categories, wage_totals, industries
    )


def means_from_totals(
    price_totals: DataFrame,
    categories: DataFrame,
    wage_totals: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """Return the mean price and wage, their counts and ``is_common`` per ``name`` and year.

    A count is null if the name has no rows in the corresponding source.
    """
    return _run_totals_query(
        _MEANS_SQL, price_totals, categories, wage_totals, industries
    )


def has_cent_precision(*tables: DataFrame) -> bool:
    """Return whether every decimal column in the given tables has a scale of at most 2."""
    return all(
        getattr(field.dataType, "scale", 0) <= 2 for df in tables for field in df.schema
    )


def _run_totals_query(template: str, *tables: DataFrame) -> DataFrame:
    table_placeholders = {name: f"{{{name}}}" for name in PANEL_SOURCES}
    query = template.format(
        **table_placeholders, **_rounded_mean_exprs(has_cent_precision(*tables))
    )
    return tables[0].sparkSession.sql(
        query, **dict(zip(PANEL_SOURCES, tables, strict=True))
    )


def _rounded_mean_exprs(cent_precision: bool) -> dict[str, str]:
    return {
        "avg_price": mean_sql(2, "price_total", "n_prices", cent_precision),
        "avg_wages": mean_sql(0, "wage_total", "n_wages", cent_precision),
    }


def _with_mean(totals: DataFrame, scale: int, output_col: str) -> DataFrame:
    mean_expr = mean_sql(scale, "total", "n_values", has_cent_precision(totals))
    return totals.selectExpr("*", f"{mean_expr} AS {output_col}")


def read_comparable_facts(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Read prices and payroll with ``year_id``, pruning partitions of non-comparable years.

    If both are partitioned by year, the common years come from the partition directory names. If
    only one is, it is pruned at runtime to the years found in the other.
    """
    prices = with_price_year(sources.prices_by_year)
    payroll = with_payroll_year(sources.payroll)
    price_years = sources.stored_years("prices")
    payroll_years = sources.stored_years("payroll")
    if price_years is not None and payroll_years is not None:
        is_common_year = col("year_id").isin(sorted(price_years & payroll_years))
        return prices.filter(is_common_year), payroll.filter(is_common_year)
    return (
        prices if price_years is None else prune_to_years_of(prices, payroll),
        payroll if payroll_years is None else prune_to_years_of(payroll, prices),
    )


def read_annual_prices(sources: Sources) -> DataFrame:
    """Compute ``annual_prices`` from the sources, omitting pack sizes, which few analyses need."""
    prices, payroll = read_comparable_facts(sources)
    means = _compute_price_means(prices, sources.categories, payroll)
    return means.select("food_category", "year_id", "avg_price")


def read_annual_wages(sources: Sources) -> DataFrame:
    """Compute ``annual_wages`` from the sources."""
    prices, payroll = read_comparable_facts(sources)
    return annual_wages(payroll, sources.industries, prices)


def read_panel(sources: Sources) -> DataFrame:
    """Build the panel from the sources without storing it."""
    prices, payroll = read_comparable_facts(sources)
    return build_panel(prices, sources.categories, payroll, sources.industries)


def read_means(sources: Sources) -> DataFrame:
    """Return a cheaper alternative to the panel when only the means of named series are needed."""
    return stack(read_annual_prices(sources), read_annual_wages(sources))
