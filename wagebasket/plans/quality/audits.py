"""Audits for duplicate GDP records, shared names and price outliers, plus spot-check sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wagebasket.operators.joins import broadcast_if_small
from wagebasket.operators.quantiles import count_values, with_percentiles
from wagebasket.operators.rows import filter_not_null, union_with_label
from wagebasket.operators.sampling import stratified_sample
from wagebasket.operators.skew import apply_with_skew_handling
from wagebasket.plans.study.observations import with_price_year
from wagebasket.settings import DEFAULT_SEED
from wagebasket.sources import materialize

CODE_YEAR_KEYS = ["category_code", "year_id"]


def gdp_one_row_per_year(economies: DataFrame) -> DataFrame:
    """Keep the lowest GDP and its population per country and year, flagging conflicting values."""
    return (
        filter_not_null(economies, "country", "year", "gdp")
        .groupBy("country", "year")
        .agg(
            expr("min(struct(gdp, population)) AS smallest"),
            expr("count(*) AS n_rows"),
            expr("min(gdp) < max(gdp) AS conflicting"),
        )
        .select("country", "year", "smallest.*", "n_rows", "conflicting")
    )


def audit_shared_names(
    prices: DataFrame, categories: DataFrame, payroll: DataFrame, industries: DataFrame
) -> DataFrame:
    """Report names shared by multiple codes, with usage counts and the number of pack sizes."""
    food_summary = _summarise_shared_names(
        categories, prices, "category_code", ["price_value", "price_unit"]
    )
    industry_summary = _summarise_shared_names(
        industries, payroll, "industry_branch_code", []
    ).drop("n_packs")
    return union_with_label(
        {"food": food_summary, "industry": industry_summary}, "kind"
    )


def price_outliers(
    prices: DataFrame, deviations: float = 6, min_observations: int = 8
) -> DataFrame:
    """Find prices more than ``deviations`` median absolute deviations (MAD) from the median.

    The median and MAD are computed exactly per code and year. Groups with fewer than
    ``min_observations`` prices, or with a MAD of zero (most prices are equal), yield no outliers.
    """

    def find_outlier_values(value_counts: DataFrame, is_partitioned: bool) -> DataFrame:
        # In half cents every distance is an integer, which sorts faster than a wide decimal.
        distances = (
            with_percentiles(
                value_counts,
                CODE_YEAR_KEYS,
                "half_cents",
                {"middle": 50},
                is_partitioned,
            )
            .filter(col("n_values") >= min_observations)
            .selectExpr(*value_counts.columns, "bigint(middle) AS middle")
            .selectExpr("*", "abs(half_cents - middle) AS distance")
        )
        distances_with_mad = with_percentiles(
            distances, CODE_YEAR_KEYS, "distance", {"spread": 50}, is_partitioned
        )
        return distances_with_mad.filter(
            f"distance > {deviations}BD * nullif(spread, 0)"
        )

    def find_outlier_rows(df: DataFrame, is_partitioned: bool) -> DataFrame:
        deduplicated_df = df.distinct()
        if is_partitioned:
            return find_outlier_values(
                deduplicated_df.selectExpr("*", "1L AS copies"), is_partitioned
            )
        # A hot key rarely stays skewed once its rows are aggregated into value counts.
        value_counts = materialize(
            count_values(deduplicated_df, CODE_YEAR_KEYS, "half_cents")
        )
        outlier_values = materialize(
            apply_with_skew_handling(value_counts, CODE_YEAR_KEYS, find_outlier_values)
        )
        return df.join(
            broadcast_if_small(outlier_values), [*CODE_YEAR_KEYS, "half_cents"]
        ).distinct()

    observations = filter_not_null(_select_observations(prices), "value").selectExpr(
        "price_id", *CODE_YEAR_KEYS, "bigint(200 * value) AS half_cents"
    )
    return apply_with_skew_handling(
        observations, CODE_YEAR_KEYS, find_outlier_rows
    ).selectExpr(
        "price_id",
        *CODE_YEAR_KEYS,
        "CAST(0.005 * half_cents AS DECIMAL(18, 2)) AS value",
        "0.005 * middle AS median_price",
        "0.005 * spread AS median_deviation",
    )


def price_audit_sample(
    prices: DataFrame, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` observations per food code and year."""
    sample = stratified_sample(
        _select_observations(prices), CODE_YEAR_KEYS, "price_id", size, seed
    )
    return sample.select("price_id", *CODE_YEAR_KEYS, "value", "stratum_size")


def _select_observations(prices: DataFrame) -> DataFrame:
    valid_prices = filter_not_null(
        with_price_year(prices), "category_code", "date_from", "year_id"
    )
    return valid_prices.select("price_id", *CODE_YEAR_KEYS, "value")


def _summarise_shared_names(
    lookup: DataFrame, facts: DataFrame, code_column: str, pack_columns: Sequence[str]
) -> DataFrame:
    usage_counts = facts.groupBy(col(code_column).alias("code")).agg(
        expr("count(*) AS n_rows")
    )
    counts_by_pack = (
        filter_not_null(lookup, "name")
        .join(usage_counts, "code", "left")
        .groupBy("name", *pack_columns)
        .agg(
            expr("count(*) AS n_codes"),
            expr("count(n_rows) AS n_used_codes"),
            expr("nvl(sum(n_rows), 0) AS n_rows"),
        )
    )
    sum_exprs = (
        F.sum(column).alias(column) for column in ("n_codes", "n_used_codes", "n_rows")
    )
    return (
        counts_by_pack.groupBy("name")
        .agg(*sum_exprs, expr("count(*) AS n_packs"))
        .filter("n_codes > 1")
    )
