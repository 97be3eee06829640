"""Detailed wage statistics: quarterly growth, vintages, weighted means, ranks and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from wagebasket.functions.arithmetic import rounded_mean, rounded_quotient, safe_ratio
from wagebasket.operators.aggregates import sum_totals_by_name
from wagebasket.operators.ranking import count_above
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import series_window, lag_by_period
from wagebasket.plans.study.observations import (
    with_payroll_year,
    matches_measure,
    filter_named_industries,
    filter_reported_wages,
)
from wagebasket.plans.study.pairs import filter_positive_wages
from wagebasket.settings import HEADCOUNT_VALUE_TYPE

INDUSTRY_YEAR_KEYS = ["industry", "year_id"]
WAGE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_quarterly_growth(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year ratios of each industry's quarterly wage."""
    wages = filter_reported_wages(payroll).selectExpr(
        "*", "payroll_quarter AS quarter_id"
    )
    quarterly_wages = _aggregate_by_industry(
        wages.filter("quarter_id >= 1 AND quarter_id <= 4"),
        industries,
        "year_id",
        "quarter_id",
    ).withColumns(
        {"avg_wages": rounded_mean(0), "period": expr("4L * year_id + quarter_id")}
    )
    with_lags = quarterly_wages.withColumns(
        {
            "quarter_before": lag_by_period("avg_wages", ["industry"], "period"),
            "year_before": lag_by_period("avg_wages", ["industry"], "period", 4),
        }
    )
    return with_lags.select(
        *INDUSTRY_YEAR_KEYS,
        "quarter_id",
        "avg_wages",
        rounded_quotient("avg_wages", "quarter_before", 3).alias("q_q_koef"),
        rounded_quotient("avg_wages", "year_before", 3).alias("y_y_koef"),
    )


def compute_wage_vintages(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute each annual wage as of the end of every month in which a report for it arrived.

    ``later_revision`` is the final value minus the value as of that vintage.
    """
    wages = filter_reported_wages(payroll).selectExpr(
        "*", "trunc(date(received_at), 'month') AS vintage"
    )
    vintage_window = series_window(INDUSTRY_YEAR_KEYS, "vintage")
    cumulative_window = vintage_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = vintage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = _aggregate_by_industry(
        wages, industries, "year_id", "vintage"
    ).select(
        *INDUSTRY_YEAR_KEYS,
        "vintage",
        F.sum("total").over(cumulative_window).alias("total"),
        F.sum("n_values").over(cumulative_window).alias("n_values"),
        F.sum("total").over(full_window).alias("final_total"),
        F.sum("n_values").over(full_window).alias("final_n"),
    )
    wage = rounded_mean(0)
    final_wage = rounded_mean(0, "final_total", "final_n")
    return running_totals.select(
        *INDUSTRY_YEAR_KEYS,
        "vintage",
        "n_values",
        wage.alias("avg_wages"),
        (final_wage - wage).alias("later_revision"),
    )


def compute_employment_weighted_wages(
    wages: DataFrame, payroll: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute the unweighted and headcount-weighted mean wage per year.

    Only industries with both a positive wage and a positive headcount are included.
    """
    raw_headcounts = with_payroll_year(payroll).filter(
        matches_measure(HEADCOUNT_VALUE_TYPE)
    )
    headcounts = _aggregate_by_industry(
        raw_headcounts.filter("value > 0"), industries, "year_id"
    ).select(*INDUSTRY_YEAR_KEYS, safe_ratio("total", "n_values").alias("headcount"))
    return (
        filter_positive_wages(wages)
        .join(headcounts, INDUSTRY_YEAR_KEYS)
        .groupBy("year_id")
        .agg(
            expr("count(*) AS n_industries"),
            expr("sum(headcount) AS total_headcount"),
            expr("double(sum(avg_wages)) / count(*) AS plain_wages"),
            expr("sum(avg_wages * headcount) / sum(headcount) AS weighted_wages"),
        )
    )


def compute_rank_changes(wages: DataFrame) -> DataFrame:
    """Rank industries by annual wage (ties share a rank) and compute the year-over-year gain."""
    valid_wages = filter_not_null(wages, "industry", "avg_wages").select(
        *INDUSTRY_YEAR_KEYS, "avg_wages"
    )
    ranks = count_above(
        valid_wages, valid_wages, ["year_id"], "avg_wages", "industry"
    ).selectExpr(
        *valid_wages.columns, "n_above + 1 AS wage_rank", "n_population AS n_industries"
    )
    rank_gain = lag_by_period("wage_rank", ["industry"], "year_id") - col("wage_rank")
    return ranks.withColumn("rank_gain", rank_gain)


def compute_approx_quantiles(
    payroll: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate wage quantiles per year, using sketches that combine map-side."""
    quantiles = percentile_approx(
        expr("double(value)"), list(WAGE_QUANTILES.values()), round(1 / rank_error)
    )
    quantile_exprs = (
        f"quantiles[{i}] AS {name}" for i, name in enumerate(WAGE_QUANTILES)
    )
    return (
        filter_reported_wages(payroll)
        .groupBy("year_id")
        .agg(expr("count(*) AS n_values"), quantiles.alias("quantiles"))
        .selectExpr("year_id", "n_values", *quantile_exprs)
    )


def _aggregate_by_industry(
    payroll: DataFrame, industries: DataFrame, *keys: str
) -> DataFrame:
    return sum_totals_by_name(
        payroll, filter_named_industries(industries), "industry_branch_code", keys
    )
