"""Breadth, duration and recovery of wage declines. All functions take annual wages as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.functions.arithmetic import percent_change
from wagebasket.operators.series import collect_histories, number_runs
from wagebasket.plans.study.pairs import filter_positive_wages, wage_pairs
from wagebasket.plans.study.wages import wage_falls


def count_industries_by_trend(wages: DataFrame) -> DataFrame:
    """Count the industries with a declining, flat, growing or unknown wage trend per year."""
    return (
        wage_pairs(wages)
        .groupBy("year_id")
        .agg(
            expr("count_if(avg_wages < py_avg_wages) AS n_decline"),
            expr("count_if(avg_wages = py_avg_wages) AS n_flat"),
            expr("count_if(avg_wages > py_avg_wages) AS n_growth"),
            expr("count_if(avg_wages IS NULL OR py_avg_wages IS NULL) AS n_unknown"),
        )
        .selectExpr("*", "n_decline + n_flat + n_unknown = 0 AS all_grew")
    )


def find_decline_runs(wages: DataFrame) -> DataFrame:
    """Find each industry's runs of consecutive annual declines, with length and percent change."""
    declines = number_runs(
        wage_falls(filter_positive_wages(wages)), ["industry"], "year_id"
    )
    runs = declines.groupBy("industry", "run").agg(
        expr("min(year_id) AS start_year"),
        expr("max(year_id) AS end_year"),
        expr("int(count(*)) AS n_years"),
        expr("max(py_avg_wages) AS wage_before"),
        expr("min(avg_wages) AS wage_after"),
    )
    total_pct_change = percent_change("wage_after", "wage_before", 2)
    return runs.drop("run").withColumn("total_pct_change", total_pct_change)


def get_wage_recoveries(wages: DataFrame) -> DataFrame:
    """For each decline, return the first year the wage regained its prior level, or null."""
    histories = collect_histories(
        filter_positive_wages(wages), ["industry"], "year_id", ["avg_wages"]
    )
    declines = (
        histories.selectExpr("*", "posexplode(history) AS (position, now)")
        .selectExpr("*", "get(history, position - 1) AS before")
        .filter("before.year_id + 1 = now.year_id AND now.avg_wages < before.avg_wages")
    )
    is_recovered = (
        "later -> later.year_id > now.year_id AND later.avg_wages >= before.avg_wages"
    )
    return declines.selectExpr(
        "*", f"get(filter(history, {is_recovered}), 0) AS recovery"
    ).selectExpr(
        "industry",
        "now.*",
        "before.avg_wages AS py_avg_wages",
        "recovery.year_id AS recovery_year",
        "recovery.avg_wages AS recovery_wages",
        "recovery.year_id - now.year_id AS years_to_recover",
    )
