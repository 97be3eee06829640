"""Annual food price forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.operators.joins import attach, join_yearly
from wagebasket.operators.series import lag_by_period, later, get_period_bounds
from wagebasket.plans.study.pairs import filter_positive_prices
from wagebasket.sources import materialize


def forecast(
    prices: DataFrame, backtest_years: int = 5, spike_threshold: float = 0.15
) -> DataFrame:
    """Forecast each food's price for the next year and for each of the last ``backtest_years``.

    The predicted log price change is the historical mean yearly change of all foods (``drift``)
    plus a fraction (``share``) of a mean-reversion term (``pull``). That term is the gap to the
    median of the food's last three levels relative to other foods, and applies only if its size
    exceeds ``spike_threshold``. Both parameters are refitted per target year on earlier years only.
    """
    changes = materialize(_with_adjacent_log_changes(filter_positive_prices(prices)))
    features = _with_mean_reversion(changes, spike_threshold)
    model_params = _learn(
        features, get_period_bounds(changes, "year_id"), backtest_years
    )
    return join_yearly(features, model_params).selectExpr(
        "food_category",
        "year_id + 1 AS year_id",
        "avg_price AS py_avg_price",
        "next_price AS avg_price",
        "py_avg_price * exp(drift + share * pull) AS forecast_price",
    )


def _with_adjacent_log_changes(prices: DataFrame) -> DataFrame:
    """Add the year-over-year log price changes for the previous, current and next year.

    The changes are cast to decimal so that their sums do not depend on row order.
    """
    window_args = ["food_category"], "year_id"
    with_adjacent_prices = prices.withColumns(
        {
            "price_before_last": lag_by_period("avg_price", *window_args, 2),
            "last_price": lag_by_period("avg_price", *window_args),
            "next_price": later("avg_price", *window_args),
        }
    )
    ratio_exprs = {
        "last_change": "double(last_price) / price_before_last",
        "this_change": "double(avg_price) / last_price",
        "next_change": "double(next_price) / avg_price",
    }
    change_exprs = (
        f"CAST(ln({ratio}) AS DECIMAL(12, 9)) AS {name}"
        for name, ratio in ratio_exprs.items()
    )
    return with_adjacent_prices.selectExpr(*prices.columns, "next_price", *change_exprs)


def _with_mean_reversion(changes: DataFrame, spike_threshold: float) -> DataFrame:
    """Add each change's ``excess`` over the all-food mean, and the mean-reversion term ``pull``."""
    periods = ("last", "this", "next")
    yearly_means = changes.groupBy("year_id").agg(
        *(
            expr(f"CAST(avg({period}_change) AS DECIMAL(12, 9)) AS {period}_common")
            for period in periods
        )
    )
    return join_yearly(changes, yearly_means).selectExpr(
        "*",
        *(
            f"{period}_change - {period}_common AS {period}_excess"
            for period in periods
        ),
        "sort_array(array(0BD, this_excess, this_excess + last_excess))[1] AS strayed",
        f"if(last_excess IS NOT NULL AND abs(strayed) > {spike_threshold}, -strayed, 0BD) AS pull",
    )


def _learn(
    features: DataFrame, year_bounds: DataFrame, backtest_years: int
) -> DataFrame:
    """Estimate ``drift`` and ``share`` for each forecast origin over an expanding window."""
    agg_exprs = {
        "n_changes": "count(next_change)",
        "changes": "sum(next_change)",
        "followed": "sum(pull * next_excess)",
        "pulled": "sum(if(next_change IS NULL, 0, pull * pull))",
    }
    yearly_stats = features.groupBy("year_id").agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items())
    )
    before_origin = "FILTER (WHERE year_id < origin)"
    cumulative_stats = (
        attach(yearly_stats, year_bounds, [])
        .selectExpr(
            "*", f"explode(sequence(last - {backtest_years:d}, last)) AS origin"
        )
        .groupBy("origin")
        .agg(
            *(
                expr(f"double(sum({name}) {before_origin}) AS {name}")
                for name in agg_exprs
            )
        )
    )
    # The + 1 is a ridge penalty that keeps the share near zero until several spikes are observed.
    return cumulative_stats.selectExpr(
        "origin AS year_id",
        "nvl(try_divide(changes, n_changes), 0) AS drift",
        "least(1, greatest(0, nvl(followed / (pulled + 1), 0))) AS share",
    )
