"""Annual food price models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile, size

from wagebasket.functions.arithmetic import safe_ratio
from wagebasket.operators.clustering import k_means
from wagebasket.operators.fixed_effects import fit_year_effects
from wagebasket.operators.joins import get_distinct_years, join_yearly
from wagebasket.operators.sampling import bootstrap_yearly_means
from wagebasket.operators.series import collect_histories
from wagebasket.plans.study.pairs import filter_positive_prices, price_pairs
from wagebasket.settings import DEFAULT_SEED
from wagebasket.sources import materialize


def bootstrap_index_intervals(
    prices: DataFrame,
    confidence_level: float = 0.9,
    n_resamples: int = 1000,
    min_series: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the unrounded yearly all-food index with a confidence interval from resampling foods.

    The interval is null for years with fewer than ``min_series`` price ratios.
    """
    ratio = safe_ratio("avg_price", "py_avg_price") * 100
    indexes = materialize(
        price_pairs(filter_positive_prices(prices)).select(
            "food_category", "year_id", ratio.alias("pct")
        )
    )
    tail_prob = (1 - confidence_level) / 2
    intervals = (
        bootstrap_yearly_means(indexes, "food_category", "pct", n_resamples, seed)
        .groupBy("year_id")
        .agg(percentile("mean", [tail_prob, 1 - tail_prob]).alias("ends"))
    )
    yearly_index = indexes.groupBy("year_id").agg(
        expr("count(*) AS n_series"),
        expr("double(sum(CAST(pct AS DECIMAL(38, 12)))) / count(*) AS y_y_price_pct"),
    )
    return join_yearly(yearly_index, intervals).selectExpr(
        *yearly_index.columns,
        f"if(n_series >= {min_series:d}, ends[0], NULL) AS low_pct",
        f"if(n_series >= {min_series:d}, ends[1], NULL) AS high_pct",
    )


def compute_fixed_effects_index(prices: DataFrame) -> DataFrame:
    """Return the yearly price level (first year = 100), controlling for food fixed effects.

    Foods that enter, leave or skip years therefore do not distort the index.
    """
    log_prices = filter_positive_prices(prices).selectExpr(
        "*", "ln(avg_price) AS log_price"
    )
    return fit_year_effects(log_prices, ["food_category"], "log_price").selectExpr(
        "year_id", "n_series AS n_foods", "100 * exp(effect) AS price_level"
    )


def cluster_price_paths(
    prices: DataFrame, k: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the foods priced in every year by the logs of their successive price ratios."""
    histories = materialize(
        collect_histories(
            filter_positive_prices(prices), ["food_category"], "year_id", ["avg_price"]
        )
    )
    n_years = get_distinct_years(
        histories.selectExpr("explode(history.year_id) AS year_id")
    ).count()
    # Divide whole cents so that equal ratios produce identical doubles at any price level.
    paths = (
        histories.filter(size("history") == max(n_years, 2))
        .selectExpr(
            "food_category",
            "transform(history, h -> double(h.avg_price * 100)) AS cents",
        )
        .selectExpr(
            "food_category",
            "transform(slice(cents, 2, size(cents)), (next, i) -> ln(next / cents[i])) AS path",
        )
    )
    return k_means(paths, "path", k, seed).drop("path")
