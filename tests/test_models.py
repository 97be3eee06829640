"""Validate the models against their defining equations, brute-force results and holdout years."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, query_as_pandas, collect_rows
from tests.tables import category, money, price
from wagebasket.operators import clustering, solvers
from wagebasket.operators.solvers import fit_robust_lines
from wagebasket.plans.models import jobs, price_models, seasonal, wage_models
from wagebasket.plans.models.forecasting import forecast
from wagebasket.plans.study.panel import read_annual_prices, read_annual_wages
from wagebasket.sources import Sources, materialize


def log_prices(data_dir: str) -> pd.DataFrame:
    """Return log prices pivoted to one row per food category and one column per year."""
    valid_prices = (
        query_as_pandas("annual_prices", data_dir)
        .query("avg_price > 0")
        .dropna(subset="food_category")
    )
    return np.log(
        valid_prices.pivot(index="food_category", columns="year_id", values="avg_price")
    )


def annual_prices(spark, **series: dict):
    rows = [
        (food, year, money(v))
        for food, years in series.items()
        for year, v in years.items()
    ]
    return spark.createDataFrame(
        rows, "food_category string, year_id int, avg_price decimal(18,2)"
    )


def test_two_way_index_matches_dummy_variable_regression(spark, data_dir):
    log_levels = log_prices(data_dir).stack().reset_index(name="level")
    year_dummies = pd.get_dummies(log_levels.year_id)
    design = np.c_[
        year_dummies.iloc[:, 1:], pd.get_dummies(log_levels.food_category)
    ].astype(float)
    effects = [
        0,
        *np.linalg.lstsq(design, log_levels.level)[0][: year_dummies.shape[1] - 1],
    ]
    expected = zip(year_dummies.columns, year_dummies.sum(), 100 * np.exp(effects))
    assert_same_rows(jobs.two_way_price_index(spark, data_dir).collect(), expected)


def test_index_is_null_for_years_disconnected_from_base_year(spark):
    prices = annual_prices(
        spark, a={1: 1, 3: 2}, b={3: 50, 4: 75}, c={2: 1, 5: 9}, d={6: 4}
    )
    assert_same_rows(
        price_models.compute_fixed_effects_index(prices).collect(),
        [
            (1, 1, 100.0),
            (2, 1, None),
            (3, 2, 200.0),
            (4, 1, 300.0),
            (5, 1, None),
            (6, 1, None),
        ],
    )


def loss_gradient(
    x: np.ndarray, y: np.ndarray, slope: float, intercept: float
) -> list[float]:
    residual = y - intercept - slope * x
    influence = residual / np.sqrt(4 + residual**2)
    return [influence.sum(), influence @ x / np.abs(x).max()]


def test_robust_regression_minimises_loss(spark, data_dir):
    wage_trends = query_as_pandas("wage_trends", data_dir).query(
        "avg_wages > 0 and py_avg_wages > 0"
    )
    gdp_growth = query_as_pandas("home_growth", data_dir).dropna()
    points = wage_trends.merge(gdp_growth, left_on="prev_year_id", right_on="year")
    series = {
        key: group
        for key, group in points.groupby(["industry", "country"])
        if len(group) >= 8 and group.growth.nunique() > 1
    }
    fits = jobs.robust_gdp_sensitivity(spark, data_dir).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(series) != []
    for industry, country, n, slope, intercept in fits:
        group = series[industry, country]
        y = 100 * group.avg_wages / group.py_avg_wages - 100
        assert n == len(group)
        assert loss_gradient(group.growth, y, slope, intercept) == pytest.approx(
            [0, 0], abs=1e-7
        )


def test_robust_regression_converges_on_heavy_tailed_and_noiseless_data():
    rng = np.random.default_rng(2)
    xs = [rng.standard_cauchy(9) * 10.0 ** rng.integers(-1, 3) for _ in range(500)]
    ys = [rng.standard_cauchy(9) * 10.0 ** rng.integers(-1, 5) for _ in range(500)]
    for x, y, coefficients in zip(xs, ys, fit_robust_lines(xs, ys, 2)):
        assert loss_gradient(x, y, *coefficients) == pytest.approx([0, 0], abs=1e-7)
    assert fit_robust_lines([xs[0]], [3 - 1e4 * xs[0]], 2)[0] == pytest.approx(
        [-1e4, 3]
    )


def test_gdp_trend_matches_hp_filter_per_consecutive_run(spark, data_dir):
    levels = query_as_pandas("gdp_one_row_per_year", data_dir).query("gdp > 0")
    levels = levels.sort_values(["country", "year"])
    run_id = levels.groupby("country").year.diff().ne(1).cumsum()
    expected = []
    for _, run in levels.groupby(run_id):
        if (n := len(run)) >= 5:
            design = np.vstack([np.eye(n), 10 * np.diff(np.eye(n), 2, axis=0)])
            trend = np.exp(
                np.linalg.lstsq(design, np.r_[np.log(run.gdp), np.zeros(n - 2)])[0]
            )
            start = [run.year.min()] * n
            cycle = 100 * run.gdp / trend
            expected += zip(run.country, run.year, start, run.gdp, trend, cycle)
    assert_same_rows(jobs.gdp_trend_cycle(spark, data_dir).collect(), expected)


def assert_kmeans_converged(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, k: int
) -> None:
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.99


def test_foods_are_assigned_to_nearest_centroid(spark, sample_dir):
    paths = log_prices(sample_dir).dropna().diff(axis=1).iloc[:, 1:]
    result = (
        jobs.price_path_clusters(spark, sample_dir)
        .toPandas()
        .set_index("food_category")
    )
    assert sorted(result.index) == sorted(paths.index)
    result = result.loc[paths.index]
    assert_kmeans_converged(
        paths.to_numpy(), result.cluster_id.to_numpy(), result.distance.to_numpy(), 8
    )


def test_kmeans_converges_from_poor_initialisation_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 2)) + 4 * rng.integers(2, size=(300, 2))
    points_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id int, v array<double>"
    )
    first, second = (
        clustering.k_means(df, "v", 4, seed=1).orderBy("id").toPandas()
        for df in (points_df.coalesce(1), points_df.repartition(3))
    )
    assert_kmeans_converged(
        points, first.cluster_id.to_numpy(), first.distance.to_numpy(), 4
    )
    assert list(first.cluster_id) == list(second.cluster_id)


def test_empty_cluster_is_reseeded_with_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_starting_centres", lambda *_: np.array([[0.0], [-99.0]])
    )
    df = spark.createDataFrame([([0.0],), ([1.0],), ([9.0],)], "v array<double>")
    result = collect_rows(
        clustering.k_means(df, "v", 2, seed=0), "cluster_id", "distance"
    )
    assert_same_rows(result, [(0, 0.5), (0, 0.5), (1, 0.0)])


def test_identical_paths_share_cluster_regardless_of_price_level(spark):
    prices = annual_prices(
        spark,
        a={1: 1, 4: 1.1},
        b={1: 3, 4: 3.3},
        c={1: 2, 4: 1},
        late={4: 1},
        free={1: 0, 4: 1},
    )
    labels = dict(
        collect_rows(
            price_models.cluster_price_paths(prices), "food_category", "cluster_id"
        )
    )
    assert labels.keys() == {"a", "b", "c"} and set(labels.values()) == {0, 1}
    assert labels["a"] == labels["b"]
    assert price_models.cluster_price_paths(prices.where("year_id = 4")).isEmpty()


def test_forecast_error_does_not_exceed_pooled_drift_baseline(spark, sample_dir):
    log_levels = log_prices(sample_dir)
    log_levels = log_levels.reindex(
        columns=range(log_levels.columns.min(), log_levels.columns.max() + 1)
    )
    latest_year = log_levels.columns.max()
    changes = log_levels.diff(axis=1)
    forecasts = jobs.price_forecast(spark, sample_dir).toPandas()

    origins = log_levels.loc[:, latest_year - 5 :].stack()
    assert_same_rows(
        zip(
            forecasts.food_category,
            forecasts.year_id - 1,
            np.log(forecasts.py_avg_price),
        ),
        [(*key, level) for key, level in origins.items()],
    )
    assert np.isfinite(np.log(forecasts.forecast_price)).all()
    observed = forecasts.dropna()
    drift = {
        year: changes.loc[:, : year - 1].stack().mean()
        for year in set(observed.year_id)
    }
    baseline_errors = np.log(
        observed.py_avg_price / observed.avg_price
    ) + observed.year_id.map(drift)
    assert len(observed) == changes.loc[:, latest_year - 4 :].count().sum()
    assert (
        np.log(observed.forecast_price / observed.avg_price).abs().mean()
        <= baseline_errors.abs().mean()
    )


def test_forecast_has_no_lookahead_leakage(spark, sample_dir):
    prices = materialize(read_annual_prices(Sources(spark, sample_dir)))
    target_year = prices.selectExpr("max(year_id) - 2").first()[0]
    perturbed_prices = prices.selectExpr(
        "food_category",
        "year_id",
        f"if(year_id < {target_year}, avg_price, 1 + pmod(hash(avg_price), 90)) AS avg_price",
    )
    before, after = (
        sorted(
            collect_rows(
                forecast(df).where(f"year_id <= {target_year}").drop("avg_price")
            )
        )
        for df in (prices, perturbed_prices)
    )
    assert before == after != []


def test_forecast_falls_back_to_last_price_without_history(spark):
    assert collect_rows(forecast(annual_prices(spark, a={7: 3}))) == [
        ("a", 8, 3, None, 3)
    ]


def same_year_auc(samples: pd.DataFrame, score: pd.Series) -> float:
    n_concordant = n_pairs = 0
    for _, group in samples.assign(score=score).groupby("year_id"):
        margins = np.subtract.outer(
            group.score[group.fell].values, group.score[~group.fell].values
        )
        n_concordant = n_concordant + (np.sign(margins) + 1).sum() / 2
        n_pairs = n_pairs + margins.size
    return n_concordant / n_pairs


def test_classifier_auc_and_brier_score_on_holdout_years(spark, sample_dir):
    ratios = query_as_pandas("wage_trends", sample_dir).query(
        "avg_wages > 0 and py_avg_wages > 0"
    )
    ratios = ratios.eval("ratio = avg_wages / py_avg_wages")[
        ["industry", "year_id", "ratio"]
    ]
    lagged_ratios = ratios.assign(year_id=ratios.year_id + 1).rename(
        columns={"ratio": "last_ratio"}
    )
    samples = ratios.merge(lagged_ratios).eval("fell = ratio < 1")
    is_train = samples.year_id <= samples.year_id.max() - 3

    predictions = jobs.wage_decline_classifier(spark, sample_dir).toPandas()
    holdout = samples[~is_train].merge(predictions)
    assert len(holdout) == len(predictions) == (~is_train).sum()
    assert (holdout.declined == holdout.fell).all()
    probability = holdout.decline_probability
    assert probability.between(0, 1).all()
    assert (
        same_year_auc(holdout, probability)
        >= same_year_auc(holdout, -holdout.last_ratio) - 0.05
    )
    base_rate = samples.fell[is_train].mean()
    assert ((probability - holdout.fell) ** 2).mean() <= (
        (base_rate - holdout.fell) ** 2
    ).mean()


def test_classifier_is_deterministic_and_has_no_target_leakage(spark, sample_dir):
    sources = Sources(spark, sample_dir)
    wages = materialize(read_annual_wages(sources))
    latest_year = wages.selectExpr("max(year_id)").first()[0]
    perturbed_wages = wages.selectExpr(
        "industry",
        "year_id",
        f"avg_wages * if(year_id = {latest_year}, 2, 1) AS avg_wages",
    )
    before, after = (
        wage_models.predict_declines(
            wage_models.build_wage_features(df, sources.economies)
        ).drop("declined")
        for df in (wages, perturbed_wages.repartition(3))
    )
    assert sorted(before.collect()) == sorted(after.collect())


def test_wage_models_handle_empty_training_set(spark, sources_of):
    records = [("Mill", year, money(100 + year)) for year in (1, 2, 3)]
    wages = spark.createDataFrame(
        records, "industry string, year_id int, avg_wages decimal(18,0)"
    )
    features = wage_models.build_wage_features(wages, sources_of().economies)
    assert collect_rows(wage_models.predict_declines(features)) == [
        ("Mill", 3, False, 0.5)
    ]
    predictions = wage_models.predict_growth(features.fillna({"last_gdp_growth": 1}))
    assert collect_rows(predictions, "year_id", "predicted_growth") == [(3, None)]
    assert dict(predictions.dtypes)["predicted_growth"] == "double"


def true_trend(year: int, month: int) -> float:
    return 100 * math.exp(0.03 * (year - 2000 + month / 12))


def true_seasonality(year: int, month: int) -> float:
    """Return a seasonal factor that peaks in winter and grows in amplitude each year."""
    return math.exp((0.1 + 0.005 * (year - 2000)) * math.cos((month - 1) * math.pi / 6))


@pytest.fixture
def seasonal_months(sources_of):
    """Decompose monthly prices with summer-only data for 2010, a 10x outlier and a sentinel date."""
    months = [
        (y, m)
        for y in range(2000, 2020)
        for m in range(1, 13)
        if y != 2010 or 6 <= m <= 7
    ]
    outlier_factors = {(2005, 3): 10}
    prices = [
        price(
            1,
            date(*period, 9),
            true_trend(*period)
            * true_seasonality(*period)
            * outlier_factors.get(period, 1),
        )
        for period in months
    ]
    prices += [price(1, "2099-12-31", 120), price(1, 2003, -1), price(1, None, 5)]
    prices += [price(2, 2003, 7)]
    sources = sources_of(
        prices=prices, categories=[category(1, "Leek"), category(2, "Quince")]
    )
    return seasonal.seasonally_adjust_monthly(sources.prices, sources.categories)


def test_decomposition_recovers_growing_seasonality_despite_outlier(seasonal_months):
    for row in seasonal_months.collect():
        period = row.month_start.year, row.month_start.month
        reconstructed_price = (
            row.trend_price * row.seasonal_factor * row.remainder_factor
        )
        assert reconstructed_price == pytest.approx(row.avg_price)
        if row.food_category == "Quince":
            assert (row.trend_price, row.seasonal_factor) == pytest.approx((7, 1))
        elif period[0] < 2099:
            assert row.seasonal_factor == pytest.approx(
                true_seasonality(*period), rel=0.025
            )
            assert row.trend_price == pytest.approx(true_trend(*period), rel=0.01)


def test_seasonal_adjustment_removes_bias_from_summer_only_year(seasonal_months):
    (partial_year,) = (
        seasonal.seasonally_adjust_annual(seasonal_months)
        .where("year_id = 2010")
        .collect()
    )
    full_year_mean = np.mean([true_trend(2010, month) for month in range(1, 13)])
    assert partial_year.n_months == 2 and partial_year.avg_price < 0.9 * full_year_mean
    assert partial_year.adjusted_price == pytest.approx(full_year_mean, rel=0.01)


def test_robust_regression_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(solvers, "_MAX_NEWTON_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_robust_lines([np.arange(5.0)], [np.array([0.0, 1, 2, 3, 90])], 1.0)
