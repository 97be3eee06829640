"""Tests that sketches and random samples match exact results within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, query_as_pandas, collect_rows, run_sql
from wagebasket.operators import skew
from wagebasket.operators.sampling import bootstrap_yearly_means
from wagebasket.operators.sketches import approx_distinct_cube
from wagebasket.plans.models.jobs import price_index_bootstrap
from wagebasket.plans.quality import audits
from wagebasket.plans.quality.jobs import approx_survey_coverage, price_audit_sample
from wagebasket.plans.wages.jobs import approx_wage_quantiles
from wagebasket.sources import Sources


def test_approx_wage_quantiles_are_within_rank_error(spark, data_dir):
    _, wages_by_year = run_sql(
        """SELECT payroll_year, list(value::DOUBLE) FROM payroll
           WHERE value_type_code = 5958 AND calculation_code = 100
             AND payroll_year IS NOT NULL AND value IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    estimates = {
        year: stats for year, *stats in approx_wage_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == dict(wages_by_year).keys()
    for year, values in wages_by_year:
        n, *quantiles = estimates[year]
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.002) * n + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.002) * n - 1
            )


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir):
    _, exact = run_sql(
        """SELECT year(date_from) AS year_id, region_code, count(*), count(DISTINCT category_code),
                  count(DISTINCT (category_code, date_from))
           FROM prices
           WHERE category_code IS NOT NULL AND date_from IS NOT NULL AND region_code IS NOT NULL
           GROUP BY CUBE (year_id, region_code)""",
        data_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in approx_survey_coverage(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for year, region, n_rows, *distinct_counts in exact:
        assert estimates[year, region][0] == n_rows
        assert estimates[year, region][1:] == pytest.approx(
            distinct_counts, rel=0.03, abs=2
        )


def test_large_sketches_ignore_duplicates_and_row_order(spark):
    ids_df = spark.range(0, 200_000, numPartitions=1).selectExpr("id", "id % 2 AS half")
    duplicated_df = ids_df.union(ids_df).repartition(5)
    counts, counts_with_duplicates = (
        collect_rows(approx_distinct_cube(df, ["half"], {"ids": ["id"]}), "half", "ids")
        for df in (ids_df, duplicated_df)
    )
    assert_same_rows(counts, counts_with_duplicates)
    assert dict(counts) == pytest.approx(
        {0: 100_000, 1: 100_000, None: 200_000}, rel=0.03
    )


def test_audit_sample_draws_three_per_stratum_without_bias(spark, data_dir):
    _, candidates = run_sql(
        """SELECT DISTINCT price_id, category_code, year(date_from), value::DOUBLE FROM prices
           WHERE category_code IS NOT NULL AND date_from IS NOT NULL ORDER BY price_id""",
        data_dir,
    )
    strata = defaultdict(list)
    for row in candidates:
        strata[row[1:3]].append(row)

    sample = collect_rows(price_audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(3, len(rows)) for key, rows in strata.items()
    }
    assert all(row[4] == len(strata[row[1:3]]) for row in sample)
    relative_ranks = [
        (strata[row[1:3]].index(row[:4]) + 0.5) / row[4] for row in sample
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=1.5 / len(sample) ** 0.5)


def test_audit_sample_is_deterministic_per_seed(spark, awkward_dir):
    prices_df = Sources(spark, awkward_dir).prices
    sample = set(collect_rows(audits.price_audit_sample(prices_df, seed=1)))
    duplicated_df = prices_df.union(prices_df).repartition(3)
    assert set(collect_rows(audits.price_audit_sample(duplicated_df, seed=1))) == sample
    assert set(collect_rows(audits.price_audit_sample(prices_df, seed=2))) != sample


@pytest.mark.parametrize("listable_keys", [0, 10])
def test_skew_handling_preserves_audit_sample(
    spark, awkward_dir, monkeypatch, listable_keys
):
    expected = price_audit_sample(spark, awkward_dir).collect()
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", listable_keys)
    assert_same_rows(price_audit_sample(spark, awkward_dir).collect(), expected)


def assert_close_to_reference_bootstrap(
    values: np.ndarray, low: float, high: float
) -> None:
    means = np.random.default_rng(7).choice(values, (20_000, len(values))).mean(axis=1)
    bounds = np.quantile(means, [0.015, 0.1, 0.9, 0.985])
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_price_index_intervals_match_reference_bootstrap(spark, data_dir):
    changes_pdf = query_as_pandas("price_changes", data_dir).query(
        "avg_price > 0 and py_avg_price > 0"
    )
    indexes_by_year = (100 * changes_pdf.avg_price / changes_pdf.py_avg_price).groupby(
        changes_pdf.year_id
    )
    intervals = price_index_bootstrap(spark, data_dir).collect()
    assert len(intervals) == indexes_by_year.ngroups
    for year, n_series, price_index, low, high in intervals:
        values = indexes_by_year.get_group(year).to_numpy()
        assert (n_series, price_index) == (len(values), pytest.approx(values.mean()))
        if n_series >= 20:
            assert_close_to_reference_bootstrap(values, low, high)
        else:
            assert (low, high) == (None, None)


def test_sharded_bootstrap_is_deterministic_and_matches_reference_interval(spark):
    values = np.append(np.random.default_rng(1).lognormal(size=599), 150)
    rows = [(2020, row_id, value) for row_id, value in enumerate(values.tolist())]
    input_df = spark.createDataFrame(rows, "year_id int, id int, v double")
    first_run, second_run = (
        sorted(
            collect_rows(
                bootstrap_yearly_means(df, "id", "v", 1000, seed=4, shard_rows=100)
            )
        )
        for df in (input_df, input_df.repartition(3))
    )
    assert first_run == second_run and len(first_run) == 1000
    means = [mean for _, _, mean in first_run]
    assert_close_to_reference_bootstrap(values, *np.quantile(means, [0.05, 0.95]))


def test_tiny_shards_preserve_bootstrap_mean_and_variance(spark):
    rows = [(1, n, float(n)) for n in range(12)]
    input_df = spark.createDataFrame(rows, "year_id int, id int, v double")
    means = collect_rows(
        bootstrap_yearly_means(input_df, "id", "v", 4000, seed=1, shard_rows=1), "mean"
    )
    assert abs(np.mean(means) - 5.5) < 0.06
    assert abs(np.var(means) / (np.var(range(12)) / 12) - 1) < 0.08
