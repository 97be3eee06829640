"""Validate the operators against brute-force results on small tables."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.comparing import assert_same_rows, collect_rows
from wagebasket.operators import (
    aggregates,
    joins,
    ordered,
    quantiles,
    ranking,
    regression,
    rows,
    series,
    skew,
)
from wagebasket.operators.chains import find_chain_roots

sparse_panels = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.none() | st.integers(0, 9)),
    st.none() | st.integers(-5, 5),
    min_size=12,
)
parametrize_window_modes = pytest.mark.parametrize("gathered", [True, False])


@pytest.fixture(scope="module", autouse=True)
def several_slices(spark):
    """Disable AQE partition coalescing so these small tables span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (group, position, value) rows, most of which belong to one group."""
    rng = random.Random(3)
    groups = ["hot"] * 400 + ["warm"] * 40 + [None] * 30 + ["single"]
    records = [
        (group, position, rng.randrange(-20, 60))
        for position, group in enumerate(groups)
    ]
    rng.shuffle(records)
    return records


@pytest.fixture(scope="module")
def lopsided_frame(spark, lopsided):
    return spark.createDataFrame(lopsided, "g string, position int, v int").cache()


def get_group_rows(records, group):
    return sorted((position, value) for g, position, value in records if g == group)


# Skip shrinking: minimising a failing example would take hundreds of Spark jobs.
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(panel=sparse_panels)
def test_prior_period_matches_self_join(spark, panel):
    df = spark.createDataFrame(
        [(*key_period, v) for key_period, v in panel.items()], "k string, t int, v int"
    )
    expected = [
        (key, period, value, panel[key, period - 1])
        for (key, period), value in panel.items()
        if key is not None and period is not None and (key, period - 1) in panel
    ]
    assert_same_rows(
        series.with_prior_period(df, ["k"], "t", ["v"]).collect(), expected
    )


def test_lag_lead_runs_and_gaps_on_sparse_series(spark):
    points = [
        ("a", period, Decimal(value))
        for period, value in ((1, 1), (2, 2), (5, 1), (7, -4))
    ]
    df = spark.createDataFrame(points, "k string, t int, v decimal(5,0)")
    window_args = ["k"], "t"
    shifted_df = df.select(
        series.lag_by_period("v", *window_args),
        series.lag_by_period("v", *window_args, 3),
        series.later("v", *window_args),
    )
    assert collect_rows(shifted_df) == [
        (None, None, 2),
        (1, None, None),
        (None, 2, None),
        (None,) * 3,
    ]
    assert collect_rows(series.find_gaps(df, *window_args)) == [
        ("a", 3, 4),
        ("a", 6, 6),
    ]
    assert collect_rows(series.number_runs(df, *window_args), "run") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]
    filled_df = series.fill_gaps(df, *window_args, "v").filter("is_filled")
    assert collect_rows(filled_df, "t", "v") == [(3, 2), (4, 1), (6, -2)]


def test_boundary_filter_does_not_duplicate_single_period(spark):
    df = spark.createDataFrame([(3, "x"), (3, "y"), (None, "z")], "t int, k string")
    assert_same_rows(
        series.filter_boundary_periods(df, "t").collect(), [(3, "x"), (3, "y")]
    )


def test_hot_key_is_split_across_partitions(lopsided_frame):
    partitioned_df = ordered._slice(lopsided_frame, ["g"], ["position"])
    assert partitioned_df.filter("g = 'hot'").select("_slice").distinct().count() >= 5


@parametrize_window_modes
def test_running_total(lopsided, lopsided_frame, gathered):
    expected = [
        (g, p, v, sum(w for q, w in group if q <= p), sum(w for _, w in group))
        for g, p, v in lopsided
        for group in [get_group_rows(lopsided, g)]
    ]
    result = ordered.running_total(lopsided_frame, ["g"], ["position"], "v", gathered)
    assert_same_rows(result.collect(), expected)


@parametrize_window_modes
def test_with_previous_propagates_nulls(spark, lopsided, gathered):
    records = [(g, p, v if v % 2 else None) for g, p, v in lopsided]
    expected = [
        (g, p, v, prev_value)
        for g in {g for g, _, _ in records}
        for (_, prev_value), (p, v) in itertools.pairwise(
            [(None, None), *get_group_rows(records, g)]
        )
    ]
    df = spark.createDataFrame(records, "g string, position int, v int")
    result = ordered.with_previous(df, ["g"], ["position"], "v", "before", gathered)
    assert_same_rows(result.collect(), expected)


def test_rows_are_numbered_across_partitions(lopsided, lopsided_frame):
    expected = [
        (g, p, v, sum(q >= p for q, _ in get_group_rows(lopsided, g)))
        for g, p, v in lopsided
    ]
    result = ordered.number_rows(lopsided_frame, ["g"], [desc("position")], "n")
    assert_same_rows(result.collect(), expected)


def test_rows_are_numbered_globally_without_group_keys(lopsided, lopsided_frame):
    result = ordered.number_rows(lopsided_frame, [], ["position"], "n")
    assert_same_rows(result.collect(), [(g, p, v, p + 1) for g, p, v in lopsided])


def test_count_above_excludes_ties(lopsided, lopsided_frame):
    population = [(g, v) for g, _, v in lopsided if g != "warm"]
    expected = [
        (g, p, v, sum(w > v for w in peers), len(peers))
        for g, p, v in lopsided
        for peers in [[w for h, w in population if h == g]]
    ]
    population_df = lopsided_frame.filter("g IS DISTINCT FROM 'warm'")
    result = ranking.count_above(lopsided_frame, population_df, ["g"], "v", "position")
    assert_same_rows(result.collect(), expected)


@parametrize_window_modes
def test_percentiles_match_numpy_interpolation(lopsided, lopsided_frame, gathered):
    percentiles = {"low": 0, "odd": 37, "median": 50, "high": 100}
    expected = [
        (g, len(values), *np.percentile(values, list(percentiles.values())).tolist())
        for g in {g for g, _, _ in lopsided}
        for values in [[v for _, v in get_group_rows(lopsided, g)]]
    ]
    counts = quantiles.count_values(lopsided_frame, ["g"], "v")
    result = quantiles.exact_percentiles(counts, ["g"], "v", percentiles, gathered)
    assert_same_rows(result.collect(), expected)


def test_filter_extreme_rows_keeps_ties_and_ignores_nulls(spark):
    records = [("a", 1), ("a", 1), ("a", 2), (None, 5), (None, None), ("b", None)]
    df = spark.createDataFrame(records, "g string, v int")
    assert_same_rows(
        ranking.filter_extreme_rows(df, "v").collect(), [("a", 1), ("a", 1)]
    )
    max_df = ranking.filter_extreme_rows(df, "v", largest=True, by=["g"])
    assert_same_rows(max_df.collect(), [("a", 2), (None, 5)])


def test_top_k_per_group(lopsided_frame):
    top_df = ranking.top_k_per_group(
        lopsided_frame.filter("g = 'hot'"), ["g"], ["position"], 2
    )
    assert collect_rows(top_df, "position", "place") == [(0, 1), (1, 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("heavy_from", [20, 1000])
def test_join_lookup_matches_plain_join_above_broadcast_threshold(
    spark, lopsided_frame, monkeypatch, how, heavy_from
):
    lookup_df = spark.createDataFrame(
        [("hot", "x" * 2000), ("unused", "y")], "g string, name string"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", heavy_from)
    assert not joins.fits_broadcast(lookup_df)
    assert joins.fits_broadcast(lookup_df.select("g"))
    salted_df = joins.join_lookup(lopsided_frame, lookup_df, "g", how)
    assert_same_rows(
        salted_df.collect(), lopsided_frame.join(lookup_df, "g", how).collect()
    )


@pytest.mark.parametrize("bitmap_words", [1, 1000])
def test_filter_by_keys_is_exact_regardless_of_bitmap_saturation(
    spark, lopsided, lopsided_frame, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    keys_df = spark.range(-20, 200).selectExpr("nullif(id div 4 * 7, 0) AS position")
    expected = [row for row in lopsided if row[1] in range(7, 350, 7)]
    assert_same_rows(
        joins.filter_by_keys(lopsided_frame, keys_df, "position").collect(), expected
    )


@pytest.mark.parametrize(
    ("listable", "heavy"), [(1, {"hot"}), (9, {"hot", "warm", None})]
)
def test_skew_handling_routes_each_row_to_exactly_one_branch(
    lopsided, lopsided_frame, monkeypatch, listable, heavy
):
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", listable)
    result = skew.apply_with_skew_handling(
        lopsided_frame,
        ["g"],
        lambda df, gathered: df.withColumn("gathered", lit(gathered)),
    )
    assert_same_rows(
        result.collect(), [(*row, row[0] not in heavy) for row in lopsided]
    )


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    input_df = spark.range(n_rows).selectExpr("id div 5 AS g")
    partition_ids = skew.apply_with_skew_handling(
        input_df, ["g"], lambda df, _: df.select(spark_partition_id().alias("n"))
    )
    sizes = [size for _, size in partition_ids.groupBy("n").count().collect()]
    assert sum(sizes) == n_rows and max(sizes) < 1500


def test_deduplicate_by_key_keeps_same_whole_row_regardless_of_input_order(spark):
    records = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), (None, None, "w")]
    for permutation in (records, records[::-1]):
        df = spark.createDataFrame(permutation, "k string, t int, v string")
        deduplicated_df = aggregates.deduplicate_by_key(df, ["k"], ["t"])
        assert_same_rows(deduplicated_df.collect(), [("a", 1, "y"), (None, None, "w")])


def test_period_mean_requires_numeric_column(spark):
    df = spark.createDataFrame(
        [(1, 1, "0.5"), (1, 2, "0.5")], "t int, whole int, text string"
    )
    assert collect_rows(aggregates.period_mean(df, [], "t", "whole", 0, "mean")) == [
        (1, 2)
    ]
    with pytest.raises(TypeError, match="text"):
        aggregates.period_mean(df, [], "t", "text", 0, "mean")


def test_union_distinct_null_pads_mismatched_schemas_and_deduplicates(spark):
    left = spark.createDataFrame([(1, None), (1, "x"), (1, "x")], "t int, a string")
    right = rows.null_pad(spark.range(1, 3).toDF("t"), {"b": "int", "t": "int"})
    assert_same_rows(
        rows.union_distinct(left, right).collect(),
        [(1, None, None), (1, "x", None), (2, None, None)],
    )


def test_linear_regression_handles_degenerate_inputs(spark):
    points = [("flat x", 0.1, float(y)) for y in range(30)]
    points += [("flat y", float(x), 0.1) for x in range(30)]
    points += [("one", 1.0, 1.0), ("one", None, 2.0), ("none", 1.0, None)]
    df = spark.createDataFrame(points, "g string, x double, y double").repartition(7)
    assert_same_rows(
        regression.fit_linear_regression(df, "y", "x", ["g"]).collect(),
        [
            ("flat x", 30, *[None] * 3),
            ("flat y", 30, 0.0, 0.1, 1.0),
            ("one", 1, *[None] * 3),
        ],
    )


def test_fitted_values_without_group_keys(spark):
    df = spark.createDataFrame([(0, 1), (1, 3), (2, None), (None, 9)], "x int, y int")
    fitted = collect_rows(regression.with_fitted_values(df, "y", "x"), "x", "fitted")
    assert_same_rows(fitted, [(0, 1.0), (1, 3.0), (2, 5.0), (None, None)])


def test_two_regressor_fit_matches_numpy_and_is_null_when_collinear(spark):
    a, b, y = np.random.default_rng(0).normal(size=(3, 20))
    points = [("free", *point) for point in np.c_[a, b, y].tolist()]
    points += [("tied", *point) for point in np.c_[a, 0.3 * a + 7, y].tolist()]
    df = spark.createDataFrame(points, "g string, a double, b double, y double")
    coefficients, (rss,), *_ = np.linalg.lstsq(np.c_[np.ones(20), a, b], y)
    fit = regression.fit_two_regressors(df, "y", "a", "b", ["g"])
    assert_same_rows(
        collect_rows(
            fit, "g", "intercept", "first_slope", "second_slope", "residual_squares"
        ),
        [("free", *coefficients, rss), ("tied", None, None, None, None)],
    )


def test_leave_one_out_is_numerically_stable_with_high_leverage_point(spark):
    x = np.array([0.1, 0.2, 1e8, 0.4, 0.3])
    y = np.array([1.0, 3.0, 2.0, 7.0, 4.0])
    df = spark.createDataFrame(
        np.c_[range(5), x, y].tolist(), "t double, x double, y double"
    )
    expected = [
        (
            np.polyval(np.polyfit(np.delete(x, i), np.delete(y, i), 1), x[i]),
            np.delete(y, i).mean(),
        )
        for i in range(5)
    ]
    result = regression.predict_leave_one_out(df, "y", "x", [], "t")
    assert_same_rows(collect_rows(result, "line_of_others", "mean_of_others"), expected)


def test_find_chain_roots_resolves_long_chains_and_rejects_cycles(spark):
    edges = spark.range(1, 12).selectExpr("id AS node", "id - 1 AS parent")
    roots = find_chain_roots(edges, "node", "parent")
    assert_same_rows(roots.collect(), [(node, 0) for node in range(1, 12)])
    cyclic_edges = spark.range(2).selectExpr("id AS node", "1 - id AS parent")
    with pytest.raises(ValueError, match="circle"):
        find_chain_roots(cyclic_edges, "node", "parent", max_doublings=2)
