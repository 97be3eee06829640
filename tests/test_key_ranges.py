"""Tests for covering key ranges and the page skipping they enable on sorted tables."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col

from tests.watching import collect_scan_metrics
from wagebasket.operators import joins
from wagebasket.operators.key_ranges import compute_covering_ranges, in_ranges
from wagebasket.sources import BatchTable

LEAST, GREATEST = -(1 << 63), (1 << 63) - 1


def make_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "key long")


@pytest.mark.parametrize("limit", [1, 2, 4, 20])
def test_covering_ranges_minimize_total_width(spark, limit):
    def total_width(ranges) -> int:
        return sum(high - low for low, high in ranges)

    def split_into_ranges(split_points):
        bounds = itertools.pairwise([0, *split_points, len(keys)])
        return [(keys[start], keys[end - 1]) for start, end in bounds]

    keys = sorted(random.Random(limit).sample(range(-500, 500), 12))
    candidates = [
        *map(
            split_into_ranges, itertools.combinations(range(1, 12), min(limit, 12) - 1)
        )
    ]
    ranges = compute_covering_ranges(
        make_keys_df(spark, [None, *keys, *keys]), "key", limit
    )
    assert ranges in candidates and total_width(ranges) == min(
        map(total_width, candidates)
    )


def test_keys_spanning_int64_are_covered_within_range_limit(spark):
    extremes_df = make_keys_df(spark, [LEAST, GREATEST])
    keys_df = spark.range(200_000).selectExpr("xxhash64(id) AS key").union(extremes_df)
    ranges = compute_covering_ranges(keys_df, "key", 8)
    assert len(ranges) == 8 and (ranges[0][0], ranges[-1][1]) == (LEAST, GREATEST)
    assert keys_df.filter(~in_ranges(col("key"), ranges)).isEmpty()


def test_null_keys_yield_no_ranges_and_zero_limit_raises(spark):
    assert compute_covering_ranges(make_keys_df(spark, [None]), "key") == []
    with pytest.raises(ValueError, match="at least 1"):
        compute_covering_ranges(make_keys_df(spark, [1]), "key", 0)


@pytest.mark.parametrize(
    "ranges", [[], [(3, 3)], [(-9, -7), (0, 0), (1, 4), (6, 6), (9, 15)]]
)
def test_in_ranges_matches_only_keys_within_bounds(spark, ranges):
    rows = spark.range(-20, 20).filter(in_ranges(col("id"), ranges)).collect()
    assert [row.id for row in rows] == [
        n for low, high in ranges for n in range(low, high + 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_filter_by_clustered_and_outlier_keys_prunes_sorted_table_scan(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    n_rows = 2_000_000
    table = BatchTable(spark, f"{tmp_path}/stored", "key long", sorted_by="key")
    table.add(
        spark.range(0, n_rows, 1, 2).selectExpr(f"id * 7919 % {n_rows} AS key"), 0
    )
    existing_keys = [
        5,
        *range(400_000, 410_000, 2),
        1_000_000,
        *range(1_990_000, n_rows),
    ]
    keys_df = make_keys_df(
        spark, [None, LEAST, *existing_keys, *range(n_rows, n_rows + 5000), GREATEST]
    )
    result_df = joins.filter_by_keys(table.read(), keys_df, "key")
    assert sorted(row.key for row in result_df.collect()) == existing_keys
    assert (
        len(existing_keys)
        <= sum(n_read for _, n_read in collect_scan_metrics(result_df, "/stored"))
        < n_rows / 40
    )
