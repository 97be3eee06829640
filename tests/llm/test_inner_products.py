from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_job_matches_sql, make_df
from wagebasket.llm import inner_products, jobs
from wagebasket.llm.inner_products import top_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is None or vector is None or None in vector:
            continue
        if all(map(math.isfinite, vector)):
            vectors[vec_id] = max(
                [math.floor(1024 * x) for x in vector], vectors.get(vec_id, [])
            )

    def score(query_id: int, item_id: int) -> int:
        dot_product = sum(x * y for x, y in zip(vectors[query_id], vectors[item_id]))
        return max(-(2**63), min(dot_product, 2**63 - 1))

    results = []
    for query_id in sorted(query_ids & vectors.keys()):
        top_k = sorted(
            (-score(query_id, item_id), item_id)
            for item_id in vectors
            if item_id != query_id
        )[:k]
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(top_k, 1)
        ]
    return results


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.nearest_vectors, sample_dir)


@pytest.mark.parametrize("block_components", [1 << 20, 600, 60])
def test_results_match_brute_force_across_block_sizes(spark, block_components):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(300, 12)) * rng.lognormal(size=(300, 1)) * 0.7 ** np.arange(12)
    )
    vectors[100:140] = vectors[100] * 5
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3.0],
        [1e17],
        [-1e17, 1.0],
    ]
    rows = [
        *enumerate([*vectors.tolist(), *edge_cases]),
        (None, [9.0]),
        (7, [50.0]),
        (7, [50.0]),
    ]
    query_ids = {*range(0, 300, 20), 7, *range(300, 309)}

    items_df = make_df(spark, rows, VECTORS_SCHEMA, clashing="id norm vector score")
    queries_df = items_df.filter(items_df.vec_id.isin(query_ids))
    result_df = top_inner_products(
        queries_df, items_df, block_components=block_components
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, query_ids, 10)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [1.0]), (2, [-1.0]), (3, [0.5])]
    items_df = make_df(spark, rows, VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert sorted(
        top_inner_products(items_df, items_df).collect()
    ) == brute_force_top_k(rows, {1, 2, 3}, 10)
    assert top_inner_products(items_df, empty_df).isEmpty()
    assert top_inner_products(empty_df, items_df).isEmpty()


def test_high_dimensional_vectors_are_scored_exactly_with_capped_rotation(
    spark, monkeypatch
):
    monkeypatch.setattr(inner_products, "MAX_ROTATED", 64)
    rng = np.random.default_rng(1)
    tail = rng.normal(size=50_000)
    long_vectors = [
        np.pad(suffix, (20_000, 0)) for suffix in (tail, -tail, tail[:900], 1e9 * tail)
    ]
    rows = [
        *enumerate(
            vector.tolist() for vector in [*long_vectors, *rng.normal(size=(200, 8))]
        )
    ]
    items_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(items_df.filter("vec_id < 8"), items_df, k=3)
    assert sorted(result_df.collect()) == brute_force_top_k(rows, set(range(8)), 3)


@pytest.mark.parametrize(
    "spread, decay", [(1.0, 1.0), (0.0, 0.5)], ids=["length", "direction"]
)
def test_bounds_prune_most_exact_inner_products(monkeypatch, spread, decay):
    rng = np.random.default_rng(2)
    directions = (
        rng.normal(size=(4000, 16)) * decay ** np.arange(16) @ rng.normal(size=(16, 16))
    )
    magnitudes = 1024 * rng.lognormal(0, spread, (4000, 1))
    vectors = np.floor(
        magnitudes * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    norms = np.linalg.norm(vectors, axis=1)
    table = pa.table({"id": np.arange(4000), "vector": vectors.tolist(), "norm": norms})
    queries = table.slice(0, 20).append_column("floor", pa.array([-math.inf] * 20))
    rotation = inner_products._Rotation(
        np.linalg.svd(vectors.T @ vectors)[0][:, :4], 16
    )
    original_exact_scores = inner_products._exact_scores
    pair_counts = []

    def spy_exact_scores(query_vectors, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_exact_scores(query_vectors, query_indices, *args)

    monkeypatch.setattr(inner_products, "_exact_scores", spy_exact_scores)
    result = inner_products._search_tile(queries, table.slice(20), rotation, 10)
    expected_scores = -np.sort(-vectors[:20] @ vectors[20:].T)[:, :10]
    assert result["score"].to_pylist() == expected_scores.ravel().tolist()
    assert sum(pair_counts) < 0.1 * 20 * 4000
