from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    make_df,
    generate_text,
)
from wagebasket.llm import document_tree, jobs
from wagebasket.llm.document_tree import DocumentTree, QueryBatch, TopKResults
from wagebasket.llm.lexical_search import TERM_PATTERN, rank_documents
from wagebasket.operators import joins

ITEMS_SCHEMA = "item_id long, text string"


def counted(rows: list[tuple]) -> dict[int, Counter]:
    counts = defaultdict(Counter)
    for key, text in rows:
        for term in re.findall(TERM_PATTERN, text or "") if key is not None else ():
            counts[key][term.encode().lower()] += 1
    return counts


def brute_force_bm25(
    items: list, docs: list, k=10, k1_tenths=8, b_percent=90
) -> list[tuple]:
    indexed_docs = [
        ((doc_id, i), text)
        for i, (doc_id, text) in enumerate(docs)
        if doc_id is not None
    ]
    counts, ranked = counted(indexed_docs), []
    n_docs = len(counts)
    n_terms = sum(doc_counts.total() for doc_counts in counts.values())
    doc_freq = Counter(term for doc_counts in counts.values() for term in doc_counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    for item_id, query_terms in counted(items).items():
        scores = []
        for (doc_id, _), tf in counts.items():
            norm = k1_tenths * (
                100 - b_percent + b_percent * tf.total() * n_docs // n_terms
            )
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + norm))
                for t in query_terms
                if t in tf
            )
            scores.append((-sum(term_scores), doc_id))
        top_k = sorted(score for score in scores if score[0])[:k]
        ranked += [
            (item_id, rank, doc, -score) for rank, (score, doc) in enumerate(top_k, 1)
        ]
    return ranked


def make_edge_case_corpus() -> tuple[list, list]:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(f"The {generate_text(n, 1 + n % 30)}" for n in range(150)),
    ]
    docs = [*enumerate(texts), *((-n, "twin Étoile") for n in range(1, 30))]
    docs += [(None, "one twin"), (7, "a second part"), docs[8]]
    queries = [
        *EDGE_CASE_TEXTS,
        "TWIN twin",
        "étoile",
        "the",
        "nowhere",
        generate_text(2, 4000),
    ]
    items = [
        *enumerate([*queries, *(generate_text(n, 6) for n in range(20))]),
        (None, "the"),
        (3, "part"),
    ]
    return items, docs


@pytest.mark.parametrize(
    ("scoring", "tiling", "broadcast_bytes"),
    [
        ({}, {}, joins.MAX_BROADCAST_BYTES),
        (
            {"k": 3, "k1_tenths": 15, "b_percent": 100},
            {"block_terms": 99, "shard_terms": 150},
            0,
        ),
    ],
)
def test_edge_case_ranking_matches_brute_force(
    spark, monkeypatch, scoring, tiling, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items, docs = make_edge_case_corpus()
    input_dfs = make_df(spark, items, ITEMS_SCHEMA, "doc_id term"), make_df(
        spark, docs, clashing="item_id id n"
    )
    result_df = rank_documents(*input_dfs, **scoring, **tiling)
    assert_same_rows(result_df.collect(), brute_force_bm25(items, docs, **scoring))


@pytest.mark.parametrize(("items", "docs"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_queries_or_documents_return_no_rows(spark, items, docs):
    assert (
        rank_documents(
            make_df(spark, items, ITEMS_SCHEMA), make_df(spark, docs)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.benchmark_matches, sample_dir)


def test_documents_share_path_prefixes_in_tree():
    counts = np.array([[1, 2, 0, 0], [0, 0, 0, 7], [3, 1, 1, 0], [2, 0, 5, 0]])
    tree = DocumentTree(np.array([10, 11, 12, 13]), np.array([80, 60, 90, 70]), counts)
    internal_nodes = slice(tree.n_leaves, None)
    assert tree.most_counts[internal_nodes].tolist() == [
        [3, 2, 1, 0],
        [3, 2, 5, 0],
        [3, 2, 5, 7],
    ]
    assert tree.least_norms[internal_nodes].tolist() == [80, 70, 60]


def check_tree_search(
    counts: np.ndarray, norms: np.ndarray, query_terms: np.ndarray, weights: np.ndarray
) -> int:
    """Verify the top three documents per query and return the number of node bounds evaluated."""
    offsets = np.arange(len(query_terms) + 1) * query_terms.shape[1]
    queries = QueryBatch(offsets, query_terms.ravel(), weights[query_terms].ravel())
    top_k = TopKResults(len(query_terms), 3)
    n_evaluated = DocumentTree(np.arange(len(counts)), norms, counts).search(
        queries, top_k
    )
    term_scores = weights * (10**9 * counts // (1000 * counts + norms[:, None]))
    for terms, scores, ids in zip(query_terms, top_k.scores, top_k.doc_ids):
        expected = sorted(
            (-score, i)
            for i, score in enumerate(term_scores[:, terms].sum(axis=1))
            if score
        )
        assert [(-score, i) for score, i in zip(scores, ids) if score] == expected[:3]
    return n_evaluated


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(2, 12), st.booleans())
@settings(max_examples=200, deadline=None)
def test_tree_search_returns_exact_top_k_with_ties(
    seed, n_docs, n_terms, use_small_batches
):
    rng = np.random.default_rng(seed)
    query_terms = np.array([rng.permutation(n_terms)[:2] for _ in range(5)])
    counts = rng.poisson(0.6, (n_docs, n_terms))
    norms = rng.choice([80, 800], n_docs)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(document_tree, "_TERMS_AT_ONCE", 3 if use_small_batches else 1000)
        check_tree_search(counts, norms, query_terms, rng.integers(0, 3, n_terms))


def test_bounds_prune_most_tree_nodes():
    rng = np.random.default_rng(0)
    rates = 2 / np.arange(1, 401)
    counts = rng.poisson(rates, (3000, 400))
    norms = rng.integers(400, 1200, 3000)
    query_terms = np.array([rng.permutation(400)[:8] for _ in range(20)])
    weights = (1000 * np.log(3001 / (0.5 + (counts > 0).sum(axis=0)))).astype(np.int64)
    assert (
        check_tree_search(counts, norms, query_terms, weights)
        < len(query_terms) * len(counts) / 2
    )
