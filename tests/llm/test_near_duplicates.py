from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    make_df,
    generate_text,
    words,
)
from wagebasket.llm import components, jobs
from wagebasket.llm.components import connected_components
from wagebasket.llm.near_duplicates import near_duplicate_components
from wagebasket.llm.rare_elements import find_candidate_links
from wagebasket.llm.set_sketch import NUM_REGISTERS, estimate_jaccard, sketch_sets
from wagebasket.operators import joins


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in rows:
        tokens = [word.encode().lower() for word in words(text)]
        sets.append(
            {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens}
        )
    roots = {doc_id: doc_id for doc_id, _ in rows}
    linkable = [
        (row[0], shingles)
        for row, shingles in zip(rows, sets)
        if shingles and row[0] is not None
    ]
    for (a, set_a), (b, set_b) in itertools.combinations(linkable, 2):
        n_shared = len(set_a & set_b)
        if 100 * n_shared >= 75 * (len(set_a) + len(set_b) - n_shared):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (i, len(shingles), roots[i], i == roots[i])
        for (i, _), shingles in zip(rows, sets)
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    small, large, empty = sketch_sets([elements[:3], elements[2:], elements[:0]])
    assert (np.maximum(small, large) == sketch_sets([elements])[0]).all()
    assert small.all() and not empty.any()


@pytest.mark.parametrize(
    "only_one, both, only_other", [(1, 6, 1), (0, 300, 100), (400, 200, 400)]
)
def test_jaccard_estimates_are_within_minhash_error_bound(only_one, both, only_other):
    rng = np.random.default_rng(1)
    n = only_one + both + only_other
    estimates = []
    for _ in range(100):
        elements = rng.integers(2**64, size=n, dtype=np.uint64)
        sketches = sketch_sets([elements[: only_one + both], elements[only_one:]])
        other_sizes = np.array([both + only_other])
        estimates += [
            *estimate_jaccard(sketches[0], only_one + both, sketches[1:], other_sizes)
        ]
    rmse = np.sqrt(np.mean((np.array(estimates) - both / n) ** 2))
    assert rmse < 1.2 * np.sqrt(both / n * (1 - both / n) / NUM_REGISTERS)


def test_long_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    links = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (101, 100)
    ] * 2
    roots = connected_components(make_df(spark, links, "node long, root long"))
    assert sorted(roots.collect()) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]


@pytest.mark.parametrize("tile_documents, broadcast_bytes", [(1024, 1 << 20), (12, 0)])
def test_components_match_brute_force(
    spark, monkeypatch, tile_documents, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(600)]

    def mutate_text(text: str, n_edits: int) -> str:
        tokens = text.split()
        for index in rng.sample(range(len(tokens)), n_edits):
            tokens[index] = str(rng.random())
        return " ".join(tokens)

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "a  B\nc",
        "a b c d",
    ]
    texts += [mutate_text(generate_text(1, 120), rng.randrange(6)) for _ in range(90)]
    texts += [" ".join(vocabulary[start : start + 50]) for start in range(0, 40, 5)]
    # One pair is exactly at the Jaccard threshold and the other is just below it.
    texts += [
        " ".join(vocabulary[a:b])
        for a, b in ((100, 204), (100, 179), (300, 404), (300, 378))
    ]
    texts += [generate_text(2, 30_000), mutate_text(generate_text(2, 30_000), 300)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (900, "x"),
        (900, "x"),
        (900, "y"),
        (901, "y"),
    ]

    docs = make_df(spark, rows, clashing="node root group kept")
    actual = near_duplicate_components(docs, tile_documents=tile_documents)
    assert_same_rows(actual.collect(), brute_force_components(rows))


def test_documents_sharing_a_passage_are_clustered_with_linear_work(spark, monkeypatch):
    passage = generate_text(3, 104)
    rng = random.Random(0)

    def make_unique_suffix(suffix_id: int, n_words: int) -> str:
        return " ".join(f"{suffix_id}-{i}" for i in range(n_words))

    texts = [
        f"{passage} {make_unique_suffix(i, rng.randrange(25, 60))}" for i in range(400)
    ]
    texts += [f"{text} and more" for text in texts[:10]]
    # The shared passage alone links this text to those with a suffix of at most 26 words.
    texts += [f"{passage} {make_unique_suffix(-1, 7)}"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, f"{texts[1]} too")]
    row_counts = []
    original_tile_links = components._tile_links

    def spy_tile_links(tiles, predicate):
        row_counts.append(tiles.count())
        return original_tile_links(tiles, predicate)

    monkeypatch.setattr(components, "_tile_links", spy_tile_links)
    actual = near_duplicate_components(make_df(spark, rows), tile_documents=8)
    assert_same_rows(actual.collect(), brute_force_components(rows))
    _, *text_row_counts = row_counts
    assert sum(text_row_counts) < 4 * len(rows)


@pytest.mark.parametrize("min_percent", [50, 75])
def test_candidate_links_connect_similar_sets_without_overmerging(spark, min_percent):
    rng = random.Random(min_percent)
    base_sets = [set(rng.sample(range(2000), rng.randint(1, 12))) for _ in range(60)]
    sets = [
        {-1, *rng.choice(base_sets), *rng.sample(range(2000), i % 4)}
        for i in range(200)
    ]
    rows = [
        (node, 0, node, len(elements), element)
        for node, elements in enumerate(sets)
        for element in elements
    ]
    schema = "node long, variant long, component long, size long, element long"
    links = find_candidate_links(make_df(spark, rows, schema), min_percent)
    roots = dict(enumerate(range(len(sets)))) | dict(
        connected_components(links).collect()
    )
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2):
        assert roots[a] == roots[b] or 100 * len(set_a & set_b) < min_percent * len(
            set_a | set_b
        )
    assert len(set(roots.values())) > 10


def test_duplicate_groups_job_matches_sql(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.duplicate_groups, sample_dir)
