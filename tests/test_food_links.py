"""Tests for record linkage of food codes by name and date range, against a brute-force baseline."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from tests.comparing import assert_same_rows, collect_rows
from tests.tables import category, price
from wagebasket.functions.text import normalize_text
from wagebasket.operators.chains import find_component_roots
from wagebasket.plans.quality import jobs
from wagebasket.sources import Sources


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    diff_idx = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    if len(shorter) != len(longer):
        return shorter[diff_idx:] == longer[diff_idx + 1 :]
    transposed = shorter[diff_idx : diff_idx + 2][::-1] + shorter[diff_idx + 2 :]
    return (
        shorter[diff_idx + 1 :] == longer[diff_idx + 1 :]
        or transposed == longer[diff_idx:]
    )


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_links_every_pair(sources: Sources) -> None:
    names = dict(collect_rows(sources.with_extra("categories"), "code", "name"))
    dates = defaultdict(list)
    prices_df = sources.with_extra("prices").filter(
        "value > 0 AND date_from IS NOT NULL"
    )
    for code, day in collect_rows(prices_df, "category_code", "date_from"):
        if str(day) not in ("1970-01-01", "2099-12-31"):
            dates[code].append(day)
    normalized = {
        code: normalize_text(name or "").strip(" ") for code, name in names.items()
    }

    def are_linked(a: int, b: int) -> bool:
        if normalized[a] == normalized[b] or not (dates[a] and dates[b]):
            return normalized[a] == normalized[b]
        return is_one_edit_apart(normalized[a], normalized[b]) and (
            min(dates[a]) >= max(dates[b]) or min(dates[b]) >= max(dates[a])
        )

    pairs = itertools.combinations(filter(normalized.get, names), 2)
    roots = brute_force_components(names, (pair for pair in pairs if are_linked(*pair)))
    component_sizes = Counter(roots.values())
    expected = [
        (code, name, roots[code], component_sizes[roots[code]])
        for code, name in names.items()
    ]
    result_df = jobs.category_name_matching(sources.spark, sources.data_dir)
    assert_same_rows(result_df.collect(), expected)


def test_category_linkage_matches_brute_force(spark, data_dir):
    assert_links_every_pair(Sources(spark, data_dir))


def test_near_duplicate_name_linkage_matches_brute_force(sources_of):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abcdÉ가🙂 ", k=rng.randint(3, 5))) for _ in range(400)
    ]
    names += [None, None, "", " ", "\u0301", "a", "x" * 3000 + "ab", "x" * 3000 + "ba"]
    dates = [2001, 2002, 2003, 2004, None, "1970-01-01", "2099-12-31"]
    prices = [
        price(n, day, rng.randrange(4))
        for n in range(400)
        for day in rng.choices(dates, k=5)
    ]
    assert_links_every_pair(
        sources_of(
            categories=[category(code, name) for code, name in enumerate(names[:200])],
            extra_categories=[
                category(code, name) for code, name in enumerate(names[190:], 199)
            ],
            prices=prices,
            extra_prices=[price(code, 2005, 1) for code in range(400, 420)],
        )
    )


def test_finds_connected_components_in_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), (7, 7)]
    edges += [rng.sample(range(200, 400), 2) for _ in range(99)]
    result_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        pair
        for pair in brute_force_components(range(400), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(result_df.collect(), expected)
