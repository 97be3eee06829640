from __future__ import annotations

import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_text,
    words,
)
from wagebasket.llm import grammar_runs, jobs
from wagebasket.llm.grammar_runs import find_maximal_runs, re_pair
from wagebasket.llm.periodic_runs import find_periodic_runs

phrases = st.lists(st.integers(0, 2), min_size=1, max_size=4)
nested_repeats = st.recursive(
    phrases,
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 6)), min_size=1, max_size=3
    ).map(
        lambda parts: [word for phrase, repeats in parts for word in phrase * repeats][
            :600
        ]
    ),
)


def brute_force_periodic_runs(
    sequence: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    ids, period_by_span = (
        np.unique(np.array(sequence, object), return_inverse=True)[1],
        {},
    )
    for period in range(len(ids) // min_repeats, 0, -1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_words, min_repeats * period)
        period_by_span |= dict.fromkeys(
            zip(starts[is_run].tolist(), lengths[is_run].tolist()), period
        )
    return sorted((*span, period) for span, period in period_by_span.items())


def collapsed(tokens: list[str], runs: list[tuple]) -> str:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in drop_indices)


def build_report_row(doc_id: int, tokens: list[str]) -> tuple:
    runs = brute_force_periodic_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(tokens, runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


@given(nested_repeats, st.integers(1, 8), st.integers(2, 5))
@settings(max_examples=400, deadline=None)
def test_maximal_runs_match_brute_force(sequence, min_words, min_repeats):
    runs = find_maximal_runs(sequence, min_words, min_repeats)
    actual = sorted((start, end - start, period) for period, start, end in runs)
    assert actual == brute_force_periodic_runs(sequence, min_words, min_repeats)


@given(nested_repeats)
@settings(max_examples=100, deadline=None)
def test_each_rule_replaces_a_most_frequent_pair(sequence):
    symbols = {start: (word,) for start, word in enumerate(sequence)}
    for rule_id, (boundary, length, starts) in enumerate(re_pair(sequence)):
        counts = Counter()
        last_index = {}
        current = [symbols[pos] for pos in sorted(symbols)]
        for i, pair in enumerate(zip(current, current[1:])):
            if last_index.get(pair) != i - 1:
                counts[pair], last_index[pair] = counts[pair] + 1, i
        assert len(starts) == max(counts.values())
        assert len({(symbols[pos], symbols.pop(pos + boundary)) for pos in starts}) == 1
        assert len({tuple(sequence[pos : pos + length]) for pos in starts}) == 1
        symbols |= dict.fromkeys(starts, rule_id)
    assert list(symbols) == [0]


def test_repeated_passage_is_scanned_once(monkeypatch):
    scanned = []
    original_crossing_runs = grammar_runs._crossing_runs
    monkeypatch.setattr(
        grammar_runs,
        "_crossing_runs",
        lambda *args: scanned.append(args[0]) or original_crossing_runs(*args),
    )
    passage = [0, 1] * 4
    sequence = [word for separator in range(2, 52) for word in (*passage, separator)]
    assert find_maximal_runs(sequence, 6, 4) == [
        (2, pos, pos + 8) for pos in range(0, 450, 9)
    ]
    assert scanned.count(passage) == 1


def test_edge_cases_match_brute_force_and_preserve_input_columns(spark):
    rng = random.Random(0)
    # Synthetic repetitive texts.
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a",
        " a a\ta\n\na a a ",
        "x a b a b a b a",
        "é\xa0b " * 6 + "A a " * 4 + "A",
        ("no " * 6 + "yes ") * 4,
        *(
            "".join(rng.choices(["a ", "b ", "a b "], k=rng.randrange(120)))
            for _ in range(60)
        ),
    ] * 2
    actual = find_periodic_runs(
        make_df(spark, [(None, t) for t in texts], clashing="runs period")
    )
    rows = actual.select("text", "runs", "collapsed", "period").collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for text, runs, collapsed_text, passthrough in rows:
        expected = brute_force_periodic_runs(words(text))
        assert (runs, collapsed_text, passthrough) == (
            expected,
            collapsed(words(text), expected),
            "mine",
        )
    assert "Exchange" not in get_executed_plan(actual)


def test_very_long_runs_and_periods_are_not_truncated(spark):
    phrase = generate_text(0, 20_000)
    texts = ["ha " * 200_000, f"go {phrase} {phrase} {phrase} {phrase} stop"]
    long_run, long_period = (
        find_periodic_runs(make_df(spark, [*enumerate(texts)])).sort("doc_id").collect()
    )
    assert (long_run.runs, long_run.collapsed) == ([(0, 200_000, 1)], "ha")
    assert (long_period.runs, long_period.collapsed) == (
        [(1, 80_000, 20_000)],
        f"go {phrase} stop",
    )


def test_report_matches_brute_force(spark, sample_dir):
    edge_cases = make_df(spark, [(-1, "a " * 6 + "b c " * 6), (-2, None)])
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_cases)
    )
    expected = [
        build_report_row(doc_id, words(text)) for doc_id, text in docs.collect()
    ]
    assert_same_rows(jobs.build_periodic_run_report(docs).collect(), expected)


def test_empty_input_returns_no_rows_and_min_repeats_of_one_is_rejected(spark):
    assert jobs.build_periodic_run_report(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(make_df(spark, []), min_repeats=1)
