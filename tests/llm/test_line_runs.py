from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, words
from wagebasket.llm import jobs, lcp_intervals, suffix_array
from wagebasket.llm.frames import skew_join
from wagebasket.llm.lcp_intervals import find_longest_earlier_matches
from wagebasket.llm.line_runs import remove_repeated_runs
from wagebasket.operators import joins


def brute_force_repeated_runs(rows: list[tuple], min_chars: int) -> list[tuple]:
    """Remove the longest previously seen run starting at each line, using brute force.

    A run is removed only if it contains a word and spans at least ``min_chars`` characters.
    """
    occurrences, results = defaultdict(list), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        lines, removed, maximal_runs = (text or "").split("\n"), set(), []
        for i, line in enumerate(lines):
            runs = [
                (os.path.commonprefix([lines[i:], other_lines[j:]]), other_id, j)
                for other_id, other_lines, j in occurrences[line]
            ]
            longest, *source = max(runs, key=lambda run: len(run[0]), default=([],))
            if (
                any(map(words, longest))
                and sum(len(run_line) + 1 for run_line in longest) >= min_chars
            ):
                if i + len(longest) - 1 not in removed:
                    maximal_runs.append((i, len(longest), *source))
                removed |= set(range(i, i + len(longest)))
            occurrences[line].append((doc_id, lines, i))
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        removed_runs = list(zip(starts, ends))
        results[doc_id, text] = (
            doc_id,
            text and remaining_text,
            len(removed),
            removed_runs,
            maximal_runs,
        )
    return [results[row] for row in rows]


def by_id(row: tuple) -> tuple:
    return row[0] is None, row[0]


def test_suffix_array_ranks_and_lcp_match_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "MAX_GATHERED_TIES", 150)
    rng = random.Random(0)
    sequences = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(30)]
    sequences += [sequences[0], "a" * 21, "ab" * 11, "c"]
    rows, suffixes = [], []
    for sequence in sequences:
        end = len(rows) + len(sequence)
        for i, symbol in enumerate(sequence):
            suffixes.append((sequence[i:], -len(rows)))
            rows.append((len(rows), end, symbol))
    suffixes.sort()
    adjacent_pairs = zip(suffixes, [("", 0), *suffixes])
    expected = [
        (-position, rank, len(os.path.commonprefix([suffix, prev_suffix])))
        for rank, ((suffix, position), (prev_suffix, _)) in enumerate(adjacent_pairs)
    ]
    symbols_df = make_df(spark, rows, "position long, end long, symbol string")
    assert_same_rows(suffix_array.build_suffix_array(symbols_df).collect(), expected)


@pytest.mark.parametrize(
    "text",
    ["abacb", "".join(random.Random(3).choices("aabc", k=300)) + "d" * 18],
    ids=["single symbols", "nested and overlapping"],
)
@pytest.mark.parametrize("fan_out", [2, 3, lcp_intervals.FAN_OUT])
def test_longest_earlier_matches_agree_with_brute_force(
    spark, monkeypatch, text, fan_out
):
    monkeypatch.setattr(lcp_intervals, "FAN_OUT", fan_out)
    starts = sorted(range(len(text)), key=lambda i: text[i:])

    def lcp_length(i: int, j: int) -> int:
        return len(os.path.commonprefix([text[i:], text[j:]]))

    rows = [
        (i, rank, lcp_length(i, starts[rank - 1]) * (rank > 0))
        for rank, i in enumerate(starts)
    ]
    lengths = [
        max((lcp_length(i, j) for j in range(i)), default=0) for i in range(len(text))
    ]
    expected = [(i, n, text.index(text[i : i + n])) for i, n in enumerate(lengths) if n]
    result_df = find_longest_earlier_matches(
        make_df(spark, rows, "position long, rank long, lcp long")
    )
    assert sorted(result_df.collect()) == expected


def test_repeated_run_references_earliest_full_occurrence(spark):
    texts = ["ab1", "2abcde3", "4bcd5", "6bcd7", "def8", "abcdef"]
    docs = make_df(spark, [(i, "\n".join(text)) for i, text in enumerate(texts)])
    assert dict(
        remove_repeated_runs(docs).select("doc_id", "repeated_runs").collect()
    ) == {
        0: [],
        1: [(1, 2, 0, 0)],
        2: [(1, 3, 1, 2)],
        3: [(1, 3, 1, 2)],
        4: [(0, 2, 1, 4)],
        5: [(0, 5, 1, 1), (3, 3, 4, 0)],
    }


def test_skew_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(20_000).selectExpr("id", "if(id < 100, id, 0) AS key")
    joined_df = skew_join(skewed_df, session.range(50).toDF("key"), ["key"], ["id"])
    partition_sizes = dict(
        joined_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 19_950 and max(partition_sizes) < 4000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_df(spark, [])).isEmpty()


def test_line_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    lines = ["", "a", "é🙂", "abc", "abc\r", "x" * 10, "y" * 11]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(80)]
    long_text = "\n".join(
        f"line {i}" if i % 500 else generate_text(0, 400) for i in range(20_000)
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, *texts[:5], long_text], -20
        )
    ]
    rows += [(None, texts[7]), *[(900, "the only line of a repeated row")] * 3]

    docs = make_df(spark, rows[::-1], clashing="order line removed_runs repeated_runs")
    result_df = remove_repeated_runs(docs, min_chars=12)
    columns = [
        "doc_id",
        "text",
        "n_removed_lines",
        "removed_runs",
        "repeated_runs",
        "order",
    ]
    expected = [(*row, "mine") for row in brute_force_repeated_runs(rows, 12)]
    assert sorted(result_df.select(*columns).collect(), key=by_id) == sorted(
        expected, key=by_id
    )


def test_removes_isolated_short_duplicates_but_keeps_blank_runs(spark):
    template = "a{0}\nAll rights reserved.\nb{0}\n\n\r\nc{0}\nx\n\nd{0}"
    result_df = remove_repeated_runs(
        make_df(spark, [(i, template.format(i)) for i in (1, 2)])
    )
    expected = [(1, template.format(1), 0), (2, "a2\nb2\n\n\r\nc2\nd2", 3)]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines").collect(), expected
    )


def test_removes_blank_lines_only_in_repeated_runs_containing_words(spark):
    rng = random.Random(2)
    lines = ["", "", "", " ", "\r", "a", "b", "é🙂"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(120)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts])]
    assert sorted(
        remove_repeated_runs(make_df(spark, rows)).collect()
    ) == brute_force_repeated_runs(rows, 0)


def test_job_matches_brute_force(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.deduplicated_lines(spark, sample_dir).collect()
    assert sorted(actual) == sorted(brute_force_repeated_runs(docs, 0))
