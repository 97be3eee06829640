"""All keys and passwords in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
import statistics
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, get_executed_plan, generate_text
from wagebasket.llm import jobs
from wagebasket.llm.secret_scan import (
    MODEL_KIND,
    find_secrets,
    fit_character_models,
    build_labelled_samples,
)

SECRET_NAME_PATTERN = "(?ia)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, generate_text(seed, 300)) for seed in range(60)),
    ]
    return fit_character_models(
        build_labelled_samples(make_df(spark, rows, clashing="phrase is_random"))
    )


def test_pattern_spans_match_python_regex_search(spark, models):
    rng = random.Random(0)
    parts = [
        "token",
        "API_Key",
        "=",
        ": ",
        '"',
        "AKIA",
        "Z9" * 4,
        "0a1b2c3d",
        "abc",
        *" 🙂\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "pa\u017f\u017fword=abcdefg",
        f"é🙂 secret = '{'a1' * 12}' AKIA{'B' * 15} AKIA{'B' * 16} {'f' * 23}",
        f"{'0f' * 12} word " * 3000,
        *("".join(rng.choices(parts, k=200)) for _ in range(60)),
    ]
    docs = make_df(
        spark, [(1, text) for text in texts + texts[:8]], clashing="secrets start"
    )
    scanned = find_secrets(docs, models)
    rows = scanned.collect()
    assert len(rows) == len(texts) + 8
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != MODEL_KIND
        ] == find_pattern_spans(row.text)
    assert "Exchange" not in get_executed_plan(scanned)


def test_detects_held_out_keys_without_flagging_identifiers(spark, models):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 50)))
        for _ in range(300)
    ]
    phrases = [generate_text(1000 + seed, 7) for seed in range(100)]
    identifiers = [
        case_fn(p).replace(" ", "_")
        for p in phrases
        for case_fn in (str.lower, str.upper)
    ]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases] + [
        "1234567890" * 3
    ]
    rows = [(int(text in keys), f"é ({text})") for text in keys + identifiers]

    detection_counts = [0, 0]
    for is_key, text, secrets in find_secrets(make_df(spark, rows), models).collect():
        detection_counts[is_key] += (MODEL_KIND, 3, len(text) - 1) in secrets
    assert detection_counts[0] == 0
    assert detection_counts[1] >= 0.99 * len(keys)


def test_scores_match_reference_markov_chains(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/_-"
    keys = ["".join(rng.choices(alphabet, k=30)) for _ in range(220)]
    identifiers = [generate_text(seed, 4).replace(" ", "_") for seed in range(220)]
    samples = [(key, True) for key in keys[20:]] + [
        (name, False) for name in identifiers[20:]
    ]
    bigram_counts = Counter(
        (label, *pair) for text, label in samples for pair in pairwise(text)
    )
    context_counts = Counter(
        (label, char) for text, label in samples for char in text[:-1]
    )

    def log_prob(label: bool, char: str, next_char: str) -> float:
        count = bigram_counts[label, char, next_char]
        total = context_counts[label, char]
        return math.log((count + 0.5) / (total + 0.5 * len(alphabet)))

    expected = {
        text: statistics.mean(
            log_prob(True, *p) - log_prob(False, *p) for p in pairwise(text)
        )
        for text in keys[:20] + identifiers[:20]
    }
    fitted = fit_character_models(
        make_df(spark, samples, "text string, is_random boolean")
    )
    scored = make_df(spark, [*enumerate(expected)]).select(
        "text", fitted.score(col("text"))
    )
    assert dict(scored.collect()) == pytest.approx(expected, abs=1e-6)


def test_falls_back_to_patterns_when_a_training_class_is_missing(spark):
    rows = [("abc", False), (None, True), ("x9Q", None)]
    single_class_models = fit_character_models(
        make_df(spark, rows, "text string, is_random boolean")
    )
    empty_df = make_df(spark, [])
    assert fit_character_models(build_labelled_samples(empty_df)) == single_class_models
    assert find_secrets(make_df(spark, [(1, "0f" * 12)]), single_class_models).first()[
        2
    ] == [("hex", 0, 24)]
    assert find_secrets(empty_df, single_class_models).isEmpty()


def test_secret_spans_job_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
