from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_text,
    words,
)
from wagebasket.llm import jobs, quality
from wagebasket.llm.columns import zip_with_lead
from wagebasket.llm.quality import fit_ngram_ratios, judge_quality
from wagebasket.operators import joins

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def ngram_hashes(text):
    """Return unigram and bigram hashes. The last token is paired with the end of the text."""
    tokens = regexp_extract_all(text, lit(r"[^\s\p{Punct}]+|\p{Punct}+"), 0)
    hashes = transform(tokens, lambda token: xxhash64(token))
    return concat(hashes, zip_with_lead(hashes, 1, xxhash64))


def expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_trusted_docs(
    spark,
):
    rng = random.Random(0)
    phrase = " ".join(f"w{i}" for i in range(12))
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, n) for n in (7, 8, 19, 20, 20, 100_000)),
        *(f"{phrase} {generate_text(2, n)} {phrase}" for n in (55, 56)),
        "a#b\n\n \na#b\na#b\r\n \n<|>",
        "x " * 5000,
        *(
            "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(90)))
            for _ in range(40)
        ),
    ]
    docs = make_df(
        spark, [(None, text) for text in texts], clashing="kept n_words id trusted"
    )
    scored = judge_quality(docs, fit_ngram_ratios(docs, make_df(spark, [(None, "")])))
    expected = [
        (text, *expected_metrics(text), not expected_metrics(text)[-1], "mine")
        for text in texts
    ]
    assert_same_rows(
        scored.select("text", *METRIC_COLUMNS, "kept", "id").collect(), expected
    )
    assert "Exchange" not in get_executed_plan(scored)


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    docs = make_df(spark, [(i, generate_text(i, 50) + " !" * 10 * i) for i in range(6)])
    ratios = fit_ngram_ratios(
        docs, make_df(spark, [(0, ""), (1, ""), (1, "")]), 64, smoothing=1
    )
    rows = (
        judge_quality(docs, ratios)
        .withColumn("ngrams", ngram_hashes(col("text")))
        .collect()
    )
    raw = Counter(ngram % 64 for row in rows for ngram in row.ngrams)
    trusted = Counter(
        ngram % 64 for row in rows if row.doc_id < 2 for ngram in row.ngrams
    )
    trusted_fraction = trusted.total() / raw.total()
    for row in rows:
        log_ratios = [
            math.log((trusted[n % 64] + 1) / (trusted_fraction * raw[n % 64] + 1))
            for n in row.ngrams
        ]
        assert len(log_ratios) == 2 * row.n_words
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_classifies_held_out_documents(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = jobs.judge_quality_with_labels(docs, labels.filter("doc_id % 2 = 0"))
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1


def test_rejects_word_repetition_that_passes_base_rules(spark, sample_dir):
    docs, labels = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    # Synthetic texts, corrupted by repeating each word.
    texts = [
        " ".join(word for word in sentence.split() for _ in range(repeats))
        for sentence in ("The of and to in is that it was a with", generate_text(0, 11))
        for repeats in (2, 5, 8)
    ]
    corpus = docs.select("doc_id", "text").union(
        make_df(spark, [*enumerate(texts, -len(texts))])
    )
    actual = jobs.judge_quality_with_labels(corpus, labels).filter("doc_id < 0")
    assert actual.select("base_failed", "kept").collect() == [(False, False)] * len(
        texts
    )


def test_bucket_count_scales_with_distinct_ngrams(spark, monkeypatch):
    def get_bucket_count(n_words: int, copies: int = 1, **options) -> int:
        docs = make_df(spark, [(0, " ".join(f"w{i}" for i in range(n_words)))] * copies)
        return fit_ngram_ratios(docs, docs, **options).buckets

    assert get_bucket_count(10) == 1 << 20
    monkeypatch.setattr(quality, "MIN_BUCKETS", 16)
    assert [get_bucket_count(1500, 16), get_bucket_count(24_000)] == [1 << 10, 1 << 14]
    assert get_bucket_count(24_000, sizing_documents=0) == 16


def test_scoring_does_not_shuffle_or_join_documents(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "repeat('a b ', int(id)) AS text")
    scored = judge_quality(docs, fit_ngram_ratios(docs, docs.filter("doc_id < 5"), 64))
    main_plan = [
        line
        for line in get_executed_plan(scored).splitlines()
        if not line.strip().startswith(":")
    ]
    assert not any("Exchange" in line or "Join" in line for line in main_plan)
    assert sum("transform(array(Subquery" in line for line in main_plan) == 1


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_sparse_table_scores_match_for_broadcast_and_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = make_df(
        spark,
        [(i, generate_text(i % 5, 300 + i // 6)) for i in range(7)],
        clashing="page slot",
    )
    ratios = fit_ngram_ratios(docs.filter("doc_id != 4"), docs.filter("doc_id < 2"))
    buckets = transform(
        ngram_hashes(col("text")), lambda n: pmod(n, lit(ratios.buckets))
    )
    rows = judge_quality(docs, ratios).withColumn("buckets", buckets).collect()
    raw = Counter(bucket for row in rows if row.doc_id != 4 for bucket in row.buckets)
    trusted = Counter(
        bucket for row in rows if row.doc_id < 2 for bucket in row.buckets
    )
    trusted_fraction = trusted.total() / raw.total()
    assert sorted((row.doc_id, row.page) for row in rows) == [
        (i, "mine") for i in range(7)
    ]
    for row in rows:
        log_ratios = [
            math.log((trusted[n] + 5) / (trusted_fraction * raw[n] + 5))
            for n in row.buckets
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_fitted_threshold_minimizes_misclassifications(spark):
    rows = [(-3.0, False), (-2.0, False), (0.25, False), (None, False), (-1.25, None)]
    rows += [(score, True) for score in (-1.0, -1.0, 0.0, 0.5)]
    scored = make_df(spark, rows, "log_ratio double, good boolean")
    is_good = col("good")
    assert quality.fit_threshold(scored, is_good) == pytest.approx(-1.5, abs=0.01)
    assert quality.fit_threshold(scored.filter(is_good), is_good) == -1
    for single_class in (
        scored.filter("good AND log_ratio >= 0"),
        scored.filter(~is_good),
    ):
        assert quality.fit_threshold(single_class, is_good) == quality.DEFAULT_THRESHOLD


def test_document_quality_job_returns_metrics_for_every_document(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    actual = jobs.document_quality(spark, sample_dir).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        actual.collect(), [(doc.doc_id, *expected_metrics(doc.text)) for doc in docs]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [])
    assert judge_quality(empty_df, fit_ngram_ratios(empty_df, empty_df)).isEmpty()
