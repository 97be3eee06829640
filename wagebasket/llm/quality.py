"""Document quality filtering with hashed n-gram likelihood ratios (Xie et al. 2023).

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on all
trusted documents and another on the whole corpus. A document's score is the mean log-likelihood
ratio of its n-grams: about 0 or above for text that resembles the trusted set, and far lower for
text found only in the raw corpus. Every task holds the full ratio table and scores each row
locally, so scoring never shuffles n-grams. Everything here runs in the JVM.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wagebasket.llm.columns import (
    MICRO,
    WORD_PATTERN,
    array_sum,
    bind,
    text_or_empty,
    hash_uniform,
    zip_with_lead,
    split_words,
)
from wagebasket.llm.frames import (
    materialize_lookup,
    estimate_task_count,
    with_struct_fields,
)
from wagebasket.llm.shared_array import SharedArray
from wagebasket.sources.scratch import materialize_with_metric

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
DEFAULT_THRESHOLD = -0.25

# The ratio table uses four bytes per bucket in every task.
MIN_BUCKETS = 1 << 20
MAX_BUCKETS = 1 << 24
# Nearly all distinct n-grams are rare, so at a few per bucket they seldom collide with common ones.
NGRAMS_PER_BUCKET = 4
# A counting task shuffles at most one row per bucket, so large partitions reduce the shuffle.
_STORED_BYTES_PER_TASK = 1 << 30
_STEPS_PER_NAT = 100
# Fraction of good examples the threshold may reject when there are no bad examples.
_MAX_FALSE_REJECT_RATE = 0.001

# Punctuation runs are separate tokens and case is preserved, as both distinguish junk from prose.
# Java matches explicit character lists faster than named character classes.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_REPEATED_WORD_PATTERN = r"\s(\S++)(?=\s++\1(?!\S))"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Repetition is measured on eight-word windows, hashed by combining 1 + 1, 2 + 2 and 4 + 4 words.
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted to raw probability, in millionths.

    ``log_ratios`` is None if every ratio is 1.
    """

    buckets: int
    log_ratios: SharedArray | None

    def scored(self, docs: DataFrame, text: Column) -> DataFrame:
        """Add ``log_ratio``, the mean over a text's n-grams, in nats; null if it has none."""

        def mean_log_ratio(table: Column) -> Column:
            def sum_log_ratios(token_hash: Column, next_hash: Column) -> Column:
                unigram, bigram = (
                    table[_ngram_bucket(n, self.buckets)]
                    for n in _hash_ngrams(token_hash, next_hash)
                )
                return unigram + bigram

            hashes = transform(tokenize(text), lambda token: xxhash64(token))
            token_scores = zip_with_lead(hashes, 1, sum_log_ratios)
            return bind(
                token_scores,
                lambda scores: try_divide(array_sum(scores), 2 * size(scores)) / MICRO,
            )

        if self.log_ratios is None:
            return docs.withColumn("log_ratio", when(text.rlike(WORD_PATTERN), 0.0))
        return self.log_ratios.with_column(docs, "log_ratio", mean_log_ratio)


def tokenize(text: Column) -> Column:
    """Split text into runs of ASCII punctuation and runs of other non-whitespace characters."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def fit_ngram_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int | None = None,
    smoothing: float = 5.0,
    sizing_documents: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NgramRatios:
    """Fit the trusted and raw multinomials in one pass over all documents.

    The amount of trusted text limits how many buckets are useful. By default, ``buckets`` doubles
    from ``MIN_BUCKETS`` up to ``MAX_BUCKETS`` until there is one for every ``NGRAMS_PER_BUCKET``
    distinct n-grams in about ``sizing_documents`` trusted documents. Only the bucket count is
    estimated from a sample.

    ``trusted_ids`` lists the trusted documents in its ``id_column``; null, duplicate and unknown
    ids are ignored. ``smoothing`` is added to a bucket's trusted count and to the count expected
    from the raw corpus, which shrinks rare buckets towards a ratio of 1. Without trusted documents
    every ratio is 1.
    """
    if buckets is not None and not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
    trusted_flags = trusted_ids.select(
        col(id_column).alias("id"), lit(1).alias("trusted")
    )
    trusted = materialize_lookup(trusted_flags.distinct())
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    buckets = buckets or _choose_bucket_count(texts, trusted, sizing_documents)

    labelled = texts.join(trusted, "id", "left").coalesce(
        estimate_task_count(docs, _STORED_BYTES_PER_TASK)
    )
    counts, (n_trusted, n_raw) = materialize_with_metric(
        _explode_ngrams(labelled)
        .groupBy(_ngram_bucket(col("ngram"), buckets).alias("slot"))
        .agg(F.count("trusted").alias("in_trusted"), F.count("*").alias("in_raw")),
        struct(F.sum("in_trusted"), F.sum("in_raw")),
    )
    if not n_trusted:
        return NgramRatios(buckets, None)
    ratio = (col("in_trusted") + smoothing) / (
        n_trusted / n_raw * col("in_raw") + smoothing
    )
    log_ratios = counts.select(
        "slot", rint(MICRO * log(ratio)).cast("int").alias("value")
    )
    return NgramRatios(buckets, SharedArray.of(log_ratios, buckets))


def fit_threshold(scored_docs: DataFrame, is_good: Column) -> float:
    """Return the ``log_ratio`` threshold that misclassifies the fewest rows.

    Ties resolve to the midpoint of the widest gap between scores. The rows must be held out from
    the trusted set, or their scores are inflated. Only a histogram with bins of 0.01 nats is
    collected. Without bad rows, ``DEFAULT_THRESHOLD`` is lowered as needed to keep 99.9% of the
    good ones. Without good rows it is returned unchanged.
    """
    histogram = (
        scored_docs.groupBy(floor(col("log_ratio") * _STEPS_PER_NAT).alias("step"))
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
        .collect()
    )
    bins = sorted(
        row for row in histogram if row.step is not None and row.good + row.bad
    )
    n_good = sum(row.good for row in bins)
    n_errors = sum(row.bad for row in bins)
    if not n_good:
        return DEFAULT_THRESHOLD
    if not n_errors:
        cumulative = zip(bins, accumulate(row.good for row in bins))
        cutoff_step = next(
            row.step
            for row, total in cumulative
            if total > _MAX_FALSE_REJECT_RATE * n_good
        )
        return min(DEFAULT_THRESHOLD, cutoff_step / _STEPS_PER_NAT)
    candidates = [(n_errors, 0, min(DEFAULT_THRESHOLD, bins[0].step / _STEPS_PER_NAT))]
    for lower, upper in pairwise(bins):
        n_errors += lower.good - lower.bad
        midpoint = (lower.step + 1 + upper.step) / 2 / _STEPS_PER_NAT
        candidates.append((n_errors, lower.step - upper.step, midpoint))
    return min(candidates)[-1]


def judge_quality(
    docs: DataFrame,
    ratios: NgramRatios,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    ``n_words``, ``word_chars``  words delimited by ASCII whitespace, and their total code points
    ``n_symbols``                characters among ``#*$%&|<>``
    ``n_dup_lines``              non-blank lines that duplicate an earlier line
    ``n_repeat_words``           words in eight-word windows that occur more than once
    ``log_ratio``                the mean log-likelihood ratio
    ``base_failed``              under 20 words, or over 30% of them in repeated windows
    ``kept``                     not ``base_failed``, and ``log_ratio`` is at least ``threshold``

    Null or empty text gets zero counts and a null ratio, and fails. Long texts are not truncated.
    Rows are evaluated independently using only the text column, so duplicate rows get the same
    result and empty input returns no rows.
    """
    text = text_or_empty(text_column)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_repeats),
            "n_repeat_words": _count_repeat_words(words),
        }
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields)

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return with_struct_fields(
        ratios.scored(docs, text), bind(split_words(text), compute_metrics)
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def reject_consecutive_repeats(
    scored_docs: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Set ``kept`` to false where over 30% of the words are immediately repeated.

    A run of up to eight identical words contains no repeated window, and such text has so few
    distinct n-grams that it can score like prose at any bucket count. ``scored_docs`` is the output
    of ``judge_quality``. Null and empty texts are unaffected, and empty input returns no rows.
    """
    padded_text = concat(lit(" "), text_or_empty(text_column))
    n_repeats = regexp_count(padded_text, lit(_REPEATED_WORD_PATTERN)).cast("long")
    is_within_limit = 100 * n_repeats <= MAX_REPEAT_PERCENT * col("n_words")
    return scored_docs.withColumn("kept", col("kept") & is_within_limit)


def _hash_ngrams(token_hash: Column, next_hash: Column) -> tuple[Column, Column]:
    """Return the unigram and bigram hashes. ``next_hash`` is null for the last token."""
    return token_hash, xxhash64(token_hash, next_hash)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per ``ngram``. Tokens are exploded first so that hashing uses codegen."""
    next_token = get("tokens", col("place") + 1)
    hashes = xxhash64("token"), when(next_token.isNotNull(), xxhash64(next_token))
    return (
        texts.select("trusted", tokenize(col("text")).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .filter("token IS NOT NULL")
        .select("trusted", explode(array(*_hash_ngrams(*hashes))).alias("ngram"))
    )


def _ngram_bucket(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets)).cast("int")


def _choose_bucket_count(
    texts: DataFrame, trusted: DataFrame, sizing_documents: int
) -> int:
    sample = trusted.filter(
        hash_uniform(col("id")) * trusted.count() < sizing_documents
    )
    ngrams = _explode_ngrams(texts.join(sample, "id"))
    (n_distinct,) = ngrams.agg(approx_count_distinct("ngram")).first()
    return min(
        max(MIN_BUCKETS, 1 << (n_distinct // NGRAMS_PER_BUCKET).bit_length()),
        MAX_BUCKETS,
    )


def _count_repeats(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A repeated window contains five repeated half windows, so most texts can skip the full check.
    """

    def count_from_half_windows(half_windows: Column) -> Column:
        n_windows = greatest(size(half_windows) - _WINDOW_WORDS + 1, lit(0))
        windows = F.slice(
            zip_with_lead(half_windows, _WINDOW_WORDS // 2, xxhash64), 1, n_windows
        )
        may_repeat = _count_repeats(half_windows) > _WINDOW_WORDS // 2
        return when(
            may_repeat, bind(windows, _count_words_in_repeated_windows)
        ).otherwise(0)

    return bind(
        zip_with_lead(zip_with_lead(words, 1, xxhash64), 2, xxhash64),
        count_from_half_windows,
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    indexed = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    starts = sort_array(bind(sort_array(indexed), find_duplicate_starts))
    word_counts = zip_with_lead(
        starts,
        1,
        lambda start, next_start: least(next_start - start, lit(_WINDOW_WORDS)),
    )
    return when(_count_repeats(windows) > 0, array_sum(word_counts)).otherwise(0)
