"""Credential detection using regex patterns and a character-level randomness model.

Keys with no known format are distinguished from long identifiers by two first-order character
Markov models, one for random strings and one for ordinary identifiers. Everything here runs in
the JVM.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wagebasket.llm.columns import (
    MICRO,
    array_sum,
    bind,
    constant_array,
    prefix_sums,
    text_or_empty,
    hash_uniform,
    zip_with_lead,
)
from wagebasket.llm.frames import with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Known formats: a value assigned to a credential name, an access key id, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_CHAR_CODES = 128
_PHRASE_PATTERN = r"(?<![A-Za-z])[A-Za-z]{1,40} [A-Za-z]{1,40} [A-Za-z]{1,40}"


@dataclass(frozen=True)
class CharacterModels:
    """Log ratios of random to identifier transition probability for each character bigram."""

    log_ratios: tuple[int, ...]

    def score(self, candidate: Column) -> Column:
        """Return the mean log-likelihood ratio per transition, in nats; null if there are none."""
        table = constant_array(self.log_ratios)
        ratios = transform(
            _char_bigram_ids(candidate), lambda transition: table[transition]
        )
        return (
            bind(ratios, lambda scores: try_divide(array_sum(scores), size(scores)))
            / MICRO
        )


def build_labelled_samples(
    docs: DataFrame,
    max_documents: int = 2000,
    max_phrases: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Generate synthetic (``text``, ``is_random``) training samples from an unlabelled corpus.

    At most ``max_phrases`` three-word phrases are sampled by hash from about ``max_documents``
    documents. Each yields an identifier in a common naming style, and a key in a common encoding
    of its SHA-256 digest.
    """
    text = text_or_empty(text_column)
    sampled_docs = docs.filter(
        hash_uniform(col(id_column), text) * docs.count() < max_documents
    )
    matches = sampled_docs.select(
        explode(regexp_extract_all(text, lit(_PHRASE_PATTERN), 0)).alias("phrase")
    )
    phrases = (
        matches.distinct().orderBy(xxhash64("phrase"), "phrase").limit(max_phrases)
    )

    phrase = col("phrase")
    digest = sha2("phrase", 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    base62 = translate(base64, "+/", "")
    identifiers = [
        *(
            translate(lower(phrase), " ", separator)
            for separator in ("", "_", "-", "/")
        ),
        *(translate(upper(phrase), " ", separator) for separator in ("", "_")),
        translate(initcap(phrase), " ", ""),
        concat_ws("_", translate(phrase, " ", "_"), crc32(phrase.cast("binary")) % 100),
    ]
    keys = [digest, upper(digest), base64, translate(base64, "+/", "-_")]
    keys += [base62, upper(base62), lower(base62)]

    def make_sample(styles: list[Column], is_random: bool) -> Column:
        style_index = pmod(F.hash(phrase), lit(len(styles)))
        formatted = coalesce(
            *(when(style_index == i, style) for i, style in enumerate(styles))
        )
        return struct(formatted.alias("text"), lit(is_random).alias("is_random"))

    return phrases.select(
        inline(array(make_sample(identifiers, False), make_sample(keys, True)))
    )


def fit_character_models(samples: DataFrame, smoothing: float = 0.5) -> CharacterModels:
    """Fit both Markov models on (``text``, ``is_random``) rows, skipping rows with a null.

    Only bigram counts are collected to the driver. If either label has no samples, the two models
    are identical and detect nothing.
    """
    bigrams = samples.select(
        "is_random",
        explode(_char_bigram_ids(text_or_empty("text"))).alias("transition"),
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, n in (
        bigrams.dropna().groupBy(*bigrams.columns).count().collect()
    ):
        counts[is_random, transition] = n
        totals[is_random, transition // _NUM_CHAR_CODES] += n
    if len({is_random for is_random, _ in counts}) < 2:
        return CharacterModels((0,) * _NUM_CHAR_CODES**2)

    def estimate_probability(is_random: bool, transition: int) -> float:
        total = totals[is_random, transition // _NUM_CHAR_CODES] + smoothing * len(
            _ALPHABET
        )
        return (counts[is_random, transition] + smoothing) / total

    ratios = (
        estimate_probability(True, bigram) / estimate_probability(False, bigram)
        for bigram in range(_NUM_CHAR_CODES**2)
    )
    return CharacterModels(tuple(round(MICRO * math.log(ratio)) for ratio in ratios))


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    threshold: float = 0.25,
    min_chars: int = 20,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans, without a shuffle.

    Each span covers a full match, as zero-based code point offsets with an exclusive end. Only
    spans of different kinds can overlap. Spans are sorted by start and then by kind:

    ``assign``  a name like ``password`` or ``api_key`` with a value of 6 or more characters
    ``access``  ``AKIA`` followed by 16 or more uppercase letters or digits
    ``hex``     24 or more lowercase hex digits
    ``random``  ``min_chars`` or more key characters, including a letter, that score above
                ``threshold``

    Null or empty text has no secrets, and long texts are not truncated. Rows are scanned
    independently using only the text column, so duplicate rows get the same spans and empty input
    returns no rows.
    """
    text = text_or_empty(text_column)

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= _MIN_ASSIGNED_CHARS
        )

    def is_likely_random(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (models.score(match) > threshold)

    rules = [
        (_ASSIGNMENT_PATTERN, has_long_value),
        (_ACCESS_KEY_PATTERN, isnotnull),
        (_HEX_PATTERN, isnotnull),
        (f"(?<![{_ALPHABET}])[{_ALPHABET}]{{{min_chars},}}", is_likely_random),
    ]
    spans = concat(
        *(_find_match_spans(text, kind, *rule) for kind, rule in enumerate(rules))
    )
    kind_names = lit([*PATTERN_KINDS, MODEL_KIND])

    def label_span(span: Column) -> Column:
        kind = kind_names[span["kind"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return with_struct_fields(
        docs, struct(transform(sort_array(spans), label_span).alias("secrets"))
    )


def _char_bigram_ids(text: Column) -> Column:
    """Return an id for each character bigram. All non-ASCII characters share one code."""
    codes = transform(
        split(text, ""), lambda char: least(F.ascii(char), lit(_NUM_CHAR_CODES - 1))
    )
    return array_compact(
        zip_with_lead(
            codes, 1, lambda code, next_code: code * _NUM_CHAR_CODES + next_code
        )
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of regex matches that satisfy ``predicate``.

    Offsets are prefix sums of the lengths of all matches and the gaps between them.
    """

    def make_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return when(
            predicate(match), struct(start, lit(kind).alias("kind"), end.alias("end"))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(zip_with(matches, prefix_sums(lengths), make_span))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)
