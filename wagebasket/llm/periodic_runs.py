"""Detect and collapse periodic runs of words, such as a model's repetition loops.

Texts are encoded as sequences of word ids, and bigrams are counted for a batch of texts at a time.
A bigram that is rare in its text cannot be part of a run, so only the spans between rare bigrams
are candidates. ``grammar_runs`` then finds the runs in each span's grammar. No shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from wagebasket.llm.batches import split_batches_by_bytes
from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.frames import with_struct_fields
from wagebasket.llm.grammar_runs import find_maximal_runs

_RUN_TYPE = pa.struct({name: pa.int64() for name in ("start", "length", "period")})
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_BYTES_PER_BATCH = 1 << 20


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add each text's periodic ``runs``, and a ``collapsed`` text that keeps one period per run.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of at least
    ``min_words`` words whose smallest ``period`` repeats at least ``min_repeats`` times. Runs are
    listed with their ``start`` and ``length``, sorted by start and then period, and may overlap.
    ``collapsed`` drops the words after the first period of each run and joins the remaining words
    with single spaces.

    A text that is null or has no words has no runs and collapses to an empty string. Texts, runs
    and periods have no length limit. Rows are processed independently, so duplicate rows get the
    same result and empty input returns no rows. Existing ``runs`` and ``collapsed`` columns are
    replaced; all others are preserved.
    """
    if min_repeats < 2:
        raise ValueError("A run must repeat its period at least twice")

    @arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], ["text"], _BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(batch["text"], min_words, min_repeats)
                for batch in batches
            ]
        )

    return with_struct_fields(docs, find_runs_udf(text_or_empty(text_column)))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions, or null if there is none. Ties go to the first."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), select_more_repeated)


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    word_ids = words.dictionary_encode().indices.to_numpy()

    runs = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(words), bool)
    for first, last in _find_candidate_spans(
        word_ids, text_indices, min_words, min_repeats
    ).tolist():
        text_index = text_indices[first]
        span = word_ids[first : last + 1].tolist()
        for period, start, end in find_maximal_runs(span, min_words, min_repeats):
            runs[text_index].append(
                (first + start - text_offsets[text_index], end - start, period)
            )
            keep_mask[first + start + period : first + end] = False

    retained_offsets = np.concatenate([[0], np.cumsum(keep_mask)])
    retained_words = pa.ListArray.from_arrays(
        retained_offsets[text_offsets], words.filter(keep_mask)
    )
    sorted_runs = pa.array(map(sorted, runs), pa.list_(_RUN_TYPE))
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays([sorted_runs, collapsed], ["runs", "collapsed"])


def _find_candidate_spans(
    word_ids: np.ndarray, text_indices: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the first and last word index of each span whose bigrams are all frequent enough.

    Each bigram in a run occurs at least once per period, except possibly in the last period. A
    bigram key collision is harmless: it only causes a span to be checked unnecessarily.
    """
    base = word_ids.max(initial=0) + np.int64(1)
    bigram_keys = (
        text_indices[1:].astype(np.int64) * base + word_ids[:-1]
    ) * base + word_ids[1:]
    bigram_ids = pa.array(bigram_keys).dictionary_encode().indices.to_numpy()
    is_frequent = (np.bincount(bigram_ids)[bigram_ids] >= min_repeats - 1) & (
        text_indices[:-1] == text_indices[1:]
    )
    bounds = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False)).reshape(
        -1, 2
    )
    return bounds[bounds[:, 1] - bounds[:, 0] + 1 >= min_words]
