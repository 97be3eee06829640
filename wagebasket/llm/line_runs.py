"""Deduplicate repeated runs of lines using a suffix array. Runs entirely in the JVM.

Documents are encoded as sequences of line ids. A unique line cannot be part of a repeat, so only
the spans between unique lines are candidates, and identical spans are reduced to their first
occurrence. In the suffix array of these spans, an LCP interval contains all occurrences of one
repeated run. The deepest interval in which a line is not the earliest occurrence gives the longest
earlier match starting at that line. The maximal matches are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    get,
    greatest,
    lag,
    length,
    lit,
    nullif,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wagebasket.llm.columns import WORD_PATTERN, array_sum, bind, text_or_empty
from wagebasket.llm.frames import (
    join_lookup_columns,
    skew_join,
    with_global_running_total,
    with_struct_fields,
)
from wagebasket.llm.lcp_intervals import find_longest_earlier_matches
from wagebasket.llm.suffix_array import build_suffix_array
from wagebasket.sources.scratch import materialize

# Keys identifying a document and a line within it. Their sort order decides which copy is earlier.
_DOCUMENT_KEYS = ["order", "text_hash"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "line"]
_RUN_COLUMNS = [*_POSITION_KEYS, "n_lines", "source"]
_MAX_LONG = (1 << 63) - 1


def remove_repeated_runs(
    docs: DataFrame,
    min_chars: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that belongs to a run of lines that also starts at an earlier position.

    A run must contain a word. Every later copy of a line with a word is therefore removed, however
    short, while a blank line is only removed along with its neighbours. Raising ``min_chars``
    preserves shorter runs, counting one character per line break. Earlier means in a document with
    a smaller id, or on a preceding line of the same document. Texts are split on line feeds, and
    lines are compared by a 96-bit hash and their length.

    Returns every row with its deduplicated text and three additional columns. Line numbers are
    zero-based and refer to the input text.

    ``n_removed_lines``  number of lines removed
    ``removed_runs``     removed line ranges, from ``first`` (inclusive) to ``end`` (exclusive)
    ``repeated_runs``    maximal removed runs, each with its ``line`` and ``n_lines``, and the
                         ``first_doc_id`` and ``first_line`` of its earliest occurrence. Runs may
                         overlap each other and that occurrence.

    A text with all lines removed becomes empty; null and empty texts are unchanged. Texts and runs
    have no length limit. Null ids sort last. Rows with the same id and text are treated as one
    document, and other rows that share an id are ordered by text hash. Empty input returns no rows.
    Input columns with the same names as the added columns are replaced; all others are preserved.
    """
    if min_chars < 2:
        raise ValueError("A run must be longer than one line break")
    keys = {
        "order": coalesce(col(id_column).cast("long"), lit(_MAX_LONG)),
        "text_hash": xxhash64(text_or_empty(text_column)),
    }
    spans = materialize(
        _find_candidate_spans(_find_duplicate_lines(docs, keys, text_column), min_chars)
    )
    symbols = materialize(_explode_distinct_spans(spans, min_chars))
    matches = materialize(_with_earlier_matches(symbols))
    duplicate_runs = matches.filter("n_lines >= shortest").select(*_RUN_COLUMNS)
    runs_by_document = _collect_maximal_runs(
        duplicate_runs.union(_find_duplicate_spans(spans, matches))
    )

    repeated_runs = coalesce("repeated_runs", array())
    joined = join_lookup_columns(docs, runs_by_document, keys, "left")
    annotated = joined.withColumn("removed_runs", _merge_run_spans(repeated_runs))
    text = col(text_column)
    removed_runs = col("removed_runs")
    deduplicated_text = when(
        size(removed_runs) > 0, _remove_runs(text, removed_runs)
    ).otherwise(text)
    n_removed = array_sum(
        transform(removed_runs, lambda run: run["end"] - run["first"])
    )
    fields = {
        text_column: deduplicated_text,
        "n_removed_lines": n_removed,
        "removed_runs": removed_runs,
        "repeated_runs": repeated_runs,
    }
    return with_struct_fields(
        annotated, struct(*(field.alias(name) for name, field in fields.items()))
    )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` from ``originals`` for documents that have had lines removed.

    An original only matches if it contains the document's longest line, so an id that has been
    reused for a different text has no match. Null ids and texts never match.
    """
    lines = split("text", "\n")
    digests = transform(lines, lambda line: struct(length(line), xxhash64(line)))
    current_hashes = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        array_max(digests).alias("longest"),
    )
    join_keys = {"doc_id": col("doc_id")}
    joined = join_lookup_columns(
        originals.select("doc_id", "text"),
        current_hashes.distinct(),
        join_keys,
        "inner",
    )
    has_changed = xxhash64("text") != col("text_hash")
    is_source = when(has_changed, array_contains(digests, col("longest")))
    return joined.filter(is_source).select("doc_id", "text")


def _find_duplicate_lines(
    docs: DataFrame, keys: dict[str, Column], text_column: str
) -> DataFrame:
    """Return the position and ``symbol`` of every line that occurs more than once."""

    def encode_line(line: Column) -> Column:
        chars = (length(line) + 1).alias("chars")
        has_word = line.rlike(WORD_PATTERN).alias("has_word")
        return struct(
            xxhash64(line).alias("id"), F.hash(line).alias("check"), chars, has_word
        )

    texts = docs.select(
        *(key.alias(name) for name, key in keys.items()),
        text_or_empty(text_column).alias("text"),
    )
    exploded_lines = posexplode(transform(split("text", "\n"), encode_line)).alias(
        "line", "symbol"
    )
    lines = materialize(texts.select(*_DOCUMENT_KEYS, exploded_lines)).withColumn(
        "id", col("symbol.id")
    )
    duplicate_ids = lines.groupBy("id").count().filter("count > 1").select("id")
    return skew_join(lines, duplicate_ids, ["id"], _POSITION_KEYS).drop("id").distinct()


def _find_candidate_spans(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return spans of consecutive lines that qualify as runs, with ``symbols`` and ``digest``."""
    digest = struct(xxhash64("symbols").alias("id"), F.hash("symbols").alias("check"))
    span_id = col("line") - row_number().over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy("line")
    )
    return (
        lines.withColumn("stretch", span_id)
        .groupBy(*_DOCUMENT_KEYS, "stretch")
        .agg(
            F.min("line").alias("line"),
            count("*").alias("n_lines"),
            F.sum("symbol.chars").alias("chars"),
            sort_array(collect_list(struct("line", "symbol")))["symbol"].alias(
                "symbols"
            ),
        )
        .filter((col("chars") >= min_chars) & array_contains("symbols.has_word", True))
        .select(*_POSITION_KEYS, "n_lines", "symbols", digest.alias("digest"))
    )


def _explode_distinct_spans(spans: DataFrame, min_chars: int) -> DataFrame:
    """Deduplicate spans and explode them into lines, numbered consecutively in corpus order.

    ``shortest`` is the minimum number of lines in a qualifying run starting at each line, or null
    if there is no such run.
    """
    distinct_spans = (
        spans.groupBy("digest")
        .agg(F.min(struct(*spans.columns)).alias("first"))
        .select("first.*")
    )
    lines = (
        with_global_running_total(distinct_spans, _POSITION_KEYS, "n_lines")
        .select("*", posexplode("symbols").alias("offset", "symbol"))
        .selectExpr(
            *_DOCUMENT_KEYS,
            "line + offset AS line",
            "running_total - n_lines + offset AS position",
            "running_total AS end",
            "symbol",
            "if(offset = 0, digest, NULL) AS digest",
        )
    )
    span_window = Window.partitionBy("end")
    cumulative_chars = F.sum("symbol.chars").over(span_window.orderBy("position"))
    with_offsets = lines.withColumns(
        {"through": cumulative_chars, "before": cumulative_chars - col("symbol.chars")}
    )

    # Sort descending so that the window frame only grows, which takes linear time.
    suffix_window = span_window.orderBy(desc("position"))
    next_word_position = F.min(when(col("symbol.has_word"), col("position")))
    lines_to_word = next_word_position.over(suffix_window) - col("position") + 1
    lines_to_min_chars = count("*").over(
        span_window.orderBy("before").rangeBetween(0, min_chars - 1)
    )

    has_min_chars = F.max("through").over(span_window) - col("before") >= min_chars
    min_lines = greatest(lines_to_min_chars, lines_to_word)
    return with_offsets.select(
        *lines.columns,
        when(has_min_chars & lines_to_word.isNotNull(), min_lines).alias("shortest"),
    )


def _with_earlier_matches(symbols: DataFrame) -> DataFrame:
    """Add ``n_lines`` and the earliest ``source`` of the longest earlier match from each line."""
    matches = materialize(find_longest_earlier_matches(build_suffix_array(symbols)))
    positions = symbols.select(
        col("position").alias("first"), struct(*_POSITION_KEYS).alias("source")
    )
    sources = positions.join(matches.select("first").distinct(), "first")
    joined = skew_join(matches, sources, ["first"], ["position"])
    earlier_matches = joined.selectExpr("position", "length AS n_lines", "source")
    return symbols.drop("symbol").join(earlier_matches, "position", "left")


def _find_duplicate_spans(spans: DataFrame, matches: DataFrame) -> DataFrame:
    """Return later copies of whole spans. The earliest occurrence may be inside a longer span."""
    position = struct(*_POSITION_KEYS)
    has_earlier_match = expr("position + n_lines = end")
    first_occurrences = matches.filter("digest IS NOT NULL").select(
        "digest",
        position.alias("first"),
        when(has_earlier_match, col("source")).otherwise(position).alias("source"),
    )
    joined = skew_join(
        spans.drop("symbols"), first_occurrences, ["digest"], _POSITION_KEYS
    )
    return joined.filter(position != col("first")).select(*_RUN_COLUMNS)


def _collect_maximal_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Collect ``repeated_runs`` per document, dropping runs that are a suffix of the previous run."""
    end = col("line") + col("n_lines")
    is_suffix = end.eqNullSafe(
        lag(end).over(Window.partitionBy(*_DOCUMENT_KEYS).orderBy("line"))
    )
    run = struct(
        "line",
        col("n_lines").cast("int").alias("n_lines"),
        nullif(col("source.order"), lit(_MAX_LONG)).alias("first_doc_id"),
        col("source.line").alias("first_line"),
    )
    return (
        duplicate_runs.withColumn("is_tail", is_suffix)
        .filter("NOT is_tail")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(run)).alias("repeated_runs"))
    )


def _merge_run_spans(runs: Column) -> Column:
    """Convert maximal runs to line ranges, merging those that are adjacent or overlap."""

    def get_end(run: Column) -> Column:
        return run["line"] + run["n_lines"]

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(get_end(earlier) < later["line"], lit(True))

    def make_span(first_run: Column, last_run: Column) -> Column:
        return struct(first_run["line"].alias("first"), get_end(last_run).alias("end"))

    first_runs = F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1)))
    return zip_with(first_runs, last_runs, make_span)


def _remove_runs(text: Column, runs: Column) -> Column:
    def slice_between_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["first"], size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return array_join(flatten(bind(split(text, "\n"), slice_between_runs)), "\n")
