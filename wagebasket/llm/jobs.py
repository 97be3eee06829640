"""Jobs that apply each corpus operator to a full table and return auditable row-level results.

Each job takes a SparkSession and a directory with ``<table>.parquet`` for the tables in ``TABLES``.
"""

from __future__ import annotations

import math
import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    inline,
    row_number,
    sha2,
    size,
    transform,
)

from wagebasket.llm.byte_pairs import Vocabulary, decode_ids, encode_texts, pack_ids
from wagebasket.llm.conversations import pack_conversations
from wagebasket.llm.frames import join_lookup_columns
from wagebasket.llm.inner_products import top_inner_products
from wagebasket.llm.lexical_search import rank_documents
from wagebasket.llm.line_runs import remove_repeated_runs
from wagebasket.llm.mixing import mix_sources
from wagebasket.llm.near_duplicates import near_duplicate_components
from wagebasket.llm.packing import SequenceLimits, pack_examples
from wagebasket.llm.periodic_runs import find_periodic_runs, most_repeated_run
from wagebasket.llm.quality import (
    fit_ngram_ratios,
    fit_threshold,
    judge_quality,
    reject_consecutive_repeats,
)
from wagebasket.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    fit_character_models,
    build_labelled_samples,
)
from wagebasket.llm.token_files import read_token_files, write_token_files
from wagebasket.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from wagebasket.llm.warc import read_warc, write_warc
from wagebasket.sources.scratch import scratch_folder

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

CHAT_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3072)
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back a summary of each document's tokens."""
    folder = folder or scratch_folder(spark)
    tokenizer = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    folder = folder or scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and filter decision for each document."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = judge_quality_with_labels(docs, labels)
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter decision and matching rule for each page."""
    classified_pages = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned_docs = find_secrets(
        docs, fit_character_models(build_labelled_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return the position of each piece."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all conversations with loss on assistant turns and return the position of each piece."""
    tokenizer = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    turns = read_table(spark, data_dir, "conversations")
    sequences = pack_conversations(turns, tokenizer, end_id=1, limits=CHAT_LIMITS)
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids", "loss_mask")
    checksums = {
        "ids_crc32": expr(
            "crc32(substring(ids, int(4 * offset + 1), int(4 * length)))"
        ),
        "mask_crc32": expr("crc32(substring(loss_mask, int(offset + 1), int(length)))"),
    }
    return pieces.withColumns(checksums).drop("ids", "loss_mask")


def source_mix(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each document's sampled word count, including repeats, and its shard positions.

    ``places`` lists zero-based ``shard:place`` pairs. Shards are written to ``folder`` if given.
    """
    mix = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    if folder:
        mix.write_shards(folder)
    position = row_number().over(Window.partitionBy("shard").orderBy("shard_order")) - 1
    samples = mix.documents.select(
        "document_key", "epoch", "shard", position.alias("place")
    )
    samples_by_doc = samples.groupBy("document_key").agg(
        expr("sort_array(collect_list(struct(shard, place, epoch))) AS draws")
    )
    return mix.sizes.join(samples_by_doc, "document_key", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * nvl(array_size(array_distinct(draws.epoch)), 0) AS taken",
        "source",
        "concat_ws(',', transform(draws, draw -> concat(draw.shard, ':', draw.place))) AS places",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed runs."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    ids = col("ids")
    return encode_texts(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(pack_ids(ids, vocabulary), 256).alias("ids_sha256"),
        sha2(decode_ids(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items, docs = (
        read_table(spark, data_dir, table) for table in ("benchmark", "documents")
    )
    return rank_documents(items, docs)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in ``TABLES``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*TABLES[table])


def judge_quality_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents, using those labelled high-quality and non-toxic as the reference set.

    A tenth of the reference set is held out. The threshold is fitted on that holdout and all other
    labelled documents, excluding any rejected by a rule. It must be fitted per corpus because the
    scores spread out as the counts grow.

    Labels with a null id or quality are ignored, and a null ``toxic`` means non-toxic. Without
    labels, only the rules apply. See ``judge_quality`` for how documents are handled.
    """
    reference_labels = labels.filter(
        "quality = 1 AND NOT toxic <=> 1 AND pmod(xxhash64(doc_id), 10) > 0"
    )
    ratios = fit_ngram_ratios(docs, reference_labels)
    holdout_labels = (
        labels.filter("quality IN (0, 1)")
        .join(reference_labels.select("doc_id"), "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    holdout_docs = join_lookup_columns(
        docs, holdout_labels, {"doc_id": col("doc_id")}, "inner"
    )
    calibration_docs = reject_consecutive_repeats(
        judge_quality(holdout_docs, ratios, -math.inf)
    ).filter("kept")
    threshold = fit_threshold(calibration_docs, col("quality") == 1)
    return reject_consecutive_repeats(judge_quality(docs, ratios, threshold))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece with its position, ``ids`` and their checksum.

    ``ids`` holds little-endian unsigned 32-bit integers. Concatenating the pieces of a
    ``sequence_id`` in ``offset`` order reconstructs the sequence without padding.
    """
    tokenizer = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    sequences = pack_examples(docs, tokenizer, end_id=1, max_padding=16)
    piece_ids = "substring(ids, int(4 * offset + 1), int(4 * length))"
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({piece_ids}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{piece_ids} AS ids",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, most repeated run, and run and collapsed-text digests.

    ``exponent_milli`` is the most repeated run's length divided by its period, in thousandths.
    """
    run_lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn(
        "strongest", most_repeated_run(col("runs"))
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def crosscheck_sql() -> dict[str, str]:
    """Return DuckDB reference queries keyed by job name, for results expressible in SQL."""
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def _tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
