"""Exact top-k document retrieval for many query items, using integer BM25 scores and FP-trees.

A single pass counts each document's terms and keeps frequencies only for query terms. Items are
partitioned into blocks and documents into shards, both of bounded size. For each (block, shard)
pair, a task builds the documents' FP-trees and searches them by branch and bound. Full posting
lists are never collected, so even a term that appears in every document causes no skew.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    translate,
)

from wagebasket.llm.batches import (
    binary_array_to_buffers,
    binary_array_from_buffers,
    split_batches_by_bytes,
)
from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.document_tree import DocumentTree, QueryBatch, TopKResults
from wagebasket.llm.frames import with_global_running_total
from wagebasket.operators.joins import join_lookup
from wagebasket.operators.ranking import top_k_per_group
from wagebasket.sources.scratch import materialize, materialize_with_metric

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Lowercases term bytes and maps all other bytes to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else 0x20 for byte in range(256)
).lower()
_BITMAP_BITS = 1 << 26
_BYTES_PER_BATCH = 4 << 20

_TILE_KEYS = ["block", "shard"]
# Size limit per tree (documents times terms). Each item counts as at least _MIN_ITEM_TERMS terms
# to account for its search stack.
_CELLS_PER_TREE = 1 << 24
_MIN_ITEM_TERMS = 16


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    block_terms: int = 1 << 14,
    shard_terms: int = 1 << 19,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms match ``TERM_PATTERN``, with ASCII letters lowercased. Let N be the number of documents
    with at least one term, L their total term count, n a document's term count, tf the term
    frequency and df the document frequency. Then::

        w = floor(1000 ln((2 N + 2) / (2 df + 1)))
        m = 100 - b_percent + b_percent n N // L
        score = sum of w (10^9 tf // (1000 tf + k1_tenths m)) over the item's distinct terms

    Only positive scores are returned. Ranks start at 1, and ties go to the smaller id. Each task
    processes about ``block_terms`` item terms and ``shard_terms`` document terms; neither setting
    affects the results.

    Null and empty texts have no terms, and long texts are not truncated. Rows with a null id are
    dropped. Every other row of ``docs`` is a separate document, including duplicates, while rows of
    ``items`` with the same id are merged into one item. The result is empty if there are no items
    or no documents. Other columns are ignored.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be positive, k1_tenths not negative and b_percent from 0 to 100"
        )
    query_terms = materialize(
        _extract_item_terms(_select_texts(items, item_column, text_column))
    )
    vectors, (n_docs, n_terms, n_postings) = materialize_with_metric(
        _build_term_vectors(_select_texts(docs, id_column, text_column), query_terms),
        expr("struct(count(*), nvl(sum(n), 1), nvl(sum(size(counts)), 0))"),
    )
    length_norm_sql = f"{100 - b_percent} + {b_percent * n_docs}BD * n DIV {n_terms}BD"
    vectors_with_norm = vectors.withColumn(
        "norm", expr(f"{k1_tenths:d} * ({length_norm_sql})")
    )
    postings = vectors_with_norm.select("row", "doc_id", "norm", inline("counts"))
    entries = materialize(
        _build_weighted_entries(query_terms, postings, n_docs, block_terms)
    )
    slots = materialize(entries.select("term", "block", "slot").distinct())

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = parallelism * max(1, math.ceil(n_postings / shard_terms / parallelism))
    sharded_postings = postings.withColumn("shard", pmod(F.hash("row"), lit(n_shards)))
    matched_postings = join_lookup(sharded_postings, slots, "term").drop("term")
    shard_ids = explode(sequence(lit(0), lit(n_shards - 1))).alias("shard")
    replicated_entries = entries.select("block", shard_ids, "item_id", "slot", "weight")

    def search_tile(tile_entries: pa.Table, tile_postings: pa.Table) -> pa.Table:
        return _search_tile(tile_entries, tile_postings, k)

    tiles = replicated_entries.groupBy(*_TILE_KEYS).cogroup(
        matched_postings.groupBy(*_TILE_KEYS)
    )
    candidates = tiles.applyInArrow(
        search_tile, "item_id long, doc_id long, score long"
    )
    top_k = top_k_per_group(candidates, ["item_id"], [desc("score"), "doc_id"], k)
    return top_k.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _extract_item_terms(items: DataFrame) -> DataFrame:
    raw_term = explode(regexp_extract_all("text", lit(TERM_PATTERN), 0)).alias("term")
    lowercase_term = translate("term", string.ascii_uppercase, string.ascii_lowercase)
    terms = items.select(col("id").alias("item_id"), raw_term)
    return terms.withColumn("term", lowercase_term).distinct()


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    columns = col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias(
        "text"
    )
    return df.select(*columns).filter("id IS NOT NULL")


def _build_term_vectors(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return a ``row`` id, term count ``n`` and query term ``counts`` for each document with terms.

    Tasks identify query terms using a broadcast hash bitmap whose size is independent of the number
    of items. The few false positives are dropped later because they match no item.
    """
    bit_index_sql = f"crc32(binary(term)) % {_BITMAP_BITS}"
    terms_by_byte = query_terms.groupBy(expr(f"{bit_index_sql} DIV 8 AS byte"))
    byte_masks = terms_by_byte.agg(
        expr(f"bit_or(shiftleft(1, int({bit_index_sql} % 8))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 8, np.uint8)
    bitmap[byte_masks["byte"].to_numpy()] = byte_masks["bits"].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, ["text"], _BYTES_PER_BATCH):
            doc_lengths, counts = _count_terms(batch["text"], broadcast_bitmap.value)
            yield pa.record_batch(
                {"doc_id": batch["id"], "n": doc_lengths, "counts": counts}
            )

    schema = "doc_id long, n long, counts array<struct<term: string, tf: long>>"
    vectors = docs.mapInArrow(count_terms, schema).filter("n > 0")
    return vectors.withColumn("row", monotonically_increasing_id())


def _count_terms(
    texts: pa.Array, bitmap: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    data, text_offsets = binary_array_to_buffers(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        binary_array_from_buffers(normalized, text_offsets).view(pa.large_string())
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    doc_idx = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    term_ids = encoded.indices.to_numpy()

    vocabulary = encoded.dictionary.view(pa.large_binary())
    bit_idx = (
        np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.int64) % _BITMAP_BITS
    )
    in_bitmap = (bitmap[bit_idx // 8] >> bit_idx % 8 & 1).astype(bool)[term_ids]
    base = max(len(vocabulary), 1)
    postings, tfs = np.unique(
        doc_idx[in_bitmap] * base + term_ids[in_bitmap], return_counts=True
    )
    matched_terms = vocabulary.take(postings % base).cast(pa.binary()).view(pa.string())
    offsets = np.searchsorted(postings // base, np.arange(len(texts) + 1))
    counts = pa.StructArray.from_arrays([matched_terms, tfs], ["term", "tf"])
    return np.bincount(doc_idx, minlength=len(texts)), pa.ListArray.from_arrays(
        offsets, counts
    )


def _build_weighted_entries(
    query_terms: DataFrame, postings: DataFrame, n_docs: int, block_terms: int
) -> DataFrame:
    """Return item terms with a positive IDF ``weight``, ``block`` and frequency-ranked ``slot``."""
    idf = expr(f"floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1)))")
    term_weights = (
        postings.groupBy("term").agg(count("*").alias("df")).withColumn("weight", idf)
    )
    entries = join_lookup(
        query_terms, materialize(term_weights.filter("weight > 0")), "term"
    )
    size = greatest(count("*"), lit(_MIN_ITEM_TERMS)).alias("size")
    cumulative_sizes = with_global_running_total(
        entries.groupBy("item_id").agg(size), ["item_id"], "size"
    )
    blocks = cumulative_sizes.selectExpr(
        "item_id", f"(running_total - 1) DIV {block_terms:d} AS block"
    )
    by_frequency = Window.partitionBy("block").orderBy(desc("df"), "term")
    return entries.join(blocks, "item_id").withColumn(
        "slot", dense_rank().over(by_frequency) - 1
    )


def _search_tile(entries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return a shard's top ``k`` documents for each item in a block, accumulated across trees."""
    entry_item_ids, slots, weights = _sorted_columns(
        entries, "item_id", "slot", "weight"
    )
    item_ids, item_offsets = _unique_with_offsets(entry_item_ids)
    queries = QueryBatch(item_offsets, slots, weights)
    top_k = TopKResults(len(item_ids), k)
    n_slots = int(slots.max()) + 1
    docs_per_tree = max(
        1, _CELLS_PER_TREE // max(n_slots, _MIN_ITEM_TERMS * len(item_ids))
    )

    row_ids, doc_ids, norms, term_slots, tfs = _sorted_columns(
        postings, "row", "doc_id", "norm", "slot", "tf"
    )
    _, doc_offsets = _unique_with_offsets(row_ids)
    for start in range(0, len(doc_offsets) - 1, docs_per_tree):
        offsets = doc_offsets[start : start + docs_per_tree + 1]
        ids = doc_ids[offsets[:-1]]
        batch = slice(offsets[0], offsets[-1])
        counts = np.zeros((len(ids), n_slots), np.min_scalar_type(tfs[batch].max()))
        counts[np.repeat(np.arange(len(ids)), np.diff(offsets)), term_slots[batch]] = (
            tfs[batch]
        )
        DocumentTree(ids, norms[offsets[:-1]], counts).search(queries, top_k)

    is_match = top_k.scores > 0
    return pa.table(
        {
            "item_id": np.repeat(item_ids, is_match.sum(axis=1)),
            "doc_id": top_k.doc_ids[is_match],
            "score": top_k.scores[is_match],
        }
    )


def _sorted_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays, sorted by the first column."""
    return [column.to_numpy() for column in table.select(names).sort_by(names[0])]


def _unique_with_offsets(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets that delimit their runs."""
    unique_ids, starts = np.unique(ids, return_index=True)
    return unique_ids, np.append(starts, len(ids))
