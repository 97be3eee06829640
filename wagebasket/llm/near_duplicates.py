"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per document. Link documents with identical shingle sets, and keep one
   representative of each set.
2. Bucket documents that match on a band of registers (LSH). Within each bucket, cluster candidates
   whose estimated similarity could exceed the threshold.
3. Fetch only the candidates' texts, once each, and verify the links on their full shingle sets.

A passage shared by many documents produces a large cluster of dissimilar candidates. To avoid
pairwise comparison, such a cluster is partitioned by its rare shingles, which loses no links.

There are no false positives. With the default settings, the false negative rate is about three in
a million for a pair exactly at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, count, explode, lit, size, struct

from wagebasket.llm.batches import pack_binary_rows, split_batches_by_bytes
from wagebasket.llm.columns import WORD_PATTERN, text_or_empty
from wagebasket.llm.components import connected_components, link_within_groups
from wagebasket.llm.frames import join_lookup_columns, materialize_lookup
from wagebasket.llm.rare_elements import find_candidate_links
from wagebasket.llm.set_sketch import (
    NUM_REGISTERS,
    estimate_jaccard,
    hash_shingles,
    sketch_sets,
)
from wagebasket.sources.scratch import materialize, materialize_with_metric

_SKETCH_DTYPE = np.dtype([("registers", "<u2", NUM_REGISTERS), ("size", "<i8")])
_SKETCH_BATCH_BYTES = 256 << 10
# Prune a pair if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
# A document occupies one tile slot per this many shingles.
_SHINGLES_PER_TILE_SLOT = 1024


def near_duplicate_components(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    band_registers: int = 5,
    tile_documents: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent. A component is identified by its smallest id, and that document is kept. Use fewer
    ``band_registers`` with a lower ``min_percent``. Each task compares about ``tile_documents``
    documents at a time, or fewer if they are long; this does not affect the result.

    A text that is null or has no words has no shingles and is never linked. Long texts are not
    truncated. A row with a null id is never linked, has a null component, and is kept. Rows that
    share an id are treated as one document, linked through any of their texts. Empty input returns
    no rows. Other columns are ignored.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("node"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = materialize(_sketch_documents(texts, shingle_words))
    representatives, exact_links = _deduplicate_shingle_sets(
        sketches.filter("node IS NOT NULL AND n_shingles > 0")
    )
    candidates = _find_candidates(
        representatives, min_percent / 100, band_registers, tile_documents
    )

    def verify_candidates(
        candidates: DataFrame, payloads: DataFrame, **options
    ) -> DataFrame:
        clusters = materialize_lookup(
            _build_candidate_clusters(representatives, candidates, tile_documents)
        )
        candidate_payloads = payloads.join(clusters, "node").distinct()
        members, any_split = materialize_with_metric(
            candidate_payloads, F.max("n_chunks") > 1
        )
        predicate_factory = partial(_make_jaccard_predicate, min_percent, shingle_words)
        return link_within_groups(
            members, predicate_factory, bool(any_split), **options
        )

    def verify_large_clusters(large_clusters: DataFrame) -> DataFrame:
        links = find_candidate_links(
            _explode_shingles(large_clusters, shingle_words), min_percent
        )
        return verify_candidates(
            connected_components(links), large_clusters.select("node", "payload")
        )

    text_payloads = texts.filter(col("text").rlike(WORD_PATTERN)).selectExpr(
        "node", "binary(text) AS payload"
    )
    roots = verify_candidates(
        candidates, text_payloads, known=exact_links, link_crowds=verify_large_clusters
    )
    return sketches.join(roots, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "nvl(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    other_texts: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, deduplicated by id and text.

    ``other_texts`` holds additional texts for the same documents, which are also used for linking.
    Rows with a null id or no words are kept. Empty input returns no rows. Columns are unchanged.
    """
    texts = docs.select(id_column, text_column)
    if other_texts is not None:
        texts = texts.union(other_texts.select(id_column, text_column))
    components = near_duplicate_components(texts.toDF("doc_id", "text"), **options)
    duplicate_ids = components.filter("NOT kept").select("doc_id")
    deduplicated = join_lookup_columns(
        docs, duplicate_ids, {"doc_id": col(id_column)}, "left_anti"
    )
    ids_are_unique = (
        docs.groupBy(id_column).agg(count("*").alias("n")).filter("n > 1").isEmpty()
    )
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates([id_column, text_column])
    )


def _sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, ["text"], _SKETCH_BATCH_BYTES):
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            sketches = np.empty(len(shingle_sets), _SKETCH_DTYPE)
            sketches["registers"], sketches["size"] = sketch_sets(shingle_sets), sizes
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": pack_binary_rows(sketches, np.ones_like(sizes)),
                }
            )

    encoded = texts.select("node", col("text").cast("binary"))
    return encoded.mapInArrow(
        sketch_batches, "node long, n_shingles long, digest binary, sketch binary"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document per distinct shingle set, and links to it from its duplicates."""
    first_by_digest = sketches.groupBy("digest").agg(
        F.min(struct("node", "n_shingles", "sketch")).alias("first"),
        count("*").alias("n_rows"),
    )
    representatives = materialize(first_by_digest.select("digest", "first.*", "n_rows"))
    roots = materialize_lookup(
        representatives.filter("n_rows > 1").selectExpr("digest", "node AS root")
    )
    return representatives, sketches.join(roots, "digest").filter("node > root").select(
        "node", "root"
    )


def _find_candidates(
    representatives: DataFrame,
    threshold: float,
    band_registers: int,
    tile_documents: int,
) -> DataFrame:
    """Return connected components of documents that share a band and may meet the threshold.

    All members of a bucket larger than a tile are candidates, so their sketches are not shuffled.
    """
    sketches = representatives.selectExpr(
        "xxhash64(digest) AS set_id", "node", "sketch AS payload"
    )
    band_bytes = band_registers * _SKETCH_DTYPE["registers"].base.itemsize
    band_starts = lit(
        [1 + band * band_bytes for band in range(NUM_REGISTERS // band_registers)]
    )
    bands = sketches.withColumn("first_byte", explode(band_starts)).selectExpr(
        "set_id",
        "node",
        f"xxhash64(first_byte, substring(payload, first_byte, {band_bytes})) AS group",
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = materialize_lookup(
        bands.groupBy("group")
        .agg(count("*").alias("n_members"), bit_xor("set_id").alias("membership"))
        .filter("n_members > 1")
        .groupBy("n_members", "membership")
        .agg(F.min("group").alias("group"))
        .select("group", (col("n_members") > tile_documents).alias("is_large"))
    )
    bucketed = materialize(bands.join(buckets, "group"))
    large_buckets = bucketed.filter("is_large")
    small_buckets = bucketed.filter("NOT is_large")
    roots = materialize_lookup(
        large_buckets.groupBy("group").agg(F.min("node").alias("root"))
    )
    # Join the sketches last, because most bands of most documents fall into singleton buckets.
    members = sketches.join(
        materialize_lookup(small_buckets.select("set_id", "group")), "set_id"
    )
    min_similarity = threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / NUM_REGISTERS
    )
    return link_within_groups(
        members.withColumn("n_chunks", lit(1)),
        partial(_make_sketch_predicate, min_similarity),
        any_split=False,
        known=large_buckets.join(roots, "group")
        .filter("node > root")
        .select("node", "root"),
    )


def _explode_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per member and shingle, in the schema ``find_candidate_links`` expects."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, ["payload"], _SKETCH_BATCH_BYTES):
            shingle_sets = [
                hash_shingles(text, shingle_words)
                for text in batch["payload"].to_pylist()
            ]
            shingle_array = pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets]
            )
            yield batch.drop_columns("payload").append_column("shingles", shingle_array)

    key_columns = ["node", "variant", "component"]
    texts = members.selectExpr("node", "xxhash64(payload)", "root", "payload")
    schema = "node long, variant long, component long, shingles array<long>"
    shingled = materialize(
        texts.toDF(*key_columns, "payload").mapInArrow(shingle_batches, schema)
    )
    with_sizes = shingled.withColumn("size", size("shingles").cast("long"))
    return with_sizes.select(*key_columns, "size", explode("shingles").alias("element"))


def _build_candidate_clusters(
    representatives: DataFrame, candidates: DataFrame, tile_documents: int
) -> DataFrame:
    """Return each candidate with its cluster (``group``), ``load`` and the cluster's ``n_chunks``."""
    roots = candidates.selectExpr("root AS node", "root").distinct()
    tile_slots = F.least(
        ceil(col("n_shingles") / _SHINGLES_PER_TILE_SLOT), lit(tile_documents)
    )
    node_loads = materialize(
        candidates.union(roots)
        .join(representatives, "node")
        .groupBy("node", col("root").alias("group"))
        .agg((F.sum(tile_slots) / tile_documents).alias("load"))
    )
    chunk_counts = node_loads.groupBy("group").agg(
        ceil(F.sum("load")).alias("n_chunks")
    )
    return node_loads.join(materialize_lookup(chunk_counts), "group")


def _make_sketch_predicate(least: float, payloads: Sequence[bytes]) -> Callable:
    sketches = np.frombuffer(b"".join(payloads), _SKETCH_DTYPE)
    registers = sketches["registers"]
    sizes = sketches["size"]

    def find_matches(member: int, candidates: np.ndarray) -> np.ndarray:
        member_registers = registers[member]
        candidates = candidates[
            (registers[candidates] == member_registers).sum(axis=1)
            >= least * NUM_REGISTERS
        ]
        if not len(candidates):
            return candidates
        estimates = estimate_jaccard(
            member_registers, sizes[member], registers[candidates], sizes[candidates]
        )
        return candidates[estimates >= least]

    return find_matches


def _make_jaccard_predicate(
    min_percent: int, shingle_words: int, texts: Sequence[bytes]
) -> Callable:
    shingle_sets = [hash_shingles(text, shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    ids_by_doc = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    member_mask = np.zeros(len(vocabulary), bool)
    is_shared = np.bincount(shingle_ids) > 1
    max_overlap = np.array([np.count_nonzero(is_shared[ids]) for ids in ids_by_doc])

    def filter_by_jaccard(
        member: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap >= min_percent * (sizes[member] + sizes[candidates] - overlap)
        ]

    def find_matches(member: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_jaccard(
            member, candidates, np.minimum(max_overlap[member], max_overlap[candidates])
        )
        if not len(candidates):
            return candidates
        member_mask[ids_by_doc[member]] = True
        is_match = member_mask[
            np.concatenate([ids_by_doc[candidate] for candidate in candidates.tolist()])
        ]
        member_mask[ids_by_doc[member]] = False
        overlap = np.add.reduceat(
            is_match, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return filter_by_jaccard(member, candidates, overlap)

    return find_matches
