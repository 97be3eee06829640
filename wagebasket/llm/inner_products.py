"""Exact top-k inner product search with norm and SVD partial-product pruning (Li et al. 2017).

Items are range-partitioned into blocks by descending norm. Each query first searches the block
with the largest norms to get a score threshold: its k-th best score so far. It then searches only
blocks whose maximum norm could reach that threshold. Within a block, vectors are projected onto
the items' singular vectors, so the leading components account for most of each inner product. The
partial product plus a Cauchy-Schwarz bound on the residual prunes most pairs, and only the
remaining pairs get an exact integer score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from wagebasket.llm.frames import materialize_lookup
from wagebasket.sources.scratch import materialize, materialize_with_metric

_TILE_KEYS = ["query_block", "item_block"]

# Components past this limit are not rotated and contribute only their norm to the bounds.
MAX_ROTATED = 1024
# Fraction of the sum of singular values covered by the leading components.
_LEADING_SHARE = 0.8
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 20
# Vectors are padded to the maximum dimension, capped at this multiple of the mean dimension.
_MAX_PADDING = 4


class _Rotation(NamedTuple):
    """Leading singular vectors for projecting matrices with ``width`` columns."""

    directions: np.ndarray
    width: int

    def bounding(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the original ones."""
        leading = vectors[:, : len(self.directions)] @ self.directions
        residual = np.sqrt(np.maximum(norms**2 - (leading**2).sum(axis=1), 0))
        return np.column_stack(
            [leading, np.hypot(residual, math.sqrt(_TOLERANCE) * norms)]
        )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_components: int = 1 << 21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is quantized to ``floor(scale * x)`` so that scores are exact. Ranks start at
    1, ties go to the smaller id, and an item with the same id as the query is excluded. Each task
    holds one query block and one item block of about ``block_components`` values each.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Scores are clamped to the int64 range. The result is empty if there are no queries or
    no items. Other columns are ignored.

    Vectors may have any dimension. Only the first ``MAX_ROTATED`` components are rotated, which
    limits the rotation matrix to 8 MB, and a few very long vectors do not inflate the padding.
    """
    shape_stats = expr(
        "struct(count(*), nvl(max(size(vector)), 0), nvl(avg(size(vector)), 0))"
    )
    items, queries = (
        _prepare_vectors(df, id_column, vector_column, scale) for df in (items, queries)
    )
    items, (n_items, max_dim, mean_dim) = materialize_with_metric(items, shape_stats)
    queries, n_queries = materialize_with_metric(queries, count("*"))
    width = max(1, min(max_dim, math.ceil(_MAX_PADDING * mean_dim)))
    block_rows = max(1, block_components // width)
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    rotation = _fit_svd_rotation(items, width)

    items_by_norm = items.repartitionByRange(
        n_items // block_rows + 1, desc("norm"), "id"
    )
    items, (first_block, last_block) = materialize_with_metric(
        items_by_norm.withColumn("item_block", spark_partition_id()),
        expr("struct(coalesce(min(item_block), 0), coalesce(max(item_block), 0))"),
    )
    queries = queries.withColumn("query_block", pmod(F.hash("id"), lit(n_query_blocks)))
    replicated_items = items.withColumn(
        "query_block", _explode_range(0, n_query_blocks - 1)
    )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_items, rotation, k)

    def search(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        tiles = query_df.groupBy(*_TILE_KEYS).cogroup(item_df.groupBy(*_TILE_KEYS))
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")

    initial_queries = queries.withColumns(
        {"item_block": lit(first_block), "floor": lit(-math.inf)}
    )
    matches = materialize(
        search(
            initial_queries, replicated_items.filter(col("item_block") == first_block)
        )
    )
    if last_block > first_block:
        candidates = _get_candidate_blocks(
            queries, matches, items, _explode_range(first_block + 1, last_block), k
        )
        candidate_tiles = materialize_lookup(candidates.select(*_TILE_KEYS).distinct())
        matches = matches.union(
            search(
                candidates,
                replicated_items.join(candidate_tiles, _TILE_KEYS, "left_semi"),
            )
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Return one quantized ``vector`` and its ``norm`` per ``id``, dropping invalid rows."""

    def quantize(component: Column) -> Column:
        # Unlike F.floor, this returns a double, which preserves huge and non-finite values.
        scaled = component.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        explode(array(transform(vector_column, quantize))).alias("vector"),
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    valid_vectors = vectors.filter(col("id").isNotNull() & (norm < math.inf))
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _fit_svd_rotation(items: DataFrame, width: int) -> _Rotation:
    """Compute the items' leading right singular vectors from their Gram matrix."""
    n_rotated = min(width, MAX_ROTATED)

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rotated, n_rotated))
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], n_rotated)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    coalesced = items.select("vector").coalesce(
        items.sparkSession.sparkContext.defaultParallelism
    )
    partial_grams = coalesced.mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(n_rotated * n_rotated)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    singular_vectors, eigenvalues, _ = np.linalg.svd(gram.reshape(n_rotated, n_rotated))
    cumulative_sums = np.cumsum(np.sqrt(eigenvalues))
    n_leading = (
        int(np.searchsorted(cumulative_sums, _LEADING_SHARE * cumulative_sums[-1])) + 1
    )
    return _Rotation(singular_vectors[:, :n_leading], width)


def _get_candidate_blocks(
    queries: DataFrame, matches: DataFrame, items: DataFrame, block_ids: Column, k: int
) -> DataFrame:
    """Pair each query with the remaining blocks that could reach its threshold (``floor``)."""
    threshold = when(count("*") == k, F.min("score")).otherwise(-math.inf)
    thresholds = matches.groupBy(col("query_id").alias("id")).agg(
        threshold.alias("floor")
    )
    max_norms = materialize_lookup(
        items.groupBy("item_block").agg(F.max("norm").alias("longest"))
    )
    return (
        materialize(queries.join(thresholds, "id", "left").fillna(-math.inf, ["floor"]))
        .withColumn("item_block", block_ids)
        .join(max_norms, "item_block")
        .filter(col("norm") * col("longest") * (1 + _TOLERANCE) >= col("floor"))
    )


def _search_tile(
    queries: pa.Table, items: pa.Table, rotation: _Rotation, k: int
) -> pa.Table:
    """Return each query's top ``k`` items in a tile, pruning any that cannot reach its threshold."""
    items = items.sort_by([("norm", "descending"), ("id", "ascending")])
    width = rotation.width
    query_ids = queries["id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    item_ids = items["id"].to_numpy()
    item_norms = items["norm"].to_numpy()
    query_vectors = _to_padded_matrix(queries["vector"], width)
    item_vectors = _to_padded_matrix(items["vector"], width)
    query_bounds = rotation.bounding(query_vectors, query_norms)
    item_bounds = rotation.bounding(item_vectors, item_norms)
    query_dims = _vector_lengths(queries["vector"])
    item_dims = _vector_lengths(items["vector"])

    thresholds = queries["floor"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    start = 0
    while start < len(item_ids):
        active_queries = np.flatnonzero(
            query_norms * item_norms[start] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active_queries):
            break
        # Start with small batches and grow them, because thresholds rise fastest early on.
        end = start + min(
            start + 2 * k, max(1, _VALUES_PER_BATCH // len(active_queries))
        )
        upper_bounds = query_bounds[active_queries] @ item_bounds[start:end].T
        rows, columns = np.nonzero(upper_bounds >= thresholds[active_queries, None])
        query_idx = active_queries[rows]
        item_idx = start + columns
        ids_differ = query_ids[query_idx] != item_ids[item_idx]
        query_idx = query_idx[ids_differ]
        item_idx = item_idx[ids_differ]
        is_small = query_norms[active_queries].max() * item_norms[start] < 2.0**52
        scores = _exact_scores(
            query_vectors, query_idx, item_vectors, item_idx, is_small
        )
        shared_dims = np.minimum(query_dims[query_idx], item_dims[item_idx])
        for pair in np.flatnonzero(shared_dims > width):
            left = _to_padded_matrix(
                queries["vector"].slice(query_idx[pair], 1), shared_dims[pair]
            )
            right = _to_padded_matrix(
                items["vector"].slice(item_idx[pair], 1), shared_dims[pair]
            )
            (scores[pair],) = _exact_scores(
                left, np.arange(1), right, np.arange(1), is_small
            )

        top_k = np.hstack([top_k, [query_idx, item_ids[item_idx], scores]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        full_queries, _, kth_scores = top_k[:, ranks == k - 1]
        thresholds[full_queries] = np.maximum(thresholds[full_queries], kth_scores)
        top_k, start = top_k[:, ranks < k], end
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _exact_scores(
    queries: np.ndarray,
    query: np.ndarray,
    items: np.ndarray,
    item: np.ndarray,
    is_small: bool,
) -> np.ndarray:
    """Compute inner products of row pairs, using doubles where exact and big integers otherwise."""
    scores = np.empty(len(query), np.int64)
    limits = np.iinfo(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    batch_size = max(1, _VALUES_PER_BATCH // queries.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(query), batch_size)
    ):
        left = queries[query[batch]]
        right = items[item[batch]]
        if is_small:
            scores[batch] = np.einsum("ij,ij->i", left, right)
        else:
            scores[batch] = (
                (to_int(left) * to_int(right)).sum(axis=1).clip(limits.min, limits.max)
            )
    return scores


def _vector_lengths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width`` components."""
    truncated = (
        pc.list_slice(vectors, 0, width)
        if _vector_lengths(vectors).max(initial=0) > width
        else vectors
    )
    matrix = np.zeros((len(truncated), width))
    matrix[np.arange(width) < _vector_lengths(truncated)[:, None]] = pc.list_flatten(
        truncated
    ).to_numpy()
    return matrix
