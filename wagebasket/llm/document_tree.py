"""Top-k document search over an FP-tree (Han et al. 2000).

A document's path lists the query terms it contains in descending frequency order, so documents
share path prefixes. Non-branching paths are compressed into a single edge. Each node stores the
maximum count of each term and the minimum length norm in its subtree. Together these give an
upper bound on the score of any document in the subtree. At a leaf, the bound is the exact score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TERMS_AT_ONCE = 1 << 19


class QueryBatch(NamedTuple):
    """Queries in CSR layout: query ``i`` is ``bounds[i]:bounds[i + 1]`` of terms and weights."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopKResults:
    """The current top ``k`` ``scores`` and ``doc_ids`` for each query. Empty slots score 0."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.zeros((n_queries, k), np.int64)
        self.doc_ids = np.full((n_queries, k), np.iinfo(np.int64).min)

    def would_admit(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each score beats its query's k-th result. Ties go to the smaller id."""
        kth_score = self.scores[queries, -1]
        return (scores > kth_score) | (
            (scores == kth_score) & (ids < self.doc_ids[queries, -1])
        )

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Replace each given query's k-th result and re-sort. ``queries`` must be distinct."""
        self.scores[queries, -1], self.doc_ids[queries, -1] = scores, ids
        order = np.lexsort((self.doc_ids[queries], -self.scores[queries]))
        for table in (self.scores, self.doc_ids):
            table[queries] = table[queries[:, None], order]


class DocumentTree:
    """An FP-tree of documents. Leaves are numbered first, and parents after their children.

    ``counts`` is a document-term matrix with columns in descending frequency order.
    A term with frequency ``tf`` adds ``weight * (10^9 tf // (1000 tf + norm))`` to the score.
    """

    def __init__(
        self, doc_ids: np.ndarray, norms: np.ndarray, counts: np.ndarray
    ) -> None:
        order, prefix_lengths = _sorted_paths(counts > 0)
        child_lists = _build_child_lists(prefix_lengths)
        self.n_leaves = len(order)
        self.root = len(order) + len(child_lists) - 1
        self.children = np.array(
            [child for children in child_lists for child in children], np.int64
        )
        self.child_bounds = np.cumsum(
            [0] * (self.n_leaves + 1) + [len(children) for children in child_lists]
        )

        def aggregate_subtrees(
            leaf_values: np.ndarray, reducer: np.ufunc
        ) -> np.ndarray:
            table = np.empty((self.root + 1, *leaf_values.shape[1:]), leaf_values.dtype)
            table[: self.n_leaves] = leaf_values[order]
            for node, children in enumerate(child_lists, self.n_leaves):
                table[node] = reducer.reduce(table[children])
            return table

        self.most_counts = aggregate_subtrees(counts, np.maximum)
        self.least_norms = aggregate_subtrees(norms, np.minimum)
        self.least_ids = aggregate_subtrees(doc_ids, np.minimum)

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update ``top_k`` by depth-first branch and bound; return the number of bounds computed.

        Each query has its own stack, visits the child with the highest bound first, and prunes
        nodes whose bound cannot enter its top k. All queries advance in lockstep.
        """
        n_queries = len(queries.bounds) - 1
        node_stack, bound_stack = (
            np.empty((self.n_leaves, n_queries), np.int64) for _ in range(2)
        )
        depths = np.zeros(n_queries, np.int64)

        def push(query: np.ndarray, node: np.ndarray) -> int:
            bound = self.upper_bounds(queries, query, node)
            min_id = self.least_ids[node]
            viable = np.flatnonzero(top_k.would_admit(query, bound, min_id))
            order = viable[np.lexsort((~min_id[viable], bound[viable], query[viable]))]
            query_idx = query[order]
            slot = (
                depths[query_idx]
                + np.arange(len(query_idx))
                - np.searchsorted(query_idx, query_idx)
            )
            node_stack[slot, query_idx], bound_stack[slot, query_idx] = (
                node[order],
                bound[order],
            )
            depths[:] += np.bincount(query_idx, minlength=n_queries)
            return len(node)

        n_evaluated = push(np.arange(n_queries), np.full(n_queries, self.root))
        while len(query := np.flatnonzero(depths)):
            depths[query] -= 1
            node, bound = (
                node_stack[depths[query], query],
                bound_stack[depths[query], query],
            )
            viable = top_k.would_admit(query, bound, self.least_ids[node])
            leaf = viable & (node < self.n_leaves)
            internal = viable & (node >= self.n_leaves)
            if leaf.any():
                top_k.admit(query[leaf], bound[leaf], self.least_ids[node[leaf]])
            if internal.any():
                indices, sizes = _expand_ranges(self.child_bounds, node[internal])
                n_evaluated += push(
                    np.repeat(query[internal], sizes), self.children[indices]
                )
        return n_evaluated

    def upper_bounds(
        self, queries: QueryBatch, query: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the subtree's document scores for each (query, node) pair."""
        if (
            len(query) > 1
            and (queries.bounds[query + 1] - queries.bounds[query]).sum()
            > _TERMS_AT_ONCE
        ):
            halves = zip(np.array_split(query, 2), np.array_split(node, 2))
            return np.concatenate(
                [self.upper_bounds(queries, *half) for half in halves]
            )
        term_idx, sizes = _expand_ranges(queries.bounds, query)
        node_idx = np.repeat(node, sizes)
        counts = self.most_counts[node_idx, queries.terms[term_idx]].astype(np.int64)
        tf_scores = (
            1_000_000_000
            * counts
            // np.maximum(1000 * counts + self.least_norms[node_idx], 1)
        )
        return np.add.reduceat(
            queries.weights[term_idx] * tf_scores, np.cumsum(sizes) - sizes
        )


def _sorted_paths(has_term: np.ndarray) -> tuple[list[int], list[int]]:
    """Return document indices sorted by path and the common prefix lengths of adjacent paths."""
    paths = [row.tobytes() for row in np.packbits(has_term, axis=1)]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    current = has_term[order[:-1]]
    following = has_term[order[1:]]
    in_common_prefix = np.logical_and.accumulate(current == following, axis=1)
    return order, np.count_nonzero(current & in_common_prefix, axis=1).tolist()


def _build_child_lists(shared: list[int]) -> list[list[int]]:
    """Build each internal node's child list from the common prefix lengths of adjacent leaves."""
    child_lists, stack = [], []
    for node, depth in enumerate([*shared, -1]):
        while stack and stack[-1][0] > depth:
            child_lists.append([*stack.pop()[1], node])
            node = len(shared) + len(child_lists)
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return child_lists


def _expand_ranges(
    bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``bounds[i]:bounds[i + 1]`` for each index, and their sizes."""
    sizes = bounds[indices + 1] - bounds[indices]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(bounds[indices + 1] - ends, sizes), sizes
