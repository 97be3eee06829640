"""Connected components from explicit links or from pairwise matching within groups of any size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, pmod, xxhash64

from wagebasket.llm.frames import materialize_lookup
from wagebasket.sources.scratch import materialize, materialize_with_metric

# Takes a tile's payloads and returns a function that selects the candidates linked to a member.
LinkPredicate = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# A group with more chunks than this outside its largest component is considered fragmented.
MAX_UNMERGED_CHUNKS = 2

_TILE_KEYS = ["group", "row", "column"]
_LINKS_PER_BATCH = 1 << 16


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its smallest reachable ``root``. Input links must have root < node.

    Nodes that are their own root are omitted. Each iteration redirects a node's link to its parent
    (its smallest neighbour) to the grandparent, and its other links to the parents of both
    endpoints (Liu and Tarjan 2019). Path lengths halve until every component is a star.
    """
    links, changed = materialize_with_metric(
        links.select("node", "root").distinct(), count("*") > 0
    )
    while changed:
        parents = materialize_lookup(
            links.groupBy("node").agg(F.min("root").alias("parent"))
        )
        endpoints = (
            links.join(parents, "node")
            .join(parents.toDF("root", "beyond"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "nvl(beyond, root) AS other",
                "root != parent OR beyond IS NOT NULL AS moved",
            )
        )
        links, changed = materialize_with_metric(
            endpoints.filter("one != other")
            .groupBy(
                expr("greatest(one, other) AS node"), expr("least(one, other) AS root")
            )
            .agg(F.max("moved").alias("moved")),
            F.max("moved"),
        )
    return links.select("node", "root")


def link_within_groups(
    members: DataFrame,
    test: LinkPredicate,
    any_split: bool,
    known: DataFrame | None = None,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute components over the ``known`` links and the within-group pairs matching ``test``.

    ``members`` has ``group``, ``node``, ``payload``, ``load`` (the fraction of a task's tile the
    member occupies) and ``n_chunks`` (the group's total load, rounded up). Candidate pairs are
    never shuffled: a tile compares only unconnected members and emits one link per member.

    ``any_split`` indicates that some groups span multiple chunks. These are hash-partitioned into
    chunks twice with different seeds, which connects most members at linear cost. Only members
    outside the largest component are then compared against every chunk, so no link is missed.
    That is quadratic for fragmented groups, where many such members remain. If ``link_crowds`` is
    given, it instead receives the members of all fragmented groups, each with its current
    component ``root``, and returns their links.
    """
    replicated = members.withColumn(
        "row", expr("explode(sequence(0L, least(n_chunks - 1, 1)))")
    )
    chunks = replicated.withColumns(
        {"column": _assign_chunk("n_chunks", col("row")), "asks": lit(True)}
    )
    links = _tile_links(chunks, test)
    roots = connected_components(links if known is None else links.union(known))
    if not any_split:
        return roots
    unresolved = _get_unresolved_members(members, roots)
    is_fragmented = (
        col("n_stray_chunks") > MAX_UNMERGED_CHUNKS if link_crowds else lit(False)
    )
    new_links = _tile_links(
        _build_unmerged_tiles(unresolved.filter(~is_fragmented)), test
    )
    if not unresolved.filter(is_fragmented).isEmpty():
        new_links = new_links.union(link_crowds(unresolved.filter(is_fragmented)))
    new_links, n_new_links = materialize_with_metric(new_links, count("*"))
    return connected_components(roots.union(new_links)) if n_new_links else roots


def _assign_chunk(n_chunks_col: str, seed: Column) -> Column:
    return pmod(xxhash64("node", "payload", seed), col(n_chunks_col))


def _get_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-chunk groups that still have more than one component."""
    split_members = members.filter("n_chunks > 1").join(roots, "node", "left")
    split_members = materialize(
        split_members.withColumn("root", coalesce("root", "node"))
    )
    group_stats = (
        split_members.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            expr("max(struct(load, root)).root AS bulk"),
            expr("greatest(ceil(sum(load) - max(load)), 1) AS n_stray_chunks"),
            expr("count(*) AS n_components"),
        )
    )
    return split_members.join(
        materialize_lookup(group_stats.filter("n_components > 1")), "group"
    )


def _build_unmerged_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each chunk outside a group's largest component with each chunk of the whole group."""

    def build_side(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        tiled = df.withColumn("row", row).withColumn("column", column)
        return tiled.selectExpr(
            *_TILE_KEYS, f"{is_probe} AS asks", "root AS node", "payload"
        )

    all_rows = expr("explode(sequence(0L, n_stray_chunks - 1))")
    all_columns = expr("explode(sequence(0L, n_chunks - 1))")
    unmerged = unresolved.filter("root != bulk")
    probes = build_side(
        unmerged, _assign_chunk("n_stray_chunks", lit(0)), all_columns, True
    )
    return probes.union(
        build_side(unresolved, all_rows, _assign_chunk("n_chunks", lit(0)), False)
    )


def _tile_links(tiles: DataFrame, test: LinkPredicate) -> DataFrame:
    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        by_tile = itertools.groupby(rows, key=lambda row: row[: len(_TILE_KEYS)])
        links = (
            pair
            for _, tile in by_tile
            for pair in _find_spanning_links(list(tile), test)
        )
        for link_batch in itertools.batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), names=["node", "root"]
            )

    partitioned = tiles.select(*_TILE_KEYS, "asks", "node", "payload").repartition(
        *_TILE_KEYS
    )
    ordered = partitioned.sortWithinPartitions(*_TILE_KEYS, desc("asks"), "node")
    return ordered.mapInArrow(link_partition, "node long, root long")


def _find_spanning_links(
    tile: list[tuple], test: LinkPredicate
) -> set[tuple[int, int]]:
    """Link each node in a tile to its smallest reachable node. Probe rows must come first."""
    *_, is_probe, nodes, payloads = zip(*tile)
    node_ids = sorted(set(nodes))
    if len(node_ids) == 1:
        return set()
    find_matches = test(payloads)
    components = np.searchsorted(node_ids, nodes)
    for member in range(min(sum(is_probe), len(tile) - 1)):
        candidates = member + np.flatnonzero(components[member:] != components[member])
        if not len(candidates):
            break
        to_merge = np.zeros(len(node_ids), bool)
        to_merge[components[member]] = to_merge[
            components[find_matches(member, candidates)]
        ] = True
        components[to_merge[components]] = to_merge.argmax()
    return {
        (node, node_ids[idx])
        for node, idx in zip(nodes, components)
        if node != node_ids[idx]
    }
