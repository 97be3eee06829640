"""Assign blocks to shards as a full random shuffle would, using only per-source counts.

Each tree node holds a range of shards and a range of block numbers per source. Its left child gets
its exact share of the node's blocks, with the per-source counts sampled from a multivariate
hypergeometric distribution (Sanders et al. 2018). Sampling is deterministic given the seed and the
node, so any task can split a node and retries produce the same result.

Sources are processed in groups. Group totals are assigned first, treating each group as one source,
and each group then fills its allocated capacity in every shard. This preserves the distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wagebasket.llm.columns import array_sum, bind, hash_uniform
from wagebasket.sources.scratch import materialize_with_metric

# Bounds the size of a node without affecting the distribution.
SOURCES_PER_GROUP = 1024

_LEVELS_PER_SHUFFLE = 6


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each (``source_number``, ``block_number``) pair.

    Each source has ``quota`` blocks, and both sources and blocks are numbered from 0. All shards
    get the same number of blocks, up to rounding.
    """
    quotas, max_source = materialize_with_metric(quotas, F.max("source_number"))
    return _assign_shard_ranges(quotas, max_source or 0, n_shards, seed, 0).selectExpr(
        "source_number",
        "explode(sequence(first, first + quota - 1)) AS block_number",
        "shard",
    )


def _assign_shard_ranges(
    quotas: DataFrame, max_source: int, n_shards: int, seed: int, tier: int
) -> DataFrame:
    """Return the block range per ``shard`` and source, for source numbers up to ``max_source``."""
    full_range = struct(
        "source_number", lit(0).cast("long").alias("first"), col("quota")
    )
    groups = quotas.groupBy(
        expr(f"source_number DIV {SOURCES_PER_GROUP} AS group")
    ).agg(
        sort_array(collect_list(full_range)).alias("ranges"),
        F.sum("quota").alias("total"),
    )
    if max_source < SOURCES_PER_GROUP:
        even_quota = f"total * (s + 1) DIV {n_shards} - total * s DIV {n_shards}"
        capacities = f"transform(sequence(0, {n_shards - 1}), s -> struct(s AS shard, {even_quota} AS quota))"
        roots = groups.withColumn("rooms", expr(capacities))
    else:
        totals = groups.selectExpr("group AS source_number", "total AS quota")
        group_ranges = _assign_shard_ranges(
            totals, max_source // SOURCES_PER_GROUP, n_shards, seed, tier + 1
        )
        capacities = collect_list(struct("shard", "quota")).alias("rooms")
        roots = groups.join(
            group_ranges.groupBy(expr("source_number AS group")).agg(capacities),
            "group",
        )

    nodes = roots.selectExpr("0 AS shard", f"{n_shards} AS n_shards", "ranges", "rooms")
    children = inline(
        _split_node(*map(col, nodes.columns), xxhash64(lit(seed), lit(tier)))
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(F.size("ranges") > 0)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("ranges"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``successes`` appear in ``draws`` from ``total`` items, seeded by ``key``.

    Uses weighted reservoir sampling over the outcomes, deriving each weight from the ratio of
    consecutive probabilities. Outcomes that are negligible at double precision are skipped.
    """
    p_success = successes / greatest(total, lit(1))
    max_deviation = 9 * sqrt(draws * p_success * (1 - p_success)) + 20
    lower = greatest(
        lit(0), draws + successes - total, floor(draws * p_success - max_deviation)
    )
    upper = least(successes, draws, ceil(draws * p_success + max_deviation))

    def make_state(weight: Column, weight_sum: Column, choice: Column) -> Column:
        return struct(
            weight.alias("chance"), weight_sum.alias("passed"), choice.alias("choice")
        )

    def update_reservoir(acc: Column, k: Column) -> Column:
        weight = acc["chance"]
        weight_sum = acc["passed"] + acc["chance"]
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        choice = when(hash_uniform(key, k) * weight_sum < weight, k).otherwise(
            acc["choice"]
        )
        return make_state(weight * ratio, weight_sum, choice)

    initial_state = make_state(lit(1.0), lit(0.0), lower)
    return aggregate(sequence(lower, upper), initial_state, update_reservoir)["choice"]


def _split_node(
    shard: Column, n_shards: Column, ranges: Column, capacities: Column, seed: Column
) -> Column:
    """Split a node into two children. The left child of a single-shard node is empty."""
    n_left = shiftright(n_shards, 1)
    left_capacities = F.filter(
        capacities, lambda capacity: capacity["shard"] < shard + n_left
    )
    right_capacities = F.filter(
        capacities, lambda capacity: capacity["shard"] >= shard + n_left
    )

    def make_state(total: Column, remaining_draws: Column, counts: Column) -> Column:
        return struct(
            total.alias("total"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source_count(acc: Column, source: Column) -> Column:
        key = xxhash64(seed, shard, n_shards, source["source_number"])
        return bind(
            sample_hypergeometric(acc["total"], source["quota"], acc["wanted"], key),
            lambda n: make_state(
                acc["total"] - source["quota"],
                acc["wanted"] - n,
                array_append(acc["counts"], n),
            ),
        )

    def sample_left_counts(total: Column) -> Column:
        initial_state = make_state(
            total, array_sum(left_capacities["quota"]), array().cast("array<bigint>")
        )
        return aggregate(ranges, initial_state, sample_source_count)["counts"]

    def make_node(
        first_shard: Column, size: Column, node_ranges: Column, node_capacities: Column
    ) -> Column:
        non_empty = F.filter(node_ranges, lambda block_range: block_range["quota"] > 0)
        fields = {
            "shard": first_shard,
            "n_shards": size,
            "ranges": non_empty,
            "rooms": node_capacities,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def skip_blocks(block_range: Column, n: Column) -> Column:
        return block_range.withField("first", block_range["first"] + n).withField(
            "quota", block_range["quota"] - n
        )

    def make_children(counts: Column) -> Column:
        left = zip_with(
            ranges, counts, lambda block_range, n: block_range.withField("quota", n)
        )
        right = zip_with(ranges, counts, skip_blocks)
        return array(
            make_node(shard, n_left, left, left_capacities),
            make_node(shard + n_left, n_shards - n_left, right, right_capacities),
        )

    return bind(bind(array_sum(ranges["quota"]), sample_left_counts), make_children)
