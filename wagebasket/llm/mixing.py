"""Mix sources by target weight into shuffled shards. Runs entirely in the JVM.

Each source's documents are reshuffled for every epoch and sampled up to the source's target. The
sample is split into blocks of roughly equal word count, and the blocks are permuted. A splitting
tree allocates each source's block count across the shards, so that each shard gets its own range
of the permuted blocks and then shuffles its documents independently.

Planning uses only ids and sizes. The texts are not shuffled until the final step.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    map_from_arrays,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wagebasket.llm.columns import text_or_empty, split_words
from wagebasket.llm.frames import (
    join_lookup_columns,
    materialize_lookup,
    with_global_running_total,
)
from wagebasket.llm.splitting_tree import assign_blocks_to_shards
from wagebasket.operators.ordered import running_total
from wagebasket.sources.scratch import materialize, materialize_with_metric

Weights = Mapping[str | None, float] | Sequence[float]

_WORDS_PER_SHARD = 1 << 24
_MIN_SHARDS = 16


class Mix(NamedTuple):
    """The mixed documents and the input statistics used to sample them.

    ``documents`` has one row for each time a document is sampled, with one partition per shard, in
    shuffled order. It adds ``document_key``, ``epoch``, ``shard`` and ``shard_order``.
    ``sizes`` has ``doc_id``, ``source``, ``document_key``, ``size``, ``source_size`` and the
    source's ``target`` for every input row. Sizes and targets are word counts.
    """

    documents: DataFrame
    sizes: DataFrame

    def write_shards(self, folder: str) -> None:
        """Write each shard, in its shuffled order, to ``shard=<number>`` in a new folder."""
        self.documents.write.partitionBy("shard").parquet(folder)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Sample ``budget_share`` of the corpus's words, allocated across sources by weight.

    ``weights`` is either a mapping from source name to weight, defaulting to 0, or a sequence that
    is cycled over the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. ``shards`` defaults to one per 16 million words, with a minimum of 16.

    Documents are never truncated, so a source misses its target by at most half its longest
    document. No document is sampled more than ``max_epochs`` times, and those with null text or no
    words are excluded. Null is a valid source and id. Rows with the same id, source and text are
    sampled together. The result depends only on the rows and the seed, and is empty for empty input.
    Input columns with the same names as those ``Mix`` adds are replaced; all others are preserved.
    """
    text = text_or_empty(text_column)
    source = col(source_column)
    keys = {"source_key": xxhash64(source), "unit": xxhash64(id_column, source, text)}
    sizes, n_words = materialize_with_metric(
        docs.select(
            col(id_column).alias("doc_id"),
            source.alias("source"),
            *(key.alias(name) for name, key in keys.items()),
            size(split_words(text)).cast("long").alias("size"),
        ),
        F.sum("size"),
    )
    budget = budget_share * (n_words or 0)
    shards = shards or max(_MIN_SHARDS, math.ceil(budget / _WORDS_PER_SHARD))

    sources = _with_targets(_assign_source_weights(sizes, weights), budget, max_epochs)
    samples = _sample_documents(sizes, sources, seed).withColumn(
        "block", expr(f"start DIV {block_words}")
    )
    plan = _with_shards(materialize(samples), shards, seed).select(
        *keys,
        col("unit").alias("document_key"),
        "epoch",
        "shard",
        xxhash64("unit", "epoch", "shard", lit(seed)).alias("shard_order"),
    )
    mixed = join_lookup_columns(docs, plan, keys, "inner").repartitionById(
        shards, col("shard")
    )
    return Mix(
        mixed.sortWithinPartitions("shard", "shard_order"),
        sizes.join(sources, "source_key").selectExpr(
            "doc_id", "source", "unit AS document_key", "size", "source_size", "target"
        ),
    )


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    ranked = with_global_running_total(
        totals.withColumn("one", lit(1)), [asc_nulls_last("source")], "one"
    )
    indexed = ranked.withColumn("source_number", col("running_total") - 1)
    weight = _weight(weights).alias("weight")
    return materialize_lookup(
        indexed.select("source_key", "source_number", "source_size", weight)
    )


def _weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, all finite and none negative")
    if not isinstance(weights, Mapping):
        return lit(values)[col("source_number") % len(values)]
    # Map keys cannot be null, so wrap each name in an array to support a null source.
    names = array(*(array(lit(name).cast("string")) for name in weights))
    weight_by_name = map_from_arrays(names, lit(values))
    return coalesce(try_element_at(weight_by_name, array("source")), lit(0.0))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    Increases the words per unit of weight until the uncapped sources use the remaining budget.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _sample_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each sampled ``unit`` and ``epoch``, with its word offset ``start`` in its source.

    Documents are selected in shuffled order while they fit within the target. From the rest of that
    epoch, the document closest in size to the shortfall is then added, if it brings the total
    closer to the target.
    """
    units = (
        sizes.filter("size > 0")
        .groupBy("source_key", "unit")
        .agg(F.sum("size").alias("size"))
    )
    candidates = (
        units.join(sources, "source_key")
        .filter("target > 0")
        .withColumn(
            "epoch", expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
        )
        .withColumn("place", xxhash64("unit", "epoch", lit(seed)))
    )
    columns = ["source_key", "source_number", "unit", "epoch", "start"]
    with_offsets = materialize(
        running_total(candidates, ["source_key"], ["epoch", "place", "unit"], "size")
        .withColumn("start", expr("running_total - size"))
        .select(*columns, "size", expr("target - start AS gap"))
    )
    first_excluded = with_offsets.filter("0 <= gap AND gap < size").select(
        "source_key", "start", "gap"
    )
    best_fit_docs = (
        with_offsets.filter("gap < size")
        .drop("start", "gap")
        .join(materialize_lookup(first_excluded), "source_key")
        .filter("size < 2 * gap")
        .groupBy("source_key")
        .agg(F.min(struct(expr("abs(size - gap)"), *columns)).alias("nearest"))
        .select(*(f"nearest.{name}" for name in columns))
    )
    return with_offsets.filter("size <= gap").select(*columns).union(best_fit_docs)


def _with_shards(samples: DataFrame, shards: int, seed: int) -> DataFrame:
    """Number each source's blocks in random order and join them to their assigned shards."""
    blocks = samples.select("source_number", "block", lit(1).alias("one")).distinct()
    quotas = blocks.groupBy("source_number").agg(count("*").alias("quota"))
    with_sort_key = blocks.withColumn(
        "place", xxhash64("source_number", "block", lit(seed))
    )
    permuted = running_total(
        with_sort_key, ["source_number"], ["place", "block"], "one"
    ).selectExpr("source_number", "block", "running_total - 1 AS block_number")
    assignments = permuted.join(
        assign_blocks_to_shards(quotas, shards, seed), ["source_number", "block_number"]
    )
    return samples.join(assignments, ["source_number", "block"])
