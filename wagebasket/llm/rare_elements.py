"""Prefix and positional filtering for set similarity joins (Xiao et al. 2008).

Sort elements from rarest to most frequent and take the first one that two sets share. Their
intersection is limited to that element and those after it in either set, while earlier elements
only enlarge their union. Very frequent elements sort last, so they generate candidates only for
sets that contain little else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from wagebasket.llm.frames import materialize_lookup
from wagebasket.sources.scratch import materialize


def find_candidate_links(elements: DataFrame, min_percent: int) -> DataFrame:
    """Return (``node``, ``root``) edges linking sets that may reach ``min_percent`` similarity.

    ``elements`` has one row per ``element`` of each set, with the set's ``node``, a ``variant``
    that distinguishes sets of the same node, its ``size``, and its known connected ``component``.
    Similarity is Jaccard, and only sets in different components need comparing. Pairs are never
    enumerated: each row yields at most one edge, and sets with no possible match yield none.
    """
    spans_components = (F.min("component") < F.max("component")).alias("is_shared")
    frequencies = elements.groupBy("element").agg(
        count("*").alias("n_holders"), spans_components
    )
    frequency_window = Window.partitionBy("node", "variant").orderBy(
        desc("n_holders"), "element"
    )
    prefixes = materialize(
        elements.join(materialize_lookup(frequencies.filter("is_shared")), "element")
        .withColumn("most_shared", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * most_shared >= {min_percent} * size")
        .select("element", "node", "component", "size", "most_shared")
    )
    min_union_growth = prefixes.groupBy("element").agg(
        expr("min(size - most_shared) AS least_added")
    )
    positional_filter = f"100 * most_shared >= {min_percent} * (size + least_added)"
    candidates = materialize(
        prefixes.join(materialize_lookup(min_union_growth), "element").filter(
            positional_filter
        )
    )
    roots = candidates.groupBy("element").agg(
        F.min("node").alias("root"), spans_components
    )
    edges = candidates.join(materialize_lookup(roots.filter("is_shared")), "element")
    return edges.filter("node > root").select("node", "root")
