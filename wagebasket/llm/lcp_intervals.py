"""Find longest earlier matches using a suffix array's LCP interval tree (Abouelhoda et al. 2004).

Suffixes that share a prefix of a given length are contiguous and form an interval for that length.
A suffix's longest earlier match is given by its deepest interval that contains an earlier suffix.

Exploding each suffix into all of its intervals would produce O(n^2) rows for a repeat of n symbols,
so the tree is built from coarse to fine. Each pass finds the intervals at multiples of ``step``,
and a single node then represents each interval at all shorter lengths. There are at most two nodes
per suffix, and each pass emits at most ``FAN_OUT`` rows per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from wagebasket.llm.frames import skew_join
from wagebasket.operators.ordered import running_total
from wagebasket.sources.scratch import materialize, materialize_with_metric

FAN_OUT = 16

_INTERVAL_KEYS = ["length", "interval"]
# The depth of a node's parent is the larger of the node's LCPs with its two neighbours.
_PARENT_LENGTH_SQL = "greatest(lcp, next_lcp)"


def find_longest_earlier_matches(suffixes: DataFrame) -> DataFrame:
    """Return the longest earlier match per ``position``: ``length`` and earliest start ``first``.

    ``suffixes`` is the output of ``build_suffix_array``. A match may overlap its source, and
    interval sizes may be arbitrarily skewed. Suffixes that start with a previously unseen symbol
    are omitted.
    """
    suffixes, max_lcp = materialize_with_metric(suffixes, expr("nvl(max(lcp), 0)"))
    next_lcps = suffixes.selectExpr("rank - 1 AS rank", "lcp AS next_lcp")
    nodes = materialize(suffixes.join(next_lcps, "rank", "left").fillna(0))
    steps = [FAN_OUT**power for power in range(max_lcp.bit_length(), 0, -1)]
    for step in (step for step in steps if step <= max_lcp):
        nodes = nodes.unionByName(materialize(_build_internal_nodes(nodes, step)))

    members = materialize(
        _assign_intervals(nodes, 1, f"greatest({_known_length_sql(1)}, 1)")
    )
    branching_intervals = (
        members.groupBy(*_INTERVAL_KEYS)
        .agg(expr("min(position) AS first"), expr("any(lcp = length) AS forks"))
        .filter("forks")
        .drop("forks")
    )
    return (
        skew_join(members, branching_intervals, _INTERVAL_KEYS, ["position"])
        .filter("position > first")
        .groupBy("position")
        .agg(F.max("length").alias("length"), max_by("first", "length").alias("first"))
    )


def _known_length_sql(step: int) -> str:
    """Return SQL for a node's parent depth, rounded down to a multiple of the next coarser step."""
    return f"{_PARENT_LENGTH_SQL} - {_PARENT_LENGTH_SQL} % {step * FAN_OUT}"


def _assign_intervals(nodes: DataFrame, step: int, min_length_sql: str) -> DataFrame:
    """Assign each node an ``interval`` at every ``step``-th ``length`` from ``min_length_sql``."""
    exploded = (
        nodes.filter(f"{min_length_sql} <= {_PARENT_LENGTH_SQL}")
        .withColumn(
            "length",
            expr(f"explode(sequence({min_length_sql}, {_PARENT_LENGTH_SQL}, {step}L))"),
        )
        .withColumn("opens", expr("int(lcp < length)"))
    )
    numbered = running_total(exploded, ["length"], ["rank"], "opens")
    return numbered.select(
        *nodes.columns, "length", col("running_total").alias("interval")
    )


def _build_internal_nodes(nodes: DataFrame, step: int) -> DataFrame:
    """Build one node per new interval, with its earliest position and both boundary LCPs."""
    members = _assign_intervals(nodes, step, f"{_known_length_sql(step)} + {step}")
    min_exprs = (F.min(name).alias(name) for name in nodes.columns)
    intervals = members.groupBy(*_INTERVAL_KEYS).agg(*min_exprs)
    # The same suffixes can form an interval at several lengths, so keep only the shortest.
    return intervals.filter(f"length - {step} <= {_PARENT_LENGTH_SQL}").select(
        *nodes.columns
    )
