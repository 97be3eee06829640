"""Generalized suffix array construction on DataFrames by prefix doubling (Manber and Myers 1993).

A suffix's rank is the number of suffixes whose first h symbols sort before its own. Pairing it
with the rank h positions ahead gives the ranks for 2h. Every sequence ends in a unique sentinel,
so all ties are eventually broken; sequences without ties are excluded from later iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, lit, rank

from wagebasket.llm.frames import materialize_lookup
from wagebasket.operators.ordered import running_total
from wagebasket.sources.scratch import materialize, materialize_with_metric

# Ranks shared by more suffixes than this are skewed: pre-aggregate them instead of using a window.
MAX_GATHERED_TIES = 256

_STATE_COLUMNS = ["position", "end", "rank", "ties", "least_lcp", "finished"]


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``position``, zero-based ``rank``, and ``lcp`` with its predecessor.

    ``symbols`` has one row per ``position``, with a ``symbol`` of any orderable type. A sequence
    occupies consecutive non-negative positions up to its ``end``, and is processed in one task.
    If two suffixes are equal, the later one sorts first.
    """
    unranked = symbols.selectExpr(
        "position",
        "end",
        "0L AS rank",
        "0L AS least_lcp",
        "false AS finished",
        "symbol AS next",
    )
    ranked, max_ties = materialize_with_metric(
        _refine_ranks(_count_within_skewed_groups(unranked), 0), F.max("ties")
    )
    finished, length = [], 1
    while (max_ties or 0) > 1:
        finished.append(ranked.filter("finished"))
        doubled = _double_prefix_length(
            ranked.filter("NOT finished"), length, max_ties > MAX_GATHERED_TIES
        )
        ranked, max_ties = materialize_with_metric(doubled, F.max("ties"))
        length *= 2
    return _with_lcp(reduce(DataFrame.union, finished, ranked), symbols)


def _double_prefix_length(ranked: DataFrame, length: int, has_skew: bool) -> DataFrame:
    """Extend ranks over the first ``length`` symbols to ranks over the first ``2 * length``."""
    sequence_window = Window.partitionBy("end")
    next_rank = lead("rank", length).over(sequence_window.orderBy("position"))
    paired = ranked.withColumns(
        {
            "next": coalesce(next_rank, -col("end")),
            "finished": F.max("ties").over(sequence_window) == 1,
        }
    )
    if not has_skew:
        return _refine_ranks(_count_within_small_groups(paired), length)
    paired = materialize(paired)
    is_skewed = col("ties") > MAX_GATHERED_TIES
    small_group_ranks = _refine_ranks(
        _count_within_small_groups(paired.filter(~is_skewed)), length
    )
    return small_group_ranks.union(
        _refine_ranks(_count_within_skewed_groups(paired.filter(is_skewed)), length)
    )


def _count_within_small_groups(paired: DataFrame) -> DataFrame:
    """Add counts of same-rank suffixes whose ``next`` value is ``smaller`` or ``equal``."""
    rank_window = Window.partitionBy("rank").orderBy("next")
    n_smaller = rank().over(rank_window) - 1
    return paired.withColumns(
        {"smaller": n_smaller, "equal": count("*").over(rank_window) - n_smaller}
    )


def _count_within_skewed_groups(paired: DataFrame) -> DataFrame:
    """Add ``smaller`` and ``equal`` counts, pre-aggregating to handle rank groups of any size."""
    pair_counts = paired.groupBy("rank", "next").agg(count("*").alias("equal"))
    counts = running_total(pair_counts, ["rank"], ["next"], "equal").selectExpr(
        "rank", "next", "running_total - equal AS smaller", "equal"
    )
    return paired.join(materialize_lookup(counts), ["rank", "next"])


def _refine_ranks(with_counts: DataFrame, length: int) -> DataFrame:
    """Update ranks. A suffix whose rank grows shares ``length`` symbols with its former group."""
    return with_counts.withColumns(
        {
            "rank": expr("rank + smaller"),
            "ties": col("equal"),
            "least_lcp": expr(f"if(smaller > 0, {length}L, least_lcp)"),
        }
    ).select(*_STATE_COLUMNS)


def _with_lcp(ranked: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute longest common prefix (LCP) lengths from irreducible LCPs (Kärkkäinen et al. 2009).

    Prefix doubling bounds each LCP between ``least_lcp`` and twice that. If a suffix and its
    predecessor both continue the pair one position earlier, their LCP is one less than that pair's.
    The remaining, irreducible LCPs sum to O(n log n) and are computed symbol by symbol.
    """
    sequence_window = Window.partitionBy("end").orderBy("position")
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank", "position AS other", "end AS other_end"
    )
    is_reducible = (lag("other").over(sequence_window) == col("other") - 1) & (
        lag("least_lcp").over(sequence_window) > 1
    )
    pairs = materialize(
        ranked.join(predecessors, "rank", "left").withColumns(
            {
                "irreducible": ~coalesce(is_reducible, lit(False)),
                "most_lcp": expr(
                    "least(2 * least_lcp - 1, end - position, other_end - other)"
                ),
            }
        )
    )
    exact_lcps = (
        pairs.filter("irreducible AND most_lcp > least_lcp")
        .withColumn("offset", expr("explode(sequence(least_lcp, most_lcp - 1))"))
        .withColumns(
            {"here": expr("position + offset"), "there": expr("other + offset")}
        )
        .join(symbols.selectExpr("position AS here", "symbol AS own"), "here")
        .join(symbols.selectExpr("position AS there", "symbol AS theirs"), "there")
        .groupBy("end", "position")
        .agg(expr("min(if(own = theirs, most_lcp, offset)) AS exact_lcp"))
    )
    # Within a sequence, the end position of the common prefix is non-decreasing.
    prefix_end = F.max(expr("position + nvl(exact_lcp, least_lcp)")).over(
        sequence_window
    )
    return pairs.join(exact_lcps, ["end", "position"], "left").select(
        "position", "rank", (prefix_end - col("position")).alias("lcp")
    )
