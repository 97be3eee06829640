"""Skew handling that limits the extra cost to the skewed keys.

Processing a group's raw rows in order is cheapest when a single shuffle co-locates each group in
one partition, but that does not scale to a key with a third of all rows. Rows are therefore counted
per key first. Non-skewed keys use the single shuffle; skewed keys use a path that splits groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

MAX_GATHERED_ROWS = 1_000_000
MAX_HEAVY_KEYS = 100_000
ROWS_PER_TASK = 400_000


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return skewed keys (``_heavy``) and row counts (``_rows``), or None if there are none.

    A key is skewed if it has over ``MAX_GATHERED_ROWS`` rows and is among the ``MAX_HEAVY_KEYS``
    largest. The cap bounds the result, which has a broadcast hint, and any key it excludes holds
    at most a tiny fraction of the rows.
    """
    return _measure_skew(df, key)[0]


def _measure_skew(df: DataFrame, key: str) -> tuple[DataFrame | None, int]:
    """Return the ``find_skewed_keys`` result and the total row count of the non-skewed keys."""
    key_counts = df.groupBy(col(key).alias("_heavy")).agg(expr("count(*) AS _count"))
    with_total = key_counts.rollup("_heavy").agg(
        expr("sum(_count) AS _rows"), expr("grouping(_heavy) = 1 AS _is_total")
    )
    candidates = with_total.filter(f"_is_total OR _rows > {MAX_GATHERED_ROWS}")
    ranked = candidates.orderBy(desc("_is_total"), desc("_rows")).limit(
        MAX_HEAVY_KEYS + 1
    )
    counts_table = ranked.toArrow().drop_columns("_is_total")
    total_rows, *skewed_counts = counts_table["_rows"].to_pylist() or [0]
    skewed_keys = (
        broadcast(df.sparkSession.createDataFrame(counts_table[1:]))
        if skewed_counts
        else None
    )
    return skewed_keys, total_rows - sum(skewed_counts)


def _repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``group_cols``, scaling the partition count with ``n_rows``.

    Adaptive query execution sizes tasks by compressed bytes and never exceeds the shuffle partition
    count. Narrow rows need many times their compressed size once they are hashed and sorted.
    """
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*group_cols)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(n_rows / ROWS_PER_TASK / cores), *group_cols
    )


def apply_with_skew_handling(
    df: DataFrame,
    group_cols: Sequence[str],
    analysis: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply a per-group ``analysis`` to skewed and non-skewed keys and union the results.

    Skew is measured on the first of ``group_cols``. Non-skewed rows are passed with ``True``: they
    are already partitioned by group, so aggregations and windows need no further shuffle. Skewed
    rows are passed with ``False``, and ``analysis`` must then handle groups of any size.
    Repartitioning targets about ``ROWS_PER_TASK`` rows per task. ``df`` is read up to three times.
    """
    skewed_keys, n_rows = _measure_skew(df, group_cols[0])
    if skewed_keys is None:
        return analysis(_repartition_by_group(df, group_cols, n_rows), True)
    is_skewed = col(group_cols[0]).eqNullSafe(col("_heavy"))
    non_skewed = analysis(
        _repartition_by_group(
            df.join(skewed_keys, is_skewed, "left_anti"), group_cols, n_rows
        ),
        True,
    )
    return non_skewed.unionByName(
        analysis(df.join(skewed_keys, is_skewed, "left_semi"), False)
    )
