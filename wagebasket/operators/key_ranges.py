"""Covering ranges over large sets of integer keys, for predicate pushdown.

The IDs in a delivery or a batch of corrections usually form a few clusters. There are too many to
push down individually, and a single outlier could stretch a min/max filter across the whole
table, so the keys are split into ranges at their largest gaps.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, shiftright

KeyRange = tuple[int, int]

MAX_RANGES = 32

# A cell groups keys that differ only in this many low bits. The coarsest size gives <= 4,096 cells.
_CELL_BITS = range(0, 53, 4)
_MAX_CELLS = 4096


def compute_covering_ranges(
    df: DataFrame, key: str, limit: int = MAX_RANGES
) -> list[KeyRange]:
    """Return at most ``limit`` ascending, inclusive ranges that cover every non-null key.

    Spark computes each cell's min and max key at the finest cell size within the cell limit.
    Only these bounds are collected to the driver, so ranges are never split inside a cell.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    cells = _collect_cell_ranges(df.select(col(key).cast("long").alias("key")).dropna())
    if not cells:
        return []
    split_indices = heapq.nlargest(
        limit - 1, range(1, len(cells)), lambda i: cells[i][0] - cells[i - 1][1]
    )
    bounds = itertools.pairwise([0, *sorted(split_indices), len(cells)])
    return [(cells[start][0], cells[end - 1][1]) for start, end in bounds]


def in_ranges(key: Column, ranges: Sequence[KeyRange]) -> Column:
    """Test ``key`` against ascending ranges with a binary search that pushes down to Parquet."""
    if len(ranges) <= 1:
        return key.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return ((key < upper[0][0]) & in_ranges(key, lower)) | (
        (key >= upper[0][0]) & in_ranges(key, upper)
    )


def _collect_cell_ranges(keys_df: DataFrame) -> list[KeyRange]:
    """Collect at most ``_MAX_CELLS`` cell ranges. Approximate counts only pick the sizes to try."""

    def collect_bounds(bits: int) -> list[KeyRange]:
        cells = keys_df.groupBy(shiftright("key", bits)).agg(F.min("key"), F.max("key"))
        return sorted((low, high) for _, low, high in cells.take(_MAX_CELLS + 1))

    counts = (
        approx_count_distinct(shiftright("key", bits), 0.2) for bits in _CELL_BITS
    )
    estimates = zip(_CELL_BITS, keys_df.select(*counts).first())
    candidate_bits = [
        *(bits for bits, n_cells in estimates if n_cells <= _MAX_CELLS),
        _CELL_BITS[-1],
    ]
    return next(
        cells
        for cells in map(collect_bounds, candidate_bits)
        if len(cells) <= _MAX_CELLS
    )
