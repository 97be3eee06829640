"""Find the periodic runs in a sequence using its Re-Pair grammar (Larsson and Moffat 1999).

Every run has a lowest derivation tree node that fully contains it, and crosses the boundary between
that node's two children. All occurrences of a nonterminal expand to the same words, so its
boundary-crossing runs are computed once and then offset to each occurrence. A run truncated at a
node's edge overlaps the same run found at an ancestor and is merged into it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple


class Rule(NamedTuple):
    """A nonterminal's left-child length, total length and occurrence offsets, all in words."""

    boundary: int
    length: int
    starts: list[int]


class Run(NamedTuple):
    """A span of words ``[start, end)`` whose smallest period is ``period``."""

    period: int
    start: int
    end: int


def find_maximal_runs(
    words: Sequence[int], min_words: int, min_repeats: int
) -> list[Run]:
    """Return the maximal runs with at least ``min_words`` words and ``min_repeats`` full periods."""
    partial_runs = []
    for boundary, length, starts in re_pair(words):
        if length >= min_words:
            expansion = words[starts[0] : starts[0] + length]
            for period, start, end in _crossing_runs(expansion, boundary, min_repeats):
                if end - start >= min_words:
                    partial_runs += (
                        Run(period, pos + start, pos + end) for pos in starts
                    )
    return _merge_partial_runs(partial_runs)


def re_pair(words: Sequence[int]) -> Iterator[Rule]:
    """Replace the most frequent adjacent pair with a nonterminal until one symbol remains.

    Word ids must be non-negative. Ties go to the oldest pair, which keeps the grammar balanced.
    A pair's count can only decrease, so it is updated lazily when the pair is popped from the heap.
    """
    size, symbols = len(words), [*words, None]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap, pair_ids = [], itertools.count()

    def enqueue(starts: Iterable[int]) -> None:
        positions_by_pair = defaultdict(list)
        for start in starts:
            if start >= 0 and next_pos[start] < size:
                positions_by_pair[symbols[start], symbols[next_pos[start]]].append(
                    start
                )
        for pair, positions in positions_by_pair.items():
            heappush(heap, (-len(positions), next(pair_ids), *pair, positions))

    enqueue(range(size))
    while heap:
        priority, pair_id, left, right, candidates = heappop(heap)
        positions = [
            i
            for i in candidates
            if symbols[i] == left and symbols[next_pos[i]] == right
        ]
        starts = _drop_overlaps(positions, next_pos) if left == right else positions
        if len(starts) < -priority:
            if starts:
                heappush(heap, (-len(starts), pair_id, left, right, positions))
            continue
        for start in starts:
            middle = next_pos[start]
            end = next_pos[middle]
            symbols[start], symbols[middle] = -1 - pair_id, None
            next_pos[start], prev_pos[end] = end, start
        yield Rule(middle - start, end - start, starts)
        enqueue(sorted({*starts, *(prev_pos[start] for start in starts)}))


def _drop_overlaps(starts: list[int], next_pos: list[int]) -> list[int]:
    non_overlapping = []
    for start in starts:
        if not non_overlapping or next_pos[non_overlapping[-1]] != start:
            non_overlapping.append(start)
    return non_overlapping


def _crossing_runs(
    words: Sequence[int], boundary: int, min_repeats: int
) -> Iterator[Run]:
    """Yield the runs that cross ``boundary``. At least half of each run lies on one side."""
    backwards = words[:boundary][::-1]
    forwards = words[boundary:]
    for period, right_len, left_len in _find_period_extents(
        forwards, backwards, min_repeats
    ):
        yield Run(period, boundary - left_len, boundary + right_len)
    for period, left_len, right_len in _find_period_extents(
        backwards, forwards, min_repeats
    ):
        yield Run(period, boundary - left_len, boundary + right_len)


def _find_period_extents(
    main: Sequence[int], other: Sequence[int], min_repeats: int
) -> Iterator[tuple]:
    """Yield the period and the extent on each side for runs that lie at least half in ``main``.

    Both sides are read outward from the boundary. The Z algorithm computes the extents of all
    periods in ``main`` in linear time (Main and Lorentz 1984).
    """
    size = len(main)
    z_values = [size]
    box_start = 0
    box_end = 0
    primitive_periods = []
    for period in range(1, (size + min(size, len(other))) // min_repeats + 1):
        extent = (
            min(period + z_values[period - box_start], box_end)
            if period < box_end
            else period
        )
        while extent < size and main[extent] == main[extent - period]:
            extent += 1
        z_values.append(extent - period)
        if extent > box_end:
            box_start, box_end = period, extent
        if 2 * extent < min_repeats * period:
            continue
        if any(period % root == 0 and period <= end for root, end in primitive_periods):
            continue
        primitive_periods.append((period, extent))
        other_extent = 0
        while (
            other_extent < len(other)
            and other[other_extent] == main[(-1 - other_extent) % period]
        ):
            other_extent += 1
        if other_extent and extent + other_extent >= min_repeats * period:
            yield period, extent, other_extent


def _merge_partial_runs(partial_runs: Iterable[Run]) -> list[Run]:
    """Merge partial runs that have the same period and overlap by at least one full period."""
    runs = []
    for part in sorted(partial_runs):
        if (
            runs
            and runs[-1].period == part.period
            and runs[-1].end - part.start >= part.period
        ):
            runs[-1] = runs[-1]._replace(end=max(runs[-1].end, part.end))
        else:
            runs.append(part)
    return runs
