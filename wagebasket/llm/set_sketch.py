"""Word shingling and SetSketch similarity estimation (Ertl 2021).

Every set element has an exponentially distributed value for each register. A register stores only
the minimum, quantized to an integer power of ``BASE``. Sketches merge by register-wise maximum,
and the fraction of equal registers approximates the Jaccard similarity of two sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

NUM_REGISTERS = 240
BASE = 1.001

_RATE = 20.0
_MAX_REGISTER_VALUE = 65535
_POINTS_PER_BATCH = 1 << 14
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_JACCARD_GRID = np.linspace(0, 1, 101)[:, None]


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    ASCII letters are lowercased. Shorter text yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ shingles >> 29) * _GOLDEN_GAMMA + hashes[
            offset : offset + count
        ]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def sketch_sets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of 16-bit registers per set, all zero for an empty set.

    Each element generates its values in ascending order, as exponentially spaced points assigned
    to random registers. It stops once they exceed every register minimum of its set, which for a
    large set is after the first point.
    """
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_points = np.zeros(len(elements))
    n_generated = 0
    while len(elements):
        n_new = min(max(1, _POINTS_PER_BATCH // len(elements)), NUM_REGISTERS)
        point_indices = np.arange(n_generated, n_generated + n_new, dtype=np.uint64)[
            :, None
        ]
        bits = _splitmix64_mix(elements + _GOLDEN_GAMMA * point_indices).view(np.int64)
        points = np.log(((bits & 0xFFFFFFFFFF) + 0.5) * 2.0**-40) / -(
            _RATE * NUM_REGISTERS
        )
        points[0] += last_points
        if n_new > 1:
            points = np.cumsum(points, axis=0)
        registers = set_ids * NUM_REGISTERS + (
            (bits >> 40 & 0xFFFFFF) * NUM_REGISTERS >> 24
        )
        np.minimum.at(minima.ravel(), registers.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_generated += n_new
    exponents = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(exponents, 0, _MAX_REGISTER_VALUE).astype("<u2")


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of one set to each of the others.

    Uses the joint likelihood of the counts of larger, smaller and equal registers, given the sizes
    of both sets.
    """
    n_larger = (sketch > other_sketches).sum(axis=1)
    n_smaller = (sketch < other_sketches).sum(axis=1)
    share = size / (size + other_sizes)
    other_share = 1 - share
    similarities = _JACCARD_GRID * np.minimum(share / other_share, other_share / share)

    def to_probability(exclusive_share: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(exclusive_share * (1 / BASE - 1)) / np.log(BASE), 1e-300
        )

    p_larger = to_probability(share - other_share * similarities)
    p_smaller = to_probability(other_share - share * similarities)
    log_likelihood = (
        n_larger * np.log(p_larger)
        + n_smaller * np.log(p_smaller)
        + (NUM_REGISTERS - n_larger - n_smaller) * np.log1p(-p_larger - p_smaller)
    )
    return similarities[log_likelihood.argmax(axis=0), np.arange(len(other_sketches))]


def _splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
