"""NumPy routines that executors run on series or aggregates already grouped by Spark.

This module imports nothing else from the library and is pickled by value with the tasks that use
it, so executors need NumPy but no installed copy of the library.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 500

# Prior scales for the seasonal fit, in log units: the year-to-year change in annual growth, the
# seasonal amplitude, and the seasonal drift between adjacent knots.
_TREND_CURVATURE_SCALE = 0.1
_SEASON_AMPLITUDE_SCALE = 0.03
_SEASON_DRIFT_SCALE = 0.01
_MIN_NOISE = 0.01
_SEASON_ITERATIONS = 5
_SEASONAL_HARMONICS = (1, 2)


def compute_bootstrap_sums(
    values: np.ndarray, shard: int, shard_sizes: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Return one shard's partial sum of ``values`` for each bootstrap resample of all shards.

    Every shard computes the same multinomial allocation of draws, then samples its own values.
    """
    seed, n = int(seed) % 2**64, shard_sizes.sum()
    shared_rng = np.random.default_rng(seed)
    shard_rng = np.random.default_rng([seed, 1 + int(shard)])
    counts = (
        shared_rng.multinomial(n, shard_sizes / n)[shard] for _ in range(n_resamples)
    )
    return np.array(
        [values[shard_rng.integers(len(values), size=count)].sum() for count in counts]
    )


def build_roughness_matrix(size: int, order: int) -> np.ndarray:
    """Return ``M`` such that ``v @ M @ v`` is the sum of squared differences of the given order."""
    differences = np.diff(np.eye(size), order, axis=0)
    return differences.T @ differences


def fit_hp_trends(series: list[np.ndarray], stiffness: float) -> list[np.ndarray]:
    """Return each series' Hodrick-Prescott trend, solving equal-length series in one batch."""
    lengths = np.array([len(values) for values in series])
    trends = list(series)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = np.eye(length) + stiffness * build_roughness_matrix(length, 2)
        solution = np.linalg.solve(
            matrix, np.stack([series[i] for i in indices], axis=1)
        )
        for series_idx, trend in zip(indices, solution.T):
            trends[series_idx] = trend
    return trends


def fit_robust_lines(
    xs: list[np.ndarray], ys: list[np.ndarray], scale: float
) -> np.ndarray:
    """Fit each series' slope and intercept by minimising ``sum(sqrt(scale**2 + residual**2))``.

    Iterations are vectorised across series. Each is a weighted linear fit that interpolates between
    iteratively reweighted least squares (``damping`` 1), which always descends, and Newton's method
    (``damping`` 0), which converges quickly. Damping decreases after an accepted step and increases
    after a rejected one.
    """
    lengths = np.array([len(x) for x in xs])
    series_idx = np.repeat(np.arange(len(xs)), lengths)
    x, y = np.concatenate(xs), np.concatenate(ys)
    coefs = np.zeros((len(xs), 2))
    damping = np.ones(len(xs))
    active = np.arange(len(xs))

    for _ in range(_MAX_NEWTON_STEPS):
        slope, intercept = coefs[active][series_idx].T
        residual = y - intercept - slope * x
        loss = np.hypot(scale, residual)
        gradient = residual / loss
        weight = (scale**2 + damping[series_idx] * residual**2) / loss**3

        total_weight = np.bincount(series_idx, weight)
        x_mean = np.bincount(series_idx, weight * x) / total_weight
        x_centred = x - x_mean[series_idx]
        slope_step = np.bincount(series_idx, gradient * x_centred) / np.bincount(
            series_idx, weight * x_centred**2
        )
        level_step = np.bincount(series_idx, gradient) / total_weight
        fit_delta = level_step[series_idx] + slope_step[series_idx] * x_centred

        # Compute the change in loss in a form that avoids catastrophic cancellation.
        loss_delta = (
            fit_delta
            * (fit_delta - 2 * residual)
            / (loss + np.hypot(scale, residual - fit_delta))
        )
        accepted = np.bincount(series_idx, loss_delta) <= 0
        coefs[active[accepted]] += np.c_[slope_step, level_step - slope_step * x_mean][
            accepted
        ]

        unconverged = np.bincount(series_idx, np.abs(fit_delta)) > 1e-11 * (
            1 + np.abs(coefs[active]).sum(1)
        )
        unconverged |= accepted & (damping > 1e-6)
        if not unconverged.any():
            return coefs
        damping = np.where(accepted, damping / 8, np.minimum(damping * 16, 1))[
            unconverged
        ]
        active_mask = unconverged[series_idx]
        active, x, y = active[unconverged], x[active_mask], y[active_mask]
        series_idx = np.repeat(np.arange(len(active)), lengths[active])
    raise RuntimeError(
        f"{len(active)} fits did not converge within {_MAX_NEWTON_STEPS} steps"
    )


def fit_trend_and_season(
    months: np.ndarray, values: np.ndarray, season_years: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompose a monthly log series, which may be sparse, by penalised regression.

    The trend is piecewise linear with a knot every January, so it cannot absorb seasonality. The
    seasonal component has annual and semi-annual harmonics whose amplitudes are piecewise linear
    with a knot every ``season_years``. Where data is sparse or noisy, regularisation keeps the
    trend nearly linear and the seasonality small and stable. Outliers are downweighted.

    A gap longer than ``season_years`` starts a new segment, so an outlying date neither distorts
    the fit of the other months nor adds centuries of knots.
    """
    gap_indices = np.flatnonzero(np.diff(months) > 12 * season_years) + 1
    segments = zip(np.split(months, gap_indices), np.split(values, gap_indices))
    trends, seasons = zip(
        *(_fit_segment(*segment, season_years) for segment in segments)
    )
    return np.concatenate(trends), np.concatenate(seasons)


def _fit_segment(
    months: np.ndarray, values: np.ndarray, season_years: int
) -> tuple[np.ndarray, np.ndarray]:
    trend_basis = _piecewise_linear_basis(months / 12)
    drift_basis = _piecewise_linear_basis(months / (12 * season_years))
    angles = np.outer(months % 12, _SEASONAL_HARMONICS) * np.pi / 6
    fourier_terms = np.hstack([np.sin(angles), np.cos(angles)])
    season_basis = (fourier_terms[:, :, None] * drift_basis[:, None, :]).reshape(
        len(months), -1
    )
    basis = np.hstack([trend_basis, season_basis])

    n_knots = trend_basis.shape[1]
    n_drift_knots = drift_basis.shape[1]
    penalty = np.zeros((basis.shape[1],) * 2)
    penalty[:n_knots, :n_knots] = build_roughness_matrix(
        n_knots, 2
    ) / _TREND_CURVATURE_SCALE**2 + build_roughness_matrix(n_knots, 1)
    amplitude_penalty = np.eye(n_drift_knots) / (
        n_drift_knots * _SEASON_AMPLITUDE_SCALE**2
    )
    drift_penalty = build_roughness_matrix(n_drift_knots, 1) / _SEASON_DRIFT_SCALE**2
    penalty[n_knots:, n_knots:] = np.kron(
        np.diag(np.tile(_SEASONAL_HARMONICS, 2) ** 2), amplitude_penalty + drift_penalty
    )

    weights = np.ones(len(months))
    noise_scale = _TREND_CURVATURE_SCALE
    for _ in range(_SEASON_ITERATIONS):
        weighted = basis.T * weights
        coefs = np.linalg.solve(
            weighted @ basis + noise_scale**2 * penalty, weighted @ values
        )
        abs_residuals = np.abs(values - basis @ coefs)
        noise_scale = max(
            np.sort(abs_residuals)[3 * len(abs_residuals) // 4], _MIN_NOISE
        )
        weights = 1 / (1 + (abs_residuals / (3 * noise_scale)) ** 2)
    return trend_basis @ coefs[:n_knots], season_basis @ coefs[n_knots:]


def _piecewise_linear_basis(positions: np.ndarray) -> np.ndarray:
    """Return each position's linear interpolation weights on the adjacent integer knots."""
    knots = np.arange(np.floor(positions.min()), np.floor(positions.max()) + 2)
    return np.maximum(0, 1 - np.abs(positions[:, None] - knots))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid.

    Identical points produce exactly equal rows.
    """
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def build_year_normal_equations(
    years: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Compute the contribution of a batch of series to the year fixed-effects normal equations.

    Returns the distinct years, the series count per year, the year co-occurrence matrix with each
    series weighted by its inverse length, and the yearly sums of values demeaned within series.
    """
    lengths = np.array([len(series) for series in years])
    series_idx = np.repeat(np.arange(len(lengths)), lengths)
    distinct_years, year_idx = np.unique(np.concatenate(years), return_inverse=True)
    incidence = np.zeros((len(lengths), len(distinct_years)))
    incidence[series_idx, year_idx] = 1
    flat_values = np.concatenate(values)
    demeaned = (
        flat_values - (np.bincount(series_idx, flat_values) / lengths)[series_idx]
    )
    cooccurrence = (incidence.T / lengths) @ incidence
    return (
        distinct_years,
        np.bincount(year_idx),
        cooccurrence,
        np.bincount(year_idx, demeaned),
    )


def solve_with_fixed_baseline(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system with the first unknown fixed at 0; unknowns not connected to it are NaN."""
    connected = np.arange(len(matrix)) == 0
    while (
        reachable := connected | (matrix[connected] != 0).any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    solution = np.where(connected, 0.0, np.nan)
    free_idx = np.flatnonzero(connected)[1:]
    solution[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], rhs[free_idx]
    )
    return solution
