"""Minimum covariance determinant (MCD) estimation for one block of points (Rousseeuw and Van Driessen, 1999).

Distances and determinants regularize the scatter matrix by adding the identity, so a near-constant coordinate
does not make it singular. Points should therefore be scaled so that one unit is the smallest meaningful difference.
"""

import math
from typing import NamedTuple

import numpy as np

_RANDOM_STARTS = 24
_NUM_BEST_STARTS = 3
_MAX_STEPS = 100


class Fit(NamedTuple):
    centre: np.ndarray
    scatter: np.ndarray
    log_determinant: float


def minimum_covariance_determinant(points: np.ndarray, support_fraction: float) -> Fit:
    """Return the mean and scatter of the lowest-determinant subset found with ``support_fraction`` of the points.

    Each initial fit gets two concentration steps, and the best few are then iterated until convergence.
    The scatter is scaled by a consistency factor to estimate that of all points under a normal distribution.
    """
    n_points, dimensions = points.shape
    subset_size = math.ceil(support_fraction * n_points)
    rng = np.random.default_rng(0)
    initial_fits = [_fit(points), _fit(np.median(points, axis=0, keepdims=True))]
    initial_fits += [
        _fit(points[rng.integers(n_points, size=dimensions + 1)])
        for _ in range(_RANDOM_STARTS)
    ]

    def refine_and_rank(fits: list[Fit], steps: int) -> list[Fit]:
        return sorted(
            (_run_concentration_steps(points, fit, subset_size, steps) for fit in fits),
            key=lambda fit: fit.log_determinant,
        )

    best_fit = refine_and_rank(
        refine_and_rank(initial_fits, 2)[:_NUM_BEST_STARTS], _MAX_STEPS
    )[0]
    return best_fit._replace(
        scatter=best_fit.scatter * consistency_factor(support_fraction, dimensions)
    )


def whitening(scatter: np.ndarray) -> np.ndarray:
    """Return the lower triangular whitening matrix. A centred, whitened point's norm is its Mahalanobis distance."""
    return np.linalg.inv(np.linalg.cholesky(scatter + np.eye(len(scatter))))


def consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's scatter to that of its central ``fraction``."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _fit(points: np.ndarray) -> Fit:
    centre = points.mean(axis=0)
    scatter = (points - centre).T @ (points - centre) / len(points)
    return Fit(
        centre, scatter, np.linalg.slogdet(scatter + np.eye(len(centre))).logabsdet
    )


def _run_concentration_steps(
    points: np.ndarray, fit: Fit, subset_size: int, steps: int
) -> Fit:
    """Iteratively refit on the ``subset_size`` closest points. The determinant never increases after the first step."""
    prev_log_det = math.inf
    for _ in range(steps):
        distances = (((points - fit.centre) @ whitening(fit.scatter).T) ** 2).sum(
            axis=1
        )
        fit = _fit(points[np.argpartition(distances, subset_size - 1)[:subset_size]])
        if fit.log_determinant > prev_log_det - 1e-12:
            break
        prev_log_det = fit.log_determinant
    return fit
