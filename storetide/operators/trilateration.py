"""Vectorized least-squares trilateration from measured distances to known points."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_STARTS = 6
_NUM_ITERATIONS = 20

# Distances held in memory at once, per initial guess; small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 4096


def trilaterate(circles: Column | str) -> Column:
    """Estimate a position struct (x_m, y_m, misfit_m) from a non-empty array of (x, y, radius) structs.

    Returns the point that minimizes the misfit: the root mean square of the residuals, where each
    residual is the distance to a circle's centre minus its radius.
    """
    return arrow_udf(_fit_batch, "x_m double, y_m double, misfit_m double")(circles)


def _fit_batch(circles: pa.Array) -> pa.Array:
    sizes = circles.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    x, y, radius = (
        field.to_numpy().astype(float) for field in circles.flatten().flatten()
    )
    points = np.empty(len(sizes), complex)
    misfits = np.empty(len(sizes))
    for size in np.unique(sizes):
        group_idx = np.flatnonzero(sizes == size)
        for row_idx in np.array_split(
            group_idx, min(len(group_idx), 1 + len(group_idx) * size // _CHUNK_SIZE)
        ):
            circle_idx = offsets[row_idx] + np.arange(size)[:, None]
            points[row_idx], misfits[row_idx] = solve_positions(
                x[circle_idx] + 1j * y[circle_idx], radius[circle_idx]
            )
    return pa.StructArray.from_arrays(
        [points.real, points.imag, misfits], ["x_m", "y_m", "misfit_m"]
    )


def solve_positions(
    centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best-fit point and its misfit for each column of circles, with 2D points as complex numbers.

    The misfit has local minima, such as the reflection across collinear probes. The solver therefore starts
    from the probes' centroid and from points around it at the mean radius, and keeps the lowest-cost result.
    """
    col_idx = np.arange(centres.shape[1])
    centroid = centres.mean(axis=0)
    scale = np.maximum(np.maximum(np.abs(centres - centroid), radii).max(axis=0), 1.0)
    centres = (centres - centroid) / scale
    radii = radii / scale
    start_directions = np.append(
        np.exp(2j * np.pi * (np.arange(_NUM_STARTS) + 0.25) / _NUM_STARTS), 0
    )
    initial_guesses = start_directions[:, None] * np.maximum(radii.mean(axis=0), 0.05)
    points, costs = _run_levenberg_marquardt(
        initial_guesses, centres[:, None], radii[:, None]
    )
    best_idx = costs.argmin(axis=0)
    return centroid + scale * points[best_idx, col_idx], scale * np.sqrt(
        costs[best_idx, col_idx]
    )


def _run_levenberg_marquardt(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt iterations, rejecting steps that don't reduce the mean squared residual."""

    def compute_cost(candidates: np.ndarray) -> np.ndarray:
        return ((np.abs(candidates - centres) - radii) ** 2).mean(axis=0)

    costs = compute_cost(points)
    damping = np.full(points.shape, 0.1)
    for _ in range(_NUM_ITERATIONS):
        offsets = points - centres
        distances = np.maximum(np.abs(offsets), 1e-12)
        directions = offsets * (1 / distances)
        gradient = (directions * (distances - radii)).mean(axis=0)
        # The 2x2 normal equations in complex form: diagonal * step + skew * conj(step) = gradient.
        diagonal = 0.5 + damping
        skew = 0.5 * (directions * directions).mean(axis=0)
        trial_points = points - (diagonal * gradient - skew * gradient.conj()) / (
            diagonal**2 - np.abs(skew) ** 2
        )
        trial_costs = compute_cost(trial_points)
        improved = trial_costs < costs
        points = np.where(improved, trial_points, points)
        costs = np.where(improved, trial_costs, costs)
        damping = np.where(improved, np.maximum(damping / 2, 1e-6), damping * 4)
    return points, costs
