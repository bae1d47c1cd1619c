"""Least-squares fit of an Arps decline curve to log rates.

With c = b * decline, the curve is ln(rate) = ln(initial rate) - decline * ln(1 + c t) / c, and c = 0 is
the exponential case. For a fixed c this is a linear regression with a closed-form solution, so only c needs
a grid search.
"""

from __future__ import annotations

import numpy as np

MAX_B_FACTOR = 2.0
# Below this threshold the curve is effectively exponential and the hyperbolic formula loses precision.
MIN_B_FACTOR = 1e-8
# Initial search grid for c (per day), ranging from exponential decline to a pure power law.
CURVATURE_GRID = np.concatenate(
    [[0.0], np.geomspace(1e-6, 1e2, 33), np.geomspace(1e3, 1e30, 10)]
)
REFINEMENT_ITERATIONS = 9
REFINEMENT_POINTS = 13


def fit_arps(days: np.ndarray, rates: np.ndarray) -> tuple[float, float, float, float]:
    """Fit an Arps curve to positive rates and return (initial rate, decline per day, b factor, log RMSE)."""
    log_rates = np.log(rates)
    centred_log_rates = log_rates - log_rates.mean()
    curvatures = CURVATURE_GRID
    for _ in range(REFINEMENT_ITERATIONS + 1):
        c = curvatures[:, None]
        transformed_days = np.where(
            c > 0, np.log1p(c * days) / np.where(c > 0, c, 1), days
        )
        mean_transformed_days = transformed_days.mean(axis=1)
        transformed_days -= mean_transformed_days[:, None]
        unconstrained_declines = -(transformed_days @ centred_log_rates) / np.einsum(
            "ij,ij->i", transformed_days, transformed_days
        )
        declines = np.maximum(unconstrained_declines, curvatures / MAX_B_FACTOR)
        residuals = centred_log_rates + declines[:, None] * transformed_days
        squared_errors = np.einsum("ij,ij->i", residuals, residuals)

        best_index = int(squared_errors.argmin())
        curvature = curvatures[best_index]
        decline = declines[best_index]
        low = curvatures[max(best_index - 1, 0)]
        high = curvatures[min(best_index + 1, len(curvatures) - 1)]
        steps = np.arange(REFINEMENT_POINTS) / (REFINEMENT_POINTS - 1)
        curvatures = low * (high / low) ** steps if low > 0 else high * steps

    initial_rate = np.exp(
        log_rates.mean() + decline * mean_transformed_days[best_index]
    )
    b_factor = curvature / decline if curvature > MIN_B_FACTOR * decline else 0.0
    return (
        float(initial_rate),
        float(decline),
        float(b_factor),
        float(np.sqrt(squared_errors[best_index] / len(days))),
    )
