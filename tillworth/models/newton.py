"""Damped Newton optimizer for penalised maximum likelihood fits."""

import math
from dataclasses import dataclass

import numpy as np

from tillworth.models.likelihood import unpack_means

MAX_EVALUATIONS = 200
STEP_TOLERANCE = 1e-6
GRADIENT_TOLERANCE = 1e-10

_MIN_CURVATURE = 1e-12
_SUMMING_NOISE = 1e-12
_SMALLEST_PARAMETER = 1e-40


@dataclass
class NewtonOptimizer:
    """Damped Newton descent on `-mean(log-likelihood) + sum(penalty * parameters**2)`.

    Steps are taken in log space, which keeps the parameters positive. The optimizer never reads data:
    the caller evaluates the likelihood sums at `point` and passes them to `advance`, so many optimizers
    can share one pass over the customers.
    """

    point: np.ndarray
    penalty: np.ndarray
    converged: bool = False
    evaluations: int = 0
    mean_log_likelihood: float = math.nan
    # Hessian of the objective in the original (not log) parameters, at the best point evaluated.
    curvature: np.ndarray | None = None
    _best_point: np.ndarray | None = None
    _best_objective: float = math.inf

    @property
    def running(self) -> bool:
        """Whether the optimizer needs another evaluation."""
        limit_reached = (
            self.evaluations >= MAX_EVALUATIONS
            or self.point.min() < _SMALLEST_PARAMETER
        )
        invalid_start = self.evaluations > 0 and self._best_point is None
        return not (self.converged or limit_reached or invalid_start)

    def advance(self, sums: np.ndarray) -> None:
        """Update `point` from the sums evaluated there, backtracking if they are non-finite or the objective increased."""
        self.evaluations += 1
        point = self.point
        mean_log_likelihood, gradient, hessian = unpack_means(sums, len(point))
        objective = self.penalty @ point**2 - mean_log_likelihood
        if not np.isfinite(
            sums
        ).all() or objective > self._best_objective + _SUMMING_NOISE * abs(objective):
            if self._best_point is not None:
                self.point = np.sqrt(point * self._best_point)
            return

        self._best_point, self._best_objective = point, objective
        self.curvature = np.diag(2 * self.penalty) - hessian
        log_space_gradient = point * (2 * self.penalty * point - gradient)
        # Absolute eigenvalues guarantee a descent direction even where the objective is not convex.
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.curvature * np.outer(point, point) + np.diag(log_space_gradient)
        )
        step = -eigenvectors @ (
            eigenvectors.T
            @ log_space_gradient
            / np.maximum(np.abs(eigenvalues), _MIN_CURVATURE)
        )
        step_norm = np.abs(step).max()

        # A vanishing gradient with large steps means that the optimum lies at zero for some parameter.
        gradient_converged = np.abs(log_space_gradient).max() < GRADIENT_TOLERANCE
        self.converged = bool(gradient_converged or step_norm < STEP_TOLERANCE)
        if not gradient_converged:
            self.point = point * np.exp(step / max(1.0, step_norm))
        self.mean_log_likelihood = mean_log_likelihood + float(
            gradient @ (self.point - point)
        )
