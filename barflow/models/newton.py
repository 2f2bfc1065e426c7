"""Newton solver for L2-regularised logistic regression. Updates use the aggregated loss and derivatives, not rows."""

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200

_RELATIVE_TOLERANCE = 1e-11
# Upper bound on the relative error of centring aggregated sums, which could make a constant feature's variance negative.
_CENTRING_ERROR = 1e-10


@dataclass(frozen=True)
class FitResult:
    """Coefficients that minimise summed log loss plus penalty * sum(weights^2) / 2, on the original feature scale.

    `objective` is the minimum value, and `log_loss` is the mean loss per row, excluding the penalty.
    """

    intercept: float
    weights: tuple[float, ...]
    n_rows: int
    objective: float
    log_loss: float


class NewtonSearch:
    """Newton's method with step halving. Evaluate at `point`, call `update`, and repeat until `done`.

    `point` holds the intercept followed by the weights of the features centred on `means`. The intercept is not
    penalised, so centring does not change the solution, but it avoids ill-conditioning with volumes around 1e8.
    """

    def __init__(self, n_features: int, penalty: float) -> None:
        self.means = np.zeros(n_features)
        self.point = np.zeros(n_features + 1)
        self.done = False
        self.fit: FitResult | None = None
        self._penalties = np.r_[0.0, np.full(n_features, penalty)]
        self._best_point = self.point
        self._best_objective = np.inf
        self._n_rows = 0
        self._steps = 0

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Run one iteration using the summed loss and its derivatives at `point`.

        If the data lacks a class or the solver fails to converge, `done` is set and `fit` remains None.
        """
        self._steps += 1
        objective = loss + self._penalties @ self.point**2 / 2
        tolerance = _RELATIVE_TOLERANCE * max(1.0, objective)
        if self._steps > MAX_STEPS or not np.isfinite(hessian).all():
            self.done = True
        elif self._steps == 1:
            self._start(objective, gradient, hessian)
        elif objective > self._best_objective + tolerance:
            self.point = (self.point + self._best_point) / 2
        elif (
            expected_decrease := self._step(objective, gradient, hessian)
        ) <= tolerance:
            self._finish(objective - expected_decrease)

    def _start(
        self, objective: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Take the first step, deriving class counts and feature means from the sums at the origin, where p = 0.5."""
        self._n_rows = round(4 * hessian[0, 0])
        n_positive = round(self._n_rows / 2 - gradient[0])
        if n_positive in (0, self._n_rows):
            self.done = True
            return
        self.means = hessian[0, 1:] / hessian[0, 0]
        centring_matrix = np.eye(len(gradient))
        centring_matrix[1:, 0] = -self.means
        jitter = np.diag(np.diag(hessian) * _CENTRING_ERROR)
        self._step(
            objective,
            centring_matrix @ gradient,
            centring_matrix @ hessian @ centring_matrix.T + jitter,
        )

    def _step(
        self, objective: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> float:
        """Take a full Newton step and return the expected decrease in the objective."""
        penalised_gradient = gradient + self._penalties * self.point
        step = solve_scaled(hessian + np.diag(self._penalties), penalised_gradient)
        self._best_point, self._best_objective = self.point, objective
        self.point = self.point - step
        return penalised_gradient @ step / 2

    def _finish(self, objective: float) -> None:
        weights = self.point[1:]
        intercept = float(self.point[0] - weights @ self.means)
        mean_loss = (
            float(objective - self._penalties @ self.point**2 / 2) / self._n_rows
        )
        self.fit = FitResult(
            intercept,
            tuple(weights.tolist()),
            self._n_rows,
            float(objective),
            mean_loss,
        )
        self.done = True


def solve_scaled(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a badly scaled or singular symmetric system using diagonal scaling and a small ridge term."""
    scale = 1 / np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    scaled_matrix = matrix * np.outer(scale, scale) + np.eye(len(vector)) * 1e-14
    return scale * np.linalg.solve(scaled_matrix, vector * scale)


def fit_arrays(
    features: np.ndarray, target: np.ndarray, penalty: float
) -> FitResult | None:
    """Fit a model on in-memory arrays. Return None if a class is missing or the solver fails to converge."""
    solver = NewtonSearch(features.shape[1], penalty)
    with np.errstate(over="ignore", invalid="ignore"):
        while not solver.done:
            design = np.column_stack([np.ones(len(target)), features - solver.means])
            log_odds = design @ solver.point
            softplus = np.logaddexp(0, log_odds)
            probabilities = np.exp(log_odds - softplus)
            hessian = design.T @ (
                design * (probabilities * (1 - probabilities))[:, None]
            )
            solver.update(
                (softplus - target * log_odds).sum(),
                design.T @ (probabilities - target),
                hessian,
            )
    return solver.fit
