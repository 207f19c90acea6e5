"""An L-BFGS optimizer (Liu and Nocedal, 1989) that leaves loss evaluation to the caller.

Returning control after each trial point lets a single Spark job evaluate the trial points of many
regressions at once.
"""

from collections import deque

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-14


class Minimizer:
    """State of one L-BFGS run. Evaluate at ``trial`` and call :meth:`report` until ``done``.

    ``losses`` holds the initial loss and the loss after each iteration, and is non-increasing.
    """

    def __init__(self, start: np.ndarray, max_iterations: int, tolerance: float):
        self.point = self.trial = start
        self.losses: list[float] = []
        self.done = False
        self._max_iterations = max_iterations
        self._tolerance = tolerance
        self._gradient = np.zeros_like(start)
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def report(self, loss: float, gradient: np.ndarray) -> None:
        """Process the loss and gradient at ``trial`` and choose the next trial point."""
        step = self.trial - self.point
        slope = _dot(self._gradient, step)
        if self.losses and loss > self.losses[-1] + _SUFFICIENT_DECREASE * slope:
            backtrack_factor = -slope / (2 * (loss - self.losses[-1] - slope))
            self._propose(step * np.clip(backtrack_factor, 0.1, 0.5))
            return
        grad_delta = gradient - self._gradient
        if (curvature := _dot(step, grad_delta)) > 0:
            self._history.append((step, grad_delta, curvature))
        converged = (
            bool(self.losses) and self.losses[-1] - loss <= self._tolerance * loss
        )
        self.point, self._gradient = self.trial, gradient
        self.losses.append(float(loss))
        if converged or len(self.losses) > self._max_iterations:
            self.done = True
        else:
            self._propose(-self._newton_step())

    def _propose(self, step: np.ndarray) -> None:
        self.trial = self.point + step
        self.done = -_dot(self._gradient, step) <= _CONVERGENCE_TOLERANCE

    def _newton_step(self) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian (two-loop recursion)."""
        direction, alphas = self._gradient.copy(), []
        if not self._history:
            return direction / max(_dot(direction, direction) ** 0.5, self._tolerance)
        for step, grad_delta, curvature in reversed(self._history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        _, grad_delta, curvature = self._history[-1]
        direction *= curvature / _dot(grad_delta, grad_delta)
        for step, grad_delta, curvature in self._history:
            direction += step * (alphas.pop() - _dot(grad_delta, direction) / curvature)
        return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead dominates on short vectors."""
    return float(np.einsum("i,i", a, b))
