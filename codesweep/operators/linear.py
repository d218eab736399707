"""Squared-error linear models: least squares, ridge, the ridge classifier, descent.

All of them are solved from the ``Gram`` statistics of one pass, so the
driver only ever holds ``D x D`` numbers.  No model adds an intercept: a
constant column in the design plays that role.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesweep.functions.linear import dot
from codesweep.operators.gram import Gram, grouped_grams, weighted_gram


@dataclass
class LinearFit:
    features: list[str]
    w: np.ndarray
    loss: float


def half_mse(gram: Gram, w: np.ndarray) -> float:
    """``sum(omega (y - x.w)^2) / (2 sum(omega))`` from the statistics."""
    if gram.sum_w == 0:
        return float("nan")
    sse = gram.yty - 2.0 * float(w @ gram.xty) + float(w @ gram.xtx @ w)
    return max(sse, 0.0) / (2.0 * gram.sum_w)


def full_rank(matrix: np.ndarray, rtol: float = 1e-12) -> bool:
    """Rank test by singular values relative to the largest."""
    if matrix.size == 0:
        return True
    s = np.linalg.svd(matrix, compute_uv=False)
    return bool(s[-1] > rtol * max(s[0], np.finfo(float).tiny))


def solve_normal(gram: Gram, penalty: float = 0.0, singular: str = "raise") -> np.ndarray:
    """Solve ``(X'WX + penalty I) w = X'Wy``.

    ``singular="raise"`` fails on a rank-deficient system; ``"zeros"`` warns and
    returns zero weights, as the ridge classifier does.
    """
    d = len(gram.features)
    system = gram.xtx + penalty * np.eye(d)
    if not full_rank(system):
        if singular == "zeros":
            warnings.warn("singular normal equations: returning zero weights", stacklevel=2)
            return np.zeros(d)
        raise np.linalg.LinAlgError("X'X is singular")
    return np.linalg.solve(system, gram.xty)


def least_squares(df: DataFrame, features: Sequence[str], y: str = "y") -> LinearFit:
    """Exact least squares ``X'X w = X'y``; fails if singular."""
    gram = weighted_gram(df, features, y)
    w = solve_normal(gram, 0.0, "raise")
    return LinearFit(list(features), w, half_mse(gram, w))


def ridge_regression(df: DataFrame, features: Sequence[str], lambda_: float,
                     y: str = "y") -> LinearFit:
    """Ridge with penalty ``2 N lambda`` on every weight; loss without penalty."""
    gram = weighted_gram(df, features, y)
    w = solve_normal(gram, 2.0 * gram.n * lambda_, "raise")
    return LinearFit(list(features), w, half_mse(gram, w))


def ridge_from_gram(gram: Gram, reg_mul: float) -> np.ndarray:
    return solve_normal(gram, reg_mul, "zeros")


def ridge_classifier(df: DataFrame, features: Sequence[str], reg_mul: float = 0.0,
                     weight: str | None = None, y: str = "y") -> LinearFit:
    """Class-weighted ridge: ``(X'WX + reg_mul I) w = X'Wy`` (no 2N factor).

    A singular system (only possible at ``reg_mul == 0``) gives zero weights.
    The loss is the weighted half mean squared error.
    """
    gram = weighted_gram(df, features, y, weight)
    w = ridge_from_gram(gram, reg_mul)
    return LinearFit(list(features), w, half_mse(gram, w))


def mse_loss_column(features: Sequence[str], w: Sequence[float], y: str = "y"):
    return F.avg(F.pow(F.col(y) - dot(features, w), 2)) / 2


def mse_gradient_columns(features: Sequence[str], w: Sequence[float], y: str = "y"):
    """``-sum((y - z) x_j) / N`` for each feature, as aggregates."""
    resid = F.col(y) - dot(features, w)
    return [(-F.sum(resid * F.col(c)) / F.count(F.lit(1))).alias(c) for c in features]


def linear_gd(df: DataFrame, features: Sequence[str], max_iters: int, gamma: float,
              initial_w: Sequence[float] | None = None, y: str = "y") -> LinearFit:
    """Exactly ``max_iters`` steps ``w <- w - gamma (X'X w - X'y) / N``.

    The gradient is linear in ``w``, so one pass for ``X'X, X'y`` serves every step.
    """
    gram = weighted_gram(df, features, y)
    w = np.zeros(len(features)) if initial_w is None else np.array(initial_w, dtype=float)
    for _ in range(max_iters):
        w = w - gamma * (gram.xtx @ w - gram.xty) / gram.n
    return LinearFit(list(features), w, half_mse(gram, w))


def linear_minibatch(batches: DataFrame, features: Sequence[str], gamma: float,
                     initial_w: Sequence[float] | None = None, y: str = "y",
                     batch: str = "batch") -> LinearFit:
    """One step per mini-batch, in batch order, on that batch's half MSE.

    ``batches`` holds (batch, features..., y) rows; the per-batch statistics
    come from one grouped pass.  The loss is taken on the union of the rows.
    """
    grams = grouped_grams(batches, features, y, None, [batch])
    w = np.zeros(len(features)) if initial_w is None else np.array(initial_w, dtype=float)
    for key in sorted(grams):
        g = grams[key]
        w = w - gamma * (g.xtx @ w - g.xty) / g.n
    total = Gram.zero(features)
    for g in grams.values():
        total = total + g
    return LinearFit(list(features), w, half_mse(total, w))
