"""Class-weighted linear SVM fitted to the optimum of its hinge objective.

Objective: ``lambda/2 |w|^2 + sum(omega max(0, 1 - y' x.w)) / N`` with
``y' = 2y - 1``.  The hinge is replaced by a Huber-smoothed hinge whose
smoothing width shrinks geometrically; each width is solved by damped Newton
steps, warm started from the previous width.  One pass per step returns the
smoothed objective, its gradient, its curvature and the exact hinge objective.
If the full step does not lower the objective, one more pass judges all shorter
lengths together; a width ends once none of them does.  As the width goes to zero the minimiser converges to the hinge
optimum, unique because the objective is strictly convex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesweep.functions import sqltext as sq
from codesweep.operators.logistic import _prepared, _quiet_planning

WIDTHS = [10.0 ** -k for k in range(0, 13)]
STEP_LENGTHS = [0.5 ** k for k in range(1, 28)]


@dataclass
class SvmFit:
    features: list[str]
    w: np.ndarray
    loss: float


def _gap(features: Sequence[str], y: str, w: np.ndarray) -> str:
    return f"(1D - (2D * {sq.quote(y)} - 1D) * {sq.dot(features, w)})"


def _smooth(gap: str, delta: float) -> str:
    dl = sq.num(delta)
    return (f"CASE WHEN {gap} <= 0D THEN 0D WHEN {gap} < {dl} THEN {gap} * {gap} / (2D * {dl}) "
            f"ELSE {gap} - {dl} / 2D END")


def _objectives(design: DataFrame, features: Sequence[str], y: str, points: Sequence[np.ndarray],
                delta: float) -> np.ndarray:
    """Sum of the smoothed hinge at each of ``points``, in one pass."""
    sums = [F.expr(f"sum(_omega * ({_smooth(_gap(features, y, w), delta)}))") for w in points]
    return np.array(design.agg(*sums).first(), dtype=float)


def _pass(design: DataFrame, features: Sequence[str], y: str, w: np.ndarray, delta: float):
    d = len(features)
    gap, dl = _gap(features, y, w), sq.num(delta)
    smooth = _smooth(gap, delta)
    slope = f"CASE WHEN {gap} <= 0D THEN 0D WHEN {gap} < {dl} THEN {gap} / {dl} ELSE 1D END"
    curve = f"CASE WHEN {gap} > 0D AND {gap} < {dl} THEN 1D / {dl} ELSE 0D END"
    ysign = f"(2D * {sq.quote(y)} - 1D)"
    aggs = [f"sum(_omega * ({smooth})) AS obj", f"sum(_omega * greatest({gap}, 0D)) AS hinge"]
    aggs += [f"sum(-_omega * ({slope}) * {ysign} * {sq.quote(c)}) AS g{j}"
             for j, c in enumerate(features)]
    aggs += [f"sum(_omega * ({curve}) * {sq.quote(features[i])} * {sq.quote(features[j])})"
             f" AS h{i}_{j}" for i in range(d) for j in range(i, d)]
    row = design.agg(*[F.expr(a) for a in aggs]).first()
    grad = np.array([row[f"g{j}"] for j in range(d)], dtype=float)
    hess = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
    return float(row["obj"]), float(row["hinge"]), grad, hess


def fit_svm(df: DataFrame, features: Sequence[str], lambda_: float,
            weight: str | None = None, y: str = "y", max_newton: int = 50,
            widths: Sequence[float] = WIDTHS, tol: float = 1e-13) -> SvmFit:
    design = _prepared(df, features, y, weight)
    n_rows = float(design.agg(F.sum("_mult")).first()[0])
    d = len(features)
    w = np.zeros(d)
    ridge = 0.5 * lambda_

    def evaluate(wv, delta):
        obj, hinge, grad, hess = _pass(design, features, y, wv, delta)
        pen = ridge * float(wv @ wv)
        return (obj / n_rows + pen, hinge / n_rows + pen, grad / n_rows + lambda_ * wv,
                hess / n_rows + lambda_ * np.eye(d))

    with _quiet_planning(design.sparkSession):
        hinge = float("nan")
        for delta in widths:
            obj, hinge, grad, hess = evaluate(w, delta)
            for _ in range(max_newton):
                step = np.linalg.solve(hess, grad)
                # Below the rounding of a sum nothing is left to gain.
                if 0.5 * float(grad @ step) <= 1e-15 * abs(obj):
                    break
                trial = w - step
                sums = evaluate(trial, delta)
                if not sums[0] < obj:
                    trials = [w - t * step for t in STEP_LENGTHS]
                    reached = _objectives(design, features, y, trials, delta) / n_rows \
                        + [ridge * float(v @ v) for v in trials]
                    best = int(np.argmin(reached))
                    if not reached[best] < obj - 1e-15 * abs(obj):
                        break
                    trial = trials[best]
                    sums = evaluate(trial, delta)
                moved = float(np.max(np.abs(trial - w)))
                w, (obj, hinge, grad, hess) = trial, sums
                if moved < tol or float(np.max(np.abs(grad))) < tol:
                    break
    design.unpersist()
    return SvmFit(list(features), w, hinge)
