"""SQL expression text for per-step aggregates of iterative fits.

An iterative fit issues one small job per update.  Building those aggregates
as SQL text costs one call per expression instead of one per operator, which
keeps the driver-side cost of an update far below the cost of its pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def num(value: float) -> str:
    """A DOUBLE literal that round-trips ``value`` exactly."""
    v = float(value)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def dot(features: Sequence[str], weights: Sequence[float]) -> str:
    """``x . w`` as SQL text."""
    terms = [f"{quote(c)} * {num(w)}" for c, w in zip(features, weights, strict=True)]
    return "(" + (" + ".join(terms) if terms else "0D") + ")"


def sigmoid(z: str, clip: float | None = 50.0) -> str:
    if clip is not None:
        z = f"greatest(least({z}, {num(clip)}), {num(-clip)})"
    return f"(1D / (1D + exp(-({z}))))"


def log1p_exp(z: str) -> str:
    return f"(greatest({z}, 0D) + log1p(exp(-abs({z}))))"
