"""Expressions for linear scores, link functions and losses.

Weights arrive as Python floats and become literals, so every pass over the
rows stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clip applied to scores before the logistic link, as in the model family.
LOGIT_CLIP = 50.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(features: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """``x . w`` as a balanced sum of products (shallow expression trees)."""
    terms = [col(c) * F.lit(float(w)) for c, w in zip(features, weights, strict=True)]
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def sigmoid(z: Column, clip: float | None = LOGIT_CLIP) -> Column:
    """``1 / (1 + exp(-z))``, with ``z`` clipped to ``[-clip, clip]`` when given."""
    if clip is not None:
        z = F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log1p_exp(z: Column) -> Column:
    """Numerically stable ``log(1 + exp(z))``."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def log_loss_term(z: Column, y: Column) -> Column:
    """Per-row logistic loss ``log(1 + e^z) - y z`` for labels in {0, 1}."""
    return log1p_exp(z) - y * z


def dot_exact(features: Sequence[Column | str], weights: Sequence[float],
              precision: int = 38, scale: int = 12) -> Column:
    """``x . w`` in DECIMAL arithmetic, exact for coded answers and decimal weights.

    Used where a strict threshold decides: a score that is exactly on the
    threshold must not be tipped either way by binary rounding.
    """
    from decimal import Decimal

    dtype = f"decimal({precision - 10},{scale})"
    terms = [col(c).cast(dtype) * F.lit(Decimal(repr(float(w))))
             for c, w in zip(features, weights, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def weighted_sum(features: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column and ``weights``."""
    terms = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
