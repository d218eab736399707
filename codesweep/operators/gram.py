"""Weighted cross-product sums ``X'WX``, ``X'Wy`` and friends in one pass.

Squared-error models only need these sufficient statistics, so a whole fit
(or a whole grid of fits) costs one aggregation whose result is ``O(D^2)``
numbers, whatever the row count.

Narrow designs use plain ``sum`` aggregates (JVM, code-generated, combined
map-side).  Wide designs pack the features into an array and let each
partition reduce its rows to a partial matrix with NumPy (Arrow batches);
the partials are then summed by a shuffle of ``partitions x D^2`` numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many features the per-partition NumPy path is used.
EXPRESSION_LIMIT = 16


@dataclass
class Gram:
    """Sufficient statistics of a weighted squared-error fit."""

    features: list[str]
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    sum_w: float
    n: int

    def __add__(self, other: Gram) -> Gram:
        return Gram(self.features, self.xtx + other.xtx, self.xty + other.xty,
                    self.yty + other.yty, self.sum_w + other.sum_w, self.n + other.n)

    def __sub__(self, other: Gram) -> Gram:
        return Gram(self.features, self.xtx - other.xtx, self.xty - other.xty,
                    self.yty - other.yty, self.sum_w - other.sum_w, self.n - other.n)

    def scaled(self, factor: float) -> Gram:
        return Gram(self.features, self.xtx * factor, self.xty * factor, self.yty * factor,
                    self.sum_w * factor, self.n)

    @staticmethod
    def zero(features: Sequence[str]) -> Gram:
        d = len(features)
        return Gram(list(features), np.zeros((d, d)), np.zeros(d), 0.0, 0.0, 0)


def _w(weight: str | None):
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def _expression_grams(df: DataFrame, features: Sequence[str], y: str | None,
                      weight: str | None, groups: Sequence[str]) -> dict:
    d = len(features)
    w = _w(weight)
    x = [F.col(c).cast("double") for c in features]
    yc = F.col(y).cast("double") if y else F.lit(0.0)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(w * x[i] * x[j]).alias(f"g_{i}_{j}"))
    aggs += [F.sum(w * x[i] * yc).alias(f"b_{i}") for i in range(d)]
    aggs += [F.sum(w * yc * yc).alias("yy"), F.sum(w).alias("sw"), F.count(F.lit(1)).alias("n")]
    rows = (df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)).collect()
    out = {}
    for row in rows:
        key = tuple(row[g] for g in groups)
        xtx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                xtx[i, j] = xtx[j, i] = row[f"g_{i}_{j}"] or 0.0
        xty = np.array([row[f"b_{i}"] or 0.0 for i in range(d)])
        out[key] = Gram(list(features), xtx, xty, row["yy"] or 0.0, row["sw"] or 0.0, row["n"])
    return out


def _arrow_grams(df: DataFrame, features: Sequence[str], y: str | None, weight: str | None,
                 groups: Sequence[str]) -> dict:
    d = len(features)
    packed = df.select(
        *[F.col(g) for g in groups],
        _w(weight).alias("_w"),
        (F.col(y).cast("double") if y else F.lit(0.0)).alias("_y"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("_x"),
    )
    group_names = list(groups)
    width = d * d + d + 3

    def partials(batches):
        import numpy as np_
        import pandas as pd_
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = (pdf[group_names].itertuples(index=False, name=None)
                    if group_names else [()] * len(pdf))
            pdf = pdf.assign(_k=list(keys))
            for key, part in pdf.groupby("_k", sort=False):
                xm = np_.stack(part["_x"].to_numpy()).astype(float)
                wv = part["_w"].to_numpy(dtype=float)
                yv = part["_y"].to_numpy(dtype=float)
                xw = xm * wv[:, None]
                vec = np_.concatenate([(xw.T @ xm).ravel(), xw.T @ yv,
                                       [float(wv @ (yv * yv)), float(wv.sum()), float(len(wv))]])
                acc[key] = acc.get(key, 0) + vec
        for key, vec in acc.items():
            frame = {g: [key[i]] * width for i, g in enumerate(group_names)}
            frame["_k"] = np_.arange(width, dtype=np_.int32)
            frame["_v"] = vec
            yield pd_.DataFrame(frame)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema.fields
                        if f.name in group_names] + ["_k int", "_v double"])
    summed = (packed.mapInPandas(partials, schema)
              .groupBy(*group_names, "_k").agg(F.sum("_v").alias("_v")).collect())
    vectors: dict = {}
    for row in summed:
        key = tuple(row[g] for g in group_names)
        vectors.setdefault(key, np.zeros(width))[row["_k"]] = row["_v"]
    out = {}
    for key, vec in vectors.items():
        out[key] = Gram(list(features), vec[: d * d].reshape(d, d), vec[d * d: d * d + d],
                        float(vec[-3]), float(vec[-2]), int(round(vec[-1])))
    return out


def grouped_grams(df: DataFrame, features: Sequence[str], y: str | None = "y",
                  weight: str | None = None, groups: Sequence[str] = ()) -> dict:
    """``{group key tuple: Gram}`` for every group present (one pass)."""
    if len(features) <= EXPRESSION_LIMIT:
        return _expression_grams(df, features, y, weight, groups)
    return _arrow_grams(df, features, y, weight, groups)


def weighted_gram(df: DataFrame, features: Sequence[str], y: str | None = "y",
                  weight: str | None = None) -> Gram:
    """The Gram statistics of all rows (zero when there are none)."""
    grams = grouped_grams(df, features, y, weight)
    return grams.get((), Gram.zero(features))


def gram_table(df: DataFrame, features: Sequence[str], y: str = "y",
               weight: str | None = None) -> DataFrame:
    """``X'WX`` and ``X'Wy`` as rows (row_feature, col_feature, value), lazily.

    One aggregation produces a single wide row that is unpivoted in Spark.
    """
    w = _w(weight)
    cells = []
    for r in features:
        for c in [*features, y]:
            cells.append((r, c, F.sum(w * F.col(r).cast("double") * F.col(c).cast("double"))))
    aggs = [expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(cells)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(r).alias("row_feature"), F.lit(c).alias("col_feature"),
                                 F.col(f"v{i}").alias("value"))
                        for i, (r, c, _) in enumerate(cells)])
    return wide.select(F.inline(entries))
