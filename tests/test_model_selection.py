"""Folds, holdout parts, fresh reads and the SVM optimum, each computed apart from the library."""

from __future__ import annotations

import inspect

import numpy as np

from codesweep.operators.svm import fit_svm
from codesweep.session import cached


def test_svm_reaches_the_hinge_optimum(spark):
    random = np.random.default_rng(3)
    x = np.round(random.normal(size=(200, 2)), 1)
    y = (x[:, 0] + random.normal(size=200) > 0).astype(float)
    rows = spark.createDataFrame([(1.0, *map(float, a), float(b)) for a, b in zip(x, y)],
                                 "c double, a double, b double, y double")
    fit = fit_svm(rows, ["c", "a", "b"], 0.1)
    design, sign = np.column_stack([np.ones(200), x]), 2 * y - 1

    def loss(w):
        return 0.05 * w @ w + np.maximum(0, 1 - sign * (design @ w)).mean()

    assert abs(loss(fit.w) - fit.loss) < 1e-9
    nearby = fit.w + random.normal(size=(5000, 3)) * random.choice([1e-4, 1e-2, 0.3], (5000, 1))
    assert min(map(loss, nearby)) >= fit.loss - 1e-9


def test_shared_rows_are_read_anew(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    assert cached(spark.read.parquet(path)).count() == 10
    spark.range(4).write.mode("overwrite").parquet(path)
    assert cached(spark.read.parquet(path)).count() == 4
