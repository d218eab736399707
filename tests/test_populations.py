"""Distance of two populations against a direct count."""

from __future__ import annotations

import os

import pytest

from codesweep.plans import populations


def test_compare_small_populations(spark):
    schema = "a double, b double, c double"
    train = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, 1.0), (2.0, None, None),
                                   (None, None, 3.0)], schema)
    score = spark.createDataFrame([(2.0, 5.0, 8.0), (3.0, None, 9.0)], schema)
    got = {r.var_name: tuple(r)[1:] for r in
           populations.compare(train, score, ["a", "b", "c"]).collect()}
    assert got["a"] == (0.25, 0.0, 1, pytest.approx(0.5))
    assert got["b"] == (1.0, 0.5, 1, None)
    assert got["c"] == (0.25, 0.0, 2, pytest.approx(1.0))


def test_every_question_is_compared(spark, data_dir):
    rows = populations.compare_populations(spark, os.path.join(data_dir, "odd")).collect()
    assert len({r.var_name for r in rows}) == len(rows) == 45
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in rows)
