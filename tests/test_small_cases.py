"""Worked small cases for recoding, statistics, splits and models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from codesweep.operators import cleaning as cl
from codesweep.operators import gram as gm
from codesweep.operators import linear as lin
from codesweep.operators import positions as ps
from codesweep.operators import recode as rc
from codesweep.sources.roles import ColumnSpec

X3 = [(1.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1.0, 2.0, 1.0)]


@pytest.fixture()
def xy(spark):
    return spark.createDataFrame(X3, "c double, x double, y double")


def test_classify_codebook(spark):
    book = spark.createDataFrame(
        [("a", "1", " Never "), ("a", "2", "Never/Refused"), ("a", "3", "Don't know/Refused"),
         ("a", "4", "refused"), ("a", "1 - 30", "Refused"), ("a", "5", "DON’T KNOW"),
         ("a", "6", "\tNone\xa0"), ("a", "6", "Refused"), ("a", "6", "Refused")],
        "var_name string, code string, description string")
    rules = {(r.var_name, r.code): r.action for r in rc.classify_codebook(book).collect()}
    assert rules == {("a", 1.0): "zero", ("a", 2.0): "zero", ("a", 3.0): "missing",
                     ("a", 6.0): "zero"}
    rejects = rc.rule_rejects(book).collect()
    assert [(r.code, r.action) for r in rejects] == [("1 - 30", "missing")]


def test_recode_binary_and_rules(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (0.0,), (7.0,), (None,)], "b double")
    assert [r.b for r in rc.recode_binary(df, ["b"]).collect()] == [0.0, 1.0, None, None, None]
    rules = {"b": {"zero": [7.0], "missing": [0.0]}}
    out = [r.b for r in rc.apply_survey_rules(df, rules, []).collect()]
    assert out == [1.0, 2.0, None, 0.0, None]
    both = [r.b for r in rc.apply_survey_rules(df, {"b": {"zero": [2.0], "missing": []}},
                                               ["b"]).collect()]
    assert both == [0.0, None, None, None, None]


def test_statistics_and_cleaning(spark):
    df = spark.createDataFrame([(1.0, 3.0, 1.0), (2.0, 3.0, 2.0), (3.0, 1.0, 2.0),
                                (None, 1.0, None), (None, 2.0, None), (None, None, None)],
                               "n double, m double, k double")
    spec = ColumnSpec(numerical=["n"], categorical=["m", "k"], binary=[],
                      position={"n": 0, "m": 1, "k": 2})
    stats = cl.fit_clean_stats(df, spec)
    assert stats.mean["n"] == pytest.approx(2.0)
    assert stats.std["n"] == pytest.approx(0.816497, abs=1e-6)
    assert stats.mode["m"] == 1.0
    assert stats.levels["k"] == [1.0, 2.0]
    probe = spark.createDataFrame([(1.0, None, 1.0), (None, 5.0, None), (3.0, 1.0, 5.0)],
                                  "n double, m double, k double")
    wide = cl.transform(probe, stats).collect()
    assert [round(r.n, 6) for r in wide] == [-1.224745, 0.0, 1.224745]
    assert [(r.k_1, r.k_2) for r in wide] == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    assert cl.level_name(1.5) == "1p5" and cl.level_name(3.0) == "3"


def test_split_sizes(spark):
    df = spark.range(15).withColumnRenamed("id", "k")
    split = ps.train_eval_split(df, "k", 0.1).groupBy("split").count().collect()
    assert dict((r.split, r["count"]) for r in split) == {"train": 13, "eval": 2}
    hold = ps.holdout_split(df, "k", 0.1).groupBy("role").count().collect()
    assert dict((r.role, r["count"]) for r in hold) == {"fit": 14, "validation": 1}
    pos = sorted(r.pos for r in ps.rank_by_hash(df.repartition(5), "k", "x").collect())
    assert pos == list(range(15))


def test_head_is_found_without_numbering_rows(spark):
    rows = spark.range(1000).withColumnRenamed("id", "resp_id")
    for frac in (0.0, 0.001, 0.37, 0.9, 1.0):
        numbered = ps.cut_by_rank(rows, "resp_id", "eval", frac, "head", "tail").where("split = 'head'")
        found = rows.where(ps.is_in_head(rows, "resp_id", "eval", frac))
        assert {r.resp_id for r in numbered.collect()} == {r.resp_id for r in found.collect()}


def test_long_features_equal_the_wide_ones(spark):
    rows = spark.createDataFrame([(1, 2.0, 1.0, 0.0), (2, None, 3.5, None), (3, 4.0, None, 1.0)],
                                 "resp_id long, bmi5 double, region double, sex double")
    spec = ColumnSpec(["bmi5"], ["region", "sex"], ["sex"], [], {"bmi5": 0, "region": 1, "sex": 2})
    stats = cl.fit_clean_stats(rows.where("resp_id < 3"), spec)
    wide = cl.transform(rows, stats, ["resp_id"])
    want = cl.to_long(wide, ["resp_id"], wide.columns[1:], with_index=True)
    found = cl.long_features(rows, stats, ["resp_id"])
    assert found.columns == want.columns
    assert sorted(found.collect()) == sorted(want.collect())
    # No projection lists every feature of a row.
    assert "region_3p5" not in cl.long_features(rows, stats, ["resp_id"], ["bmi5"]).toPandas()["feature"].tolist()


def test_epochs_cover_every_row():
    starts = ps.epoch_starts(50_000, 1024, 20)
    assert sorted(b for b, _, _ in starts) == list(range(49))
    assert sorted(r for _, s, n in starts for r in range(s, s + n)) == list(range(50_000))
    short = ps.epoch_starts(10, 4, 7)
    assert sorted(b for b, _, _ in short) == list(range(9))
    assert sorted(r for _, s, n in short for r in range(s, s + n)) == sorted([*range(10)] * 3)
    assert ps.epoch_starts(0, 4, 7) == []


def test_minibatch_starts():
    starts = [s for _, s, _ in ps.minibatch_starts(45, 7, 9)]
    assert starts == [0, 7, 14, 21, 28, 35, 0, 7, 14]


def test_least_squares_and_ridge(spark, xy):
    ls = lin.least_squares(xy, ["c", "x"])
    assert ls.w == pytest.approx([1 / 6, 1 / 2])
    assert ls.loss == pytest.approx(1 / 36)
    ridge = lin.ridge_regression(xy, ["c", "x"], 1 / 6)
    assert ridge.w == pytest.approx([0.2, 0.4])
    assert ridge.loss == pytest.approx(1 / 30)
    weighted = lin.ridge_classifier(xy, ["c", "x"], 1.0)
    assert weighted.w == pytest.approx([0.2, 0.4])
    gd = lin.linear_gd(xy, ["c", "x"], 1, 0.1)
    assert gd.w == pytest.approx([1 / 15, 0.1])


def test_gram_paths_agree(spark):
    rows = [(float(i % 3), float(i % 5), float(i % 2), float(1 + i % 4)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, y double, w double")
    small = gm._expression_grams(df, ["a", "b"], "y", "w", [])[()]
    wide = gm._arrow_grams(df, ["a", "b"], "y", "w", [])[()]
    assert np.allclose(small.xtx, wide.xtx) and np.allclose(small.xty, wide.xty)
    assert small.n == wide.n == 40


def _hinge_objective(x, y, om, w, lam):
    margin = (2 * y - 1) * (x @ w)
    return 0.5 * lam * float(w @ w) + float(om @ np.maximum(0.0, 1.0 - margin)) / len(y)


def test_svm_reaches_hinge_optimum(spark):
    from codesweep.operators import svm

    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(300), rng.integers(1, 6, 300), rng.integers(1, 25, 300)])
    y = (rng.random(300) < 0.2 + 0.05 * x[:, 1]).astype(float)
    om = np.where(y == 1, 4.0, 1.0)
    df = spark.createDataFrame([(*map(float, r), float(t), float(o)) for r, t, o in zip(x, y, om)],
                               "c double, a double, b double, y double, om double")
    fit = svm.fit_svm(df, ["c", "a", "b"], lambda_=0.1, weight="om")
    best = _hinge_objective(x, y, om, fit.w, 0.1)
    assert fit.loss == pytest.approx(best, rel=1e-9)
    for _ in range(200):
        step = rng.normal(size=3) * 1e-3
        assert _hinge_objective(x, y, om, fit.w + step, 0.1) >= best - 1e-9


def test_statistics_take_one_pass_over_the_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    cells = [(1.0, 3.0), (2.0, -0.0), (None, 0.0), (6.0, None), (3.0, 2.0)]
    rows = spark.createDataFrame(cells, "size double, kind double").repartition(3).mapInArrow(
        counted, "size double, kind double")
    stats = cl.fit_clean_stats(rows, ColumnSpec(["size"], ["kind"], position={"size": 0, "kind": 1}))
    assert read.value == len(cells)
    assert (stats.n_train, stats.present) == (5, {"size": 4, "kind": 4})
    assert stats.mean["size"] == 3.0 and stats.std["size"] == pytest.approx(3.5 ** 0.5)
    assert (stats.mode["kind"], stats.mode_count["kind"], stats.levels["kind"]) == (0.0, 2, [0.0, 2.0, 3.0])


def test_folds_are_dealt_without_numbering_wide_rows(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id AS resp_id", "id * 2 AS answer", "id % 4 > 0 AS train")
    want = dict(ps.folds_round_robin(rows.where("train"), "resp_id").select("resp_id", "fold").collect())
    ranked, rank = [], ps.rank_by_hash
    monkeypatch.setattr(ps, "rank_by_hash", lambda df, *args: ranked.append(df.columns) or rank(df, *args))
    dealt = ps.with_folds(rows, F.col("train"), "resp_id").collect()
    assert ranked == [["resp_id"]]
    assert {r["resp_id"]: (r["answer"], r["fold"]) for r in dealt} == {i: (2 * i, want.get(i)) for i in range(60)}


def test_feature_blocks_share_one_reading_of_the_sheets(spark, tmp_path, monkeypatch):
    from codesweep.plans import base, cleaning

    # Made up for the test: 40 labelled respondents and 5 to score.
    sheets = "cast({} AS double) AS a, cast(id % 3 AS double) AS b, cast(id * 7 % 11 AS double) AS c, " \
             "cast(id * 5 % 13 AS double) AS d, timestamp'2020-01-01' AS received_at"
    tables = {
        "responses": spark.range(40).selectExpr("id AS resp_id", *sheets.format("id").split(", ")),
        "score_requests": spark.range(100, 105).selectExpr("id AS resp_id", *sheets.format("id").split(", ")),
        "outcomes": spark.range(40).selectExpr("id AS resp_id", "cast(id % 2 * 2 - 1 AS int) AS label"),
        "codebook": spark.createDataFrame([("a", "9", "Refused")], "var_name string, code string, description string"),
        "column_roles": spark.createDataFrame(
            [("a", "numerical", False, True, 0), ("b", "categorical", False, True, 1)],
            "var_name string, role string, is_binary boolean, in_selected boolean, position int")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    readings = []
    read = base.current_responses
    monkeypatch.setattr(base, "current_responses", lambda *a, **k: readings.append(1) or read(*a, **k))
    rows = cleaning.concat_feature_blocks(spark, str(tmp_path))
    counts = dict(rows.groupBy("feature").count().collect())
    assert len(readings) == 1
    assert {"a", "b_0", "b_1", "b_2", "pca_0"} <= set(counts) and set(counts.values()) == {45}
