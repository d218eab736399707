"""Named queries over the small linear design: statistics, fits, scores and metrics.

The design is ``c = 1, genhlth, sleptim1, ageg5yr`` of labelled respondents
whose three answers lie in their code ranges, split train / eval.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.functions.linear import dot, dot_exact, sigmoid
from codesweep.operators import gram as gm
from codesweep.operators import linear as lin
from codesweep.operators import logistic as lg
from codesweep.operators import metrics as mt
from codesweep.operators import pca as pc
from codesweep.operators import positions as ps
from codesweep.operators import svm as sv
from codesweep.plans import base
from codesweep.session import cached
from codesweep.tables import RESP_ID

F4 = base.DESIGN_FEATURES
SCORE_W = {"c": 0.5, "genhlth": 0.1, "sleptim1": 0.01, "ageg5yr": 0.02}
LOGIT_W = {"c": -3.0, "genhlth": 0.3, "sleptim1": -0.05, "ageg5yr": 0.05}
SVM_W = {"c": -1.0, "genhlth": 0.3, "sleptim1": -0.02, "ageg5yr": 0.05}


def weights_table(spark: SparkSession, features: Sequence[str], w, loss: float | None = None,
                  **extra) -> DataFrame:
    """(feature, w[, loss][, extra...]) rows of a fitted weight vector (D rows)."""
    cols = ["feature STRING", "w DOUBLE"]
    rows = []
    for name, value in zip(features, w, strict=True):
        row = [name, float(value)]
        if loss is not None:
            row.append(float(loss))
        row += list(extra.values())
        rows.append(tuple(row))
    if loss is not None:
        cols.append("loss DOUBLE")
    for key, value in extra.items():
        cols.append(f"{key} {'INT' if isinstance(value, int) else 'DOUBLE'}")
    return spark.createDataFrame(rows, ", ".join(cols))


def _train(spark, root):
    return cached(base.small_design(spark, root, ps.TRAIN))


def weighted_gram(spark: SparkSession, root: str) -> DataFrame:
    return gm.gram_table(base.small_design(spark, root, ps.TRAIN), F4, "y", base.WEIGHT)


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    return pc.covariance_table(train, list(base.DESIGN_RANGES))


def mse_loss(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    w = [SCORE_W[f] for f in F4]
    return train.agg(F.count(F.lit(1)).alias("n"), lin.mse_loss_column(F4, w).alias("loss"))


def mse_gradient(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    w = [SCORE_W[f] for f in F4]
    wide = train.agg(*lin.mse_gradient_columns(F4, w))
    return wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                   F.col(f).alias("value")) for f in F4])))


def logistic_loss(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    w = [LOGIT_W[f] for f in F4]
    return train.agg(lg.loss_column(F4, w, "y", base.WEIGHT, reg_mul=0.01).alias("loss"))


def logistic_gradient(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    w = [LOGIT_W[f] for f in F4]
    wide = train.agg(*lg.gradient_columns(F4, w, "y", base.WEIGHT, reg_mul=0.01))
    return wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                   F.col(f).alias("value")) for f in F4])))


def least_squares(spark: SparkSession, root: str) -> DataFrame:
    fit = lin.least_squares(base.small_design(spark, root, ps.TRAIN), F4)
    return weights_table(spark, F4, fit.w, fit.loss)


def ridge_regression(spark: SparkSession, root: str) -> DataFrame:
    fit = lin.ridge_regression(base.small_design(spark, root, ps.TRAIN), F4, 0.01)
    return weights_table(spark, F4, fit.w, fit.loss)


def ridge_classifier(spark: SparkSession, root: str) -> DataFrame:
    fit = lin.ridge_classifier(base.small_design(spark, root, ps.TRAIN), F4, 1.0, base.WEIGHT)
    return weights_table(spark, F4, fit.w, fit.loss)


def linear_gd(spark: SparkSession, root: str) -> DataFrame:
    fit = lin.linear_gd(base.small_design(spark, root, ps.TRAIN), F4, 50, 0.005)
    return weights_table(spark, F4, fit.w, fit.loss)


def linear_minibatch(spark: SparkSession, root: str, batch_size: int = 1024,
                     num_batches: int = 20, gamma: float = 0.005, seed: int = 0) -> DataFrame:
    """SGD on half MSE: one step per contiguous mini-batch of train rows, in random order.

    Whole epochs are run, ``num_batches`` steps or more, so every train row has its part.
    Train rows are numbered 0..M-1 in the split order; batch rows come from a
    broadcast of batch spans joined on position blocks.
    """
    train = base.small_design(spark, root, ps.TRAIN)
    ranked = cached(ps.rank_by_hash(train.drop(ps.POS), RESP_ID, "batches"))
    n = ranked.count()
    starts = ps.epoch_starts(n, batch_size, num_batches, seed)
    fit = lin.linear_minibatch(ps.minibatch_rows(ranked, starts), F4, gamma)
    full = gm.weighted_gram(ranked, F4)
    ranked.unpersist()
    return weights_table(spark, F4, fit.w, lin.half_mse(full, fit.w))


def logistic_gd(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    fit = lg.gradient_descent(train, F4, max_iters=100, gamma=0.05)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def logistic_gd_l2(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    start = np.zeros(len(F4))
    fit = lg.gradient_descent(train, F4, max_iters=100, gamma=0.05, reg_mul=0.01,
                              initial_w=start)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def logistic_weighted_gd(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    fit = lg.gradient_descent(train, F4, max_iters=200, gamma=0.5, reg_mul=0.001,
                              weight=base.WEIGHT)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def logistic_auto_step(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    fit = lg.gradient_descent(train, F4, max_iters=30, weight=base.WEIGHT, line_search=True)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def logistic_minibatch(spark: SparkSession, root: str, batch_size: int = 2048,
                       epochs: int = 3, gamma: float = 0.5, seed: int = 0) -> DataFrame:
    """Class-weighted logistic steps on random contiguous mini-batches, per epoch."""
    train = base.small_design(spark, root, ps.TRAIN)
    ranked = cached(ps.rank_by_hash(train.drop(ps.POS), RESP_ID, "batches"))
    n = ranked.count()
    fit = lg.minibatch_descent(ranked, F4, n, batch_size=batch_size, epochs=epochs,
                               gamma=gamma, weight=base.WEIGHT, seed=seed)
    ranked.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def logistic_classifier(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    fit = lg.newton(train, F4, reg_mul=0.01, weight=base.WEIGHT)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    train = _train(spark, root)
    fit = sv.fit_svm(train, F4, lambda_=0.1, weight=base.WEIGHT)
    train.unpersist()
    return weights_table(spark, F4, fit.w, fit.loss)


def pca_fit(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    model = pc.fit_pca(train, list(base.DESIGN_RANGES), threshold=0.85)
    return model.components_table(spark)


def pca_transform(spark: SparkSession, root: str) -> DataFrame:
    train = base.small_design(spark, root, ps.TRAIN)
    model = pc.fit_pca(train, list(base.DESIGN_RANGES), threshold=0.85)
    scored = base.score_design(spark, root)
    return model.project_long(scored, RESP_ID)


def predict_ridge(spark: SparkSession, root: str) -> DataFrame:
    z = dot_exact(F4, [SCORE_W[f] for f in F4])
    return base.score_design(spark, root).select(
        RESP_ID, z.cast("double").alias("z"), (z > 0.5).cast("int").alias("prediction"))


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    z = dot_exact(F4, [LOGIT_W[f] for f in F4]).cast("double")
    return base.score_design(spark, root).select(RESP_ID, sigmoid(z).alias("probability"))


def predict_logistic(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    z = dot_exact(F4, [LOGIT_W[f] for f in F4]).cast("double")
    return base.score_design(spark, root).select(
        RESP_ID, (sigmoid(z) > threshold).cast("int").alias("prediction"))


def predict_svm(spark: SparkSession, root: str) -> DataFrame:
    z = dot_exact(F4, [SVM_W[f] for f in F4])
    return base.score_design(spark, root).select(RESP_ID, (z > 0).cast("int").alias("prediction"))


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows = base.labelled_split(spark, root, ["genhlth"]).where(F.col("genhlth").isNotNull())
    return rows.select(ps.SPLIT, "y", (F.col("genhlth") >= 4).cast("int").alias("p"))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return mt.accuracy_by(_rule_predictions(spark, root), [ps.SPLIT])


def f1_score(spark: SparkSession, root: str) -> DataFrame:
    return mt.f1_by(_rule_predictions(spark, root), [ps.SPLIT])


def rare_class_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per split: how well the weighted ridge classifier fitted on train finds class 1."""
    design = cached(base.small_design(spark, root))
    fit = lin.ridge_classifier(design.where(F.col(ps.SPLIT) == ps.TRAIN), F4, 1.0, base.WEIGHT)
    scored = design.select(ps.SPLIT, "y", (dot(F4, fit.w) > 0.5).cast("int").alias("p"))
    return mt.f1_by(scored, [ps.SPLIT])
