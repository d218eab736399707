"""Confusion counts and scores of the positive class as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_aggs(y: Column, p: Column, prefix: str = "") -> list[Column]:
    """``n, tp, fp, fn`` of class 1 for labels ``y`` and predictions ``p``."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.count_if((p == 1) & (y == 1)).alias(f"{prefix}tp"),
        F.count_if((p == 1) & (y != 1)).alias(f"{prefix}fp"),
        F.count_if((p != 1) & (y == 1)).alias(f"{prefix}fn"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """``2 tp / (2 tp + fp + fn)``, 0 when nothing is positive."""
    return ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn)


def f1_report(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> list[Column]:
    """precision, recall and f1 columns from confusion count columns."""
    tp_, fp_, fn_ = F.col(tp), F.col(fp), F.col(fn)
    return [precision(tp_, fp_).alias("precision"), recall(tp_, fn_).alias("recall"),
            f1(tp_, fp_, fn_).alias("f1")]
