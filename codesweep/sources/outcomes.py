"""Outcome labels: scan, validation by id and attachment to current respondents.

An id is *usable* when all its outcome rows carry the same label and that label
is -1 or 1.  Validation is one aggregation keyed by ``resp_id``; attaching is a
join of two tables both hash-partitioned on ``resp_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.tables import LABEL, RESP_ID

Y = "y"
REASON = "reason"

# Rejection reasons of attach_labels.
NO_LABEL = "no label"
BAD_LABEL = "bad label"
UNKNOWN_ID = "unknown id"


def scan_labels(spark: SparkSession, path: str) -> DataFrame:
    """Outcome rows as delivered: (resp_id BIGINT, label INT), nothing dropped."""
    raw = spark.read.parquet(path)
    return raw.select(F.col(RESP_ID).cast("bigint").alias(RESP_ID),
                      F.col(LABEL).cast("int").alias(LABEL))


def label_summary(outcomes: DataFrame) -> DataFrame:
    """Per outcome id: its label when usable, else NULL, and ``usable``."""
    summary = outcomes.groupBy(RESP_ID).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(LABEL).alias("_n_label"),
        F.min(LABEL).alias("_lo"),
        F.max(LABEL).alias("_hi"),
    )
    usable = ((F.col("_n") == F.col("_n_label")) & (F.col("_lo") == F.col("_hi"))
              & F.col("_lo").isin(-1, 1))
    return summary.select(RESP_ID, F.when(usable, F.col("_lo")).alias(LABEL),
                          usable.alias("usable"))


def to_01(label: str = LABEL) -> F.Column:
    """Labels -1/1 as 0/1: ``floor((label + 1) / 2)``."""
    return F.floor((F.col(label) + 1) / 2).cast("int")


def to_pm1(p: str) -> F.Column:
    """Predictions 0/1 as -1/1: ``2 p - 1``."""
    return (F.lit(2) * F.col(p) - 1).cast("int")


def attach_labels(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current respondents with a usable label, as (resp_id, label, y, answers...)."""
    usable = (label_summary(outcomes).where("usable")
              .select(RESP_ID, F.col(LABEL).cast("int").alias(LABEL), to_01().alias(Y)))
    return usable.join(current, RESP_ID, "inner")


def label_rejects(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ids that cannot be used for fitting, with the reason."""
    ids = current.select(RESP_ID, F.lit(True).alias("_current"))
    joined = ids.join(label_summary(outcomes), RESP_ID, "full_outer")
    reason = (F.when(F.col("_current").isNull(), F.lit(UNKNOWN_ID))
              .when(F.col("usable").isNull(), F.lit(NO_LABEL))
              .when(~F.col("usable"), F.lit(BAD_LABEL)))
    return joined.select(RESP_ID, reason.alias(REASON)).where(F.col(REASON).isNotNull())
