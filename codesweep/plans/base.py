"""Building blocks shared by the named queries: labelled rows, splits, the small design.

Every query takes the folder holding the tables and builds its plan from the
raw tables, so its work grows with them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.operators import positions
from codesweep.sources import outcomes as oc
from codesweep.sources import responses as rs
from codesweep.tables import (OUTCOMES, RESP_ID, RESPONSES, SCORE_REQUESTS, read_table,
                              table_path)

# The small linear design used by the model queries: a constant and three
# coded answers, each kept only inside its valid code range.
DESIGN_RANGES = {"genhlth": (1.0, 5.0), "sleptim1": (1.0, 24.0), "ageg5yr": (1.0, 13.0)}
CONST = "c"
DESIGN_FEATURES = [CONST, *DESIGN_RANGES]
POS_WEIGHT = 4.0
WEIGHT = "weight"


def current_responses(spark: SparkSession, root: str, keep_arrival: bool = False) -> DataFrame:
    return rs.read_current(spark, table_path(root, RESPONSES), keep_arrival)


def current_score_requests(spark: SparkSession, root: str,
                           keep_arrival: bool = False) -> DataFrame:
    return rs.read_current(spark, table_path(root, SCORE_REQUESTS), keep_arrival)


def outcome_rows(spark: SparkSession, root: str) -> DataFrame:
    return oc.scan_labels(spark, table_path(root, OUTCOMES))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Current respondents with a usable label: (resp_id, label, y, answers...)."""
    return oc.attach_labels(current_responses(spark, root), outcome_rows(spark, root))


def labelled_split(spark: SparkSession, root: str, answers: Iterable[str] | None = None,
                   eval_frac: float = 0.1, seed: int = 0) -> DataFrame:
    """Labelled respondents with ``pos`` and ``split`` (train / eval).

    Ranking stores the rows, so name the ``answers`` that are needed; default all.
    """
    rows = labelled(spark, root)
    if answers is not None:
        rows = rows.select(RESP_ID, "y", *answers)
    return positions.train_eval_split(rows, RESP_ID, eval_frac, seed)


def split_of(labelled_rows: DataFrame, eval_frac: float = 0.1, seed: int = 0) -> Column:
    """The split (train / eval) of each row, as in ``labelled_split``; store the rows first."""
    train = positions.is_in_head(labelled_rows, RESP_ID, "eval", 1.0 - eval_frac, seed)
    return F.when(train, positions.TRAIN).otherwise(positions.EVAL)


def train_rows(spark: SparkSession, root: str, answers: Iterable[str] | None = None) -> DataFrame:
    """Train rows of the split, with ``pos`` 0..M-1."""
    return labelled_split(spark, root, answers).where(F.col(positions.SPLIT) == positions.TRAIN)


def in_design_ranges(df: DataFrame) -> DataFrame:
    cond = None
    for name, (lo, hi) in DESIGN_RANGES.items():
        c = F.col(name).between(lo, hi)
        cond = c if cond is None else cond & c
    return df.where(cond)


def class_weight(y: str = "y", pos_weight: float = POS_WEIGHT, neg_weight: float = 1.0):
    return F.when(F.col(y) == 1, F.lit(float(pos_weight))).otherwise(F.lit(float(neg_weight)))


def design_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(RESP_ID, *extra, F.lit(1.0).alias(CONST), *DESIGN_RANGES)


def design_of(rows: DataFrame, *extra: str) -> DataFrame:
    """(resp_id, *extra, y, weight, c, genhlth, sleptim1, ageg5yr) of the labelled ``rows``
    whose three answers lie in their code ranges."""
    return in_design_ranges(rows).select(RESP_ID, *extra, "y", class_weight().alias(WEIGHT),
                                         F.lit(1.0).alias(CONST), *DESIGN_RANGES)


def small_design(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """``design_of`` the labelled respondents, with ``split`` and ``pos``; optionally one split."""
    rows = labelled_split(spark, root, DESIGN_RANGES)
    if split is not None:
        rows = rows.where(F.col(positions.SPLIT) == split)
    return design_of(rows, positions.SPLIT, positions.POS)


def score_design(spark: SparkSession, root: str) -> DataFrame:
    """Current score requests inside the design ranges, with the design columns."""
    return design_columns(in_design_ranges(current_score_requests(spark, root)))
