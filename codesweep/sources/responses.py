"""Respondent answer sheets: typed scans and the current sheet per respondent.

A respondent may send its sheet several times: exact repeats, and corrected
resends that arrive later.  The *current* sheet is the one with the latest
arrival time.  When two different sheets share that latest time the
respondent is in conflict: it is left out and its sheets are quarantined.

The current sheets come from one aggregation keyed by respondent.  Raw sheets
are dealt by ``resp_id`` first, so each crosses the network once and is sorted
once; partial results would hold two sheets per respondent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.functions.sqltext import quote as q
from codesweep.tables import RECEIVED_AT, RESP_ID, answer_columns

_LATEST_HI = "_latest_hi"
_LATEST_LO = "_latest_lo"
CONFLICT = "_conflict"


def null_nan(column: str) -> Column:
    """The column with NaN read as NULL (missing)."""
    return F.nanvl(F.col(column), F.lit(None).cast("double")).alias(column)


def typed_answers(raw: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """Id, answers as DOUBLE with NaN turned into NULL, and optionally the arrival time.

    Built as one SQL projection: plans over wide tables stay cheap to construct.
    """
    answers = answer_columns(raw)
    cols = [f"CAST({q(RESP_ID)} AS BIGINT) AS {q(RESP_ID)}"]
    cols += [f"nanvl(TRY_CAST({q(c)} AS DOUBLE), CAST(NULL AS DOUBLE)) AS {q(c)}" for c in answers]
    if keep_arrival:
        cols.append(q(RECEIVED_AT))
    return raw.selectExpr(*cols)


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """Every raw sheet as (resp_id, answers...), repeats kept, NaN as NULL."""
    return typed_answers(spark.read.parquet(path), keep_arrival=False)


def latest_sheets(typed: DataFrame, dealt_by: str = RESP_ID) -> DataFrame:
    """One row per respondent: its latest sheet, arrival time and a conflict flag.

    Sheets are dealt over tasks by ``dealt_by``, a column that depends on the id alone.

    For each id, the maximum of ``(received_at, answers)`` is the largest sheet
    at the latest time and the minimum of ``(-received_at, answers)`` the
    smallest one; the id is in conflict exactly when they differ.
    """
    answers = [c for c in answer_columns(typed) if c != dealt_by]
    sheet = "struct(" + ", ".join(q(c) for c in answers) + ")"
    micros = f"unix_micros({q(RECEIVED_AT)})"
    keys = list(dict.fromkeys([dealt_by, RESP_ID]))
    grouped = typed.repartition(dealt_by).groupBy(*keys).agg(
        F.expr(f"max(struct({micros} AS t, {sheet} AS s))").alias(_LATEST_HI),
        F.expr(f"min(struct(-{micros} AS t, {sheet} AS s))").alias(_LATEST_LO),
    )
    return grouped.selectExpr(
        *map(q, keys),
        *[f"{_LATEST_HI}.s.{q(c)} AS {q(c)}" for c in answers],
        f"timestamp_micros({_LATEST_HI}.t) AS {q(RECEIVED_AT)}",
        f"NOT ({_LATEST_HI}.s <=> {_LATEST_LO}.s) AS {CONFLICT}",
    )


def current_sheets(raw: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """The current sheet of every respondent not in conflict."""
    latest = latest_sheets(typed_answers(raw)).where(~F.col(CONFLICT)).drop(CONFLICT)
    return latest if keep_arrival else latest.drop(RECEIVED_AT)


def conflicting_sheets(raw: DataFrame) -> DataFrame:
    """The distinct latest sheets of respondents in conflict (the quarantine)."""
    typed = typed_answers(raw)
    conflicts = (latest_sheets(typed).where(F.col(CONFLICT))
                 .select(RESP_ID, F.col(RECEIVED_AT).alias("_t")))
    return (typed.join(conflicts, (typed[RESP_ID] == conflicts[RESP_ID])
                       & (typed[RECEIVED_AT] == conflicts["_t"]), "left_semi")
            .dropDuplicates())


def read_current(spark: SparkSession, path: str, keep_arrival: bool = False) -> DataFrame:
    """Current sheets of the respondent table stored at ``path``."""
    return current_sheets(spark.read.parquet(path), keep_arrival=keep_arrival)
