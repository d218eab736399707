"""Codebook-driven recoding of answers.

A codebook row describes one code of one question.  Descriptions decide what
a code means for modelling:

- **zero**: the stripped description starts with one of ``ZERO_PREFIXES``
  ("None", "Not at any time", "Never"): the code stands for an amount of 0;
- **missing**: otherwise, when it contains one of ``MISSING_MARKERS``
  ("Refused", "Don't know"): the code stands for no answer.

Matching is case-sensitive.  Zero wins when one (question, code) has both.
The rules are a small dimension table (one row per coded answer of the
questionnaire), so they are collected and inlined as ``CASE`` expressions:
recoding the whole respondent table is then a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesweep.functions.sqltext import num, quote

# Description prefixes that mean "the amount is zero".
ZERO_PREFIXES = ("None", "Not at any time", "Never")
# Description fragments that mean "no usable answer".
MISSING_MARKERS = ("Refused", "Don't know")

ZERO = "zero"
MISSING = "missing"
# Upper bound on collected rules; a codebook is per question and code, never per respondent.
MAX_RULES = 1_000_000

_STRIP = r"(?U)\A\s+|\s+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def stripped(col: Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(col, _STRIP, "")


def description_action(description: Column) -> Column:
    """'zero', 'missing' or NULL for a codebook description."""
    text = stripped(description)
    is_zero = None
    for prefix in ZERO_PREFIXES:
        c = text.startswith(prefix)
        is_zero = c if is_zero is None else is_zero | c
    is_missing = None
    for marker in MISSING_MARKERS:
        c = text.contains(marker)
        is_missing = c if is_missing is None else is_missing | c
    return F.when(is_zero, F.lit(ZERO)).when(is_missing, F.lit(MISSING))


def _actions(codebook: DataFrame) -> DataFrame:
    distinct = codebook.select("var_name", "code", "description").dropDuplicates()
    return (distinct.select("var_name", "code", description_action(F.col("description"))
                            .alias("action"))
            .where(F.col("action").isNotNull()))


def classify_codebook(codebook: DataFrame) -> DataFrame:
    """Rules (var_name, code DOUBLE, action) for integer codes; zero wins."""
    acts = _actions(codebook)
    code_text = stripped(F.col("code"))
    ints = acts.where(code_text.rlike(_INTEGER))
    return (ints.groupBy("var_name", code_text.cast("double").alias("code"))
            .agg(F.when(F.max((F.col("action") == ZERO).cast("int")) == 1, F.lit(ZERO))
                 .otherwise(F.lit(MISSING)).alias("action")))


def rule_rejects(codebook: DataFrame) -> DataFrame:
    """Codebook rows that carry a rule but whose code is not an integer text."""
    acts = _actions(codebook)
    return acts.where(~stripped(F.col("code")).rlike(_INTEGER))


def collect_rules(rules: DataFrame, columns: Iterable[str]) -> dict[str, dict[str, list[float]]]:
    """``{column: {"zero": [...], "missing": [...]}}`` for the given columns."""
    wanted = list(columns)
    rows = rules.where(F.col("var_name").isin(wanted)).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError("codebook has more rules than a questionnaire can carry")
    out: dict[str, dict[str, list[float]]] = {}
    for r in rows:
        out.setdefault(r["var_name"], {ZERO: [], MISSING: []})[r["action"]].append(r["code"])
    for spec in out.values():
        spec[ZERO].sort()
        spec[MISSING].sort()
    return out


def _in(col: str, values: Sequence[float]) -> str:
    return f"{col} IN ({', '.join(num(v) for v in values)})"


def recode_sql(name: str, zero: Sequence[float], missing: Sequence[float]) -> str:
    """Zero codes to 0, missing codes to NULL, other values unchanged (SQL text).

    Both tests look at the original value, so a 0 made from a zero code is
    never turned into NULL by a missing rule for code 0.
    """
    c = quote(name)
    branches = []
    if zero:
        branches.append(f"WHEN {_in(c, zero)} THEN 0D")
    if missing:
        branches.append(f"WHEN {_in(c, missing)} THEN CAST(NULL AS DOUBLE)")
    if not branches:
        return c
    return f"CASE {' '.join(branches)} ELSE {c} END"


def binary_sql(inner: str) -> str:
    """1 -> 0, 2 -> 1, anything else (0 included) -> NULL (SQL text)."""
    return f"CASE WHEN ({inner}) IN (1D, 2D) THEN ({inner}) - 1D END"


def recode_column(name: str, zero: Sequence[float], missing: Sequence[float]) -> Column:
    return F.expr(recode_sql(name, zero, missing)).alias(name)


def recode_binary_column(name: str) -> Column:
    return F.expr(binary_sql(quote(name))).alias(name)


def _project(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(*[f"{exprs[c]} AS {quote(c)}" if c in exprs else quote(c)
                           for c in df.columns])


def recode_by_codebook(df: DataFrame, rules: dict[str, dict[str, list[float]]]) -> DataFrame:
    """Apply collected codebook rules to every column that has some; others pass."""
    return _project(df, {c: recode_sql(c, r[ZERO], r[MISSING]) for c, r in rules.items()
                         if c in df.columns})


def recode_binary(df: DataFrame, binary: Iterable[str]) -> DataFrame:
    return _project(df, {c: binary_sql(quote(c)) for c in binary if c in df.columns})


def apply_survey_rules(df: DataFrame, rules: dict[str, dict[str, list[float]]],
                       binary: Iterable[str], skip: bool = False) -> DataFrame:
    """Codebook recoding, then binary recoding, as one projection.

    A binary answer zeroed by the codebook thus ends up NULL.  ``skip`` turns
    both steps off.
    """
    if skip:
        return df
    binary = set(binary)
    exprs = {c: survey_rule_sql(c, rules, binary) for c in df.columns
             if c in rules or c in binary}
    return _project(df, exprs)


def survey_rule_sql(name: str, rules: dict[str, dict[str, list[float]]], binary) -> str:
    """SQL text of one answer after codebook recoding, then binary recoding."""
    inner = recode_sql(name, rules[name][ZERO], rules[name][MISSING]) if name in rules else None
    if name in binary:
        return binary_sql(inner or quote(name))
    return inner or quote(name)


def codebook_sql(name: str, rules: dict[str, dict[str, list[float]]]) -> str:
    """SQL text of one answer after codebook recoding only."""
    r = rules.get(name)
    return recode_sql(name, r[ZERO], r[MISSING]) if r else quote(name)
