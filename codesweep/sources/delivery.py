"""Deliveries as text: answer sheets and labels in CSV, the codebook in JSON.

Every cell is read as text first, so one bad cell costs only itself: an answer
that is no number becomes null.  Lines without an integer id, such as closing
marks and broken lines, are kept apart as they came.  Columns are known by the
names in the header, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from codesweep.functions.sqltext import quote
from codesweep.tables import LABEL, RECEIVED_AT, RESP_ID

LINE = "_line"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_NESTED = "map<string, map<string, string>>"


def _number(name: str) -> Column:
    text = f"trim({quote(name)})"
    return F.expr(f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN TRY_CAST({text} AS DOUBLE) END").alias(name)


def _integer(name: str, kind: str) -> Column:
    text = f"trim({quote(name)})"
    return F.expr(f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN TRY_CAST({text} AS {kind}) END").alias(name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV files at ``path`` as text cells named by the header.

    The column ``_line`` holds the whole line if its number of cells is wrong.
    """
    plain = {"header": True, "quote": '"', "escape": '"'}
    names = [n.strip() for n in spark.read.options(**plain).csv(path).columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"{path}: columns named twice: {repeated}")
    schema = StructType([StructField(n, StringType()) for n in [*names, LINE]])
    return spark.read.options(**plain, columnNameOfCorruptRecord=LINE).schema(schema).csv(path)


def known_ids(lines: DataFrame) -> DataFrame:
    """Lines with an integer id."""
    return lines.where(_integer(RESP_ID, "BIGINT").isNotNull())


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """(source, line) of the lines without an integer id."""
    cells = F.concat_ws(",", *[F.coalesce(F.col(quote(c)), F.lit("")) for c in lines.columns if c != LINE])
    return lines.where(_integer(RESP_ID, "BIGINT").isNull()).select(
        F.lit(source).alias("source"), F.coalesce(LINE, cells).alias("line"))


def answer_sheets(lines: DataFrame, answers: list[str] | None = None) -> DataFrame:
    """Typed sheets (resp_id, answers, received_at) of CSV lines, with the answers in the given order.

    ``answers`` defaults to all columns of the file.  Missing columns are an error.
    """
    found = [c for c in lines.columns if c not in (RESP_ID, RECEIVED_AT, LINE)]
    answers = answers or found
    missing = sorted({RESP_ID, RECEIVED_AT, *answers} - set(lines.columns))
    if missing:
        raise ValueError(f"columns missing from the delivery: {missing}")
    arrival = F.expr(f"TRY_CAST(trim({RECEIVED_AT}) AS TIMESTAMP)").alias(RECEIVED_AT)
    return known_ids(lines).select(_integer(RESP_ID, "BIGINT"), *[_number(c) for c in answers], arrival)


def outcome_rows(lines: DataFrame) -> DataFrame:
    """(resp_id, label) of CSV lines; a label that is no integer is null."""
    return known_ids(lines).select(_integer(RESP_ID, "BIGINT"), _integer(LABEL, "INT"))


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """(var_name, code, description) of a JSON map of questions to codes to descriptions.

    A code has one description or a list of them.
    """
    parsed = spark.read.text(path, wholetext=True).select(F.from_json("value", _NESTED, {
        "mode": "FAILFAST"}).alias("book"))
    codes = parsed.select(F.explode("book").alias("var_name", "codes")).select(
        "var_name", F.explode("codes").alias("code", "text"))
    several = F.when(F.col("text").startswith("["), F.from_json("text", "array<string>"))
    return codes.select("var_name", "code", F.explode(
        F.coalesce(several, F.array("text"))).alias("description"))
