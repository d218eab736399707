"""Names of the input tables and their key columns, and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESP_ID = "resp_id"
RECEIVED_AT = "received_at"
LABEL = "label"

RESPONSES = "responses"
OUTCOMES = "outcomes"
SCORE_REQUESTS = "score_requests"
CODEBOOK = "codebook"
COLUMN_ROLES = "column_roles"
SWEEP_RESULTS = "sweep_results"
TRAIN_HISTORY = "train_history"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def answer_columns(df: DataFrame) -> list[str]:
    """Answer columns of a respondent table: everything but the id and arrival time."""
    return [f.name for f in df.schema.fields if f.name not in (RESP_ID, RECEIVED_AT)]
