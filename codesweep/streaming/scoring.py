"""Continuous scoring of answer sheets as they arrive.

The sheets stream through the same per-respondent change log as ingestion.
After each micro-batch its respondents are scored with a model fitted once
beforehand.  Sheets of earlier batches are read again only for respondents who
already have one that is as late; the others' times suffice.  The predictions of
a batch are written to a prediction log folder of its own.  The output table is the latest logged
prediction of each respondent, an upsert by log, and a replayed batch
rewrites the same folders, so restarts give the same final rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codesweep.session import cached
from codesweep.sources.responses import CONFLICT
from codesweep.streaming import ingest
from codesweep.tables import RECEIVED_AT, RESP_ID

ID = "Id"
PREDICTION = "Prediction"


def start_scoring(spark: SparkSession, source: str, schema: StructType, log: str, out: str,
                  checkpoint: str, predict: Callable[[DataFrame], DataFrame],
                  max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the scoring stream.

    ``predict`` maps current sheets (resp_id, answers..., received_at) to
    (resp_id, Prediction) rows.
    """
    def score_batch(delta: DataFrame, batch_id: int) -> None:
        sheets = delta
        if batch_id:
            earlier = spark.read.parquet(*[ingest.batch_dir(log, i) for i in range(batch_id)])
            arrived = delta.select(RESP_ID, F.col(RECEIVED_AT).alias("_arrived"))
            # Stored, so that Spark knows how few they are.
            as_late = cached(earlier.select(RESP_ID, RECEIVED_AT).join(arrived, RESP_ID)
                             .where(F.col(RECEIVED_AT) >= F.col("_arrived")).select(RESP_ID).distinct())
            sheets = delta.unionByName(earlier.join(as_late, RESP_ID, "left_semi"))
        latest = ingest.latest_logged(sheets).persist()
        current = latest.where(~F.col(CONFLICT)).drop(CONFLICT)
        scored = predict(current).join(current.select(RESP_ID, RECEIVED_AT), RESP_ID)
        conflicted = latest.where(CONFLICT).select(RESP_ID, F.lit(None).cast("int").alias(PREDICTION), RECEIVED_AT)
        rows = scored.select(RESP_ID, PREDICTION, RECEIVED_AT).unionByName(conflicted)
        rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            ingest.batch_dir(out, batch_id))
        latest.unpersist()

    return ingest.start_ingest(spark, source, schema, log, f"{log.rstrip('/')}-late",
                               checkpoint, late_days=None,
                               max_files_per_trigger=max_files_per_trigger,
                               available_now=available_now, on_batch=score_batch)


def predictions_table(spark: SparkSession, out: str) -> DataFrame:
    """Latest prediction per respondent; respondents in conflict are absent."""
    rows = spark.read.parquet(ingest.log_glob(out))
    latest = rows.groupBy(RESP_ID).agg(F.max_by(F.struct(PREDICTION, RECEIVED_AT), "_batch")
                                       .alias("b"))
    return latest.where(F.col(f"b.{PREDICTION}").isNotNull()).select(
        F.col(RESP_ID).alias(ID), F.col(f"b.{PREDICTION}").alias(PREDICTION),
        F.col(f"b.{RECEIVED_AT}").alias(RECEIVED_AT))
