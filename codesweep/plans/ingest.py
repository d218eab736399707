"""Named queries of ingestion, labels, sampling and row positions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.operators import positions as ps
from codesweep.plans import base
from codesweep.sources import outcomes as oc
from codesweep.sources import responses as rs
from codesweep.sources import store
from codesweep.tables import (OUTCOMES, RECEIVED_AT, RESP_ID, RESPONSES, SCORE_REQUESTS,
                              read_table, table_path)

# Sheets received before this instant (UTC) form the initial table of merge_corrections.
MERGE_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def scan_features_csv(spark: SparkSession, root: str) -> DataFrame:
    return rs.scan_features(spark, table_path(root, RESPONSES))


def scan_labels_csv(spark: SparkSession, root: str) -> DataFrame:
    return oc.scan_labels(spark, table_path(root, OUTCOMES))


def _converted(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    path = out or store.scratch_dir(spark, f"{table}-current")
    store.write_current(read_table(spark, root, table), path)
    return store.read_sheets(spark, path)


def ingest_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current sheets of ``responses`` written as Parquet (with quarantine), read back."""
    return _converted(spark, root, RESPONSES, out)


def ingest_score_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _converted(spark, root, SCORE_REQUESTS, out)


def merge_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Initial table of sheets before the cutoff, then the later sheets merged in."""
    raw = read_table(spark, root, RESPONSES)
    cutoff = F.timestamp_micros(F.lit(int(MERGE_CUTOFF.timestamp()) * 1_000_000))
    path = out or store.scratch_dir(spark, "responses-merged")
    store.write_current(raw.where(F.col(RECEIVED_AT) < cutoff), path)
    store.merge_batch(spark, path, raw.where(~(F.col(RECEIVED_AT) < cutoff)))
    return store.read_sheets(spark, path)


def scan_raw_cached(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Read the converted table at ``cache``; build it from the raw rows when absent."""
    path = cache or store.scratch_dir(spark, "responses-current")
    if not store.path_exists(spark, path):
        store.write_current(read_table(spark, root, RESPONSES), path)
    return store.read_sheets(spark, path)


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    return base.labelled(spark, root).select(RESP_ID, "label", "y")


def label_rejects(spark: SparkSession, root: str) -> DataFrame:
    return oc.label_rejects(base.current_responses(spark, root), base.outcome_rows(spark, root))


def validate_training_data(spark: SparkSession, root: str,
                           features: tuple[str, ...] = ("bmi5", "genhlth", "sleptim1"),
                           weighted_classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Violations that forbid fitting, counted in one aggregation over the joined rows."""
    current = base.current_responses(spark, root).select(RESP_ID, *features)
    joined = current.join(base.outcome_rows(spark, root), RESP_ID, "left")
    missing_feature = None
    for c in features:
        cond = F.col(c).isNull()
        missing_feature = cond if missing_feature is None else missing_feature | cond
    label = F.col("label")
    y = F.floor((label + 1) / 2)
    unweighted = label.isNotNull() & label.isin(-1, 1) & ~y.isin(*weighted_classes)
    counts = joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing_feature).alias("n_missing_feature"),
        F.count_if(label.isNull()).alias("n_missing_label"),
        F.count_if(label.isNotNull() & ~label.isin(-1, 1)).alias("n_bad_label"),
        (F.count(F.lit(1)) - F.count_distinct(RESP_ID)).alias("n_repeated_ids"),
        F.count_if(unweighted).alias("_unweighted"),
    )
    ok = ((F.col("n_missing_feature") == 0) & (F.col("n_missing_label") == 0)
          & (F.col("n_bad_label") == 0) & (F.col("n_repeated_ids") == 0)
          & (F.col("_unweighted") == 0))
    return counts.select("n_rows", "n_missing_feature", "n_missing_label", "n_bad_label",
                         "n_repeated_ids", ok.alias("ok"))


def systematic_sample(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    return ps.systematic_sample(base.labelled(spark, root).select(RESP_ID, "y"), RESP_ID, every)


def remap_labels(spark: SparkSession, root: str) -> DataFrame:
    rows = base.labelled(spark, root)
    return rows.select(RESP_ID, oc.to_01().alias("y"), oc.to_pm1("y").alias("back"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return base.labelled(spark, root).select(RESP_ID, "y", base.class_weight().alias("weight"))


def seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    return ps.rank_by_hash(base.labelled(spark, root).select(RESP_ID), RESP_ID, "shuffle")


def train_eval_split(spark: SparkSession, root: str) -> DataFrame:
    return ps.train_eval_split(base.labelled(spark, root).select(RESP_ID), RESP_ID)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    train = base.train_rows(spark, root, []).select(RESP_ID)
    return ps.holdout_split(train, RESP_ID).select(RESP_ID, ps.POS, "role")


def folds_round_robin(spark: SparkSession, root: str) -> DataFrame:
    return ps.folds_round_robin(base.train_rows(spark, root, []).select(RESP_ID), RESP_ID)


def folds_resampled(spark: SparkSession, root: str) -> DataFrame:
    train = base.train_rows(spark, root, []).select(RESP_ID)
    return ps.folds_resampled(train, RESP_ID).select(ps.FOLD, RESP_ID)


def _batches(spark: SparkSession, root: str, batch_size: int, num_batches: int, shuffle: bool,
             seed: int = 0) -> DataFrame:
    train = base.train_rows(spark, root, []).select(RESP_ID, ps.POS)
    n = train.count()
    starts = ps.minibatch_starts(n, batch_size, num_batches, shuffle, seed)
    return ps.minibatch_rows(train, starts).select(ps.BATCH, RESP_ID)


def minibatches(spark: SparkSession, root: str) -> DataFrame:
    return _batches(spark, root, 1024, 9, shuffle=False)


def minibatches_shuffled(spark: SparkSession, root: str) -> DataFrame:
    return _batches(spark, root, 1024, 9, shuffle=True, seed=0)


def write_predictions(scored: DataFrame, path: str) -> DataFrame:
    """Write (Id, Prediction) as CSV with a header; fail unless every prediction is ±1.

    The check runs inside the write itself: an invalid row raises in its task,
    the job aborts and the commit protocol leaves no output.
    """
    checked = scored.select(
        F.col("Id").cast("bigint").alias("Id"),
        F.when(F.col("Prediction").isin(-1, 1), F.col("Prediction").cast("int"))
        .otherwise(F.raise_error(F.lit("predictions must be -1 or 1")).cast("int"))
        .alias("Prediction"))
    checked.write.mode("overwrite").option("header", True).csv(path)
    return scored.sparkSession.read.csv(path, header=True, schema="Id BIGINT, Prediction INT")
