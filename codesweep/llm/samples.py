"""Usable labels of documents, and bounded samples on which small classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of each id whose labels are 0 or 1 and don't contradict each other."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
            .where("label = most").select("doc_id", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, features: Column,
                    max_rows: int) -> DataFrame:
    """``features`` and ``label`` (0/1) of at most ``max_rows`` labelled documents.

    Ids are picked in the order of their hash, so the sample is stable.  Ids
    with a null or contradictory label are left out; of documents that share an
    id, one counts.
    """
    known = known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The side that is broadcast has at most ``max_rows`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return (rows.select("doc_id", "label", features.alias("features"))
            .groupBy("doc_id").agg(F.first("label").alias("label"),
                                   F.min("features").alias("features")))
