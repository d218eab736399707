"""From raw documents to training sequences, in five stages.

Each stage gets what the one before it kept.  ``run`` writes every stage's
result to the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codesweep.llm import decontaminate, jobs, packing, pii, quality_rules, similar_texts, storage
from codesweep.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base limits and the learned quality rules."""
    rules = quality_rules.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similar_texts.keep_one(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("size(passages) = 0").select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 4096 tokens."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("similar texts", keep_distinct),
    ("benchmark passages", keep_unseen),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
