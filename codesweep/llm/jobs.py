"""The corpus operators applied to a folder of tables, each a function (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.llm import (decontaminate, near_copies, packing, pii, quality_rules,
                           repeated_spans, similar_texts, storage, token_blocks, toxicity, url_filter, warc)
from codesweep.tables import read_table

URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_file())


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums per document, read back from the written id files."""
    folder = storage.new_folder(spark, "token-files")
    manifest = token_blocks.write_token_files(read_table(spark, root, "documents"), folder,
                                              tokenizer_file())
    return token_blocks.token_digests(token_blocks.read_token_files(manifest, folder))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, whose labels no fit sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; 0.7 and more counts as toxic."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    machine = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.score(machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = read_table(spark, root, "documents")
    rules = quality_rules.fit(docs, read_table(spark, root, "labels"))
    return quality_rules.judge(docs, rules).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by")


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC files, as the files give them back."""
    folder = storage.new_folder(spark, "archives")
    manifest = warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Verdict on each page's URL by ``URL_RULES``, else by the classifier."""
    return url_filter.judge(urls.select("page_id", "url"), labelled, URL_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data and secrets in every document."""
    found = pii.find(read_table(spark, root, "documents"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}")
              for kind in pii.PATTERNS]
    return found.select("document.doc_id", *counts, F.sha2(pii.written("base"), 256)
                        .alias("base_sha256"), pii.written("spans").alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return similar_texts.similar_texts(read_table(spark, root, "documents")).select(
        "doc_id", "class_id", "n_links")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and the edits it took."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"),
                                        read_table(spark, root, "benchmark"))
    return found.select("document.doc_id", F.inline("passages"))


def repeated_spans_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    return repeated_spans.remove_repeats(read_table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document and whether it is the one to keep."""
    found = near_copies.near_copies(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
