"""From a delivery of CSV and JSON files to one recoded table of respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesweep.operators import recode as rc
from codesweep.session import cached, compiled_code
from codesweep.sources import delivery as dl
from codesweep.sources import outcomes as oc
from codesweep.sources import responses as rs
from codesweep.sources import store
from codesweep.tables import LABEL, RESP_ID, answer_columns

PART = "part"
TRAIN = "train"
SCORE = "score"


def import_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current respondents of a delivery, with codebook rules applied to their answers.

    ``folder`` holds ``train.csv``, ``labels.csv``, ``score.csv`` and
    ``codebook.json``, each a file or a folder of files.  Labelled respondents
    form the part 'train', those to be scored the part 'score'.  The table is
    written to ``out/respondents`` for reuse and read back; lines without an
    integer id are in ``out/rejects``.
    """
    out = out or store.scratch_dir(spark, "delivery")
    lines = {name: dl.read_lines(spark, f"{folder.rstrip('/')}/{name}.csv")
             for name in ("train", "labels", "score")}
    rejects = None
    for name, found in lines.items():
        part = dl.rejected_lines(found, f"{name}.csv")
        rejects = part if rejects is None else rejects.unionByName(part)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")

    sheets = dl.answer_sheets(lines["train"])
    answers = answer_columns(sheets)
    # The text is parsed once; finding the current sheets reads them again.
    current = rs.current_sheets(cached(sheets), keep_arrival=False)
    labelled = oc.attach_labels(current, dl.outcome_rows(lines["labels"]))
    to_score = rs.current_sheets(dl.answer_sheets(lines["score"], answers), keep_arrival=False)
    codebook = dl.read_codebook(spark, f"{folder.rstrip('/')}/codebook.json")
    rules = rc.collect_rules(rc.classify_codebook(codebook), answers)
    both = labelled.select(RESP_ID, F.lit(TRAIN).alias(PART), LABEL, *answers).unionByName(
        to_score.select(RESP_ID, F.lit(SCORE).alias(PART), F.lit(None).cast("int").alias(LABEL), *answers))
    recoded = rc.recode_by_codebook(both, rules)
    with compiled_code(spark):
        recoded.write.mode("overwrite").parquet(f"{out}/respondents")
    return spark.read.schema(recoded.schema).parquet(f"{out}/respondents")
