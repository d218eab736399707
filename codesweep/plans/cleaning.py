"""Named queries of the cleaning stage: recoding, column choice, statistics, encoding.

Statistics are always learned on the train split of the labelled rows and
applied to every row, so changing eval or score rows never changes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codesweep.functions.hashing import name_hash_hex
from codesweep.functions.sqltext import quote
from codesweep.operators import cleaning as cl
from codesweep.operators import pca as pc
from codesweep.operators import positions as ps
from codesweep.operators import recode as rc
from codesweep.plans import base
from codesweep.session import cached
from codesweep.sources.roles import ColumnSpec, read_spec
from codesweep.tables import (CODEBOOK, COLUMN_ROLES, RESP_ID, answer_columns, read_table)

SCORE = "score"
# Prefix of answers recoded by the codebook alone, as components read them.
CODE = "_code_"


@dataclass
class SurveyInputs:
    answers: list[str]
    rules: dict
    spec: ColumnSpec
    roles_table: DataFrame
    codebook: DataFrame


def survey_inputs(spark: SparkSession, root: str) -> SurveyInputs:
    """Answer columns, collected codebook rules and the column spec."""
    answers = answer_columns(read_table(spark, root, "responses"))
    codebook = read_table(spark, root, CODEBOOK)
    rules = rc.collect_rules(rc.classify_codebook(codebook), answers)
    roles = read_table(spark, root, COLUMN_ROLES)
    return SurveyInputs(answers, rules, read_spec(roles, answers), roles, codebook)


def _project_rules(df: DataFrame, inputs: SurveyInputs, keep: list[str],
                   binary: bool = True) -> DataFrame:
    """``keep`` columns plus every answer after the survey rules, in one projection."""
    answers = df.select(*keep, *inputs.answers)
    if binary:
        return rc.apply_survey_rules(answers, inputs.rules, inputs.spec.binary)
    return rc.recode_by_codebook(answers, inputs.rules)


def ruled_split(spark: SparkSession, root: str, inputs: SurveyInputs,
                binary: bool = True) -> DataFrame:
    """Stored labelled rows with split and answers after the survey rules."""
    rows = cached(_project_rules(base.labelled(spark, root), inputs, [RESP_ID, "y"], binary))
    return rows.select(RESP_ID, "y", base.split_of(rows).alias(ps.SPLIT), *inputs.answers)


def recoded(answers: list[str], rules: dict, binary: list[str], codes: list[str]) -> list[str]:
    """Each answer by all survey rules under its name, and ``codes`` by the codebook alone after ``CODE``."""
    return [f"{rc.survey_rule_sql(c, rules, binary)} AS {quote(c)}" for c in answers] + [
        f"{rc.codebook_sql(c, rules)} AS {quote(CODE + c)}" for c in codes]


def stored_rows(spark: SparkSession, root: str, inputs: SurveyInputs, codes: list[str]) -> DataFrame:
    """Labelled rows (with split, y) and score rows, recoded answers, one stored frame."""
    labelled = base.labelled(spark, root).select(RESP_ID, "y", *inputs.answers)
    scored = base.current_score_requests(spark, root).select(
        RESP_ID, F.lit(None).cast("int").alias("y"), *inputs.answers)
    rows = cached(labelled.unionByName(scored).selectExpr(
        RESP_ID, "y", *recoded(inputs.answers, inputs.rules, inputs.spec.binary, codes)))
    split = F.when(F.col("y").isNull(), SCORE).otherwise(base.split_of(rows.where("y IS NOT NULL")))
    return rows.withColumn(ps.SPLIT, split)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col(ps.SPLIT) == ps.TRAIN)


def fitted(spark: SparkSession, root: str, inputs: SurveyInputs | None = None):
    inputs = inputs or survey_inputs(spark, root)
    rows = ruled_split(spark, root, inputs)
    stats = cl.fit_clean_stats(_train(rows), inputs.spec, inputs.answers)
    return inputs, rows, stats


# ---- recoding -------------------------------------------------------------------------

def classify_codebook(spark: SparkSession, root: str) -> DataFrame:
    return rc.classify_codebook(read_table(spark, root, CODEBOOK))


def scan_codebook(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CODEBOOK).select("var_name", "code", "description") \
        .dropDuplicates()


def recode_by_codebook(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    return rc.recode_by_codebook(base.current_responses(spark, root), inputs.rules)


def recode_binary(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    return rc.recode_binary(base.current_responses(spark, root), inputs.spec.binary)


def apply_survey_rules(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    return rc.apply_survey_rules(base.current_responses(spark, root), inputs.rules,
                                 inputs.spec.binary)


# ---- column choice --------------------------------------------------------------------

def select_by_role(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    chosen = sorted(inputs.spec.selected, key=inputs.spec.order_key)
    return base.current_responses(spark, root).select(RESP_ID, *chosen)


def random_columns(roles: DataFrame, present: list[str], percentage: float = 50.0,
                   seed: int = 0) -> DataFrame:
    """Per role, the ``int(C * percentage / 100)`` names first in md5('seed:name') order."""
    first = (roles.where(F.col("var_name").isin(present)).groupBy("var_name")
             .agg(F.min_by(F.struct("role", "is_binary"), F.col("position")).alias("r"))
             .select("var_name", "r.*"))
    order = Window.partitionBy("role").orderBy(name_hash_hex("var_name", seed), "var_name")
    size = Window.partitionBy("role")
    ranked = first.select("var_name", "role", "is_binary",
                          F.row_number().over(order).alias("_rk"),
                          F.count(F.lit(1)).over(size).alias("_c"))
    keep = F.floor(F.col("_c") * F.lit(float(percentage)) / F.lit(100.0))
    return ranked.where(F.col("_rk") <= keep).select("var_name", "role", "is_binary")


def select_random_columns(spark: SparkSession, root: str) -> DataFrame:
    answers = answer_columns(read_table(spark, root, "responses"))
    return random_columns(read_table(spark, root, COLUMN_ROLES), answers, 50.0, 0)


# ---- statistics -----------------------------------------------------------------------

def _unpivot_row(row_df: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """One wide statistics row to one row per name with the given fields."""
    cells = F.array(*[F.struct(F.lit(n).alias("var_name"),
                               *[F.col(pattern.format(n)).alias(out)
                                 for out, pattern in fields.items()]) for n in names])
    return row_df.select(F.inline(cells))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    train = _train(ruled_split(spark, root, inputs))
    row = cl.presence_and_moments(train, inputs.answers, [])
    long = _unpivot_row(row, inputs.answers, {"n_present": "`n__{}`"})
    return long.select("var_name", "n_present", (F.col("n_present") > 0).alias("kept"))


def column_moments(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    num = inputs.spec.numerical
    train = _train(ruled_split(spark, root, inputs))
    row = cl.presence_and_moments(train, num, num)
    return _unpivot_row(row, num, {"n_present": "`n__{}`", "mean": "`m__{}`",
                                   "std": "`s__{}`"})


def _mode_table(spark, inputs, train, columns):
    summary = cl.level_summary(cl.value_counts(train, columns))
    names = spark.createDataFrame([(c,) for c in columns], "var_name string")
    return names.join(summary, "var_name", "left")


def column_mode(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    cat = inputs.spec.categorical
    train = _train(ruled_split(spark, root, inputs))
    table = _mode_table(spark, inputs, train, cat)
    return table.select("var_name", "mode", F.coalesce("count", F.lit(0)).cast("bigint")
                        .alias("count"))


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    multi = inputs.spec.multiclass
    train = _train(ruled_split(spark, root, inputs))
    table = _mode_table(spark, inputs, train, multi)
    return table.select("var_name", F.coalesce("levels", F.array().cast("array<double>"))
                        .alias("levels"))


def missing_fraction_table(train_recoded: DataFrame, answers: list[str]) -> DataFrame:
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(f"f__{c}") for c in answers]
    return _unpivot_row(train_recoded.agg(*aggs), answers, {"missing_fraction": "`f__{}`"})


def missing_fraction(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    train = _train(ruled_split(spark, root, inputs, binary=False))
    return missing_fraction_table(train, inputs.answers)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    answers = inputs.answers
    train = _train(ruled_split(spark, root, inputs))
    row = cl.presence_and_moments(train, answers, answers)
    moments = _unpivot_row(row.withColumn("_rows_all", F.col("_rows")), answers,
                           {"n_present": "`n__{}`", "mean": "`m__{}`", "std": "`s__{}`",
                            "rows": "_rows"})
    levels = cl.level_summary(cl.value_counts(train, answers)).select("var_name", "mode",
                                                                      "n_levels")
    roles = spark.createDataFrame([(c, inputs.spec.role(c)) for c in answers],
                                  "var_name string, role string")
    out = moments.join(levels, "var_name", "left").join(roles, "var_name", "left")
    return out.select(
        "var_name", "role", "n_present",
        (F.lit(1.0) - F.col("n_present") / F.col("rows")).alias("missing_fraction"),
        "mean", "std", "mode", F.coalesce("n_levels", F.lit(0)).cast("bigint").alias("n_levels"))


# ---- cleaning outputs ------------------------------------------------------------------

def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    inputs, rows, stats = fitted(spark, root)
    wide = rows.select(RESP_ID, *[cl.imputed_mean(stats, c).alias(c) for c in stats.numerical])
    return cl.to_long(wide, [RESP_ID], stats.numerical, name="var_name")


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    inputs, rows, stats = fitted(spark, root)
    wide = rows.select(RESP_ID, *[cl.imputed_mode(stats, c).alias(c) for c in stats.categorical])
    return cl.to_long(wide, [RESP_ID], stats.categorical, name="var_name")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    inputs, rows, stats = fitted(spark, root)
    wide = rows.select(RESP_ID, *[cl.standardized(stats, c).alias(c) for c in stats.numerical])
    return cl.to_long(wide, [RESP_ID], stats.numerical, name="var_name")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    inputs, rows, stats = fitted(spark, root)
    return cl.long_features(rows, stats, [RESP_ID], stats.multiclass).drop("feature_index")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    inputs, rows, stats = fitted(spark, root)
    return cl.long_features(rows, stats, [RESP_ID, ps.SPLIT])


def score_rows(spark: SparkSession, root: str, inputs: SurveyInputs) -> DataFrame:
    current = base.current_score_requests(spark, root)
    return _project_rules(current.withColumn(ps.SPLIT, F.lit(SCORE)), inputs,
                          [RESP_ID, ps.SPLIT])


def ruled_rows(spark: SparkSession, root: str, inputs: SurveyInputs | None = None):
    """Labelled and score rows after the survey rules, plus the statistics of train rows."""
    inputs, rows, stats = fitted(spark, root, inputs)
    return rows.drop("y").unionByName(score_rows(spark, root, inputs)), stats, inputs


def clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    rows, stats, _ = ruled_rows(spark, root)
    return cl.long_features(rows, stats, [RESP_ID, ps.SPLIT])


# ---- principal-component features ------------------------------------------------------

def _outside_profile(inputs: SurveyInputs) -> list[str]:
    used = set(inputs.spec.selected)
    return [c for c in inputs.answers if c not in used]


def pca_inputs(spark: SparkSession, root: str, inputs: SurveyInputs,
               limit: float = 1.0) -> tuple[list[str], DataFrame]:
    """Columns for the PCA block: not in the short profile, missing share below ``limit``."""
    return _pca_inputs(spark, _train(ruled_split(spark, root, inputs, binary=False)), inputs, limit)


def _pca_inputs(spark: SparkSession, train: DataFrame, inputs: SurveyInputs,
                limit: float = 1.0) -> tuple[list[str], DataFrame]:
    candidates = _outside_profile(inputs)
    row = train.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in candidates]) \
        .first()
    keep = [c for c in candidates if row[c] is not None and row[c] < limit]
    table = spark.createDataFrame([(c, inputs.answers.index(c)) for c in keep],
                                  "var_name string, position int")
    return keep, table


def select_pca_inputs(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    return pca_inputs(spark, root, inputs)[1]


def pca_block(spark: SparkSession, root: str, inputs: SurveyInputs, threshold: float = 0.85):
    """Fitted PCA over the PCA inputs and all rows (labelled + score) ready to project.

    Inputs are codebook-recoded answers (codes read as numbers), nulls filled
    with the train mean; the PCA then standardises the filled values.
    """
    rows = stored_rows(spark, root, inputs, _outside_profile(inputs))
    return _pca_of(spark, rows, inputs, threshold)


def _pca_of(spark: SparkSession, stored: DataFrame, inputs: SurveyInputs, threshold: float = 0.85):
    """``pca_block`` of ``stored_rows`` that hold the codes of all columns outside the short profile."""
    coded = stored.select(RESP_ID, ps.SPLIT, *[F.col(c).alias(c.removeprefix(CODE)) for c in stored.columns
                                               if c.startswith(CODE)])
    train = _train(coded)
    cols, _ = _pca_inputs(spark, train, inputs)
    means = train.agg(*[F.avg(c).alias(c) for c in cols]).first() if cols else {}
    filled = coded.select(RESP_ID, ps.SPLIT, *[F.coalesce(F.col(c), F.lit(float(means[c])))
                                               .alias(c) for c in cols])
    model = pc.fit_pca(filled.where(F.col(ps.SPLIT) == ps.TRAIN), cols, threshold=threshold)
    return model, filled


def pca_features(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    model, filled = pca_block(spark, root, inputs)
    return model.project_long(filled, RESP_ID, [ps.SPLIT]).select(
        RESP_ID, "component", ps.SPLIT, "value")


def concat_feature_blocks(spark: SparkSession, root: str) -> DataFrame:
    inputs = survey_inputs(spark, root)
    # Both blocks are made of the same labelled and score rows.
    rows = stored_rows(spark, root, inputs, _outside_profile(inputs))
    stats = cl.fit_clean_stats(_train(rows), inputs.spec, inputs.answers)
    cleaned = cl.long_features(rows, stats, [RESP_ID, ps.SPLIT])
    model, filled = _pca_of(spark, rows, inputs)
    width = len(stats.feature_names())
    block = model.project_long(filled, RESP_ID, [ps.SPLIT]).select(
        RESP_ID, ps.SPLIT, (F.lit(width) + F.col("component")).cast("int").alias("feature_index"),
        F.concat(F.lit("pca_"), F.col("component").cast("string")).alias("feature"), "value")
    return cleaned.unionByName(block)
