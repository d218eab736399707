"""How respondents to score differ from those that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codesweep.operators import positions as ps
from codesweep.operators import recode as rc
from codesweep.plans import base
from codesweep.plans.cleaning import ruled_split, survey_inputs


def compare(train: DataFrame, score: DataFrame, names: list[str]) -> DataFrame:
    """Per column: shares of nulls, values unseen in ``train``, and the distance of the two.

    The distance is the largest difference between the two cumulative
    distributions of the values that aren't null.  It is null if a side has
    none.  Rows are counted per distinct answer before anything else happens.
    """
    def answers(df: DataFrame, in_train: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(n).alias("var_name"), F.col(f"`{n}`").alias("value"))
                          for n in names])
        return df.select(F.inline(cells)).select("var_name", "value", F.lit(in_train).alias("t"),
                                                 F.lit(1 - in_train).alias("s"))

    counts = answers(train, 1).unionByName(answers(score, 0)).groupBy("var_name", "value").agg(
        F.sum("t").alias("t"), F.sum("s").alias("s"))
    filled = F.col("value").isNotNull()
    column = Window.partitionBy("var_name")
    # Nulls sort first and count as nothing here.
    up_to = column.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(side: str) -> F.Column:
        known = F.when(filled, F.col(side)).otherwise(0)
        return F.try_divide(F.sum(known).over(up_to), F.sum(known).over(column))

    gaps = counts.withColumn("gap", F.abs(share("t") - share("s")))
    return gaps.groupBy("var_name").agg(
        F.try_divide(F.sum(F.when(~filled, F.col("t")).otherwise(0)), F.sum("t"))
        .alias("missing_train"),
        F.try_divide(F.sum(F.when(~filled, F.col("s")).otherwise(0)), F.sum("s"))
        .alias("missing_score"),
        F.sum(F.when(filled & (F.col("t") == 0), F.col("s")).otherwise(0)).alias("n_unseen"),
        F.max("gap").alias("distance"))


def compare_populations(spark: SparkSession, root: str) -> DataFrame:
    """``compare`` for train rows and current score requests, after the survey rules."""
    inputs = survey_inputs(spark, root)
    train = ruled_split(spark, root, inputs).where(F.col(ps.SPLIT) == ps.TRAIN)
    score = rc.apply_survey_rules(base.current_score_requests(spark, root), inputs.rules,
                                  inputs.spec.binary)
    return compare(train, score, inputs.answers)
