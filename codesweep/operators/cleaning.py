"""Statistics learned on training rows and the cleaning they drive.

Fitting takes one pass over the training rows, whatever the width.  A task
counts present cells and values and sums up moments column by column; a hot
value (one region holding a tenth of all rows) costs one count per batch of
rows, never a skewed task.

Applying the statistics is one projection: mean imputation and
standardisation of numerical answers, mode imputation of categorical ones and
one indicator per training level of each multi-class answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesweep.sources.roles import ColumnSpec

EPS = 1e-7
# A multi-class column with more training levels than this is rejected
# rather than expanded into that many indicators.
MAX_LEVELS = 10_000


def level_name(value: float) -> str:
    """Feature-name text of a level: integers without decimals, '.' written 'p'."""
    v = float(value)
    if v.is_integer():
        return str(int(v))
    return repr(v).replace(".", "p")


@dataclass
class CleanStats:
    spec: ColumnSpec
    n_train: int
    present: dict[str, int] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)
    std: dict[str, float | None] = field(default_factory=dict)
    mode: dict[str, float | None] = field(default_factory=dict)
    mode_count: dict[str, int] = field(default_factory=dict)
    levels: dict[str, list[float]] = field(default_factory=dict)
    n_levels: dict[str, int] = field(default_factory=dict)

    def kept(self, name: str) -> bool:
        return self.present.get(name, 0) > 0

    @property
    def numerical(self) -> list[str]:
        return [c for c in self.spec.numerical if self.kept(c)]

    @property
    def categorical(self) -> list[str]:
        return [c for c in self.spec.categorical if self.kept(c)]

    @property
    def binary(self) -> list[str]:
        b = set(self.spec.binary)
        return [c for c in self.categorical if c in b]

    @property
    def multiclass(self) -> list[str]:
        b = set(self.spec.binary)
        return [c for c in self.categorical if c not in b]

    def feature_names(self) -> list[tuple[str, str, float | None]]:
        """(feature, source column, level or None) in design order."""
        out: list[tuple[str, str, float | None]] = [(c, c, None) for c in self.numerical]
        multi = set(self.multiclass)
        for c in self.categorical:
            if c in multi:
                out += [(f"{c}_{level_name(v)}", c, v) for v in self.levels.get(c, [])]
            else:
                out.append((c, c, None))
        names = [f for f, _, _ in out]
        if len(set(names)) != len(names):
            raise ValueError("feature names collide after one-hot expansion")
        return out


def value_counts(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(var_name, value, count) of present values, for the given columns."""
    if not columns:
        return train.sparkSession.createDataFrame([], "var_name string, value double, count long")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("var_name"),
                                         F.col(c).cast("double").alias("value"))
                                for c in columns]))
    long = train.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    return long.groupBy("var_name", "value").agg(F.count(F.lit(1)).alias("count"))


def level_summary(counts: DataFrame) -> DataFrame:
    """Per column: mode (most frequent, ties smallest), its count, levels, level count."""
    best = F.max(F.struct(F.col("count").alias("c"), (-F.col("value")).alias("nv")))
    return counts.groupBy("var_name").agg(
        best.alias("_best"),
        F.count(F.lit(1)).alias("n_levels"),
        F.sort_array(F.collect_list("value")).alias("levels"),
    ).select("var_name", (-F.col("_best.nv")).alias("mode"), F.col("_best.c").alias("count"),
             "n_levels", "levels")


def presence_and_moments(train: DataFrame, columns: Sequence[str],
                         numerical: Sequence[str]) -> DataFrame:
    """One row: row count, non-null count per column, mean and std per numerical column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(c).alias(f"n__{c}") for c in columns]
    for c in numerical:
        aggs += [F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    return train.agg(*aggs)


def _merged(a: tuple[int, float, float], b: tuple[int, float, float]) -> tuple[int, float, float]:
    """Count, mean and summed squared distance from the mean of two sets of numbers together."""
    n = a[0] + b[0]
    if not a[0] or not b[0]:
        return a if a[0] else b
    apart = b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] + apart * apart * a[0] * b[0] / n


def _partial_facts(columns: Sequence[str], numerical: Sequence[str], categorical: Sequence[str]):
    """Task that turns rows into counts per value, and one row per column with a ``part``."""
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, present, moments = 0, dict.fromkeys(columns, 0), dict.fromkeys(numerical, (0, 0.0, 0.0))
        for batch in batches:
            rows += len(batch)
            for c in columns:
                cells = batch.column(c)
                present[c] += len(cells) - cells.null_count
            for c in numerical:
                x = batch.column(c).drop_null().to_numpy()
                if len(x):
                    mean = float(x.mean())
                    moments[c] = _merged(moments[c], (len(x), mean, float(np.square(x - mean).sum())))
            for c in categorical:
                found = batch.column(c).drop_null().value_counts()
                n = len(found)
                yield pa.record_batch({
                    "var_name": pa.array([c] * n, pa.string()), "value": found.field("values"),
                    "part": pa.nulls(n, pa.string()), "count": found.field("counts"),
                    "mean": pa.nulls(n, pa.float64()), "spread": pa.nulls(n, pa.float64())})
        part = uuid4().hex
        own = [("", rows, None, None)] + [(c, n, *moments.get(c, (0, None, None))[1:]) for c, n in present.items()]
        names, counts, means, spreads = zip(*own)
        yield pa.record_batch({
            "var_name": pa.array(names, pa.string()), "value": pa.nulls(len(own), pa.float64()),
            "part": pa.array([part] * len(own), pa.string()), "count": pa.array(counts, pa.int64()),
            "mean": pa.array(means, pa.float64()), "spread": pa.array(spreads, pa.float64())})
    return facts


def fit_clean_stats(train: DataFrame, spec: ColumnSpec,
                    all_columns: Sequence[str] | None = None) -> CleanStats:
    """Learn presence, moments, modes and levels on ``train`` (one pass)."""
    columns = list(dict.fromkeys([*(spec.columns if all_columns is None else all_columns), *spec.columns]))
    # Adding zero makes -0.0 and 0.0 one value.
    cells = train.select(*[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in columns])
    partial = cells.mapInArrow(
        _partial_facts(columns, spec.numerical, spec.categorical),
        "var_name string, value double, part string, count long, mean double, spread double")
    counts = partial.groupBy("var_name", "value", "part").agg(
        F.sum("count").alias("count"), F.max("mean").alias("mean"), F.max("spread").alias("spread"))
    multi = set(spec.multiclass)
    is_value = F.col("part").isNull()
    summary = counts.groupBy("var_name").agg(
        F.max(F.when(is_value, F.struct(F.col("count").alias("c"), (-F.col("value")).alias("nv")))).alias("best"),
        F.count_if(is_value).alias("n_levels"),
        F.sort_array(F.collect_list(F.when(is_value & F.col("var_name").isin(*multi), F.col("value")))).alias("levels"),
        F.collect_list(F.when(~is_value, F.struct("count", "mean", "spread"))).alias("parts"))
    guarded = summary.withColumn("levels", F.when(F.size("levels") <= MAX_LEVELS, F.col("levels")).otherwise(
        F.raise_error(F.lit("too many levels to one-hot encode")).cast("array<double>")))
    found = {r["var_name"]: r for r in guarded.collect()}
    stats = CleanStats(spec, sum(p["count"] for p in found[""]["parts"]) if found else 0)
    for c in columns:
        stats.present[c] = sum(p["count"] for p in found[c]["parts"]) if found else 0
    for c in spec.numerical:
        total = (0, 0.0, 0.0)
        for p in sorted(found[c]["parts"]) if found else []:
            total = _merged(total, tuple(p))
        n, mean, spread = total
        stats.mean[c], stats.std[c] = (mean, float(np.sqrt(spread / n))) if n else (None, None)
    for c in spec.categorical:
        if found and found[c]["best"] is not None:
            stats.mode[c], stats.mode_count[c] = -found[c]["best"]["nv"], int(found[c]["best"]["c"])
            stats.n_levels[c] = int(found[c]["n_levels"])
            if c in multi:
                stats.levels[c] = list(found[c]["levels"])
    return stats


def imputed_mean(stats: CleanStats, c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(stats.mean[c]).cast("double"))


def imputed_mode(stats: CleanStats, c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(stats.mode.get(c)).cast("double"))


def standardized(stats: CleanStats, c: str) -> Column:
    """``(v - m) / (s + 1e-7)`` with ``v`` the mean-imputed value."""
    m = float(stats.mean[c])
    s = float(stats.std[c] or 0.0)
    return (imputed_mean(stats, c) - F.lit(m)) / F.lit(s + EPS)


def feature_columns(stats: CleanStats, standardize: bool = True,
                    one_hot: bool = True) -> list[tuple[str, Column]]:
    """(feature name, expression) of the cleaned design, in design order.

    With ``one_hot`` off, multi-class answers pass through mode-imputed;
    with ``standardize`` off, numerical answers are only mean-imputed.
    """
    out = []
    for c in stats.numerical:
        out.append((c, standardized(stats, c) if standardize else imputed_mean(stats, c)))
    multi = set(stats.multiclass)
    for c in stats.categorical:
        if c in multi and one_hot:
            filled = imputed_mode(stats, c)
            for v in stats.levels.get(c, []):
                out.append((f"{c}_{level_name(v)}", (filled == F.lit(float(v))).cast("double")))
        else:
            out.append((c, imputed_mode(stats, c)))
    names = [n for n, _ in out]
    if len(set(names)) != len(names):
        raise ValueError("feature names collide after one-hot expansion")
    return out


def transform(df: DataFrame, stats: CleanStats, keep: Sequence[str] = (),
              standardize: bool = True, one_hot: bool = True) -> DataFrame:
    """``keep`` columns plus the cleaned features (wide), one projection."""
    feats = feature_columns(stats, standardize, one_hot)
    return df.select(*keep, *[e.alias(n) for n, e in feats])


def long_features(rows: DataFrame, stats: CleanStats, keep: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned features as rows (keep..., feature_index, feature, value), in design order.

    Each answer is filled once and then meets the features made of it, which
    are listed in a constant.  ``columns`` defaults to all that are kept.
    """
    wanted = set(stats.spec.columns if columns is None else columns)
    made: dict[str, list[tuple[int, str, float | None]]] = {}
    features = [f for f in stats.feature_names() if f[1] in wanted]
    for i, (feature, source, level) in enumerate(features):
        made.setdefault(source, []).append((i, feature, level))
    if not made:
        return to_long(rows, keep, [], with_index=True)
    numerical = set(stats.numerical)
    filled = [standardized(stats, c) if c in numerical else imputed_mode(stats, c) for c in made]
    table = F.array(*[F.array(*[F.struct(F.lit(i).alias("feature_index"), F.lit(f).alias("feature"),
                                         F.lit(level).cast("double").alias("_level")) for i, f, level in own])
                      for own in made.values()])
    cells = rows.select(*keep, F.posexplode(F.array(*filled)).alias("_source", "_filled"))
    value = F.when(F.col("_level").isNull(), F.col("_filled")).otherwise(
        (F.col("_filled") == F.col("_level")).cast("double"))
    return cells.select(*keep, "_filled", F.inline(F.get(table, F.col("_source")))).select(
        *keep, "feature_index", "feature", value.alias("value"))


def to_long(df: DataFrame, keep: Sequence[str], features: Sequence[str],
            name: str = "feature", with_index: bool = False) -> DataFrame:
    """Unpivot feature columns into rows (keep..., [feature_index,] name, value)."""
    if not features:
        schema_cols = [F.col(k) for k in keep]
        extra = [F.lit(0).alias("feature_index")] if with_index else []
        return df.select(*schema_cols, *extra, F.lit("").alias(name),
                         F.lit(0.0).alias("value")).limit(0)
    cells = []
    for i, f in enumerate(features):
        parts = [F.lit(i).alias("feature_index")] if with_index else []
        parts += [F.lit(f).alias(name), F.col(f).cast("double").alias("value")]
        cells.append(F.struct(*parts))
    return df.select(*keep, F.inline(F.array(*cells)))


def pack_features(df: DataFrame, keep: Sequence[str], features: Sequence[str],
                  out: str = "features") -> DataFrame:
    """``keep`` columns plus one ``array<double>`` column of the features."""
    return df.select(*keep, F.array(*[F.col(f).cast("double") for f in features]).alias(out))
