"""Exact, reproducible row positions: shuffles, splits, folds and mini-batches.

``rank_by_hash`` numbers rows 0..N-1 in the order of a seeded hash without ever
sorting all rows in one partition:

1. rows are bucketed by the top bits of their (uniform) hash;
2. the per-bucket counts (at most ``2**bucket_bits`` rows, so a proven size
   bound) become running offsets and are broadcast;
3. a window partitioned by bucket numbers the rows inside each bucket.

The result is exact and does not depend on how the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesweep.functions.hashing import HASH_BITS, position_hash
from codesweep.session import cached

POS = "pos"
SPLIT = "split"
TRAIN = "train"
EVAL = "eval"
FOLD = "fold"
BATCH = "batch"
DEFAULT_BUCKET_BITS = 10

_H = "_h"
_B = "_bucket"


def _with_total(df: DataFrame, key: str, salt: str, seed: int, bucket_bits: int) -> DataFrame:
    """``df`` plus ``pos`` (0-based rank by (hash, key)) and ``_total`` (row count)."""
    # Counts and numbering both read the hashed rows: persist them so the
    # upstream plan (deduplication, label join) runs once.
    hashed = cached(df.withColumn(_H, position_hash(key, salt, seed))
                    .withColumn(_B, F.shiftright(F.col(_H), HASH_BITS - bucket_bits)
                                .cast("int")))
    counts = hashed.groupBy(_B).agg(F.count(F.lit(1)).alias("_c"))
    every = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        _B,
        (F.sum("_c").over(every) - F.col("_c")).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    inside = Window.partitionBy(_B).orderBy(_H, key)
    ranked = hashed.join(F.broadcast(offsets), _B).withColumn(
        POS, (F.row_number().over(inside) - 1 + F.col("_offset")).cast("bigint"))
    return ranked.drop(_H, _B, "_offset")


def rank_by_hash(df: DataFrame, key: str, salt: str, seed: int = 0,
                 bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``df`` plus ``pos``: its rank 0..N-1 by (position hash, key)."""
    return _with_total(df, key, salt, seed, bucket_bits).drop("_total")


def cut_by_rank(df: DataFrame, key: str, salt: str, head_frac: float, head: str,
                tail: str, label: str = SPLIT, seed: int = 0,
                bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Rank rows and label the first ``int(N * head_frac)`` ``head``, the rest ``tail``."""
    ranked = _with_total(df, key, salt, seed, bucket_bits)
    cut = F.floor(F.col("_total") * F.lit(float(head_frac)))
    return ranked.withColumn(label, F.when(F.col(POS) < cut, F.lit(head)).otherwise(F.lit(tail))) \
                 .drop("_total")


def is_in_head(rows: DataFrame, key: str, salt: str, head_frac: float, seed: int = 0,
               bucket_bits: int = 14) -> Column:
    """Whether a row is among the first ``int(N * head_frac)`` of ``rows`` by (position hash, key).

    Labels as ``cut_by_rank`` does, but only the last row of the head is looked for, so
    wide rows are neither moved nor sorted.  ``key`` is unique; ``rows`` are read
    twice, store them first.
    """
    hashed = rows.select(F.col(key).alias("_k"), position_hash(key, salt, seed).alias(_H)).withColumn(
        _B, F.shiftright(F.col(_H), HASH_BITS - bucket_bits))
    counts = sorted(hashed.groupBy(_B).count().collect())
    left = math.floor(sum(n for _, n in counts) * float(head_frac))
    if left <= 0:
        return F.lit(False)
    for bucket, n in counts:
        if left <= n:
            break
        left -= n
    last = hashed.where(F.col(_B) == bucket).orderBy(_H, "_k").offset(left - 1).first()
    h = position_hash(key, salt, seed)
    return (h < last[_H]) | ((h == last[_H]) & (F.col(key) <= last["_k"]))


def train_eval_split(labelled: DataFrame, key: str, eval_frac: float = 0.1,
                     seed: int = 0) -> DataFrame:
    """Adds ``pos`` and ``split``: ranks below ``int(N (1 - eval_frac))`` are train."""
    return cut_by_rank(labelled, key, "eval", 1.0 - eval_frac, TRAIN, EVAL, SPLIT, seed)


def holdout_split(train: DataFrame, key: str, frac: float = 0.2, seed: int = 0,
                  label: str = "role") -> DataFrame:
    """Adds ``pos`` and ``role``: the first ``int(M frac)`` ranks are validation."""
    return cut_by_rank(train, key, "holdout", frac, "validation", "fit", label, seed)


def folds_round_robin(train: DataFrame, key: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Adds ``fold`` = rank mod k under the 'folds' permutation (a true partition)."""
    ranked = rank_by_hash(train, key, "folds", seed)
    return ranked.withColumn(FOLD, (F.col(POS) % k).cast("int")).drop(POS)


def with_folds(rows: DataFrame, train: Column, key: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Adds the ``fold`` of ``folds_round_robin`` to the ``train`` rows, and null to the others.

    Only keys are ranked, so wide rows are moved once and never numbered.  They are dealt
    over all shuffle partitions, so that later scans share them out evenly.  ``key`` is
    unique; ``rows`` are read twice, store them first.
    """
    folds = folds_round_robin(rows.where(train).select(key), key, k, seed)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key).join(folds, key, "left")


def folds_resampled(train: DataFrame, key: str, k: int = 5, seed: int = 0) -> DataFrame:
    """One validation set per fold f from its own permutation ('fold{f}').

    Returns (fold, key, ...) rows; sets may overlap.  Each permutation is an
    independent exact ranking, so the row count of the output is N.
    """
    parts = []
    for f in range(k):
        ranked = rank_by_hash(train, key, f"fold{f}", seed)
        parts.append(ranked.where(F.col(POS) % k == f).drop(POS)
                     .withColumn(FOLD, F.lit(f)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def systematic_sample(df: DataFrame, key: str, every: int = 50) -> DataFrame:
    """Rows whose rank by ``key`` (ascending, from 0) is a multiple of ``every``.

    Ranks use the same bucketed scheme with buckets over the key's range.
    """
    return rank_by_key(df, key).where(F.col(POS) % every == 0).drop(POS)


def rank_by_key(df: DataFrame, key: str, n_ranges: int | None = None) -> DataFrame:
    """``df`` plus ``pos``: the 0-based rank by ``key`` (unique), computed per key range.

    Range bounds are approximate quantiles of the key (one small aggregate,
    ``n_ranges - 1`` values on the driver).  A row's range is the number of
    bounds below its key, a pure and monotone function of the key, so the
    per-range counts and the numbering inside each range always agree and the
    ranks are exact whatever the quantiles turn out to be.
    """
    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cached(df)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = rows.agg(F.percentile_approx(key, probs, 10000).alias("b")).first()["b"] if probs \
        else None
    key_type = rows.schema[key].dataType
    edges = F.array(*[F.lit(b).cast(key_type) for b in sorted(set(bounds or []))]) if bounds \
        else F.array().cast(f"array<{key_type.simpleString()}>")
    ranged = rows.withColumn(_B, F.size(F.filter(edges, lambda b: b < F.col(key))))
    counts = ranged.groupBy(_B).agg(F.count(F.lit(1)).alias("_c"))
    every_ = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(_B, (F.sum("_c").over(every_) - F.col("_c")).alias("_offset"))
    inside = Window.partitionBy(_B).orderBy(key)
    return (ranged.join(F.broadcast(offsets), _B)
            .withColumn(POS, (F.row_number().over(inside) - 1 + F.col("_offset")).cast("bigint"))
            .drop(_B, "_offset"))


def minibatch_starts(n_rows: int, batch_size: int, num_batches: int, shuffle: bool = False,
                     seed: int = 0) -> list[tuple[int, int, int]]:
    """``(batch, start, size)`` of each mini-batch over ``n_rows`` ordered rows.

    ``b = min(N, batch_size)`` and ``m = N div b``.  Unshuffled, batch i starts
    at ``(i mod m) b``; shuffled, at ``r1 b + r2`` with ``r1 < m`` and
    ``r2 <= N - m b`` drawn from a seeded generator.
    """
    import numpy as np

    if n_rows <= 0:
        return []
    b = min(n_rows, batch_size)
    m = n_rows // b
    rng = np.random.default_rng(seed)
    out = []
    for i in range(num_batches):
        if shuffle:
            start = int(rng.integers(m)) * b + int(rng.integers(n_rows - m * b + 1))
        else:
            start = (i % m) * b
        out.append((i, start, b))
    return out


def epoch_starts(n_rows: int, batch_size: int, least_batches: int = 1,
                 seed: int = 0) -> list[tuple[int, int, int]]:
    """``(batch, start, size)`` of whole epochs, ``least_batches`` batches or more.

    Each epoch covers every row once, in a random order of contiguous batches;
    the last rows make a shorter batch.
    """
    import numpy as np

    places = range(0, n_rows, batch_size)
    rng = np.random.default_rng(seed)
    out = []
    while places and len(out) < max(least_batches, 1):
        order = rng.permutation(len(places)) + len(out)
        out += [(int(batch), start, min(batch_size, n_rows - start))
                for batch, start in zip(order, places)]
    return out


def minibatch_rows(ranked: DataFrame, starts: list[tuple[int, int, int]]) -> DataFrame:
    """(batch, rows...) for contiguous position ranges ``[start, start + size)``.

    Each batch spans at most two blocks of ``size`` positions, so batches are
    matched to rows by an equi-join on the block number (a broadcast of
    ``2 * num_batches`` rows) followed by a range filter: no cross join.
    """
    spark = ranked.sparkSession
    if not starts:
        return ranked.limit(0).withColumn(BATCH, F.lit(0))
    size = starts[0][2]
    ranges = []
    for batch, start, b in starts:
        first, last = start // size, (start + b - 1) // size
        for block in range(first, last + 1):
            ranges.append((batch, block, start, start + b))
    spans = spark.createDataFrame(ranges, "batch int, _block long, _lo long, _hi long")
    blocked = ranked.withColumn("_block", F.floor(F.col(POS) / size).cast("long"))
    joined = blocked.join(F.broadcast(spans), "_block")
    return (joined.where((F.col(POS) >= F.col("_lo")) & (F.col(POS) < F.col("_hi")))
            .drop("_block", "_lo", "_hi"))


def fold_is(f: int) -> Column:
    return F.col(FOLD) == f
