"""Packing of documents into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest.  The
lengths of all pieces, rounded up to a unit, form a histogram of a few hundred
classes.  A linear program over packing patterns finds how often each pattern
is used; patterns are priced by knapsack dynamic programming until none
improves the program.  Pattern counts are rounded down and what is left over is
packed largest first.  Only the histogram reaches Spark's driver.  Each piece
then finds its pattern by its rank within its class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesweep.llm import storage, tokens

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "size int, part int, rank_in_part long")


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: sizes 1..capacity with ``prices``; returns value and counts."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        options = prices[:room] + value[room - 1::-1]
        choice[room] = best = int(options.argmax())
        value[room] = options[best]
    counts, room = np.zeros(capacity, int), capacity
    while room > 0 and value[room] > 0:
        counts[choice[room]] += 1
        room -= choice[room] + 1
    return value[capacity], np.where(prices > 0, counts, 0)


def plan_patterns(demand: np.ndarray, tolerance: float = 1e-4) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, together holding exactly ``demand``.

    ``demand[s - 1]`` is the number of pieces of size ``s``; a sequence holds
    ``len(demand)`` units.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    # Slightly uneven demands keep the simplex steps from going in circles.
    need = demand[sizes - 1] + 1e-4 * np.random.default_rng(0).random(len(sizes))
    basis = np.zeros((len(sizes), len(sizes)))
    np.fill_diagonal(basis, capacity // sizes)
    while True:
        inverse = np.linalg.inv(basis)
        amounts = inverse @ need
        duals = inverse.sum(axis=0)
        prices = np.zeros(capacity)
        prices[sizes - 1] = np.maximum(duals, 0)
        value, counts = best_pattern(prices, capacity)
        if value <= 1 + tolerance:
            break
        column = counts[sizes - 1].astype(float)
        rates = inverse @ column
        ratios = np.where(rates > 1e-9, amounts / np.where(rates > 1e-9, rates, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    plan, left = [], demand.astype(np.int64).copy()
    for column, amount in zip(basis.T, amounts):
        counts = np.zeros(capacity, np.int64)
        counts[sizes - 1] = np.rint(column).astype(np.int64)
        used = counts > 0
        times = min(int(amount + 1e-6), int((left[used] // counts[used]).min()))
        if times > 0:
            plan.append((counts, times))
            left -= counts * times
    while left.any():
        counts, room = np.zeros(capacity, np.int64), capacity
        for size in np.flatnonzero(left)[::-1] + 1:
            counts[size - 1] = min(left[size - 1], room // size)
            room -= size * counts[size - 1]
        used = counts > 0
        times = int((left[used] // counts[used]).min())
        plan.append((counts, times))
        left -= counts * times
    return plan


def _slots(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, first sequence, pieces of the size per sequence)."""
    rows, sequence, ranks = [], 0, {}
    for counts, times in plan:
        for index in np.flatnonzero(counts):
            first = ranks.get(index, 0)
            ranks[index] = first + int(counts[index]) * times
            rows.append((int(index) + 1, first, ranks[index], sequence, int(counts[index])))
        sequence += times
    return rows


def cut_and_count(docs: DataFrame, tokenizer_path: str, capacity: int, unit: int,
                  end_id: int | None) -> DataFrame:
    """Pieces of every document with their size class and rank among the task's equals."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokens.encoder(tokenizer_path).encode
        part, seen, step = TaskContext.get().partitionId(), {}, capacity * tokens.ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    length = len(piece) // tokens.ID_BYTES
                    size = -(-length // unit)
                    rank = seen.get(size, 0)
                    seen[size] = rank + 1
                    rows.append((doc_id, at // tokens.ID_BYTES, length, zlib.crc32(piece),
                                 len(ids) // tokens.ID_BYTES, size, part, rank))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    source = docs.select(F.col("doc_id").cast("string").alias("doc_id"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, unit: int = 16,
         end_id: int | None = 2) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) into sequences.

    One row per piece: its document and place there (``start``, ``length``,
    ``doc_tokens``), the crc32 of its ids, and its place in the training data
    (``sequence_id``, ``offset``).  A null text is an empty one, which holds
    just the end token; without an end token it has no piece.  Rows with null
    or equal ids are packed like any other.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = storage.stored(cut_and_count(docs, tokenizer_path, capacity, unit, end_id), "pieces")
    groups = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("first"))
    # At most capacity / unit rows.
    demand = np.zeros(-(-capacity // unit), np.int64)
    for row in pieces.groupBy("size").count().collect():
        demand[row["size"] - 1] = row["count"]
    slots = spark.createDataFrame(
        _slots(plan_patterns(demand)),
        "size int, from_rank long, to_rank long, first_sequence long, per_sequence long")
    ranked = pieces.join(firsts, ["size", "part"]).withColumn(
        "rank", F.col("first") + F.col("rank_in_part"))
    # Patterns and their sizes are bounded by the number of classes, whatever the input.
    placed = ranked.join(F.broadcast(slots), "size").where(
        (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    sequence = F.col("first_sequence") + F.floor(
        (F.col("rank") - F.col("from_rank")) / F.col("per_sequence"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("sequence_id", sequence.cast("long")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
