"""Join of texts whose word n-grams overlap, with Bayesian pruning of candidates.

Texts with the same set of n-grams form one class of copies and are compared
once.  MinHash bands propose which texts belong together; the proposals are
merged into groups, and every pair within a group is judged: its MinHash values
are compared a few at a time, the pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance,
and the pairs that remain are verified on the full n-gram sets.  Large groups
are cut into blocks, and each pair of blocks is a task of its own, which
returns counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from codesweep.llm import storage
from codesweep.llm.components import connected_components

ROWS, BANDS = 6, 21
STEP = 21
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(1, 1 << 63, ROWS * BANDS, dtype=np.uint64) | np.uint64(1)
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000
SKETCH = "doc_id string, text_key binary, node binary, n_shingles long, bands array<long>"
LINKS = "node binary, other binary, n_links long"


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; of all words if it has fewer."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    keys = ids[:len(ids) - size + 1].copy()
    for shift in range(1, size):
        keys = mixed(keys) + ids[shift:len(ids) - size + 1 + shift]
    return np.unique(mixed(keys))


def minhash(keys: np.ndarray) -> np.ndarray:
    """Least value of each hash function over the set, taken in parts to bound memory."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(keys), 4096):
        np.minimum(low, (keys[start:start + 4096, None] * FACTORS).min(axis=0), out=low)
    return low


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Per number of compared values, the fewest matches that keep a pair.

    With a uniform prior, ``m`` matches of ``n`` give a Beta posterior whose
    mass above the threshold is a binomial tail.
    """
    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k)
                   for k in range(m + 1))

    return {n: next((m for m in range(n + 1) if posterior(m, n) >= tolerance), n)
            for n in range(STEP, len(FACTORS) + 1, STEP)}


def linked_pairs(sets: list[np.ndarray], sketches: np.ndarray, side: np.ndarray, threshold: float,
                 limits: dict[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """(i, partners after i) of similar sets; pairs on the same nonzero side are left out."""
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    mark = np.zeros(ids.max() + 1, bool)
    for i in range(len(sets) - 1):
        alive = np.arange(i + 1, len(sets))
        alive = alive[(side[alive] != side[i]) | (side[i] == 0)]
        alive = alive[np.minimum(sizes[alive], sizes[i])
                      >= threshold * np.maximum(sizes[alive], sizes[i])]
        matches = np.zeros(len(alive), int)
        for n, least in limits.items():
            if not len(alive):
                break
            part = slice(n - STEP, n)
            matches += (sketches[alive, part] == sketches[i, part]).sum(axis=1)
            keep = matches >= least
            alive, matches = alive[keep], matches[keep]
        if not len(alive):
            continue
        own = ids[ends[i] - sizes[i]:ends[i]]
        mark[own] = True
        shared = np.array([np.count_nonzero(mark[ids[ends[j] - sizes[j]:ends[j]]]) for j in alive])
        mark[own] = False
        alive = alive[shared >= threshold * (sizes[i] + sizes[alive] - shared) - 1e-9]
        if len(alive):
            yield i, alive


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Class of copies and bands of every row; texts without words have neither."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, key, text in batch.itertuples(index=False):
                keys = shingles(text, words)
                if not len(keys):
                    out.append((doc_id, key, None, 0, None))
                    continue
                low = minhash(keys).reshape(BANDS, ROWS)
                bands = np.arange(BANDS, dtype=np.uint64)
                for column in low.T:
                    bands = mixed(bands) + column
                out.append((doc_id, key, hashlib.blake2b(keys.tobytes(), digest_size=16).digest(),
                            len(keys), mixed(bands).view(np.int64)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SKETCH.split(", ")])

    source = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_key(), "text")
    return source.na.fill("", ["text"]).mapInPandas(rows, SKETCH)


def text_key():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, component) of texts that share a band with another, directly or through others."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1"))
    stars = banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(stars)


def similar_texts(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                  tolerance: float = 1e-4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its class and links.

    ``class_id`` is the least ``doc_id`` of the texts joined to this one,
    directly or through others; ``n_links`` counts the other rows whose n-gram
    sets have at least ``threshold`` Jaccard similarity with this text's, copies
    included.  Texts without words, null ones too, join nothing and keep their
    own id.  An empty table gives no rows.
    """
    table = storage.stored(sketch(docs, words), "sketches").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    classes = (table.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least_id"),
        F.count(F.lit(1)).alias("n_copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")))
    classes = storage.stored(classes, "classes")
    groups = candidate_groups(classes)
    members = classes.drop("bands").join(groups, "node")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    ).cast("int").alias("n_blocks"))
    members = members.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    texts = docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), "text")
    chosen = members.join(texts, F.col("first.doc_id").eqNullSafe(F.col("_id"))
                          & (F.col("first.text_key") == F.col("_key")))
    # Groups of one block are gathered by the hundred; larger ones meet block by block.
    lots = F.lit(max(1, classes.count() // 500))
    paired = chosen.select(
        "node", "component", "block", "text", "n_copies",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"), "n_blocks").select(
        F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("component"), lots)).otherwise(
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
        ).alias("lot"), "node", "component", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "block", "text", "n_copies")
    limits = least_matches(threshold, tolerance)

    def join_lot(lot: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), part in lot.groupby(["component", "low", "high"], sort=False):
            part = part.drop_duplicates("node")
            sets = [shingles(t, words) for t in part["text"]]
            nodes, copies = part["node"].to_numpy(), part["n_copies"].to_numpy()
            side = np.zeros(len(part), int) if low == high else 1 + (part["block"] == high).to_numpy()
            counts, parent = np.zeros(len(part), np.int64), list(range(len(part)))

            def root(i: int) -> int:
                while parent[i] != i:
                    parent[i] = parent[parent[i]]
                    i = parent[i]
                return i

            sketches = np.array([minhash(s) for s in sets])
            for i, partners in linked_pairs(sets, sketches, side, threshold, limits):
                counts[i] += copies[partners].sum()
                counts[partners] += copies[i]
                for j in partners:
                    parent[max(root(i), root(j))] = min(root(i), root(j))
            out += [(nodes[i], nodes[root(i)], counts[i]) for i in np.flatnonzero(counts)]
        return pd.DataFrame(out, columns=["node", "other", "n_links"])

    links = storage.stored(paired.groupBy("lot").applyInPandas(join_lot, LINKS), "links")
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = classes.select("node", "least_id", "n_copies").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least_id").alias("class_id"))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    facts = (known.join(least, "component").join(counted, "node", "left").select(
        "node", "component", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1)
        .alias("n_links")))
    return table.select("doc_id", "text_key", "node").join(facts, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key",
        F.col("component").alias("class_key"))


def keep_one(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Rows of ``docs`` without all but the first document of each class of similar texts.

    The first is the one with the least ``doc_id``.  Texts without words stay;
    of rows with equal id and text one stays.
    """
    found = similar_texts(docs, words, threshold)
    first = (found.where("class_key IS NOT NULL").groupBy("class_key")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*"))
    alone = found.where("class_key IS NULL").select("doc_id", "text_key")
    chosen = storage.stored(first.unionByName(alone).distinct(), "chosen").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_chosen"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    rows = docs.select(row, F.col("doc_id").alias("_doc"), text_key().alias("_key"))
    return (rows.join(chosen, F.col("_doc").eqNullSafe(F.col("_id"))
                      & (F.col("_key") == F.col("_chosen")), "left_semi")
            .dropDuplicates(["_doc", "_key"]).select("_row.*"))
