"""Groups of nearly equal texts by circulant MinHash and exact comparison.

A text is the set of its word shingles.  All values of its MinHash signature
come from two permutations: the first scatters the shingles, the second is
shifted by one place per value.  Texts that agree in a band of values are
candidates; candidates are gathered in lots and compared by their full sets.

A lot is searched outwards from one text at a time: each text is compared only
with those that no search has reached, so a group of near copies costs about one
comparison per text.  Large groups are cut into several lots that share a few
texts, through which they join.  Only texts that still share a band with an
unjoined text meet again, lot against lot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from codesweep.llm import storage
from codesweep.llm.components import connected_components

#: A pair at 0.8 similarity shares no band in about 1 of 150,000 cases.
ROWS, BANDS = 5, 30
LOT_TEXTS, LOT_SHINGLES, SHARED_TEXTS = 2000, 2_000_000, 50
SKETCH = "doc_id string, row_key binary, node binary, n_shingles long, bands array<long>"
LINKS = "a binary, b binary"


def scattered(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; of all words if it has fewer.

    Words end at ASCII white space; A to Z count as lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    keys = ids[:len(ids) - size + 1].copy()
    for shift in range(1, size):
        keys = scattered(keys) + ids[shift:len(ids) - size + 1 + shift]
    return np.unique(scattered(keys))


def signature(keys: np.ndarray) -> np.ndarray:
    """Least place of the set under each circular shift of the second permutation.

    Places are 32-bit numbers; the sum of a place and a shift wraps around.
    """
    places = (scattered(keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(ROWS * BANDS, dtype=np.uint32)[:, None]
    low = np.full(ROWS * BANDS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(places), 128):  # parts that stay in the processor's cache
        moved = places[start:start + 128] + shifts
        moved *= np.uint32(0x85EBCA6B)
        moved ^= moved >> np.uint32(15)
        moved *= np.uint32(0xC2B2AE35)
        np.minimum(low, moved.min(axis=1), out=low)
    return low


def bands(keys: np.ndarray) -> np.ndarray:
    """One number for each band of the signature."""
    mixed = np.arange(BANDS, dtype=np.uint64)
    for column in signature(keys).reshape(BANDS, ROWS).T:
        mixed = scattered(mixed) + column
    return scattered(mixed).view(np.int64)


def set_key(keys: np.ndarray) -> bytes:
    return hashlib.blake2b(keys.tobytes(), digest_size=16).digest()


def links_in_lot(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets of a lot, as pairs of places.

    Sets on the same side are not compared, unless the side is 0.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.append(0, np.cumsum(sizes))
    mark = np.zeros(ids.max() + 1, bool)
    waiting = np.ones(len(sets), bool)
    for seed in range(len(sets)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            i = reached.pop()
            near = np.flatnonzero(waiting & ((side != side[i]) | (side == 0))
                                  & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i])))
            own = ids[starts[i]:starts[i + 1]]
            mark[own] = True
            shared = np.array([np.count_nonzero(mark[ids[starts[j]:starts[j + 1]]]) for j in near], int)
            mark[own] = False
            near = near[shared >= threshold * (sizes[i] + sizes[near] - shared) - 1e-9]
            waiting[near] = False
            reached += near.tolist()
            yield from ((i, j) for j in near)


def row_key() -> Column:
    """Digest of a row's id and text."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"),
                                  F.coalesce("text", F.lit(""))))).alias("row_key")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set key, size and bands of every row; texts without words have neither key nor bands."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, key, text in batch.itertuples(index=False):
                keys = shingles(text, words)
                found = (set_key(keys), len(keys), bands(keys)) if len(keys) else (None, 0, None)
                out.append((doc_id, key, *found))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SKETCH.split(", ")])

    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), row_key(), "text")
            .na.fill("", ["text"]).mapInPandas(rows, SKETCH))


def shared_bands(banded: DataFrame, label: str) -> DataFrame:
    """Bands of (node, band, ``label``) whose texts differ in ``label``, with the least one."""
    return banded.groupBy("band").agg(F.min(label).alias("hub"), F.max(label).alias("most")).where(
        "hub <> most").select("band", "hub")


def joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the component that ``links`` give each; a node without links is its own."""
    return nodes.join(connected_components(links).withColumnRenamed("component", "joined"), "node",
                      "left").withColumn("joined", F.coalesce("joined", "node"))


def compare(members: DataFrame, docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links between the texts of each lot; ``members`` has lot, group, node, side and row_key."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("group", sort=False):
            nodes, side = part["node"].to_numpy(), part["side"].to_numpy()
            sets = [shingles(t, words) for t in part["text"]]
            found += [(nodes[i], nodes[j]) for i, j in links_in_lot(sets, side, threshold)]
        return pd.DataFrame(found, columns=["a", "b"])

    texts = docs.select(row_key(), F.coalesce("text", F.lit("")).alias("text"))
    return (members.join(texts, "row_key").dropDuplicates(["row_key", "lot"])
            .groupBy("lot").applyInPandas(search, LINKS))


def with_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of blocks that its group needs and the block of each node."""
    blocks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / LOT_TEXTS), F.ceil(F.sum("n_shingles") / LOT_SHINGLES)
    ).cast("int").alias("n_blocks"))
    return members.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))


def near_copies(docs: DataFrame, words: int = 4, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are linked if the Jaccard similarity of their shingle sets reaches
    ``threshold``; ``component_id`` is the least ``doc_id`` that links lead to.
    Texts without words, null ones too, are linked with nothing and keep their own
    id.  Repeated rows are copies of each other; a null id is never the least.
    An empty table gives no rows.
    """
    table = storage.stored(sketches(docs, words), "sketches").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    classes = storage.stored(table.where("node IS NOT NULL").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    stars = banded.join(shared_bands(banded, "node"), "band").select(
        F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(stars).withColumnRenamed("component", "group")
    members = storage.stored(with_blocks(classes.drop("least_id", "bands").join(groups, "node")), "members")

    # Small groups are gathered by the hundred.  Each block of a large one is a lot of its own,
    # with the same few texts of the group in every block.
    lots = F.lit(max(1, members.count() // 500))
    rank = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_blocks") * LOT_TEXTS)
    everywhere = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    dealt = members.withColumn("block", F.explode(
        F.when(rank < SHARED_TEXTS, everywhere).otherwise(F.array("block"))))
    lot = F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("group"), lots)).otherwise(
        F.xxhash64("group", "block"))
    links = storage.stored(compare(dealt.select(lot.alias("lot"), "group", "node", F.lit(0).alias("side"), "row_key"),
                                   docs, words, threshold), "links")

    # In large groups, texts of different components that share a band may still be linked.
    large = storage.stored(joined(members.where("n_blocks > 1"), links), "large-groups")
    if not large.isEmpty():
        open_bands = large.join(banded, "node").select("node", "band", "joined")
        unsettled = open_bands.join(shared_bands(open_bands, "joined"), "band").select("node").distinct()
        rest = with_blocks(large.drop("n_blocks", "block", "joined").join(unsettled, "node"))
        other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
        pairs = rest.select("group", "node", "row_key", "block", other)
        low, high = F.least("block", "other"), F.greatest("block", "other")
        side = F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2)
        met = compare(pairs.select(F.xxhash64("group", low, high).alias("lot"), "group",
                                   "node", side.alias("side"), "row_key"), docs, words, threshold)
        links = storage.stored(links.unionByName(met), "all-links")

    known = joined(classes.select("node", "least_id"), links)
    least = known.groupBy("joined").agg(F.min("least_id").alias("component_id"))
    facts = known.join(least, "joined").select("node", "component_id")
    return table.select("doc_id", "n_shingles", "node").join(facts, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
