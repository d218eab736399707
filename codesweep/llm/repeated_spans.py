"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another.  Matches are exact and do not
cross documents.

Each string of ``length`` bytes is marked by the least hash of the runs of
``GRAM`` bytes in it.  Neighbouring strings mostly share their mark, so a text
falls into few stretches of equal mark, and a string can only repeat if its mark
does.  A stretch that occurs twice as a whole repeats in every string, and only
its digest is needed to see that.  What is left are mostly the ends of repeated
passages: these stretches are sent once each, as bytes, to be compared with the
others of their mark.  Texts that occur twice as a whole are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from codesweep.llm import storage

GRAM = 128
MARKS = "text_key binary, marks array<long>, places array<int>"
STRETCHES = "text_key binary, start int, size int, mark long, digest binary, data binary"
HITS = "mark long, digest binary, hits binary"
LOT_BYTES = 4_000_000
RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                     StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of two neighbouring strings, the right one of ``size`` bytes."""
    joined = left * np.uint64(pow(int(_ODD), size, 1 << 64))
    joined += right
    return joined


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place, joined from powers of two, small ones last.

    Only a filter: equal strings have equal hashes, different ones nearly always
    different hashes.
    """
    level, size, out = data.astype(np.uint64) + np.uint64(1), 1, None
    while True:
        if length & size:
            out = level if out is None else _join(level[:len(out) - size], out[size:], length % size)
        if size * 2 > length:
            break
        level = _join(level[:-size], level[size:], size)
        size *= 2
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest value of each run of ``width`` values."""
    size, out = 1, values
    while size * 2 <= width:
        out = choose(out[:-size], out[size:])
        size *= 2
    count = len(values) - width + 1
    return choose(out[:count], out[width - size:width - size + count])


def marked_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of a text and the places whose ``GRAM`` bytes are the mark of some string."""
    grams, width = string_hashes(data, GRAM), length - GRAM + 1
    edge = np.zeros(width - 1, np.uint64)
    own = _sliding(np.minimum, grams, width)
    highest = _sliding(np.maximum, np.concatenate([edge, own, edge]), width)
    places = np.flatnonzero(highest == grams)
    return grams[places], places


def stretches(data: np.ndarray, length: int, repeated: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, number of strings, mark) of each run of strings whose shared mark is in ``repeated``."""
    own = _sliding(np.minimum, string_hashes(data, GRAM), length - GRAM + 1)
    starts = np.append(0, np.flatnonzero(own[1:] != own[:-1]) + 1)
    sizes, marks = np.diff(np.append(starts, len(own))), own[starts].view(np.int64)
    keep = np.isin(marks, repeated)
    yield from zip(starts[keep].tolist(), sizes[keep].tolist(), marks[keep].tolist())


def repeated_strings(parts: list[bytes], length: int) -> list[np.ndarray]:
    """Starts in each part of the strings that occur again in any part, compared byte by byte."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    inside = np.ones(len(data) - length + 1, bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    places = np.flatnonzero(inside)
    hashes = string_hashes(data, length)[places]
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    same = np.flatnonzero(hashes[1:] == hashes[:-1])
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    equal = np.ones(len(same), bool)
    for at in range(0, len(same), 10_000):
        pair = same[at:at + 10_000]
        equal[at:at + 10_000] = (strings[places[pair]] == strings[places[pair + 1]]).all(axis=1)
    hit = np.zeros(len(places), bool)
    hit[same[equal]] = hit[same[equal] + 1] = True
    # Different strings with one hash: all strings of that hash are grouped by their bytes.
    for value in np.unique(hashes[same[~equal]]):
        found: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(hashes == value):
            found.setdefault(strings[places[i]].tobytes(), []).append(i)
        for equals in found.values():
            hit[equals] = len(equals) > 1
    hits = np.sort(places[hit])
    begins = ends - [len(p) for p in parts]
    return [own - begin for own, begin in zip(np.split(hits, np.searchsorted(hits, ends[:-1])), begins)]


def removed_bytes(size: int, places: np.ndarray, length: int) -> np.ndarray:
    """Mask of the bytes that the strings starting at ``places`` cover."""
    change = np.zeros(size + 1, np.int32)
    change[places] += 1
    change[places + length] -= 1
    # Starts are distinct, so plain indexing counts each once.
    return np.cumsum(change[:size]) > 0


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id`` of every row with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A null text is an empty one.  Two rows with the same text repeat each
    other, whatever their ids.  ``length`` is at least ``GRAM``.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    source = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"))
    source = source.select("doc_id", F.unhex(F.md5("data")).alias("text_key"), "data")
    long = source.where(F.length("data") >= length)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [marked_places(np.frombuffer(raw, np.uint8), length) for raw in batch["data"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "marks": [m.view(np.int64) for m, _ in found],
                                "places": [p.astype(np.int32) for _, p in found]})

    sampled = storage.stored(
        long.select("text_key", "data").mapInPandas(sample, MARKS)
        .select("text_key", F.inline(F.arrays_zip("marks", "places"))).toDF("text_key", "mark", "place"), "marks")
    where = F.struct("text_key", "place")
    repeated = (sampled.groupBy("mark").agg(F.min(where).alias("a"), F.max(where).alias("b"))
                .where("a <> b").select("mark"))
    hopeful = sampled.join(repeated, "mark", "left_semi").groupBy("text_key").agg(
        F.collect_set("mark").alias("marks"))

    def cut_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows, held = [c.split()[0] for c in STRETCHES.split(", ")], [], 0
        for batch in batches:
            for key, raw, known in batch.itertuples(index=False):
                for start, size, mark in stretches(np.frombuffer(raw, np.uint8), length, known):
                    data = raw[start:start + size + length - 1]
                    rows.append((key, start, size, mark, hashlib.blake2b(data, digest_size=16).digest(), data))
                    held += len(data)
                    if held > LOT_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    texts = (long.select("text_key", "data").join(hopeful, "text_key")
             .dropDuplicates(["text_key"]).select("text_key", "data", "marks"))
    cut = storage.stored(texts.mapInPandas(cut_stretches, STRETCHES), "stretches")
    counted = storage.stored(cut.groupBy("mark", "digest").agg(F.count(F.lit(1)).alias("n")), "stretch-counts")
    single = counted.groupBy("mark").agg(F.min("n").alias("n")).where("n = 1").select("mark")
    unsure = storage.stored(cut.select("mark", "digest", "data").join(single, "mark", "left_semi")
                            .groupBy("mark", "digest").agg(F.first("data").alias("data")), "open-stretches")
    lots = 1 + (unsure.agg(F.sum(F.length("data"))).first()[0] or 0) // LOT_BYTES

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hits = repeated_strings(rows["data"].tolist(), length)
        out = rows[["mark", "digest"]].assign(hits=[h.astype("<u4").tobytes() for h in hits])
        return out[out["hits"].map(len) > 0]

    compared = unsure.groupBy(F.pmod(F.xxhash64("mark"), F.lit(lots))).applyInPandas(compare, HITS)
    whole = counted.where("n > 1").select("mark", "digest", F.lit(None).cast("binary").alias("hits"))
    once = counted.where("n = 1").select("mark", "digest")
    verdicts = whole.unionByName(compared.join(once, ["mark", "digest"], "left_semi"))
    starts = (cut.select("text_key", "start", "size", "mark", "digest").join(verdicts, ["mark", "digest"])
              .groupBy("text_key").agg(F.collect_list(F.struct("start", "size", "hits")).alias("places")))
    copies = (long.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("text_key", F.lit(True).alias("copied")))
    facts = storage.stored(starts.join(copies, "text_key", "full"), "repeated-strings")

    @F.pandas_udf(RESULT)
    def keep(data: pd.Series, places: pd.Series, copied: pd.Series) -> pd.DataFrame:
        out = []
        for raw, found, whole in zip(data, places, copied):
            gone = np.full(len(raw), bool(whole) and whole == whole)
            if found is not None and len(found) and not gone.any():
                at = [p["start"] + (np.arange(p["size"]) if p["hits"] is None else
                                    np.frombuffer(p["hits"], "<u4").astype(np.int64)) for p in found]
                gone = removed_bytes(len(raw), np.concatenate(at), length)
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=RESULT.names)

    joined = source.join(facts, "text_key", "left")
    return joined.select("doc_id", keep("data", "places", F.coalesce("copied", F.lit(False)))
                         .alias("r")).select("doc_id", "r.*")
