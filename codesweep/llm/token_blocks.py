"""Token ids in binary files of patched frame-of-reference blocks.

A file is a run of segments, each holding whole documents.  Little-endian
layout of a segment:

    magic "PFR1", u32 documents, u64 ids, u32 blocks, u32 exceptions, u32 packed bytes
    i64 doc_id per document, u8 "id is null" per document, u32 ids per document
    per block of 128 ids: u32 minimum, u8 width, u8 exceptions, u32 start of its packed bytes
    exceptions: u8 position in the block and u32 high bits each, in block order
    packed bytes: id minus minimum, its low ``width`` bits

The width of a block fits the chosen percentile of its values; the bits that
larger values have above it are in the exceptions.  The block starts allow
reading any block alone (``read_block``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesweep.llm import storage, tokens

BLOCK = 128
HEADER = struct.Struct("<4sIQIII")
MAGIC = b"PFR1"
SEGMENT_IDS = 1 << 18
_HEADS = np.dtype([("low", "<u4"), ("width", "u1"), ("extra", "u1"), ("start", "<u4")])
_EXTRA = np.dtype([("at", "u1"), ("high", "<u4")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(values.view(np.uint8).reshape(len(values), BLOCK, 4), axis=2,
                         bitorder="little")[:, :, :width]
    return np.packbits(bits.reshape(len(values), -1), axis=1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, BLOCK, width)
    full = np.zeros((len(packed), BLOCK, 32), np.uint8)
    full[:, :, :width] = bits
    return np.packbits(full, axis=2, bitorder="little").view("<u4").reshape(-1, BLOCK)


def encode_segment(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray,
                   percentile: float = 0.95) -> bytes:
    """Bytes of one segment."""
    n_blocks = -(-len(ids) // BLOCK)
    table = np.zeros(n_blocks * BLOCK, "<u4")
    table[:len(ids)] = ids
    table[len(ids):] = ids[-1] if len(ids) else 0
    table = table.reshape(n_blocks, BLOCK)
    heads = np.zeros(n_blocks, _HEADS)
    if n_blocks:
        heads["low"] = table.min(axis=1)
        table = table - heads["low"][:, None]
        rank = min(BLOCK - 1, int(percentile * BLOCK))
        heads["width"] = np.frexp(np.partition(table, rank, axis=1)[:, rank].astype(float))[1]
    wide = heads["width"].astype(np.uint64)[:, None]
    high = (table.astype(np.uint64) >> wide).astype("<u4")
    block, at = np.nonzero(high)
    heads["extra"] = np.bincount(block, minlength=n_blocks)
    extra = np.zeros(len(block), _EXTRA)
    extra["at"], extra["high"] = at, high[block, at]
    sizes = heads["width"].astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    heads["start"] = starts
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(heads["width"][heads["width"] > 0]):
        rows = np.flatnonzero(heads["width"] == width)
        where = starts[rows][:, None] + np.arange(int(width) * (BLOCK // 8))
        packed[where] = _pack(np.ascontiguousarray(table[rows]), int(width))
    names = np.array([i or 0 for i in doc_ids], "<i8")
    nulls = np.array([i is None for i in doc_ids], "u1")
    return b"".join([
        HEADER.pack(MAGIC, len(doc_ids), len(ids), n_blocks, len(extra), len(packed)),
        names.tobytes(), nulls.tobytes(), np.array(lengths, "<u4").tobytes(),
        heads.tobytes(), extra.tobytes(), packed.tobytes()])


class Segment:
    """A decoded segment header with access to all ids or to a single block."""

    def __init__(self, stream):
        head = stream.read(HEADER.size)
        self.empty = not head
        if self.empty:
            return
        magic, docs, self.n_ids, blocks, extra, packed = HEADER.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a token block segment")

        def take(kind, count):
            return np.frombuffer(stream.read(np.dtype(kind).itemsize * count), kind)

        names, nulls, self.lengths = take("<i8", docs), take("u1", docs), take("<u4", docs)
        self.doc_ids = [None if z else int(i) for i, z in zip(names, nulls)]
        self.heads, self.extra = take(_HEADS, blocks), take(_EXTRA, extra)
        self.packed = take("u1", packed)
        self.extra_start = np.cumsum(self.heads["extra"], dtype=np.int64) - self.heads["extra"]

    def _blocks(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BLOCK), "<u4")
        heads = self.heads[rows]
        for width in np.unique(heads["width"][heads["width"] > 0]):
            some = np.flatnonzero(heads["width"] == width)
            where = heads["start"][some].astype(np.int64)[:, None] \
                + np.arange(int(width) * (BLOCK // 8))
            out[some] = _unpack(self.packed[where], int(width))
        counts = heads["extra"].astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        extra = self.extra[self.extra_start[rows][owner] + within]
        high = extra["high"].astype(np.uint64) << heads["width"][owner].astype(np.uint64)
        out[owner, extra["at"]] |= high.astype("<u4")
        return out + heads["low"][:, None]

    def ids(self) -> np.ndarray:
        return self._blocks(np.arange(len(self.heads))).reshape(-1)[:self.n_ids]

    def read_block(self, number: int) -> np.ndarray:
        end = min(BLOCK, self.n_ids - number * BLOCK)
        return self._blocks(np.array([number]))[0][:end]


WRITTEN = ("temporary string, name string, file_number long, n_documents long, n_ids long, "
           "n_bytes long")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int | None = 2) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``.  A null text is empty; null ids come
    first; rows that share an id follow each other by text.  ``end_id`` closes
    each document.  An empty table gives no files.  Returns the manifest: one row per file,
    ``file_number`` ascending with the ids.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokens.encoder(tokenizer_path).encode
        number = TaskContext.get().partitionId()
        out, names, lengths, ids, held, totals = None, [], [], [], 0, [0, 0]

        def flush() -> None:
            joined = np.frombuffer(b"".join(ids), "<u4")
            out.write(encode_segment(names, lengths, joined))
            totals[0] += len(names)
            totals[1] += len(joined)

        for batch in batches:
            for doc_id, text_ids in zip(batch["doc_id"], encode(batch["text"])):
                out = out or storage.OutputFile(folder, f"ids-{number:06d}.pfr")
                names.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(text_ids + end)
                lengths.append(len(ids[-1]) // tokens.ID_BYTES)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    flush()
                    names, lengths, ids, held = [], [], [], 0
        if out:
            if names:
                flush()
            out.close()
            yield pd.DataFrame([[out.temporary, out.name, number, *totals, out.size]],
                               columns=[c.split()[0] for c in WRITTEN.split(", ")])

    rows = (docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("doc_id").alias("_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange("_key").sortWithinPartitions("_key", "text")
            .select("doc_id", "text"))
    return storage.commit(rows.mapInPandas(write, WRITTEN), folder)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids before it), ``ids`` (binary, u32)."""
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = storage.spread(manifest.select(
        "name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["name"], batch["first"]):
                with storage.open_input(folder, name) as stream:
                    while not (part := Segment(stream)).empty:
                        ids = part.ids()
                        ends = np.cumsum(part.lengths, dtype=np.int64)
                        starts = ends - part.lengths
                        yield pd.DataFrame({
                            "doc_id": pd.array(part.doc_ids, "Int64"), "start": start + starts,
                            "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})
                        start += part.n_ids

    return files.mapInPandas(read, "doc_id long, start long, ids binary")


def token_digests(stored_ids: DataFrame) -> DataFrame:
    """Length and crc32 of the ids of each document that ``read_token_files`` returned."""
    return stored_ids.select("doc_id", "start",
                             (F.length("ids") / tokens.ID_BYTES).cast("long").alias("n_tokens"),
                             F.crc32("ids").alias("ids_crc32"))
