"""Benchmark passages in documents, also with small edits.

A random walk turns a run of words into a sequence in which few edits change
few places (the CGK embedding): at each step it emits the current word, and a
random bit of that word and step decides whether to move on.  A few sampled
places of that sequence form a key.  Every word of every document starts a
window; windows whose key equals that of a window of an item are candidates, and
an exact edit distance over words decides.  Independent walks are added until
made-up items with as many edits as allowed are found with the stated recall.

Walks that meet at the same step go on together, so the windows of a text share
most of their steps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest

PLACES = 4
#: Share of the items with the most edits allowed that the walks must find.
RECALL = 0.99
TRIALS = 3000
MOST_WALKS = 256
ITEM_WINDOWS = 32
SEEN_BITS = 20
BATCH_WORDS = 100_000
ITEMS_PER_PASS = 10_000


def word_ids(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sampled_steps(size: int, walk: int) -> np.ndarray:
    """The places of the embedding that make the key of windows of ``size`` words."""
    random = np.random.default_rng([size, walk])
    return np.sort(random.choice(size, min(PLACES, size), replace=False))


def window_keys(ids: np.ndarray, sizes: list[int], walk: int) -> dict[int, np.ndarray]:
    """Key of the window at each word, per window size (a power of two).

    All places lie within the first ``size`` steps, which never leave the window.
    """
    wanted = {size: set(sampled_steps(size, walk).tolist()) for size in sizes}
    last = max(max(steps) for steps in wanted.values())
    bits = np.random.default_rng(walk).integers(1, 1 << 63, last + 1, dtype=np.uint64) * np.uint64(2) \
        + np.uint64(1)
    padded = np.concatenate([ids, np.zeros(last + 1, np.uint64)])
    keys = {size: np.zeros(len(ids), np.uint64) for size in sizes}
    at, owner = np.arange(len(ids)), None
    for step in range(last + 1):
        here = padded[at]
        mixed = here * bits[step]
        users = [size for size in sizes if step in wanted[size]]
        if users:
            emitted = (mixed ^ (mixed >> np.uint64(32))) * bits[step]
            emitted = emitted if owner is None else emitted[owner]
            for size in users:
                keys[size] += emitted
        at = at + (mixed >> np.uint64(63)).astype(np.int64)
        if step in (1, 4, 10, 22, 46, 94, 190, 382):
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1]
            index = np.cumsum(new) - 1
            owner, at = index if owner is None else index[owner], at[new]
    return keys


def window_offsets(length: int, size: int) -> np.ndarray:
    """Where the windows of an item start: at every word, or spread evenly in long items."""
    return np.unique(np.linspace(0, length - size, ITEM_WINDOWS).astype(int))


def walks_needed(size: int, length: int, edits: int, recall: float) -> int:
    """Fewest walks that find ``recall`` of random items of ``length`` words with ``edits`` edits.

    A third of the trials replaces words, one adds and one drops them; each third
    must reach the recall, with two standard errors to spare.
    """
    random = np.random.default_rng([size, length, edits])
    items = np.zeros((TRIALS, length + 1), np.uint64)
    items[:, :-1] = random.integers(1, 1 << 63, (TRIALS, length), dtype=np.uint64)
    changed = np.zeros((TRIALS, length + edits + 1), np.uint64)
    for trial, (row, item) in enumerate(zip(changed, items)):
        words = item[:-1].tolist()
        for at in sorted(random.permutation(length)[:edits].tolist(), reverse=True):
            new = int(random.integers(1, 1 << 63))
            words[at:at + (trial % 3 != 1)] = [new] if trial % 3 < 2 else []
        row[:len(words)] = words
    missed = np.arange(TRIALS)
    for walk in range(MOST_WALKS):
        own, other = (window_keys(rows[missed].ravel(), [size], walk)[size].reshape(len(missed), -1)
                      for rows in (items, changed))
        own = own[:, window_offsets(length, size)]
        missed = missed[[not np.isin(a, b).any() for a, b in zip(own, other)]]
        most = np.bincount(missed % 3, minlength=3).max()
        if most + 2 * most ** 0.5 <= (1 - recall) * TRIALS / 3:
            return walk + 1
    raise ValueError(f"{MOST_WALKS} walks don't find {recall:.0%} of items of {length} words "
                     f"with {edits} edits")


def passage(words: list[str], item: list[str], start: int, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the run of ``words`` near ``start`` closest to ``item``."""
    if start >= 0 and words[start:start + len(item)] == item:
        return 0, start, start + len(item)
    low = max(0, start - most)
    near = words[low:start + len(item) + most]
    if len(set(item).intersection(near)) < len(set(item)) - most:
        return None
    row = [(0, j) for j in range(len(near) + 1)]
    for i, word in enumerate(item, 1):
        before, row = row, [(i, 0)]
        for j, other in enumerate(near, 1):
            row.append(min((before[j - 1][0] + (word != other), before[j - 1][1]),
                           (before[j][0] + 1, before[j][1]), (row[j - 1][0] + 1, row[j - 1][1])))
    end = min(range(len(row)), key=lambda j: row[j][0])
    edits, begin = row[end]
    return (edits, low + begin, low + end) if edits <= most else None


@dataclass
class Benchmark:
    """Items to look for; an item may differ in ``max_edit_share`` of its words."""

    items: list[tuple[int | None, list[str]]]
    max_edit_share: float = 0.2
    recall: float = RECALL
    ids: list[np.ndarray] = field(default_factory=list)
    walks: dict[int, int] = field(default_factory=dict)
    table: dict[tuple[int, int], tuple[np.ndarray, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.items = [(i, words) for i, words in self.items if words]
        self.ids = [word_ids(words) for _, words in self.items]
        groups: dict[int, list[int]] = {}
        for number, (_, words) in enumerate(self.items):
            groups.setdefault(self.size(len(words)), []).append(number)
        for size, numbers in groups.items():
            # The hardest lengths: few windows, or the largest share of edits.
            lengths = sorted({len(self.items[n][1]) for n in numbers})
            hard = {lengths[0], max(lengths, key=lambda n: self.most_edits(n) / n)}
            self.walks[size] = max(walks_needed(size, n, self.most_edits(n), self.recall) for n in hard)
            ids = [self.ids[n] for n in numbers]
            offsets = [window_offsets(len(words), size) for words in ids]
            owners = np.repeat(numbers, [len(o) for o in offsets])
            for walk in range(self.walks[size]):
                keys = np.concatenate([window_keys(words, [size], walk)[size][o]
                                       for words, o in zip(ids, offsets)])
                order = np.argsort(keys, kind="stable")
                seen = np.zeros(1 << SEEN_BITS, bool)
                seen[keys >> np.uint64(64 - SEEN_BITS)] = True
                self.table[size, walk] = (seen, keys[order], owners[order],
                                          np.concatenate(offsets)[order])

    @staticmethod
    def size(length: int) -> int:
        """Words of a window: at most half the item if that leaves 8, so that some escape the edits."""
        whole = 1 << (length.bit_length() - 1)
        return whole // 2 if whole >= 16 else whole

    def most_edits(self, length: int) -> int:
        return int(self.max_edit_share * length)

    def candidates(self, ids: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item number, word of the text where it would start) without repeats.

        The text is the one that holds the common window.  The start is negative
        if the text begins within the item.
        """
        found = []
        for walk in range(max(self.walks.values())):
            sizes = [size for size, walks in self.walks.items() if walk < walks]
            for size, keys in window_keys(ids, sizes, walk).items():
                seen, known, owners, offsets = self.table[size, walk]
                places = np.flatnonzero(seen[keys >> np.uint64(64 - SEEN_BITS)])
                first = np.searchsorted(known, keys[places], "left")
                last = np.searchsorted(known, keys[places], "right")
                times = last - first
                # Every entry of the table with the key of a place, side by side with the place.
                entry = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
                at = np.repeat(places, times)
                text = np.searchsorted(starts, at, "right") - 1
                found.append(np.stack([text, owners[entry], at - starts[text] - offsets[entry]]))
        texts, numbers, firsts = np.concatenate(found, axis=1)
        order = np.lexsort((firsts, texts, numbers))
        rows = np.stack([texts, numbers, firsts])[:, order]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        rows = rows[:, new]
        return sorted(map(tuple, rows[:, self._share_words(ids, starts[rows[0]] + rows[2], rows[1])]
                          .T.tolist()))

    def _share_words(self, ids: np.ndarray, firsts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whether enough words near each place occur in its item; ``numbers`` is sorted."""
        words, codes = np.unique(ids, return_inverse=True)
        enough = np.zeros(len(firsts), bool)
        items, begins = np.unique(numbers, return_index=True)
        for number, begin, end in zip(items, begins, [*begins[1:], len(numbers)]):
            item = self.ids[number]
            most = self.most_edits(len(item))
            held = np.zeros(len(words), bool)
            code = np.minimum(np.searchsorted(words, item), len(words) - 1)
            held[code[words[code] == item]] = True
            near = np.arange(-most, len(item) + most)
            step = max(1, (1 << 22) // len(near))
            for at in range(begin, end, step):
                rows = slice(at, min(at + step, end))
                places = np.clip(firsts[rows, None] + near, 0, len(ids) - 1)
                enough[rows] = held[codes[places]].sum(axis=1) >= len(item) - most
        return enough

    def search(self, texts: list[str]) -> list[list[list[int | None]]]:
        """[item_id, first word, end word, edits] of the passages of each text."""
        split = [t.lower().split() for t in texts]
        # A zero after each text keeps windows from running into the next one.
        starts = np.cumsum([0, *(len(words) + 1 for words in split)])
        out: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        if self.items and any(split):
            ids, is_word = np.zeros(starts[-1], np.uint64), np.ones(starts[-1], bool)
            is_word[starts[1:] - 1] = False
            ids[is_word] = word_ids([w for words in split for w in words])
            for doc, number, at in self.candidates(ids, starts):
                best, item = out[doc].get(number), self.items[number][1]
                if best and best[0] == 0:
                    continue
                found = passage(split[doc], item, at, self.most_edits(len(item)))
                if found and (best is None or found < best):
                    out[doc][number] = found
        return [[[self.items[n][0], b, e, edits] for n, (edits, b, e) in sorted(found.items())]
                for found in out]


def _search_column(benchmark: Benchmark) -> Column:
    @F.pandas_udf(ArrayType(ArrayType(LongType())))
    def search(texts: pd.Series) -> pd.Series:
        out, batch, held = [], [], 0
        for text in texts:
            batch.append(text or "")
            held += len(batch[-1]) // 6
            if held >= BATCH_WORDS:
                out += benchmark.search(batch)
                batch, held = [], 0
        return pd.Series(out + benchmark.search(batch), dtype=object)

    return search(F.col("text"))


def find_passages(docs: DataFrame, items: DataFrame, max_edit_share: float = 0.2) -> DataFrame:
    """All columns of ``docs`` as ``document``, with ``passages``.

    A passage is (item_id, start, end, edits), counted in words, of the closest
    occurrence of an item in the text.  ``items`` (``item_id``, ``text``) is
    read in passes of a bounded number, each against all documents.  Case and
    white space don't count.  Null and empty texts hold no passage, and null
    and empty items occur nowhere.
    """
    found, block = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], (row["text"] or "").lower().split()))
        if len(block) == ITEMS_PER_PASS:
            found.append(_search_column(Benchmark(block, max_edit_share)))
            block = []
    found.append(_search_column(Benchmark(block, max_edit_share)))
    named = F.transform(F.concat(*found), lambda p: F.struct(
        p[0].alias("item_id"), p[1].alias("start"), p[2].alias("end"), p[3].alias("edits")))
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                       named.alias("passages"))
