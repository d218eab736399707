"""Groups of spelling variants, found through pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Bigrams are ranked from rare to common.  The first three of a word are
its prefix, and two of these that do not overlap, chosen by dynamic programming
for the fewest words that hold them, are its pivots.  One edit spoils at most one
pivot, so of two near words the one whose prefix ends earlier has a pivot in the
other's prefix.  The edit then lies to one side of it, and the other side, the
shared bigram included, is equal: words meet on that side and are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesweep.llm import storage

WORD = re.compile(rb"[a-z\xC0-\xFF]+")
#: One edit spoils at most two bigrams.
PREFIX, PIVOTS = 3, 2
#: Bounds on what a task holds while it counts.
TEXTS_AT_ONCE, WORDS_HELD = 100, 200_000
GRAMS = "word string, n long, last int, pivot boolean, side string"


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the runs of Latin letters in ``docs``, with A to Z in lower case."""
    def counted(found: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in found], pa.string()),
                                "n": pa.array(found.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                for text in batch.column(0).slice(start, TEXTS_AT_ONCE).to_pylist():
                    # One byte per character; characters outside Latin-1 become question marks.
                    found.update(WORD.findall(text.encode("latin-1", "replace").lower()))
                if len(found) > WORDS_HELD:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    texts = docs.where("text IS NOT NULL").select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigrams(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def choose_pivots(places: list[int], cost: dict[int, int]) -> list[int]:
    """The ``PIVOTS`` of the ascending ``places`` that do not overlap and cost least in all.

    ``best[k]`` holds the cheapest ``k`` bigrams among the places seen that end
    before the current one, built up from those of the place before.
    """
    settled = [(0, [])] + [None] * PIVOTS
    best = list(settled)
    for at, place in enumerate(places):
        # Bigrams that start one place apart overlap; of earlier ones all but the last are free.
        free = settled if at and places[at - 1] == place - 1 else best
        settled, best = best, list(best)
        for k in range(1, PIVOTS + 1):
            if free[k - 1] and (not best[k] or free[k - 1][0] + cost[place] < best[k][0]):
                best[k] = (free[k - 1][0] + cost[place], free[k - 1][1] + [place])
    return best[PIVOTS][1]


def index_entries(word: str, counts: dict[str, int], ranks: dict[str, int]) -> Iterator[tuple]:
    """(rank of the last prefix bigram, whether a pivot, one side) for both sides of each bigram."""
    grams = bigrams(word)
    ranked = sorted(range(len(grams)), key=lambda i: (ranks[grams[i]], i))
    last = ranks[grams[ranked[PREFIX - 1]]]
    pivots = choose_pivots(sorted(ranked[:PREFIX]), {i: counts[grams[i]] for i in ranked[:PREFIX]})
    for pivot, places in ((True, pivots), (False, [i for i in ranked if ranks[grams[i]] <= last])):
        for i in places:
            yield last, pivot, f"{i}<{word[:i + 2]}"
            yield last, pivot, f"{len(word) - i}>{word[i:]}"


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words in ``words`` (word, n).

    Words are distinct and have at least ``PREFIX + 1`` characters.
    """
    held = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))).alias("gram"))
    # Words are written in 90 letters, so there are at most 8,100 bigrams.
    counts = {r["gram"]: r["count"] for r in held.groupBy("gram").count().collect()}
    ranks = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(w, n, *entry) for w, n in zip(batch["word"], batch["n"])
                                for entry in index_entries(w, counts, ranks)],
                               columns=[c.split()[0] for c in GRAMS.split(", ")])

    entries = storage.stored(words.mapInPandas(index, GRAMS), "bigram-index")
    one = entries.where("pivot").select("side", "word", "n", "last")
    other = entries.where("NOT pivot").select(
        "side", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    met = one.join(other, "side").where(
        (F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n")
    turned = met.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                        F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from ``word`` to ``form`` end; each pass doubles the step."""
    steps = storage.stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = storage.stored(steps.join(on, "root", "left"), "forms")
        if longer.where("next IS NOT NULL").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """One row per frequent word of ``docs`` (``text``) with the form it is a variant of.

    ``form`` is the most frequent near word, the first in code-point order of
    equals, if it occurs at least ``ratio`` times as often as the word's ``n``;
    otherwise null.  ``root`` is where the forms lead in the end, the word itself
    if it has none.  ``n_near`` counts the near words and ``form_n`` is the form's
    count.  Null and empty texts hold no words, repeated rows count each time, and
    an empty table gives no rows.
    """
    if least_length < PREFIX + 1:
        raise ValueError(f"words need at least {PREFIX + 1} characters to have two separate pivots")
    words = storage.stored(count_words(docs).where(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.first("n").alias("n"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    linked = F.col("n") * ratio <= -F.col("best.less")
    forms = storage.stored(best.select(
        "word", "n_near", F.when(linked, F.col("best.form")).alias("form"),
        F.when(linked, -F.col("best.less")).alias("form_n")), "near-words")
    roots = follow(forms.where("form IS NOT NULL"))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
