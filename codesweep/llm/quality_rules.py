"""Quality filtering by a learned list of readable rules.

Sequential covering learns, from labelled text statistics, conjunctions of
thresholds that pick out poor documents: a rule grows condition by condition on
two thirds of the rows, is cut back on the rest, and the rows it covers leave
before the next one.  Every labelled text counts: Spark counts the rows under each
possible condition, and only these counts are compared on the driver.  The ordered
rules become one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from codesweep.llm.samples import known_labels
from codesweep.llm.storage import stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
         "n_marks", "n_lines"]
#: What rules may test: a name and its value from the statistics.  None depends on the length
#: of the text, so long texts are judged like short ones.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_upper / greatest(word_chars, 1)",
    "exclamations_per_word": "n_marks / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text holds at least twice."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = ids[:-2].copy()
    for shift in (1, 2):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        keys += ids[shift:len(ids) - 2 + shift]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for shift in range(WINDOW):
        covered[shift:len(keys) + shift] |= twice
    return int(covered.sum())


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    letters = np.frombuffer(raw, np.uint8)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            int(((letters >= 65) & (letters <= 90)).sum()), text.count("!"), len(lines))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_statistics(t) for t in texts], columns=STATS)


@dataclass(frozen=True)
class Rule:
    """Rejects rows that meet every condition (measure, '>=' or '<=', threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        return F.expr(" AND ".join(f"({MEASURES[n]}) {s} {t!r}D" for n, s, t in self.conditions))


def _either(tests: list[Column]) -> Column:
    return reduce(Column.__or__, tests, F.lit(False))


def _counts(rows: DataFrame, tests: list[Column]) -> list[tuple[int, int]]:
    """(poor, good) rows that pass each test."""
    found = rows.agg(*[F.count_if(test & kind) for test in tests for kind in (F.col("poor"), ~F.col("poor"))]).first()
    return list(zip(found[::2], found[1::2]))


def _limits(rows: DataFrame) -> tuple[int, int, dict[str, list[float]]]:
    """Poor and good rows, and each measure's quantiles among the poor ones."""
    shares = F.array(*[F.lit(i / 32) for i in range(33)])
    found = rows.agg(F.count_if("poor"), F.count_if(~F.col("poor")), *[
        F.percentile_approx(F.when(F.col("poor"), F.expr(sql).cast("double")), shares, 10_000)
        for sql in MEASURES.values()]).first()
    return found[0], found[1], {name: sorted(set(limits or [])) for name, limits in zip(MEASURES, found[2:])}


def _covered(rows: DataFrame, limits: dict[str, list[float]]) -> dict[tuple[str, str, float], tuple[int, int]]:
    """(poor, good) rows that meet each possible condition."""
    tests = [(name, sign, limit) for name, own in limits.items() for limit in own for sign in (">=", "<=")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(tests), 2), np.int64)
        for batch in batches:
            poor = batch["poor"].to_numpy(bool)
            values = {name: batch[name].to_numpy() for name in limits}
            for i, (name, sign, limit) in enumerate(tests):
                hit = values[name] >= limit if sign == ">=" else values[name] <= limit
                total[i] += (hit & poor).sum(), (hit & ~poor).sum()
        yield pd.DataFrame({"test": np.arange(len(tests)), "poor": total[:, 0], "good": total[:, 1]})

    measured = rows.select("poor", *[F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()])
    found = measured.mapInPandas(count, "test long, poor long, good long").groupBy("test").agg(
        F.sum("poor"), F.sum("good")).collect()
    return {tests[i]: (poor, good) for i, poor, good in sorted(found)}


def _grow(rows: DataFrame, max_conditions: int) -> Rule:
    chosen = []
    while len(chosen) < max_conditions:
        inside = rows.where(Rule(tuple(chosen)).column()) if chosen else rows
        poor_now, good_now, limits = _limits(inside)
        if not (poor_now and good_now):
            break
        before, best = np.log2(poor_now / (poor_now + good_now)), (1e-9, None)
        for condition, (p, n) in _covered(inside, limits).items():
            gain = p * (np.log2(p / (p + n)) - before) if p else 0
            if gain > best[0]:
                best = gain, condition
        if best[1] is None:
            break
        chosen.append(best[1])
    return Rule(tuple(chosen))


def learn_rules(rows: DataFrame, max_conditions: int = 3, min_precision: float = 0.95, min_rows: int = 3,
                min_share: float = 0.001) -> list[Rule]:
    """Ordered rules for the rows where ``poor`` is true.

    ``rows`` has the text statistics, ``poor`` and ``part`` (0, 1 or 2); store it first.
    A rule picks out at least ``min_rows`` poor rows and ``min_share`` of all, so the
    number of rules doesn't grow with the rows.
    """
    rules: list[Rule] = []
    (n_poor, _), = _counts(rows, [F.lit(True)])
    enough = max(min_rows, min_share * n_poor)

    def following(left: DataFrame) -> Rule | None:
        """The next rule, grown without one part and cut back on it; another part is tried if none is precise."""
        for part in range(3):
            full = _grow(left.where(F.col("part") != part), max_conditions).conditions
            if not full:
                continue
            shorter = [Rule(full[:k]) for k in range(1, len(full) + 1)]
            tests = [rule.column() for rule in shorter]
            worth = [(p - n) / max(p + n, 1) for p, n in _counts(left.where(F.col("part") == part), tests)]
            precise = [k for k, (p, n) in enumerate(_counts(left, tests))
                       if p >= enough and p >= min_precision * (p + n)]
            if precise:
                return shorter[max(precise, key=worth.__getitem__)]
        return None

    while rule := following(rows.where(~_either([rule.column() for rule in rules]))):
        rules.append(rule)
    return rules


def fit(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from all documents labelled ``quality`` 0 or 1.

    Without labels there are no rules, and only the base limits reject.
    """
    # Statistics are taken before the join, so that no text crosses the network.
    measured = docs.select("doc_id", text_statistics("text").alias("s")).join(known_labels(labels, "quality"), "doc_id")
    rows = measured.groupBy("doc_id").agg(F.first("label").alias("label"), F.min("s").alias("s")).select(
        "s.*", (F.col("label") == 0).alias("poor"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part"))
    return learn_rules(stored(rows, "labelled-statistics"))


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the row, from 1; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    chain = F.when(rules[0].column(), F.lit(1))
    for number, rule in enumerate(rules[1:], 2):
        chain = chain.when(rule.column(), F.lit(number))
    return chain


def judge(docs: DataFrame, rules: list[Rule], min_words: int = 50,
          max_repeated_percent: int = 50) -> DataFrame:
    """All columns of ``docs`` as ``document``, its statistics and ``kept``.

    A text fails the base limits if it has fewer than ``min_words`` words or if
    more than ``max_repeated_percent`` of them lie in repeated three-word
    windows.  Empty and null texts fail.
    """
    stats = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                        text_statistics(F.col("text")).alias("s")).select("document", "s.*")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (stats.withColumn("base_failed", failed).withColumn("rejected_by", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))
