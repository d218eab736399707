"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct lower-case words and their first letters.  The
machine weighs each term and, through factors, each pair of terms, so that a
word can count differently beside another.  It is fitted on a bounded sample
of labelled rows and scores whole texts.

Every term that occurs in a few sample rows takes part in the fit, also one that
says nothing by itself.  A penalty, measured by what chance alone would do to a
term, sets the weights and factors of terms without a use to zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh32_intdigest

from codesweep.llm.samples import labelled_sample

WORD = re.compile(r"\w+")
PREFIXES = (4, 5)
MEMO_WORDS = 400_000
#: Occurrences of terms that are added up at a time, so that sums take little memory.
STRETCH = 1 << 19


def word_terms(word: str) -> list[int]:
    """Hashes of a word and of its first letters."""
    return [xxh32_intdigest(word), *(xxh32_intdigest(word[:n] + "*") for n in PREFIXES
                                     if len(word) >= n)]


@F.pandas_udf(BinaryType())
def text_terms(texts: pd.Series) -> pd.Series:
    """Each text's number of distinct words, then its sorted distinct term hashes, as unsigned
    32-bit integers."""
    def terms(text: str | None) -> bytes:
        words = set(WORD.findall((text or "").lower()))
        hashes = np.unique(np.array([t for w in words for t in word_terms(w)], "<u4"))
        return np.append(np.array([len(words)], "<u4"), hashes).tobytes()

    return texts.map(terms)


@dataclass
class FactorizationMachine:
    """``bias + sum(w_i) + sum over pairs(v_i . v_j) / n`` over the terms of a text with n words.

    The division keeps the pairs of long texts, whose number grows with the
    square of the terms, from outweighing the terms themselves.
    """

    columns: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    memo: dict[str, list[int]] = field(default_factory=dict)

    def probability(self, text: str | None) -> float:
        found: set[int] = set()
        words = set(WORD.findall((text or "").lower()))
        for word in words:
            known = self.memo.get(word)
            if known is None:
                if len(self.memo) >= MEMO_WORDS:
                    self.memo.clear()
                known = [self.columns[t] for t in word_terms(word) if t in self.columns]
                self.memo[word] = known
            found.update(known)
        at = sorted(found)
        v = self.factors[at]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum()) / max(len(words), 1)
        return float(_sigmoid(self.bias + self.weights[at].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Sample:
    """Which of ``n_terms`` terms occur in which rows: parallel arrays of term and row numbers."""

    term: np.ndarray
    row: np.ndarray
    n_terms: int
    n_rows: int

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum over each row's terms of one value per term."""
        return self._summed(self.row, self.n_rows, self.term, values)

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum over each term's rows of one value per row."""
        return self._summed(self.term, self.n_terms, self.row, values)

    @staticmethod
    def _summed(group: np.ndarray, n_groups: int, source: np.ndarray, values: np.ndarray) -> np.ndarray:
        total = np.zeros(n_groups)
        for at in range(0, len(group), STRETCH):
            total += np.bincount(group[at:at + STRETCH], values[source[at:at + STRETCH]], n_groups)
        return total

    def only(self, terms: np.ndarray) -> _Sample:
        """The sample with the terms marked in ``terms`` alone, numbered anew."""
        kept = terms[self.term]
        return _Sample((np.cumsum(terms, dtype="i4") - 1)[self.term[kept]], self.row[kept], int(terms.sum()), self.n_rows)


def _pairs(sample: _Sample, factors: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sum of factors, and what its pairs of terms add to its score."""
    sums = np.stack([sample.by_row(f) for f in factors.T], 1)
    return sums, 0.5 * share * ((sums ** 2).sum(1) - sample.by_row((factors ** 2).sum(1)))


def _fit_weights(sample: _Sample, bias: float, weights: np.ndarray, pairs: np.ndarray, toxic: np.ndarray,
                 importance: np.ndarray, noise: np.ndarray, steps: int) -> tuple[float, np.ndarray]:
    """Better bias and term weights, given what pairs add to each row's score.

    Takes accelerated proximal steps on the log loss.
    """
    size = importance * (sample.by_row(np.ones(sample.n_terms)) + 1)
    curve, bias_curve = sample.by_term(size) / 4, size.sum() / 4
    ahead_bias, ahead = bias, weights
    for step in range(steps):
        error = (_sigmoid(ahead_bias + sample.by_row(ahead) + pairs) - toxic) * importance
        next_bias = ahead_bias - error.sum() / bias_curve
        moved = ahead - sample.by_term(error) / curve
        moved = np.sign(moved) * np.maximum(np.abs(moved) - noise / curve, 0)
        push = step / (step + 3)
        ahead_bias, ahead = next_bias + push * (next_bias - bias), moved + push * (moved - weights)
        bias, weights = next_bias, moved
    return float(bias), weights


def _fit_factors(sample: _Sample, factors: np.ndarray, base: np.ndarray, share: np.ndarray, toxic: np.ndarray,
                 importance: np.ndarray, noise: np.ndarray, steps: int) -> np.ndarray:
    """Better factors of all terms, given each row's score ``base`` without pairs.

    Terms whose factors the penalty has set to zero leave the sample after steps
    8, 16, 32 and so on, so that later steps are short.
    """
    result, place = np.zeros_like(factors), np.flatnonzero(factors.any(axis=1))
    sample, factors, noise = sample.only(factors.any(axis=1)), factors[place], noise[place]
    before = factors
    per_row = sample.by_row(np.ones(sample.n_terms))
    for step in range(steps):
        ahead = factors + step / (step + 3) * (factors - before)
        sums, pairs = _pairs(sample, ahead, share)
        error = (_sigmoid(base + pairs) - toxic) * importance * share
        slope = np.stack([sample.by_term(error * s) for s in sums.T], 1) - sample.by_term(error)[:, None] * ahead
        reach = share * np.sqrt((sums ** 2).sum(1) + 1)
        curve = sample.by_term(importance * reach ** 2 * per_row / 4 + np.abs(error) * per_row)[:, None]
        moved = ahead - slope / curve
        cut = 0.15 * noise[:, None] * np.sqrt(np.mean(reach ** 2)) / curve
        length = np.sqrt((moved ** 2).sum(1, keepdims=True))
        before, factors = factors, moved * np.maximum(1 - cut / np.maximum(length, 1e-12), 0)
        if step >= 7 and (step + 1) & step == 0:
            used = factors.any(axis=1)
            sample, place = sample.only(used), place[used]
            before, factors, noise = before[used], factors[used], noise[used]
            per_row = sample.by_row(np.ones(sample.n_terms))
    result[place] = factors
    return result


def _places(terms: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Positions in sorted ``terms`` of those values of ``some`` that occur there."""
    at = np.searchsorted(terms, some)
    at[at == len(terms)] = 0
    return at[terms[at] == some].astype("i4") if len(terms) else np.zeros(0, "i4")


def train(docs: list[np.ndarray], n_words: np.ndarray, toxic: np.ndarray, least_rows: int = 3,
          n_factors: int = 4, rounds: int = 3, steps: int = 60, certainty: float = 3.0,
          toxic_weight: float = 3.0) -> FactorizationMachine:
    """Fit on sorted term hashes and word counts of rows, toxic rows weighing more.

    All terms of at least ``least_rows`` rows take part.  A weight stays zero
    unless the term's rows depart from chance by ``certainty`` standard deviations.
    Weights and factors are fitted in turn: a word can matter by itself only once
    its pairs are known.
    """
    terms, total = np.unique(np.concatenate([np.zeros(0, "<u4"), *docs]), return_counts=True)
    terms = terms[total >= least_rows]
    found = [_places(terms, d) for d in docs]
    sample = _Sample(np.concatenate([np.zeros(0, "i4"), *found]),
                     np.repeat(np.arange(len(docs), dtype="i4"), [len(f) for f in found]), len(terms), len(docs))
    del found
    importance = np.where(toxic > 0, toxic_weight, 1.0)
    prior = np.clip(np.average(toxic, weights=importance) if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    noise = certainty * np.sqrt(sample.by_term(importance ** 2) * prior * (1 - prior))
    share = 1 / np.maximum(n_words, 1)
    bias, weights, pairs = float(np.log(prior / (1 - prior))), np.zeros(len(terms)), np.zeros(len(docs))
    factors = np.random.default_rng(0).normal(0, 0.1, (len(terms), n_factors))
    for _ in range(rounds if len(terms) else 0):
        bias, weights = _fit_weights(sample, bias, weights, pairs, toxic, importance, noise, steps)
        factors = _fit_factors(sample, factors, bias + sample.by_row(weights), share, toxic, importance,
                               noise, steps)
        pairs = _pairs(sample, factors, share)[1]
    used = np.flatnonzero((weights != 0) | factors.any(axis=1))
    return FactorizationMachine({int(t): i for i, t in enumerate(terms[used])}, bias, weights[used],
                                factors[used])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorizationMachine:
    """Machine from at most ``max_rows`` documents labelled ``toxic`` 0 or 1.

    Repeated ids count once.  Without labelled rows every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, "toxic", text_terms("text"), max_rows)
    rows = sample.toPandas().sort_values("doc_id")
    features = [np.frombuffer(t, "<u4") for t in rows["features"]]
    return train([f[1:] for f in features], np.array([f[0] for f in features], float),
                 rows["label"].to_numpy(float))


def score(machine: FactorizationMachine) -> Column:
    """Probability that the column ``text`` is toxic; null and empty texts get the bias alone."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return texts.map(machine.probability, na_action=None).astype(float)

    return probability(F.col("text"))
