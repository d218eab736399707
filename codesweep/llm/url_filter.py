"""URL filtering: host and path rules first, then a character n-gram classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALLOW, BLOCK = "allow", "block"
SIZES = (3, 4, 5)
BUCKETS = 1 << 16


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), CAPITALS, CAPITALS.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class UrlRule:
    """Decides for ``host``, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        return (((F.col("host") == self.host) | F.col("host").endswith(f".{self.host}"))
                & F.col("path").startswith(self.path))


def first_rule(rules: list[UrlRule]) -> Column:
    """The longest fitting rule as (rule, verdict); null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"),
                         F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(), named).otherwise(chosen)
    return chosen


def ngrams(site: str, page: str) -> np.ndarray:
    """Distinct buckets of the n-grams of host and path, which are kept apart."""
    parts = (f"h^{site}$", f"p^{page}$")
    return np.unique([xxh32_intdigest(p[0] + p[i:i + n]) % BUCKETS for p in parts for n in SIZES
                      for i in range(1, max(2, len(p) - n + 1))])


def train(sites: list[str], pages: list[str], blocked: np.ndarray, rounds: int = 300,
          rate: float = 1.0, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of the class-balanced logistic regression; zeros for an empty table."""
    rows = [ngrams(s, p) for s, p in zip(sites, pages)]
    weights, bias = np.zeros(BUCKETS), 0.0
    if not rows:
        return weights, bias
    at, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    size = 1 / np.sqrt(np.bincount(owner, minlength=len(rows)))
    each = np.where(blocked, 0.5 / max(blocked.sum(), 1), 0.5 / max((~blocked).sum(), 1))
    for _ in range(rounds):
        score = np.bincount(owner, weights[at], len(rows)) * size + bias
        error = each * (1 / (1 + np.exp(-score)) - blocked)
        weights -= rate * (np.bincount(at, (error * size)[owner], BUCKETS) + penalty * weights)
        bias -= rate * error.sum()
    return weights, bias


def judge(urls: DataFrame, labelled: DataFrame, rules: list[UrlRule],
          max_labelled: int = 10_000) -> DataFrame:
    """All columns of ``urls`` as ``page``, with host, path, rule, verdict and ``blocked_score``.

    ``labelled`` holds ``url`` and ``blocked`` (boolean); its first
    ``max_labelled`` rows in URL order train the classifier.  A rule's verdict
    outweighs the classifier, which blocks from a score of 0.5.  A null URL and
    one without ``://`` have an empty host and path.
    """
    table = (labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
             .select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked")
             .distinct().orderBy("host", "path", "blocked").limit(max_labelled).toPandas())
    weights, bias = train(list(table["host"]), list(table["path"]), table["blocked"].to_numpy(bool))

    @F.pandas_udf("double")
    def blocked_score(sites: pd.Series, pages: pd.Series) -> pd.Series:
        def one(site: str, page: str) -> float:
            at = ngrams(site, page)
            return 1 / (1 + np.exp(-(weights[at].sum() / np.sqrt(len(at)) + bias)))

        return pd.Series([one(s, p) for s, p in zip(sites, pages)], dtype=float)

    parts = urls.select(F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("page"),
                        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    scored = parts.withColumn("found", first_rule(rules)).withColumn(
        "blocked_score", blocked_score("host", "path"))
    learned = F.when(F.col("blocked_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "blocked_score")
