"""Personal data in texts: fixed formats, and secrets that boosted trees pick out.

Everything is a column expression, so texts stay inside Spark's own engine.
Four formats (email, ip, card, phone) are exact.  For the rest, generators
propose every token that holds a digit or an @, the value after its last
``=`` or ``:``, and every value after a telling word such as ``password =``.
Values after telling words are secrets.  Gradient-boosted trees, trained on all
proposals with labels from the exact formats and from telling words, weigh the
form of the others.  A threshold set on the third of the proposals that the
trees have not seen decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesweep.llm import storage

# Leftmost matches as for the plain patterns.  Runs are possessive and begin where a run
# begins (or where the last match ended), so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
DIGITS = "regexp_replace(m.match, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": f"m.match RLIKE '^{PART}([.]{PART}){{3}}$'",
    "card": f"length({DIGITS}) BETWEEN 13 AND 19 AND luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) BETWEEN 9 AND 15",
}
SECRET = "secret"
KINDS = [*PATTERNS, SECRET]
#: Spark picks the limits that trees may test from all rows up to the square of this number.
MAX_BINS = 1024
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: A telling word, its sign and the quote that may open the value, as in ``"token" := "``.
TELLING = (r"(?i)(?:password|passwd|secret|token|api_?key|private_?key)"
           r"[\x22\x27]?\s*+[=:]++>?\s*+[\x22\x27]?+")
#: A quoted value goes up to its closing quote, any other up to white space or closing marks.
TOLD = TELLING + (r"(?:(?<=\x22)[^\x22\r\n]++(?=\x22)|(?<=\x27)[^\x27\r\n]++(?=\x27)"
                  r"|(?=[^\s\x22\x27])\S*[^\s\x22\x27.,;:!?])")
#: Form and context of a proposal ``c``.
FEATURES = {
    "characters": "length(c.match)",
    "digits": "length(regexp_replace(c.match, '[^0-9]', ''))",
    "capitals": "length(regexp_replace(c.match, '[^A-Z]', ''))",
    "small_letters": "length(regexp_replace(c.match, '[^a-z]', ''))",
    "marks": "length(regexp_replace(c.match, '[A-Za-z0-9]', ''))",
    "at_signs": "length(regexp_replace(c.match, '[^@]', ''))",
    "digit_letter_changes":
        "length(regexp_replace(regexp_replace(c.match, '[0-9][A-Za-z]', '#'), '[^#]', ''))",
    "telling_word": "int(c.told)",
}


def _quoted(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def matches(text: str, pattern: str) -> str:
    """SQL for the matches in column ``text`` as (match, size), sizes with the gap before."""
    quoted = _quoted(pattern)
    gaps = f"split({text}, '{quoted}', -1)"
    found = f"regexp_extract_all({text}, '{quoted}', 0)"
    sized = (f"zip_with({found}, {gaps}, (m, g) -> named_struct("
             "'match', m, 'size', length(g) + length(m)))")
    # The last gap has no match.
    return f"filter({sized}, x -> x.match IS NOT NULL)"


def _placed(items: str) -> str:
    """SQL for (match, start, end) in code points from an array with ``match`` and ``size``."""
    end = f"aggregate(slice(transform({items}, y -> y.size), 1, i + 1), 0, (a, b) -> a + b)"
    return (f"transform(transform({items}, (x, i) -> named_struct('match', x.match, "
            f"'end', {end})), x -> named_struct('match', x.match, "
            "'start', x.end - length(x.match), 'end', x.end))")


def find_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``base``: spans (kind, start, end) of the exact formats."""
    out = docs
    for kind, pattern in PATTERNS.items():
        sign = "@" if kind == "email" else "+" if kind == "phone" else "."
        possible = "_text RLIKE '[0-9]'" if kind == "card" else f"contains(_text, '{sign}')"
        out = out.withColumn(f"_{kind}", F.expr(
            f"CASE WHEN {possible} THEN {matches('_text', pattern)} END"))
    for kind in PATTERNS:
        spans = f"filter({_placed(f'_{kind}')}, m -> {VALID[kind]})"
        out = out.withColumn(f"_{kind}", F.expr(
            f"coalesce(transform({spans}, m -> named_struct('kind', '{kind}', 'start', m.start, "
            "'end', m.end)), array())"))
    found = [F.col(f"_{kind}") for kind in PATTERNS]
    return out.withColumn("base", F.concat(*found)).drop(*(f"_{kind}" for kind in PATTERNS))


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with ``proposals``: (match, told, start, end, features).

    ``told`` marks the value after a telling word; no other proposal overlaps it.
    """
    tokens = docs.withColumn("_tokens", F.expr(
        f"CASE WHEN _text RLIKE '[0-9@]' THEN {matches('_text', TOKEN)} END"))
    tokens = tokens.withColumn("_told", F.expr(
        f"CASE WHEN _text RLIKE '[=:]' THEN {matches('_text', TOLD)} END"))
    for name in ("_tokens", "_told"):
        tokens = tokens.withColumn(name, F.expr(f"coalesce({_placed(name)}, array())"))
    value = f"regexp_replace(t.match, '^{_quoted(TELLING)}', '')"
    tokens = tokens.withColumn("_told", F.expr(
        f"transform(_told, t -> named_struct('match', {value}, 'told', true, "
        f"'start', t.end - length({value})))"))
    whole = ("transform(_tokens, t -> named_struct('match', regexp_replace(t.match, '[.,;!?]+$', ''),"
             " 'told', false, 'start', t.start))")
    value = ("transform(filter(_tokens, t -> t.match RLIKE '[=:][^=:]'), t -> named_struct('match', "
             "regexp_replace(regexp_extract(t.match, '[^=:]+$', 0), '[.,;!?]+$', ''), 'told', false, "
             "'start', t.start + length(regexp_replace(t.match, '[^=:]+$', ''))))")
    apart = (f"filter(concat({whole}, {value}), c -> NOT exists(_told, t -> "
             "t.start < c.start + length(c.match) AND c.start < t.start + length(t.match)))")
    features = ", ".join(f"double({sql})" for sql in FEATURES.values())
    return tokens.withColumn("proposals", F.expr(
        f"transform(filter(concat(_told, {apart}), c -> length(c.match) > 0), c -> named_struct("
        "'match', c.match, 'told', c.told, 'start', c.start, 'end', c.start + length(c.match), "
        f"'features', array({features})))")).drop("_tokens", "_told")


@dataclass(frozen=True)
class BoostedTrees:
    """A sum of regression trees as SQL over the array ``c.features``, and its threshold."""

    margin: str
    threshold: float


def _tree_sql(lines: list[str]) -> str:
    """SQL of the tree that Spark prints as nested If / Else / Predict lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split(':')[1])!r}D"
    test = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    low = _tree_sql(lines)
    lines.pop(0)
    high = _tree_sql(lines)
    return f"IF(c.features[{test[1]}] <= {float(test[2])!r}D, {low}, {high})"


def fit(found: DataFrame, trees: int = 8) -> BoostedTrees | None:
    """Trees from all distinct proposals; None if all are of one class.

    ``found`` has the columns ``base`` and ``proposals``.  Proposals of the same form
    and label are one row whose weight is their number.
    """
    known = ("exists(base, b -> b.start < c.end AND c.start < b.end) "
             "OR c.told OR c.match RLIKE '^(AKIA|ghp_|sk-)[A-Za-z0-9]{12,}$'")
    rows = found.select(F.explode(F.expr(
        f"transform(proposals, c -> named_struct('match', c.match, 'features', c.features, "
        f"'label', double({known})))")).alias("c")).select("c.*")
    forms = storage.stored(
        rows.groupBy("match").agg(F.max(F.struct("label", F.col("features").alias("f"))).alias("m"))
        .groupBy("m.label", (F.abs(F.xxhash64("match", F.lit(1))) % 3 == 0).alias("unseen"),
                 *(F.col("m.f")[i].alias(n) for i, n in enumerate(FEATURES)))
        .agg(F.count(F.lit(1)).alias("n")), "forms")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(forms)
    seen, unseen = rows.where("NOT unseen"), rows.where("unseen")
    if seen.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    model = GBTClassifier(featuresCol="v", labelCol="label", weightCol="n", maxIter=trees,
                          maxDepth=3, maxBins=MAX_BINS, seed=0).fit(seen)
    margin = " + ".join(f"{float(weight)!r}D * {_tree_sql(tree.toDebugString.splitlines()[1:])}"
                        for tree, weight in zip(model.trees, model.treeWeights))
    score = vector_to_array("rawPrediction")[1]
    # The margin that 99.5 in 100 unseen harmless proposals stay below, and at least even odds.
    limit = model.transform(unseen).where("label = 0").agg(F.percentile(score, 0.995, F.col("n"))).first()
    return BoostedTrees(margin, max(0.0, limit[0] or 0.0))


def find(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as ``document``, with ``base`` and ``spans``.

    ``spans`` holds the base spans, the values after telling words and the secrets
    that the trees add; no secret overlaps a base span.  A null or empty text has no spans.
    """
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                         F.coalesce("text", F.lit("")).alias("_text"))
    # Written once, so that the texts are searched once for both the fit and the result.
    found = storage.stored(propose(find_formats(source)).drop("_text"), "proposals")
    model = fit(found)
    chosen = "c.told" if model is None else \
        f"(c.told OR ({model.margin}) > {model.threshold!r}D)"
    apart = "NOT exists(base, b -> b.start < c.end AND c.start < b.end)"
    added = (f"filter(proposals, c -> {apart} AND {chosen})")
    # Of overlapping proposals the one that ends a token value is the narrower; it wins.
    return (found.withColumn("_added", F.expr(added)).withColumn("spans", F.expr(
        "concat(base, array_sort(transform(filter(_added, c -> NOT exists(_added, d -> "
        "d.start > c.start AND d.start < c.end)), c -> named_struct('kind', "
        f"'{SECRET}', 'start', c.start, 'end', c.end))))")).drop("proposals", "_added"))


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    found = find(docs)
    ordered = ("array_sort(spans, (a, b) -> CASE WHEN a.start < b.start THEN -1 "
               "WHEN a.start > b.start THEN 1 ELSE b.end - a.end END)")
    folded = (f"aggregate({ordered}, named_struct('done', '', 'at', 0), (a, s) -> named_struct("
              "'done', IF(s.start >= a.at, concat(a.done, substring(document.text, a.at + 1, "
              "s.start - a.at), '[', upper(s.kind), ']'), a.done), 'at', greatest(a.at, s.end)), "
              "a -> concat(a.done, substring(document.text, a.at + 1)))")
    text = F.expr(f"CASE WHEN size(spans) = 0 THEN document.text ELSE {folded} END")
    return found.withColumn("_new", text).select(
        *(F.col("_new").alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c)
          for c in docs.columns))
