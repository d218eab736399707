"""Corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests, personal data and benchmark passages included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from codesweep.llm import (decontaminate, packing, pii, quality_rules, repeated_spans,
                           similar_texts, storage, token_blocks, tokens, toxicity, url_filter,
                           warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, base string, spans long, document string"
ODD = ["", None, "   \n", "one", "A" * 3000, "Σ ΑΣ, don't <|endoftext|> x_y\t12", "é𝒳 中文,"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long = [prose(i, 40 * i + 60) for i in range(12)]
    edited = long[9].split()
    edited[100] = "changed"
    copies = [long[3], long[9], " ".join(edited), long[4][:900] + " " + long[5][:700]]
    rows = list(enumerate(ODD + long + copies)) + [(None, long[6]), (5, long[7]), (5, long[7])]
    return [(i, t, "en", "clash", 1, None) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids(text: str | None) -> list[int]:
    return tokens.encoder(VOCABULARY).ids(text or "") + [2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_whole_text_encoding(texts):
    encoder = tokens.TextEncoder(VOCABULARY, max_words=50)
    given = [row[1] or "" for row in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(given)] == \
        [encoder.ids(t) for t in given]


def test_packing_places_every_token_once(docs, texts, empty):
    rows = packing.pack(docs, VOCABULARY, capacity=256, unit=4).collect()
    assert sum(r["length"] for r in rows) == sum(len(token_ids(t[1])) for t in texts)
    pieces = Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in rows)
    want = Counter()
    for doc_id, text, *_ in texts:
        ids = token_ids(text)
        want.update((doc_id, at, len(ids[at:at + 256]), crc(ids[at:at + 256]))
                    for at in range(0, len(ids), 256))
    assert pieces == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_patterns_hold_the_demand_without_waste():
    demand = np.random.default_rng(1).integers(0, 900, 64)
    demand[24:] = 0
    plan = packing.plan_patterns(demand)
    assert (sum(counts * times for counts, times in plan) == demand).all()
    used = sum(times for _, times in plan)
    # Pieces this small can fill their sequences almost fully.
    assert used <= 1.002 * (demand * np.arange(1, 65)).sum() / 64 + 3


def test_token_files_give_the_ids_back(docs, texts, empty, spark):
    folder = storage.new_folder(spark, "ids")
    manifest = token_blocks.write_token_files(docs, folder, VOCABULARY)
    rows = token_blocks.read_token_files(manifest, folder).orderBy("start").collect()
    order = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or ""))
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == \
        [(t[0], token_ids(t[1])) for t in order]
    none = storage.new_folder(spark, "ids")
    assert token_blocks.read_token_files(
        token_blocks.write_token_files(empty, none, VOCABULARY), none).count() == 0


def test_block_reading_and_exceptions():
    import io
    ids = np.random.default_rng(0).integers(0, 60, 1000).astype("<u4")
    ids[::97] = 4_000_000_000
    part = token_blocks.Segment(io.BytesIO(token_blocks.encode_segment([7, None], [400, 600], ids)))
    assert (part.ids() == ids).all() and part.doc_ids == [7, None]
    assert (part.read_block(7) == ids[896:]).all()


def test_similar_texts_equal_brute_force(docs, texts, empty):
    def grams(text):
        words = (text or "").split()
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = [grams(t[1]) for t in texts]
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b))
             for i, a in enumerate(sets)]
    rows = similar_texts.similar_texts(docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == \
        Counter((t[0], n) for t, n in zip(texts, links))
    kept = similar_texts.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.where("text IS NOT NULL").count() == len({t[1] for t in texts if t[1] is not None}) - 1
    assert similar_texts.similar_texts(empty).count() == 0


def test_repeated_strings_equal_brute_force(docs, texts, empty):
    data = [(t[0], (t[1] or "").encode()) for t in texts]
    seen = Counter(b[i:i + 400] for _, b in data for i in range(len(b) - 399))
    want = Counter()
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        want[doc_id, len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest()] += 1
    rows = repeated_spans.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"])
                   for r in rows) == want
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_passages_are_found_with_edits(spark, empty):
    item = prose(99, 40).split()
    changed = item[:10] + ["new"] + item[11:25] + item[26:]
    host = prose(98, 100)
    docs = spark.createDataFrame(
        [(1, f"{host} {' '.join(item).upper()} {host}"), (2, f"{host} {' '.join(changed)}"),
         (3, host), (4, None), (5, " ".join(item[:20]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")],
                                  "item_id long, text string")
    found = decontaminate.find_passages(docs, items)
    assert [tuple(r) for r in found.select("document.doc_id", F.inline("passages"))
            .orderBy("doc_id").collect()] == [(1, 7, 100, 140, 0), (2, 7, 100, 139, 2)]
    assert decontaminate.find_passages(docs, items.limit(0)).where("size(passages) > 0").count() == 0


def test_passages_cut_at_the_start_are_found_in_their_text():
    items = [(n, prose(n, n).split()) for n in (40, 59)]
    benchmark = decontaminate.Benchmark(items)
    texts = [" ".join([*words[cut:], prose(1000 + cut, 30)]) for _, words in items for cut in range(1, 8)]
    want = [[[n, 0, n - cut, cut]] for n, _ in items for cut in range(1, 8)]
    assert benchmark.search(texts) == want
    assert [benchmark.search([text])[0] for text in texts] == want


def test_most_edited_passages_are_found_with_the_stated_recall():
    draw = random.Random(3)
    for length in (15, 20, 32, 40, 59, 64):
        items = [(i, prose(1000 * length + i, length).split()) for i in range(200)]
        texts = []
        for i, words in items:
            changed = list(words)
            for place in draw.sample(range(length), length // 5):
                changed[place] = f"new{place}"
            texts.append(f"{prose(i, 20)} {' '.join(changed)} {prose(i + 500, 20)}")
        found = decontaminate.Benchmark(items).search(texts)
        assert sum(i in [p[0] for p in hits] for i, hits in enumerate(found)) >= 0.98 * len(items)


PII_TEXTS = ["a@b.com_x@y.z x@y@z.com.", "1.2.3.4.5 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111 5",
             "+1 (988) 555-2485) +12 +123456789012345678", "é𝒳 a.b@c.de 𝒳 f@g.h", "@@@ ...",
             "4111111111111111, 10.0.0.1 and c@d.ef", "9" * 9000 + " 1" * 3000]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
               for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else 0,
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_formats_equal_plain_patterns(spark, docs):
    given = PII_TEXTS + ODD
    table = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    rows = pii.find(table).select("document.doc_id", pii.written("base").alias("b")).collect()
    assert dict(map(tuple, rows)) == {
        i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items()
                    for m in re.finditer(p, t or "") if valid(k, m[0]))
        for i, t in enumerate(given)}
    redacted = pii.redact(table).where("doc_id = 4").first()["text"]
    assert redacted == "é𝒳 [EMAIL] 𝒳 [EMAIL]"
    assert pii.redact(docs).columns == docs.columns


def test_values_after_telling_words_are_redacted(spark):
    # These credentials are made up for the test.
    secrets = {'say token = "%s" now' % ("0a1b2c3d4e" * 4): 'say token = "[SECRET]" now',
               "password=correcthorse, then": "password=[SECRET], then",
               "{'api_key' : 'two words!'}": "{'api_key' : '[SECRET]'}",
               "if secret == x1y2: 7 tokens": "if secret == [SECRET]: 7 tokens",
               "passwd: a=b&c=d9": "passwd: [SECRET]",
               'token = "" and no secret': 'token = "" and no secret'}
    hashes = [f"{prose(i, 5)} token = \"{hashlib.sha1(bytes([i])).hexdigest()}\" {i} {prose(i, 5)}"
              for i in range(60)]
    table = spark.createDataFrame(list(enumerate([*secrets, *hashes])), "doc_id long, text string")
    redacted = [r["text"] for r in pii.redact(table).orderBy("doc_id").collect()]
    assert redacted[:len(secrets)] == list(secrets.values())
    assert all('token = "[SECRET]"' in text for text in redacted[len(secrets):])


def test_statistics_equal_a_plain_count(texts):
    def repeated(words):
        runs = Counter(zip(words, words[1:], words[2:]))
        return len({i + k for i in range(len(words) - 2) for k in range(3)
                    if runs[tuple(words[i:i + 3])] > 1})

    for text in [t[1] or "" for t in texts] + ["a b c a b c d", "x x x x", "l\nl\n\n \n \nl #$"]:
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        got = quality_rules._statistics(text)
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                           len(lines) - len(set(lines)), repeated(words))


def test_rules_and_scores_hold_on_unseen_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen, unseen = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    kept = quality_rules.judge(docs, quality_rules.fit(docs, seen)).select("document.doc_id", "kept",
                                                                           "base_failed")
    judged = kept.join(unseen, "doc_id").where("NOT base_failed")
    assert judged.where("kept <> (quality = 1)").count() <= 0.05 * judged.count()
    machine = toxicity.fit(docs, seen)
    scored = docs.select("doc_id", toxicity.score(machine).alias("s")).join(unseen, "doc_id")
    assert scored.where("s >= 0.7 AND toxic = 0").count() <= 0.02 * scored.count()
    assert scored.where("toxic = 1").agg(F.avg("s")).first()[0] > \
        scored.where("toxic = 0").agg(F.avg("s")).first()[0] + 0.3
    assert toxicity.fit(docs, labels.limit(0)).probability(None) < 0.5


def test_rules_learn_from_every_labelled_text(spark):
    # Made-up texts: six of very many are shouted, and those alone are poor.
    texts = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr(
        "if(id % 10000 = 9, repeat('LOUD WORDS ', 5), concat('calm words ', id))").alias("text"))
    labels = texts.select("doc_id", F.expr("int(doc_id % 10000 <> 9)").alias("quality"))
    judged = quality_rules.judge(texts, quality_rules.fit(texts, labels)).where("rejected_by IS NOT NULL")
    assert {r[0] for r in judged.select("document.doc_id").collect()} == set(range(9, 60_000, 10_000))


def test_words_that_are_toxic_only_together_are_learned(spark):
    random = np.random.default_rng(1)

    # Made-up texts: two harmless words that make a text toxic when both occur.
    def text(*words):
        return " ".join([*(f"w{i}" for i in random.integers(0, 500, 10)), *words])

    kinds = [(), ("alpha",), ("beta",), ("alpha", "beta")]
    rows = [(i, text(*kinds[i % 4]), int(i % 4 == 3)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(table.drop("toxic"), table.drop("text"))
    right = [(machine.probability(text(*kinds[i % 4])) >= 0.7) == (i % 4 == 3) for i in range(400)]
    assert np.mean(right) > 0.97
    either = table.withColumn("toxic", F.expr("int(doc_id % 4 IN (1, 2))"))
    machine = toxicity.fit(table.drop("toxic"), either.drop("text"))
    right = [(machine.probability(text(*kinds[i % 4])) >= 0.7) == (i % 4 in (1, 2)) for i in range(400)]
    assert np.mean(right) > 0.9
    assert 0 < toxicity.fit(table.limit(0), either).probability("alpha") < 1


def test_archives_give_the_pages_back(spark):
    long, other = "é" * 600, "b" * 1500
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/\r\n3", "short"), (4, "u", "short"),
             (5, "u", None), (None, "u", other), (9, "u", other), (9, "u", other)]
    folder = storage.new_folder(spark, "archives")
    manifest = warc.write_archives(spark.createDataFrame(
        pages, "page_id long, url string, html string"), folder, max_file_bytes=600)
    rows = warc.read_archives(manifest, folder).collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in rows) == Counter(
        [(1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None),
         (5, "response", None), (None, "revisit", 9), (9, "response", None), (9, "revisit", 9)])
    sha = {p: hashlib.sha1((h or "").encode()).hexdigest() for p, _, h in pages}
    assert all(r["payload_digest"] == sha[r["page_id"]] for r in rows)
    assert manifest.count() > 1


def test_url_rules_and_classifier(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://b.com/?q", "b.com/x",
            "ftp://x.net/es/#t", None, "http://cheap-pills.org/", "http://netnet/es/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://{w}-pills.org/", True) for w in ("buy", "best", "my")]
        + [(f"http://{w}.org/", False) for w in ("school", "museum", "library")],
        "url string, blocked boolean")
    rules = [url_filter.UrlRule("allow", "com", "/"), url_filter.UrlRule("block", "example.com", "/en/"),
             url_filter.UrlRule("allow", "www.example.com", "/en/"),
             url_filter.UrlRule("block", "net", "/es/")]
    rows = url_filter.judge(table, labelled, rules).orderBy("page.page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/", "example.com/en/"),
        ("b.com", "/", "com/"), ("", "", None), ("x.net", "/es/", "net/es/"), ("", "", None),
        ("cheap-pills.org", "/", None), ("netnet", "/es/", None)]
    assert rows[6]["verdict"] == "block" and rows[1]["verdict"] == "block"


def test_equal_hashes_of_different_strings_are_told_apart(monkeypatch):
    parts = [b"abcabc" * 3, b"xbcabcab", b"zzzz", b"yz"]
    strings = Counter(p[i:i + 4] for p in parts for i in range(len(p) - 3))
    want = [[i for i in range(len(p) - 3) if strings[p[i:i + 4]] > 1] for p in parts]
    assert [h.tolist() for h in repeated_spans.repeated_strings(parts, 4)] == want
    monkeypatch.setattr(repeated_spans, "string_hashes",
                        lambda data, length: np.zeros(len(data) - length + 1, np.uint64))
    assert [h.tolist() for h in repeated_spans.repeated_strings(parts, 4)] == want


def test_every_proposal_counts_in_the_fit(spark, monkeypatch):
    # Made-up codes, more than fit in a small sample.
    docs = spark.range(0, 300, numPartitions=4).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 100), i -> concat('k', id * 100 + i)), ' ') AS _text")
    kept, stored = [], pii.storage.stored
    monkeypatch.setattr(pii.storage, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    assert pii.fit(pii.propose(pii.find_formats(docs))) is None
    assert kept[0].agg({"n": "sum"}).first()[0] == 30_000
