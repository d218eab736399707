"""Conversation tries, near copies and spelling variants against brute force.

All conversations and texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from codesweep.llm import near_copies, prefix_trie, spelling

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"
DOCS = "doc_id long, text string, row_key string, node int"


def conversations() -> dict[int, list[tuple]]:
    draw = random.Random(3)
    made = {i: [("user", draw.choice("ab")) for _ in range(draw.randint(1, 7))] for i in range(60)}
    return made | {60: [("user", "é" * 50)] * 40, 61: [("", "")], 62: []}


def expected_nodes(turns: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    children, leaves, saved = Counter(), Counter(), Counter()
    children.update(node[:-1] for node in members if node)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(m), len(n), min(members[n[:-1]]) if n else None,
             min((c for c in m if len(turns[c]) == len(n)), default=None),
             len(m), children[n], leaves[n], saved[n]) for n, m in members.items()}


@pytest.mark.parametrize("shard_turns", [15, 10_000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    given = conversations()
    rows = [(c, i or None, role or None, text or None, "clash", 1)
            for c, own in given.items() for i, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "clash", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    nodes = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns, ids)).collect()
    assert len(nodes) == len(set(nodes))
    assert {tuple(r) for r in nodes} == expected_nodes(given)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns)).count() == 0


def test_pairs_close_where_counting_says():
    draw, bits, depth = random.Random(5), [], 0
    while len(bits) < 3000 or depth:
        step = 1 if not depth or (len(bits) < 3000 and draw.random() < 0.5) else -1
        bits.append(step)
        depth += step
    stack, want = [], {}
    for place, step in enumerate(bits):
        if step == 1:
            stack.append(place)
        else:
            want[stack.pop()] = place
    opens = np.flatnonzero(np.array(bits) == 1)
    assert prefix_trie.find_close(np.cumsum(bits), opens).tolist() == [want[p] for p in opens]


def edited(words: list[str], places: list[int]) -> str:
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def components(texts: list[tuple], words: int, threshold: float) -> dict[int, int]:
    sets = []
    for _, text in texts:
        own = (text or "").encode().lower().split()
        size = min(words, len(own))
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set())
    name = [doc_id for doc_id, _ in texts]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and len(a & b) >= threshold * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    return {doc_id: name[i] for i, (doc_id, _) in enumerate(texts)}


@pytest.mark.parametrize("lot_texts", [6, 2000])
def test_near_copies_equal_brute_force(spark, monkeypatch, lot_texts):
    # Small lots cut the group of edited copies, whose members are linked in chains.
    monkeypatch.setattr(near_copies, "LOT_TEXTS", lot_texts)
    monkeypatch.setattr(near_copies, "SHARED_TEXTS", 1)
    draw = random.Random(11)
    base = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [edited(base, list(range(0, 10 * k, 10))) for k in range(14)]
    texts += [" ".join(base).upper(), "", None, " \n", "One", "one", "one two", " ".join(base[:120]),
              "x y z w", "x y z w", "word " * 30_000, "word " * 9]
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()}
    assert found == components(rows, 4, 0.8)


def test_near_copies_of_odd_rows(spark):
    rows = [(None, "a b c d e", "", 1), (7, "a b c d e", "", 1), (7, "a b c d e", "", 1), (None, None, "", 1)]
    found = near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(tuple(r) for r in found) == Counter(
        {(None, 2, 7): 1, (7, 2, 7): 2, (None, 0, None): 1})
    assert near_copies.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_near_words_equal_brute_force(spark):
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(400)})
    given = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r["word"], r["near"]) for r in spelling.near_words(given).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if within_one_edit(a, b)}


def test_pivots_are_the_cheapest_apart():
    assert spelling.choose_pivots([2, 3, 4], {2: 5, 3: 1, 4: 5}) == [2, 4]
    assert spelling.choose_pivots([0, 1, 5], {0: 4, 1: 3, 5: 9}) == [1, 5]


def test_variants_lead_to_their_root(spark):
    texts = ["Garden " * 700, "gardan " * 60 + "gardans " * 7, "GARDÉN's", None, "", "gardän " * 5, "garden, x"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    rows = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert rows == {("garden", None, "garden", 701, 2, None), ("gardan", "garden", "garden", 60, 3, 701),
                    ("gardans", "gardan", "garden", 7, 1, 60), ("gardän", "garden", "garden", 5, 2, 701)}
    assert spelling.spelling_variants(docs.where("false")).count() == 0
