"""Quality by compression, hard negatives and the trie of conversation prefixes, against brute force or held-out labels."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import conversation_trie as T
from lakeload.llm import hard_negatives as H
from lakeload.llm import quality_zip as Z


def sentence(rng, words):
    return " ".join(rng.choice(words) for _ in range(rng.randrange(5, 60)))


def test_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(3)
    good, bad = ["river", "harbour", "letter", "evening", "of", "the"], ["win$$$", "click###", "now!!!", "free%%%", "cheap|"]  # made-up texts
    rows = [(n, sentence(rng, good if n % 2 else bad), n % 2 == 1, "x") for n in range(400)]
    rows += [(1000, None, True, "x"), (1001, "no label", None, "x")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, good boolean, score string")
    model = Z.train(labelled.drop("good"), labelled.where("doc_id % 5 != 0").select("doc_id", "good", "text"))
    odd = [(-1, None, None, None), (-2, "", None, None), (-3, "free%%% now!!! " * 60_000, None, None), (None, "evening of the river letter " * 9, None, None)]
    tested = labelled.where("doc_id % 5 = 0 and doc_id < 400").union(spark.createDataFrame(odd, labelled.schema))
    got = {r["doc_id"]: r["score"] for r in Z.score(tested, model).collect()}
    assert len(got) == 84 and all(0 <= score <= 1 for score in got.values())
    assert np.mean([(got[n] >= 0.5) == (n % 2 == 1) for n in range(0, 400, 5)]) >= 0.95
    assert got[-1] == got[-2] and got[-3] < 0.5 < got[None]


def test_scores_without_both_classes_or_rows(spark):
    rows = spark.createDataFrame([(1, "a b", True), (2, "c", True)], "doc_id long, text string, good boolean")
    assert {round(r["score"], 3) for r in Z.score(rows, Z.train(rows, rows)).collect()} == {round(2.5 / 3, 3)}
    empty = rows.limit(0)
    assert Z.score(rows, Z.train(rows, empty)).first()["score"] == 0.5 and Z.score(empty, Z.train(rows, rows)).isEmpty()


def test_blocks_hold_the_whole_text():
    for text in ("", "a", "é" * 5000, "x" * 4096, "x" * 4097):
        assert b"".join(Z.blocks(text)) == text.encode() and all(len(b) <= Z.BLOCK for b in Z.blocks(text))


def mined(rows):
    """Hard negatives by comparing every anchor with every row."""
    out = set()
    for anchor, vector, label in rows:
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, v, k in rows if i != anchor and len(v) == len(vector))
        for plus, positive, _ in [s for s in scores if s[2] == label][: H.POSITIVES]:
            fit = [(i, -s) for s, i, k in scores if k != label and 50 * -plus <= 100 * -s <= 95 * -plus]
            out |= {(anchor, positive, n, i, -plus, s) for n, (i, s) in enumerate(fit[: H.NEGATIVES], 1)}
    return out


@pytest.mark.parametrize("sent, columns", [(32 << 20, 1024), (3000, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sent, columns):
    monkeypatch.setattr(H, "SENT", sent)
    monkeypatch.setattr(H, "COLUMNS", columns)
    rng = random.Random(5)
    rows = [(n, [rng.randrange(-3, 6) for _ in range(4)], rng.randrange(3)) for n in range(250)]  # many equal scores
    rows += [(300 + n, [2, 1], n % 2) for n in range(12)]
    rows += [(400, [9 * 10**7, 1, 0, 0], 0), (401, [7 * 10**7, 0, 1, 0], 1), (405, [0, 3, 8 * 10**7, 0], 0), (406, [9 * 10**7, 1, 3, 0], 0)]
    odd = [(500, None, 1), (505, [1.0, None, 2.0, 1.0], 1), (510, [float("nan")] * 4, 0), (515, [float("inf")] * 4, 0), (520, [1.0] * 4, None), (525, [], 1)]
    given = [(i, [x / H.SCALE for x in v], k, "x") for i, v, k in rows] + [(*o, "x") for o in odd]
    df = spark.createDataFrame(given, "vec_id long, embedding array<double>, label int, score string").repartition(5)
    got = [tuple(r) for r in H.mine(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == mined(rows)
    assert H.mine(df.limit(0), F.col("vec_id") % 5 == 0).isEmpty()


def test_scores_are_exact_or_the_largest():
    rows = np.array([[3.0**20, 1.0], [3.0**13, 2.0]])
    assert H.scores(rows, rows).tolist() == [[H.MOST, 3**33 + 2], [3**33 + 2, 3**26 + 4]]
    assert H.scores(-rows, rows)[0, 0] == -H.MOST


def trie(conversations):
    """Every prefix with its figures, by listing all of them."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, found in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(found) - 1) * len(p[-1][1]) if p else 0
    sha = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p)).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], sha(p)) for p, m in members.items()}


@pytest.mark.parametrize("segment", [3, 64])
def test_trie_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(T, "SEGMENT", segment)
    rng = random.Random(1)
    known = {}
    for c in range(-20, 200):  # made-up chats, many of which go on from an earlier one
        start = known[rng.choice(list(known))][: rng.randrange(12)] if known and rng.random() < 0.7 else []
        known[c] = start + [(rng.choice(("u", "a")), rng.choice(("", "x", "yy", "zéz"))) for _ in range(rng.randrange(9))]
    known[900] = [("u", str(n % 3)) for n in range(400)]
    known[901] = known[900][:150] + [("a", "end")]
    rows = [(c, n, role or None, text or None, "x") for c, turns in known.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in known], "conv_id long")
    got = [tuple(r) for r in T.build(T.numbered(turns), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(known)


def test_trie_of_odd_tables(spark):
    kind = "conv_id long, turn long, role string, text string"
    empty = spark.createDataFrame([], kind)
    assert T.build(T.numbered(empty)).isEmpty()
    only = T.build(T.numbered(empty), spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == trie({4: [], 2: []})
    same = spark.createDataFrame([(1, None, "u", "b"), (1, None, "u", "a"), (1, 0, "u", "a"), (1, 0, "u", "a"), (None, 1, "u", "a")], kind)
    turn = ("u", "a")
    assert {tuple(r) for r in T.build(T.numbered(same)).collect()} == trie({1: [turn, ("u", "b"), turn, turn]})


def test_extents_equal_a_scan():
    rng = np.random.default_rng(2)
    lcp = rng.integers(0, 4, 70)
    lcp[0] = -1
    rows, depths = rng.integers(0, 70, 200), rng.integers(1, 4, 200)
    first, last = T.extents(lcp, rows, depths)
    for row, depth, a, b in zip(rows, depths, first, last):
        assert all(lcp[a + 1 : b + 1] >= depth) and a <= row <= b and lcp[a] < depth and (b == 69 or lcp[b + 1] < depth)
