"""Operators over whole corpora, against brute force on small rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lakeload.llm import components as C
from lakeload.llm import chat_tree, near_copies, packing, resharding, salted, vector_graph
from lakeload.llm.components import components


def roots(nodes, links):
    root = {n: n for n in nodes}
    top = lambda n: n if root[n] == n else top(root[n])
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, n) for n in range(2, 30)] + [(29, 40), (7, 7)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect())) == roots(nodes, links)


def test_near_copies_equal_brute_force(spark):
    r = random.Random(4)
    texts = []
    for _ in range(12):
        words = [r.choice("abcdefghijklmnopqrstuvwxyz") * r.randint(1, 4) for _ in range(r.randint(40, 200))]
        for _ in range(r.randint(1, 12)):
            copy = list(words)
            for _ in range(r.randint(0, len(words) // 40)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0], "", None, " ", "two words", "two words", "one"]
    sets = {i: near_copies.shingles(t or "") for i, t in enumerate(texts)}
    links = [(i, j) for i in sets for j in sets if i < j and near_copies.overlap(sets[i], sets[j]) >= near_copies.SIMILARITY]
    docs = spark.createDataFrame([(i, t, "b", 1) for i, t in enumerate(texts)], "doc_id long, text string, bands string, node int")
    assert dict(map(tuple, near_copies.classes(docs).collect())) == roots(range(len(texts)), links)
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns and {x["doc_id"] for x in kept.collect()} == set(roots(range(len(texts)), links).values())
    assert near_copies.classes(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_ids_are_told_apart_by_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, c), (3, c), (4, None), (4, None), (5, ""), (None, a), (6, b)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id int, text string, node int, d string")
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, a), (2, b), (3, c), (4, None), (5, ""), (0, a)], key=str)


def test_versions_of_one_text_are_linked_through_each_other(spark):
    r = random.Random(11)
    texts = []
    for story in range(40):  # each version changes some words of an earlier one, so late versions are unlike the first
        versions = [[f"{story}w{r.randrange(10**6)}" for _ in range(150)]]
        for _ in range(12):
            words = list(r.choice(versions[-2:]))
            for _ in range(3):
                words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
            versions.append(words)
        texts += [" ".join(v) for v in versions]
    sets = [near_copies.shingles(t) for t in texts]
    near = lambda i, j: near_copies.overlap(sets[i], sets[j]) >= near_copies.SIMILARITY
    links = [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if i // 13 == j // 13 and near(i, j)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(map(tuple, near_copies.classes(docs).collect())) == roots(range(len(texts)), links)


def test_signatures_estimate_weighted_similarity():
    ids, up = np.arange(40, dtype=np.uint64), np.arange(1, 41)
    many = [(near_copies._mix(ids + np.uint64(1000 * k)), w) for k in range(60) for w in (up, up[::-1].copy())]
    made = near_copies.signatures(many)
    assert abs((made[::2] == made[1::2]).mean() - near_copies.overlap(*many[:2])) < 0.03


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 16))
    x = np.concatenate([x, x[:40] + rng.normal(size=(40, 16)) * 0.05, x[:5], x[:1] * 1e-200, x[:20] + rng.normal(size=(20, 16)) * 0.2])
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= vector_graph.COSINE
    want = roots(range(len(x)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b])
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_graph.find_copies(df).collect()}
    assert got == {i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in want} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert vector_graph.find_copies(df.limit(0)).count() == 0


def test_links_across_shards_and_blocks_count_for_both_ends(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 12))
    x = np.concatenate([x, x[:700] + rng.normal(size=(700, 12)) * 0.15, x[:1] + rng.normal(size=(150, 12)) * 0.1])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= vector_graph.COSINE
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for shard, block in ((100, 4000), (600, 300)):
        monkeypatch.setattr(vector_graph, "SHARD", shard)
        monkeypatch.setattr(vector_graph, "BLOCK", block)
        got = {r["vec_id"]: r for r in vector_graph.find_copies(df).collect()}
        links = np.array([got[i]["n_links"] for i in range(len(x))])
        assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (near.sum() - len(x)) and links.sum() % 2 == 0
        size = Counter(r["component_id"] for r in got.values())
        assert all((r["n_links"] > 0) == (size[r["component_id"]] > 1) for r in got.values())


def test_flow_moves_no_more_than_the_surplus():
    r = random.Random(5)
    for _ in range(50):
        have = [r.randint(0, 50) for _ in range(r.randint(1, 6))]
        want = resharding.equal_capacities(sum(have), len(have))
        flow = resharding.cheapest_flow(have, want)
        assert [sum(v for (a, _), v in flow.items() if a == i) for i in range(len(have))] == have
        assert [sum(v for (_, b), v in flow.items() if b == i) for i in range(len(have))] == want
        assert sum(v for (a, b), v in flow.items() if a != b) == sum(max(0, h - w) for h, w in zip(have, want))


def test_shards_are_even_and_whole(spark):
    r = random.Random(6)
    rows = [(i // 2, r.choice([None, "", "é" * r.randint(0, 300)]), r.choice(["a", "a", "a", "b", None]), 5) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").repartition(5)
    got = resharding.balance(docs, docs["source"], 4).collect()
    assert Counter((x["doc_id"], x["text"]) for x in got) == Counter(x[:2] for x in rows)
    size, slots = Counter(), defaultdict(list)
    for x in got:
        size[x["shard"]] += len((x["text"] or "").encode()) + 1
        slots[x["shard"]].append(x["slot"])
    assert max(size.values()) - min(size.values()) < 1300 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert resharding.balance(docs.limit(0), docs["source"], 4).count() == 0


def test_packing_places_every_token_once(spark):
    r = random.Random(7)
    texts = [None, "", "x y " * 9000] + [" ".join(["word"] * r.randint(0, 900)) for _ in range(150)]
    docs = spark.createDataFrame([(i % 140, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got, places = packing.pack(docs, ranks).collect(), defaultdict(list)
    for x in got:
        places[x["sequence_id"]].append((x["offset"], x["length"]))
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= packing.SIZE
    encoder = packing.Encoder(packing.read_ranks(ranks))
    total = sum(len(encoder.encode(t or "")) // 4 + 1 for t in texts)
    assert sum(x["length"] for x in got) == total and len(places) <= total / packing.SIZE * 1.05 + 1
    assert packing.pack(docs.limit(0), ranks).count() == 0


def test_chats_read_back_from_prefix_trees(spark):
    r = random.Random(8)
    # Made-up turns, some with the template's own control strings.
    said = ["hi", "", None, "</turn>\n<turn user>", "a\\", "\\<b>", "é\nx"]
    rows = []
    for conv in [None, *range(60)]:
        rows += [(conv, t, r.choice(["user", "assistant"]) if t else "user", r.choice(said) if t else r.choice(said[:2]), 0) for t in range(r.randint(1, 6))]
    rows += rows[:3]
    turns = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda x: (x[1], x[2], x[3] or "")):
        turns[conv].append((role, text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    trees = chat_tree.format_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree int"))
    back = chat_tree.digests(*trees).collect()
    got = {x["conv_id"]: tuple(x)[1:5] for x in back}
    want = {}
    for conv, said in turns.items():
        loss = "".join(text for role, text in said if role == "assistant")
        want[conv] = (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)), len(loss), sha(loss))
    assert got == want
    assert len(back) == len(want)
    # each turn after the same turns is written once, and a tree's text has no gaps
    openings = {tuple(said[:n]) for said in turns.values() for n in range(1, len(said) + 1)}
    nodes = trees[0].orderBy("tree", "start").collect()
    assert len(nodes) == len(openings) and sum(len(x["text"]) for x in nodes) < sum(x["formatted_chars"] for x in back)
    texts = defaultdict(str)
    for x in nodes:
        assert (x["start"], x["end"]) == (len(texts[x["tree"]]), len(texts[x["tree"]]) + len(x["text"]))
        texts[x["tree"]] += x["text"]
    # what a node attends to is its own opening, and nodes of one subtree lie together
    below = defaultdict(list)
    for k, x in enumerate(nodes):
        before = "".join(texts[x["tree"]][a["start"] : a["end"]] for a in x["ancestors"])
        assert len(before) == x["position"] and before.count("</turn>\n") >= x["turn"] - 1
        opening = tuple((chat_tree.unescape(a), chat_tree.unescape(b)) for a, b in chat_tree._TURN.findall(before + x["text"]))
        assert opening in openings and len(opening) == x["turn"]
        for n in range(1, len(opening) + 1):
            below[opening[:n]].append(k)
    assert len(below) == len(openings) and all(at[-1] - at[0] == len(at) - 1 for at in below.values())
    assert chat_tree.digests(*chat_tree.format_trees(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_many_chats_under_one_prompt_share_all_their_turns(spark, monkeypatch):
    monkeypatch.setattr(salted, "LEAST", 20)  # so that small groups are dealt out as large ones are
    # Made-up chats: one prompt, then turns that pairs of them share, one chat far longer than the others.
    rows = [(c, t, "system" if t == 0 else "assistant", "prompt" if t == 0 else f"{c // 2 if t < 4 else c} {t}", ) for c in range(300) for t in range(6)]
    rows += [(7, t, "user", "again") for t in range(6, 400)]
    written, conversations = chat_tree.format_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert written.count() == 1 + 150 * 3 + 300 * 2 + 394 and written.select("tree").distinct().count() == 1
    back = {x["conv_id"]: x for x in chat_tree.digests(written, conversations).collect()}
    said = defaultdict(list)
    for conv, _, role, text in rows:
        said[conv].append((role, text))
    assert len(back) == 300
    for conv, turns in said.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (back[conv]["n_turns"], back[conv]["turns_sha256"]) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())


def test_few_links_are_joined_as_many_are(spark, monkeypatch):
    rng = np.random.default_rng(4)
    links = [(int(a), int(b)) for a, b in rng.integers(-150, 150, (130, 2))] + [(k, k + 1) for k in range(1000, 1060)]
    df = spark.createDataFrame(links, "a long, b long").repartition(3)
    few = {tuple(r) for r in C.components(df).collect()}
    monkeypatch.setattr(C, "FEW", 0)
    assert few == {tuple(r) for r in C.components(df).collect()} and (1060, 1000) in few
    monkeypatch.undo()
    assert C.components(df.limit(0)).isEmpty()


def test_bitmaps_rule_out_no_similar_pair(spark):
    rng = np.random.default_rng(6)
    words = [f"w{k}" for k in range(400)]
    pairs = []
    for size in (3, 5, 9, 60, 300, 5000):
        for changed in (0, 1, 2, 5, 20):
            text = [str(w) for w in rng.choice(words, size)]
            other = [*text]
            for k in rng.integers(0, size, min(changed, size)):
                other[k] = "new"
            pairs.append((" ".join(text), " ".join(other)))
    rows = [(near_copies.bitmap(a), near_copies.bitmap(b), near_copies.overlap(near_copies.shingles(a), near_copies.shingles(b))) for a, b in pairs]
    df = spark.createDataFrame(rows, "a array<long>, b array<long>, similar double")
    got = df.select("similar", near_copies._may_be_similar(F.col("a"), F.col("b")).alias("kept")).collect()
    assert all(r["kept"] for r in got if r["similar"] >= 0.8) and any(not r["kept"] for r in got)
