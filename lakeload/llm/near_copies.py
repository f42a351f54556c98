"""Near-duplicate documents by BagMinHash and exact multiset overlap.

A text is a multiset of shingles of five words; a shingle that occurs w times
has weight w. The similarity of two texts is the weighted Jaccard index of
these multisets. BagMinHash gives every unit of weight a random process of
points in time, each of which hits one of M places; the earliest hits are
the signature. Two texts agree in a place with a probability equal to their
similarity. Weights are divided into intervals (0, 1], (1, 2], (2, 4], ...
with a process each, so a weight of a million costs twenty processes, and
points later than the signature can use are never made.

Texts that agree in a whole band of places are candidates. In each such bucket all
are compared with one of them, the text found in the largest buckets, which
is the centre of a group of copies; so a group gives as many comparisons as it has members and
not their square. Where a bucket still holds texts of several groups, more of its texts
are compared with all the others, until every two texts of a bucket are
in one group or have been compared. Most of these comparisons need no text: a few bits of
each signature, and a bitmap of all shingles, show which pairs may be close. Two bitmaps differ in no
more places than the multisets do, so the bitmaps rule out no pair that is similar.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.components import components
from lakeload.llm.rows import map_rows, map_slices

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND = 24, 5
PLACES = BANDS * BAND
#: Bits kept of each place. Two texts at SIMILARITY differ in more than APART places less than once in ten million times.
BITS, APART = 4, 50
#: Places of a shingle bitmap. Texts of many more shingles fill it, and are told apart by their signatures alone.
MAP = 2048
#: Texts of a bucket compared with all others in the next round, as a multiple of those in the round before.
GROWTH = 64
#: Pairs that are sent to all tasks, at most; with more, the texts are dealt out by their pairs.
SENT = 500_000
#: Rows of a stored frame that one task reads, at least. Each task writes files for every shuffle, so small frames have few tasks.
ROWS = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31, _S11, _S32 = (np.uint64(x) for x in (30, 27, 31, 11, 32))


def _mix(x: np.ndarray) -> np.ndarray:
    """Independent looking 64-bit numbers from different ones (splitmix64)."""
    x = (x ^ (x >> _S30)) * _A
    x = (x ^ (x >> _S27)) * _B
    return x ^ (x >> _S31)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> _S11).astype(np.float64) + 0.5) * 2.0**-53


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the text's shingles and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    each = _mix(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    n = max(1, len(each) - WORDS + 1)
    made = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(each))):
        made = _mix(made + _STEP) + each[k : k + n]
    return np.unique(made, return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], places: int = PLACES) -> np.ndarray:
    """For each shingle multiset, the earliest time at which each place is hit by the processes of its weights.

    The multisets must not be empty. They are dealt with together, so that numpy works on long arrays.
    """
    first = np.full(len(texts) * places, np.inf)
    total = np.array([weights.sum() for _, weights in texts], np.float64)
    late, todo = places * (np.log(places) + 3) / total, np.arange(len(texts))
    while len(todo):
        text = np.repeat(todo, [len(texts[i][0]) for i in todo])
        hashes, weights = (np.concatenate([texts[i][k] for i in todo]) for k in (0, 1))
        low, width, level = 0, 1, 0
        while (inside := weights > low).any():
            state = _mix(hashes[inside] ^ _mix(np.full(1, level, np.uint64)))
            weight, owner, time = weights[inside], text[inside], np.zeros(int(inside.sum()))
            while len(state):
                state = state + _STEP
                drawn = _mix(state)
                time = time - np.log(_uniform(drawn)) / width
                early = np.flatnonzero(time < late[owner])
                state, weight, owner, time, drawn = state[early], weight[early], owner[early], time[early], _mix(drawn[early] ^ _A)
                place = owner * places + (((drawn >> _S32) * np.uint64(places)) >> _S32).astype(np.int64)
                at = time
                if level:  # a point also has a height in the interval, which must lie below the weight
                    hit = low + _uniform(_mix(drawn)) * width < weight
                    place, at = place[hit], time[hit]
                np.minimum.at(first, place, at)
            low, width, level = low + width, low + width, level + 1
        todo = todo[~np.isfinite(first.reshape(-1, places)[todo]).all(axis=1)]
        late[todo] *= 2
    return first.reshape(-1, places).astype(np.float32)


def signed(texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
    """For each text, a 64-bit number for each band of its signature, and BITS bits of every place; None for a text without words.

    The bits come as two 64-bit numbers for the first bit of all places, two for the second, and so on.
    """
    sets = [shingles(text) for text in texts]
    full = [i for i, (hashes, _) in enumerate(sets) if len(hashes)]
    out: list[tuple[list[int], list[int]] | None] = [None] * len(texts)
    if full:
        places = signatures([sets[i] for i in full]).view(np.uint32).astype(np.uint64)
        rows = places.reshape(len(full), BANDS, BAND)
        made = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
        for k in range(BAND):
            made = _mix(made * _STEP + rows[:, :, k])
        bits = np.zeros((len(full), BITS, 128), np.uint8)
        for k in range(BITS):
            bits[:, k, :PLACES] = (_mix(places) >> np.uint64(k)) & np.uint64(1)
        packed = np.packbits(bits, axis=2).reshape(len(full), -1).view(np.int64)
        for i, found, kept in zip(full, made.view(np.int64).tolist(), packed.tolist()):
            out[i] = found, kept
    return out


def _differing(a: Column, b: Column) -> Column:
    """The number of places in which the bits of two signatures differ."""
    halves = []
    for half in (0, 1):
        differ = a[half].bitwiseXOR(b[half])
        for k in range(1, BITS):
            differ = differ.bitwiseOR(a[2 * k + half].bitwiseXOR(b[2 * k + half]))
        halves.append(F.bit_count(differ))
    return halves[0] + halves[1]


def bitmap(text: str) -> list[int]:
    """A bit for each shingle of the text, as 64-bit numbers, and then the number of its shingles."""
    hashes, weights = shingles(text)
    bits = np.zeros(MAP, np.uint8)
    bits[(hashes % np.uint64(MAP)).astype(np.int64)] = 1
    return [*np.packbits(bits).view(np.int64).tolist(), int(weights.sum())]


def _may_be_similar(a: Column, b: Column) -> Column:
    """Whether two bitmaps allow a similarity of SIMILARITY: so many shingles of both must then be common."""
    differ = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(MAP // 64)), F.lit(0))
    return differ * (1 + SIMILARITY) <= (a[MAP // 64] + b[MAP // 64]) * (1 - SIMILARITY) + 1e-6


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard index of two shingle multisets."""
    common, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def _stored(df: DataFrame) -> tuple[DataFrame, int]:
    """The frame, written and read by as many tasks as its rows need, and the number of its rows."""
    df = cut_lineage(df)
    rows = df.count()
    return df.coalesce(1 + rows // ROWS), rows


def _sent(df: DataFrame, rows: int) -> DataFrame:
    """The frame, to be sent to all tasks if it has few rows."""
    return F.broadcast(df) if rows <= SENT else df


def _compared(pairs: DataFrame, rows: int, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar; ``rows`` is the number of pairs."""
    first = texts.toDF("a", "text_a").join(_sent(pairs.select("a").distinct(), rows), "a", "left_semi")
    second = texts.toDF("b", "text_b").join(_sent(pairs, rows), "b")

    def start():
        last = [None, None]  # pairs come in order of a

        def each(a, b, text_a, text_b):
            if last[0] != a:
                last[:] = a, shingles(text_a)
            if overlap(last[1], shingles(text_b)) >= SIMILARITY:
                yield a, b

        return each

    joined = second.join(first, "a").select("a", "b", "text_a", "text_b")
    return map_rows(joined, start, "a long, b long")


def classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id of every row; near copies have the same class_id, the smallest doc_id among them.

    Equal texts are always one class. A text without words (null, empty or white space) is
    like no other and has its own doc_id. Null doc_ids are kept and count
    only if a class has no other. Other columns are not used.
    """
    return _classed(documents).drop("node")


def _classed(documents: DataFrame) -> DataFrame:
    """doc_id, node (the hash of the text) and class_id of every row."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("node", F.xxhash64("text"))

    def start():
        def each(doc_ids, texts, nodes):
            for doc_id, node, made in zip(doc_ids, nodes, signed([text or "" for text in texts])):
                yield doc_id, node, *(made or (None, None))

        return each

    known = cut_lineage(map_slices(rows, start, "doc_id long, node long, bands array<long>, bits array<long>"))
    texts = known.where("bands is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    texts, _ = _stored(texts)
    found = _groups(rows, texts)
    joined = texts.select("node", "least").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = joined.groupBy("component").agg(F.min("least").alias("class_id"))
    ids = joined.join(ids, "component").select("node", "class_id")
    return known.join(ids, "node", "left").select("doc_id", "node", F.coalesce("class_id", "doc_id").alias("class_id"))


def _groups(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """node and component of every text that is similar to another, directly or through others."""
    hits = _ranked(_shared(texts.select("node", F.explode("bands").alias("value"))))
    candidates, _ = _stored(texts.join(hits.select("node").distinct(), "node", "left_semi").select("node", "least", "bits"))
    read = rows.join(candidates.select(F.col("node").alias("n"), "least"), (F.col("node") == F.col("n")) & F.col("doc_id").eqNullSafe(F.col("least")))
    read, _ = _stored(read.select("node", "text").dropDuplicates(["node"]))
    maps = map_rows(read, lambda: lambda node, text: [(node, bitmap(text))], "node long, map array<long>")
    candidates, _ = _stored(candidates.join(maps, "node").select("node", "bits", "map"))
    links = tried = hits.limit(0).select(F.col("node").alias("a"), F.col("node").alias("b"))
    groups, grouped = links.toDF("node", "component"), 0
    done, upto = 0, 1
    while True:
        # Texts up to rank ``done`` have been compared with all others of their bucket. A bucket whose other texts are one group is finished.
        hits = hits.where(F.col("rank") > done).join(_sent(groups, grouped), "node", "left")
        hits = hits.withColumn("component", F.coalesce("component", "node")).repartition("value")
        several = hits.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        hits, left = _stored(hits.join(several, "value", "left_semi"))
        if not left:
            return groups
        shown = hits.join(candidates, "node")
        x, y = shown.where(F.col("rank") <= upto).alias("x"), shown.alias("y")
        close = (_differing(F.col("x.bits"), F.col("y.bits")) <= APART) & _may_be_similar(F.col("x.map"), F.col("y.map"))
        pairs = x.join(y, F.expr("x.value = y.value and x.rank < y.rank and x.component != y.component") & close)
        pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        pairs, number = _stored(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        links, _ = _stored(links.union(_compared(pairs, number, read)))
        groups, grouped = _stored(components(links))
        hits = hits.select("value", "node", "rank")
        done, upto = upto, upto * GROWTH


def _shared(hits: DataFrame) -> DataFrame:
    """The rows of (node, value) whose value several nodes have, with their number as size."""
    hits = hits.repartition("value")  # counting and joining both work on this one exchange
    return _stored(hits.join(hits.groupBy("value").agg(F.count("*").alias("size")).where("size > 1"), "value"))[0]


def _ranked(hits: DataFrame) -> DataFrame:
    """value, node and rank: the order of each bucket's nodes, first the node whose buckets are the largest."""
    order = Window.partitionBy("value").orderBy(F.desc("weight"), "node")
    hits = hits.join(hits.groupBy("node").agg(F.sum("size").alias("weight")), "node")
    return _stored(hits.select("value", "node", F.row_number().over(order).alias("rank")))[0]


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class, the rows whose doc_id is its class_id.

    Of rows that also share this doc_id, one stays for each different text.
    Rows without doc_id stay. The columns are those of ``documents``.
    """
    rows = _classed(documents).where("doc_id is not null").groupBy("doc_id", "node")
    rows = rows.agg(F.first("class_id").alias("class_id"), F.count("*").alias("rows")).where("doc_id != class_id or rows > 1")
    marked, number = _stored(rows.select("doc_id", "node", (F.col("doc_id") != F.col("class_id")).alias("copy")))

    def among(found: DataFrame, how: str) -> DataFrame:
        same = (F.col("d.doc_id").cast("long") == F.col("f.doc_id")) & (F.xxhash64(F.col("d.text").cast("string")) == F.col("f.node"))
        return documents.alias("d").join(_sent(found, number).alias("f"), same, how)

    repeated = marked.where("not copy")
    once = among(marked, "left_anti")
    return once if repeated.isEmpty() else once.union(among(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
