"""Near-duplicate vectors by range search in a robust-pruned flat graph.

Vectors are dealt to the shards of their nearest centroids, several each, so
shards overlap. In each shard every vector is linked with near ones, robustly
pruned so that links lead in different directions. A vector's links from all its shards are put
together. Then each vector is searched from the medoid of its own shard:
greedily towards it, and on to all neighbours of every vector within range.
A sample of each shard's searches is repeated by brute force; a shard whose
recall is too low is searched by brute force as a whole. A sample is also compared with
all vectors of the table; if links across shards are missing, shards overlap more. Only pairs whose
cosine in double precision reaches the limit become links. A pair counts for both its ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.components import components
from lakeload.llm.rows import map_rows

COSINE = 0.95
#: Vectors in a shard on average, and in one block of a shard at most.
SHARD, BLOCK = 1500, 4000
#: Shards at most, so that centroids and their sample fit on one machine; beyond SHARD * CENTROIDS vectors shards
#: grow and are split into blocks, all of which are searched.
CENTROIDS = 4096
#: Vectors sampled for each centroid that is fitted to them.
SAMPLE = 12
#: Shards that each vector lies in at first.
OVERLAP = 4
#: Links of a vector in one shard, and near vectors they are chosen from.
DEGREE, NEAR = 16, 48
ALPHA = 1.2
BEAM = 12
#: Found links that each shard must reach on every AUDIT-th vector, and all shards together on AUDITED vectors of the table.
RECALL, AUDIT, AUDITED = 0.98, 50, 1000


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Unit centroids of a sample of unit vectors (spherical k-means)."""
    centroids = sample[np.random.default_rng(7).permutation(len(sample))[:k]].copy()
    for _ in range(rounds):
        owner = nearest(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def nearest(vectors: np.ndarray, centroids: np.ndarray, many: int) -> np.ndarray:
    """For each vector the indices of its nearest centroids, the nearest first."""
    out = []
    for start in range(0, len(vectors), 1024):
        near = -(vectors[start : start + 1024] @ centroids.T)
        out.append(np.argsort(near, axis=1, kind="stable")[:, :many])
    return np.concatenate(out)


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """For each vector the indices of up to DEGREE neighbours, padded with -1.

    Of the near vectors, the nearest is linked, and those that are clearly nearer to it than to
    the vector itself are dropped; then the nearest that is left, and so on.
    """
    n = len(x)
    links = np.full((n, DEGREE), -1, np.int64)
    near = min(NEAR, n - 1)
    if near < 1:
        return links
    for start in range(0, n, 512):
        own = x[start : start + 512]
        rows = np.arange(len(own))
        cosine = own @ x.T
        cosine[rows, start + rows] = -np.inf
        found = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(cosine, found, 1), axis=1), 1)
        distance = 1 - np.take_along_axis(cosine, found, 1)
        alive, candidates = np.ones(found.shape, bool), x[found]
        for k in range(DEGREE):
            chosen = alive.argmax(axis=1)
            some = alive[rows, chosen]
            links[start + rows[some], k] = found[rows, chosen][some]
            between = 1 - np.einsum("ncd,nd->nc", candidates, candidates[rows, chosen])
            alive &= ALPHA * between > distance
            alive[rows, chosen] = False
    return links


def search(x: np.ndarray, links: list[np.ndarray], query: np.ndarray, start: int, within: float) -> np.ndarray:
    """Indices of the vectors found with a cosine of ``within`` or more.

    Expands the BEAM best vectors seen and all within range until none of them is left.
    """
    seen, done = np.zeros(len(x), bool), np.zeros(len(x), bool)
    seen[start] = True
    found, cosine = np.array([start]), x[[start]] @ query
    while True:
        best = cosine >= within
        if len(found) > BEAM:
            best[np.argpartition(-cosine, BEAM - 1)[:BEAM]] = True
        else:
            best[:] = True
        front = found[best & ~done[found]]
        if not len(front):
            return found[cosine >= within]
        done[front] = True
        new = np.unique(np.concatenate([links[i] for i in front]))
        new = new[~seen[new]]
        seen[new] = True
        found, cosine = np.concatenate([found, new]), np.concatenate([cosine, x[new] @ query])


def shard_links(members: np.ndarray, links: list[np.ndarray], queries: np.ndarray, cosine: float = COSINE) -> list[np.ndarray]:
    """For each query the indices of the members within range, checked in double precision."""
    x, slack = members.astype(np.float32), np.float32(cosine - 1e-4)
    middle = x.mean(axis=0)
    start = int((x @ middle).argmax())
    exact = lambda q, found: found[members[found] @ q >= cosine]
    whole = lambda q: exact(q, np.flatnonzero(x @ q.astype(np.float32) >= slack))
    walk = lambda q: exact(q, search(x, links, q.astype(np.float32), start, slack))
    audited = queries[::AUDIT]
    true = sum(len(whole(q)) for q in audited)
    if true and sum(len(walk(q)) for q in audited) < RECALL * true:
        return [whole(q) for q in queries]
    return [walk(q) for q in queries]


def forest(n: int, pairs: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each of n nodes the smallest that it is connected with."""
    root = np.arange(n)
    for i, others in pairs:
        met = np.unique(np.append(root[others], root[i]))
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    return root


def unit(values: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1, or None if it has no direction or holds null or non-finite numbers."""
    x = np.array(values or [0.0], np.float64)  # None becomes nan
    peak = np.abs(x).max()
    if not 0 < peak < np.inf:
        return None
    x /= peak  # so that squares neither vanish nor overflow
    return x / np.sqrt(x @ x)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def find_copies(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and components of all rows of ``vectors`` (vec_id, embedding).

    Columns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links lead to, its own included) and kept (whether that is its own).
    Equal vectors are searched once and count as often as they occur. A vector that is null, empty or zero, or
    holds null or non-finite components, has no links. Vectors of different length are never linked.
    Other columns are not used.
    """
    spark = vectors.sparkSession
    rows = map_rows(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")),
                    lambda: lambda vec_id, values: ((vec_id, unit(values)),), "vec_id long, unit array<double>")
    rows = cut_lineage(rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = cut_lineage(nodes.withColumn("size", F.size("unit")))
    parts = [_search(nodes.where(F.col("size") == r["size"]), cosine) for r in nodes.select("size").distinct().collect()]
    empty = spark.createDataFrame([], "node long, other long, found long")
    found = cut_lineage(empty if not parts else parts[0] if len(parts) == 1 else _union(parts))
    counts = found.groupBy("node").agg(F.sum("found").alias("found"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.select("node", "copies", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("vec_id", "node").join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _search(nodes: DataFrame, cosine: float) -> DataFrame:
    """node, other and found: how many rows a vector is linked with in a block, and links that connect what is linked.

    The vectors of a sample are compared with all others. While too few of their links are found, shards overlap twice as much.
    """
    total = nodes.count()
    k = min(CENTROIDS, max(1, total // SHARD))
    sample = nodes.orderBy("node").limit(max(SAMPLE * k, AUDITED)).select("node", "unit").toArrow()  # hashes order vectors at random
    centroids = fit_centroids(_matrix(sample["unit"])[: SAMPLE * k], k).astype(np.float32)
    audited = nodes.sparkSession.createDataFrame([(i,) for i in sample["node"].to_pylist()[:AUDITED]], "node long")
    true = _count_all(nodes, _matrix(sample["unit"])[:AUDITED], cosine)
    overlap = OVERLAP
    while True:
        found = cut_lineage(_search_shards(nodes, centroids, overlap, cosine))
        seen = found.join(F.broadcast(audited), "node").agg(F.sum("found")).first()[0] or 0
        if seen >= RECALL * true or overlap >= k:
            return found
        overlap *= 2


def _count_all(nodes: DataFrame, sample: np.ndarray, cosine: float) -> int:
    """How many rows the vectors of a sample are linked with, by comparing them with every other vector."""
    queries = nodes.sparkSession.sparkContext.broadcast(sample)

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                near = _matrix(pa.chunked_array([batch["unit"]])) @ queries.value.T >= cosine
                yield pa.RecordBatch.from_arrays([pa.array([int(near.sum(axis=1) @ batch["copies"].to_numpy())])], ["links"])

    own = nodes.orderBy("node").limit(len(sample)).agg(F.sum("copies")).first()[0] or 0
    return (nodes.select("unit", "copies").mapInArrow(compare, "links long").agg(F.sum("links")).first()[0] or 0) - own


def _search_shards(nodes: DataFrame, centers: np.ndarray, overlap: int, cosine: float) -> DataFrame:
    centroids = nodes.sparkSession.sparkContext.broadcast(centers)

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                near = nearest(_matrix(pa.chunked_array([batch["unit"]])).astype(np.float32), centroids.value, overlap)
                shards = pa.array(list(near), pa.list_(pa.int64()))
                for rank in range(near.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [batch["node"], batch["unit"], batch["copies"], pa.array(near[:, rank]), shards], ["node", "unit", "copies", "shard", "shards"])

    members = nodes.select("node", "unit", "copies").mapInArrow(deal, "node long, unit array<double>, copies long, shard long, shards array<long>")
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(F.broadcast(sizes), "shard")  # a row for each centroid
    members = cut_lineage(members.withColumn("block", F.pmod(F.hash("node"), F.col("blocks"))))

    def link(key, table):
        ids = table["node"].to_numpy()
        graph = pruned_graph(_matrix(table["unit"]).astype(np.float32))
        a, b = np.nonzero(graph >= 0)
        a, b = ids[a], ids[graph[a, b]]
        return pa.table({"node": np.concatenate([a, b]), "next": np.concatenate([b, a])})  # links lead both ways

    linked = members.select("node", "unit", "shard", "block").groupBy("shard", "block").applyInArrow(link, "node long, next long")
    linked = linked.groupBy("node").agg(F.collect_set("next").alias("next"))
    # Each vector asks all blocks of its nearest shard; those of one block ask another block together.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    indexed = members.join(linked, "node", "left").select(
        "shard", "block", every.alias("asker"), "node", "unit", "copies", "shards", "next", F.lit(False).alias("asks"))
    asking = members.where(F.col("shard") == F.col("shards")[0]).select(
        "shard", every.alias("block"), F.col("block").alias("asker"), "node", "unit", "copies", "shards",
        F.lit(None).cast("array<long>").alias("next"), F.lit(True).alias("asks"))

    def find(key, table):
        shard, block, asker = (k.as_py() for k in key)
        asks = table["asks"].to_numpy()
        base, queries = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        ids, asked = base["node"].to_numpy(), queries["node"].to_numpy()
        if not len(ids) or not len(asked):
            return pa.table({"node": np.zeros(0, np.int64), "other": np.zeros(0, np.int64), "found": np.zeros(0, np.int64)})
        order = np.argsort(ids)
        place = lambda nodes_: order[np.minimum(np.searchsorted(ids, nodes_, sorter=order), len(ids) - 1)]
        links = []
        for following in base["next"].to_pylist():
            following = np.array(following or [], np.int64)
            at = place(following)
            links.append(at[ids[at] == following])
        found = shard_links(_matrix(base["unit"]), links, _matrix(queries["unit"]), cosine)
        pairs = counted_once(found, _matrix(base["shards"])[:, 0], _matrix(queries["shards"]), shard, block - asker, place(asked))
        here, there = base["copies"].to_numpy(), queries["copies"].to_numpy()
        counts = np.zeros(len(ids) + len(asked), np.int64)  # both ends count a pair
        for i, f in enumerate(pairs):
            counts[len(ids) + i] += here[f].sum()
            counts[f] += there[i]
        # Connect what is linked by as few links as will do.
        root = forest(len(counts), [(len(ids) + i, f) for i, f in enumerate(pairs) if len(f)])
        both = np.concatenate([ids, asked])
        some = np.flatnonzero(counts)
        return pa.table({"node": both[some], "other": both[root[some]], "found": counts[some]})

    return indexed.unionByName(asking).groupBy("shard", "block", "asker").applyInArrow(find, "node long, other long, found long")


def counted_once(found: list[np.ndarray], homes: np.ndarray, shards: np.ndarray, shard: int, ahead: int, place: np.ndarray) -> list[np.ndarray]:
    """Of what the queries of one block found in a block of their shard, the pairs that are counted here and nowhere else.

    ``homes`` has the nearest shard of each member and ``shards`` all shards of each query. A pair of one nearest shard is
    found from both ends: it is counted in the later of their blocks (``ahead`` is the block less that of the queries), or within one block if
    either end finds it, where ``place`` tells which members the queries are. Another pair is found in either's nearest shard if the
    other lies in it too, and the smaller shard counts it.
    """
    out = []
    either = np.zeros((len(homes), len(homes)) if ahead == 0 else (0, 0), bool)  # a block is small
    for i, f in enumerate(found):
        same, home = homes[f] == shard, homes[f]
        if ahead == 0:
            either[place[i], f[same]] = True
        out.append(f[(same & (ahead > 0)) | (~same & ~(np.isin(home, shards[i]) & (home < shard)))])
    if ahead == 0:
        either |= either.T
        for i, at in enumerate(place):
            f = np.flatnonzero(either[at])
            out[i] = np.concatenate([out[i], f[f > at]])
    return out
