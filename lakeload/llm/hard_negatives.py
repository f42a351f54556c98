"""Hard negatives for training embedding models.

For an anchor and one of its positives (near vectors of the same label), hard
negatives are vectors of other labels that score a little lower than the
positive: near enough to teach something, not so near that their label may be
wrong. The windows of an anchor's positives overlap, so each is not searched
alone. Their upper limits divide the scores into disjoint slots; every task
keeps the best few vectors of each slot, and these are merged from the lowest
slot upwards: what has been merged when a limit is reached is the best below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.rows import map_rows

POSITIVES, NEGATIVES = 5, 3
#: A negative scores from LOW to HIGH percent of its positive's score.
LOW, HIGH = 50, 95
#: Components are compared in steps of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
#: Bytes of anchor vectors that are sent to the tasks at once; further anchors take further passes.
SENT = 32 << 20
#: Vectors and anchors that are multiplied at once.
ROWS, COLUMNS = 512, 1024
#: Scores are exact up to this size, and larger ones count as this.
MOST = 1 << 53


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length, as whole numbers."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length) * SCALE)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact up to MOST."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < MOST:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -MOST, MOST).astype(np.int64)


def _best(found: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, smaller ids first among equal scores."""
    order = np.lexsort((ids, -found), axis=-1)[:, :k]
    return np.take_along_axis(found, order, 1), np.take_along_axis(ids, order, 1)


class _Anchors:
    """Anchors of one vector length, and the best vectors that a task has found for each of their slots."""

    def __init__(self, rows: list, length: int, k: int):
        self.vectors = _matrix(pa.array([r["embedding"] for r in rows]), length)
        self.ids, self.labels = np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows])
        self.limits, self.lowest = np.array([r["limits"] for r in rows]), np.array([r["lowest"] for r in rows])
        self.k = k
        self.found = np.full((self.limits.shape[1], len(rows), k), -MOST - 1)
        self.found_ids = np.zeros_like(self.found)

    def add(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool) -> None:
        order = np.argsort(ids, kind="stable")
        vectors, ids, labels = vectors[order], ids[order], labels[order]
        place = np.arange(len(ids))[::-1]  # of equal scores the smaller id wins
        for first in range(0, len(self.ids), COLUMNS):
            part = slice(first, first + COLUMNS)
            got = scores(self.vectors[part], vectors)
            fits = (labels == self.labels[part, None]) == same
            fits &= (ids != self.ids[part, None]) & (got >= self.lowest[part, None])
            slots = sum((got <= self.limits[part, n, None]).astype(np.int8) for n in range(self.limits.shape[1]))
            for slot in range(1, self.limits.shape[1] + 1):
                inside = fits & (slots == slot)
                some = np.flatnonzero(inside.any(axis=1))
                if not len(some):
                    continue
                ranked = np.where(inside[some], got[some] * ROWS + place, np.iinfo(np.int64).min)
                take = min(self.k, len(ids))
                top = np.argpartition(ranked, len(ids) - take, axis=1)[:, len(ids) - take:]
                new = np.where(np.take_along_axis(inside[some], top, 1), np.take_along_axis(got[some], top, 1), -MOST - 1)
                kept, kept_ids = self.found[slot - 1], self.found_ids[slot - 1]
                kept[first + some], kept_ids[first + some] = _best(
                    np.hstack([kept[first + some], new]), np.hstack([kept_ids[first + some], ids[top]]), self.k)

    def rows(self) -> pa.RecordBatch:
        slot, anchor, place = np.nonzero(self.found >= -MOST)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (
            self.ids[anchor], slot + 1, self.found_ids[slot, anchor, place], self.found[slot, anchor, place])],
            names=["anchor_id", "slot", "vec_id", "score"])


def _nearest(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best vectors in every slot of every anchor: anchor_id, slot, vec_id and score.

    ``anchors`` has vec_id, embedding, label, limits (the slots' upper limits, highest first; scores above
    the first fit no slot) and lowest (smaller scores are not needed). ``same``
    asks for vectors of the anchor's own label, else for those of all others.
    """
    anchors = cut_lineage(anchors)
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("longest")).first()
    pieces = 1 + 2 * (size["n"] or 0) * (size["longest"] or 0) * 8 // SENT
    columns = rows.select("vec_id", "embedding", "label")
    passes = []
    for piece in range(pieces):
        sent: dict[int, list] = {}
        for row in anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(pieces)) == piece).collect():
            sent.setdefault(len(row["embedding"]), []).append(row.asDict())
        shared = rows.sparkSession.sparkContext.broadcast(sent)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = {length: _Anchors(found, length, k) for length, found in shared.value.items()}
            for batch in batches:
                lengths = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
                for length, anchored in known.items():
                    fit = batch.filter(pa.array(lengths == length))
                    for first in range(0, fit.num_rows, ROWS):
                        part = fit.slice(first, ROWS)
                        anchored.add(_matrix(part["embedding"], length), part["vec_id"].to_numpy(), part["label"].to_numpy(), same)
            for anchored in known.values():
                yield anchored.rows()

        found = columns.mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")
        passes.append(found if pieces == 1 else cut_lineage(_top(found, k)))
    out = passes[0]
    for more in passes[1:]:
        out = out.union(more)
    return _top(out, k)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def window(score: int) -> tuple[int, int]:
    """The lowest and the highest score of a negative for a positive with this score."""
    return -(-LOW * score // 100), HIGH * score // 100


def merge(positives: list[tuple[int, int]], slots: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Negatives of each positive: positive_id, rank, negative_id, positive_score, negative_score.

    ``positives`` are (score, id), highest score first; ``slots`` are (slot, score, id), where slot n lies
    between the upper limits of the n-th positive and the next.
    """
    best: list[tuple[int, int]] = []
    for n in range(len(positives), 0, -1):
        best = sorted(best + [(-score, other) for slot, score, other in slots if slot == n])[:NEGATIVES]
        score, positive = positives[n - 1]
        inside = [(other, -minus) for minus, other in best if -minus >= window(score)[0]]
        for rank, (other, its) in enumerate(inside, 1):
            yield positive, rank, other, score, its


def mine(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that ``anchors`` selects.

    An anchor's positives are the POSITIVES other rows of its label with the highest scores. For each,
    up to NEGATIVES rows of other labels come back, those with the highest scores of LOW to HIGH percent
    of the positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. The score
    is the inner product in whole steps of 1 / SCALE; of equal scores the smaller vec_id comes first.

    Rows whose label or vector is null, empty, or holds a null or a component that is not finite take no part.
    Vectors of different length have no score with each other. vec_id must be unique and not null.
    An anchor without positives or negatives gives no rows. Other columns are not used.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), anchors.alias("_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    chosen = rows.where("_anchor").drop("_anchor")
    one_slot = chosen.select("*", F.array(F.lit(MOST)).alias("limits"), F.lit(-MOST).alias("lowest"))
    near = cut_lineage(_nearest(rows, one_slot, True, POSITIVES))

    grouped = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("near"))

    def start():
        def each(anchor, found):
            upper = [window(-p["minus"])[1] for p in found]
            yield anchor, found, upper + [-MOST - 1] * (POSITIVES - len(upper)), min(window(-p["minus"])[0] for p in found)

        return each

    positives = cut_lineage(map_rows(grouped, start, (
        "anchor_id long, near array<struct<minus:long,vec_id:long>>, limits array<long>, lowest long")))
    slotted = chosen.join(positives.select(F.col("anchor_id").alias("vec_id"), "limits", "lowest"), "vec_id")
    slots = _nearest(rows, slotted, False, NEGATIVES).groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "vec_id")).alias("slots"))

    def merged():
        def each(anchor, found, kept):
            for row in merge([(-p["minus"], p["vec_id"]) for p in found], [(s["slot"], s["score"], s["vec_id"]) for s in kept]):
                yield anchor, *row

        return each

    return map_rows(positives.select("anchor_id", "near").join(slots, "anchor_id"), merged, (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
