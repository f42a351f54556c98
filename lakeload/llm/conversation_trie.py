"""A trie of conversation prefixes: which conversations begin alike, for how long, and how much text that saves.

Conversations are cut into segments of SEGMENT turns. A segment is known by a
fingerprint of all turns before it, so segments at any depth can be sorted
together, and those that go on alike come to lie side by side. For a run of
sorted segments the lengths of the common prefixes of neighbours (LCPs) go
into a sparse table of range minima. Every prefix then finds the first and the
last segment that share it by two binary searches in this table, without a
stack and whatever the other prefixes do. A prefix that goes on in the next
run is found in both, and the parts are added up by fingerprint.

A subtree's figures are sums over its conversations as well. Of each prefix the
smallest conversation is the owner, the others share its text. So a
conversation shares its turns down to some depth and owns the rest, and what a
subtree saves is what its members share from the subtree's top on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.running import running_totals

SEGMENT = 64
#: Deeper than any conversation.
_DEEP = 1 << 62


def numbered(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) as conv_id, place (from 1), chars and two hashes, a and b, of role and text.

    Turns are ordered by turn, null first, then role and text. A null role or text counts as empty; rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.select("*", F.char_length("text").cast("long").alias("chars"), F.xxhash64("role", "text").alias("a"),
                       F.xxhash64(F.lit(1), "text", "role").alias("b"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    found = running_totals(rows, "conv_id", order, {"before": ("sum", F.lit(1).cast("long"))}, ["chars", "a", "b"])
    return found.select("conv_id", (F.col("before") + 1).alias("place"), "chars", "a", "b")


class Minima:
    """A sparse table: the place of the smallest value in any range, from two overlapping powers of two."""

    def __init__(self, values: np.ndarray):
        self.values, self.levels = values, [np.arange(len(values))]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            a, b = last[: len(last) - half], last[half:]
            self.levels.append(np.where(values[a] <= values[b], a, b))

    def place(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        out = np.empty(len(first), np.int64)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            a, b = self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)]
            out[at] = np.where(self.values[a] <= self.values[b], a, b)
        return out


def extents(lcp: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share with each row in ``rows`` its first ``depths`` turns.

    ``lcp[i]`` is how many turns row i has in common with row i - 1. Each search halves its step and goes on where the minimum allows.
    """
    table = Minima(lcp)
    first, last = rows.copy(), rows.copy()
    for k in reversed(range(len(table.levels))):
        step, least = 1 << k, lcp[table.levels[k]]
        fits = first - step >= 0
        fits[fits] = least[first[fits] - step + 1] >= depths[fits]
        first[fits] -= step
        fits = last + step < len(lcp)
        fits[fits] = least[last[fits] + 1] >= depths[fits]
        last[fits] += step
    return first, last


def _column(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix that the segments of a batch have, once for the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        turns, sizes = batch["turns"].flatten(), _column(batch["turns"].value_lengths())
        inside = np.arange(sizes.max()) < sizes[:, None]

        def grid(name: str) -> np.ndarray:
            out = np.zeros(inside.shape, np.int64)
            out[inside] = _column(turns.field(name))
            return out

        start = {c: _column(batch[c]) for c in ("start_a", "start_b", "above", "depth", "conv_id", "shared", "shared_depth", "leaf")}
        chars = grid("chars")
        a, b = (np.bitwise_xor.accumulate(np.column_stack([start[f"start_{c}"], grid(c)]), axis=1) for c in "ab")
        above = np.cumsum(np.column_stack([start["above"], chars]), axis=1)
        alike = inside[1:] & inside[:-1] & (a[1:, 1:] == a[:-1, 1:]) & (b[1:, 1:] == b[:-1, 1:])
        lcp = np.concatenate([[-1], alike.sum(axis=1)])
        rows, before = np.nonzero(inside)
        first, last = extents(lcp, rows, before + 1)
        once = first == rows
        rows, before, last = rows[once], before[once], last[once]
        owner = Minima(start["conv_id"]).place(rows, last)
        depth = start["depth"][rows] + before + 1
        owns = start["shared_depth"][owner] < depth
        total = {c: np.concatenate([[0], np.cumsum(start[c])]) for c in ("shared", "leaf")}
        summed = {c: total[c][last + 1] - total[c][rows] for c in total}
        top = above[rows, before]
        saved = summed["shared"] - owns * start["shared"][owner] - (last - rows + 1 - owns) * top
        out = {"a": a[rows, before + 1], "b": b[rows, before + 1], "parent_a": a[rows, before], "parent_b": b[rows, before],
               "depth": depth, "chars": chars[rows, before], "above": top, "conv_id": start["conv_id"][owner],
               "n_convs": last - rows + 1, "n_leaves": summed["leaf"], "saved": saved}
        yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in out.values()], names=list(out))


_FOUND = "a long, b long, parent_a long, parent_b long, depth long, chars long, above long, conv_id long, n_convs long, n_leaves long, saved long"


def _found(segments: DataFrame) -> DataFrame:
    """Prefixes with the parts of their figures that each run of sorted segments gives."""
    n = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["start_a", "start_b", F.transform("turns", lambda t: t["a"]), "conv_id"]
    return segments.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(_prefixes, _FOUND)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each (a, b) over its conv_ids, which come in order."""
    last, digest = None, None
    for batch in batches:
        out = []
        for a, b, conv_id in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id"))):
            if (a, b) != last:
                if last is not None:
                    out.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digest_batch(out)
    if last is not None:
        yield _digest_batch([(*last, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in ``turns`` (as ``numbered`` gives them), a row for each different prefix.

    The columns are conv_id (the smallest conversation that begins so), depth (turns; 0 is the root, which all share),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (prefixes in the subtree that
    nothing follows), saved_tokens (characters that the subtree saves when shared turns are stored once) and
    ends_sha256 (SHA-256 of the ids that end here, in order, with commas between). ``conversations``
    (conv_id) adds some that may have no turns. Without any conversation there are no rows.
    """
    place = F.col("place")
    rows = turns.select("conv_id", "chars", place, F.xxhash64("a", "b", place).alias("a"), F.xxhash64(place, "b", "a").alias("b"))
    segments = rows.groupBy("conv_id", F.floor((place - 1) / SEGMENT).cast("long").alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    segments = cut_lineage(segments)
    totals = {"start_a": ("bit_xor", F.col("a")), "start_b": ("bit_xor", F.col("b")), "above": ("sum", F.col("chars"))}
    later = running_totals(segments.drop("turns"), "conv_id", [F.col("segment")], totals, ["segment"]).where("segment > 0")
    zero = F.lit(0).cast("long")
    started = segments.where("segment = 0").select("conv_id", "segment", "turns", *[zero.alias(c) for c in totals]).union(
        segments.where("segment > 0").select("conv_id", "segment", "turns").join(later, ["conv_id", "segment"]))
    started = started.withColumn("depth", F.col("segment") * SEGMENT)

    whole = segments.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    ids = whole.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    whole = cut_lineage(ids.join(whole, "conv_id", "left").fillna(0, ["a", "b", "chars"]))

    key = ["a", "b"]
    known = _found(started.select("*", *[zero.alias(c) for c in ("shared", "shared_depth", "leaf")])).groupBy(*key).agg(
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "chars", "above", "conv_id")], F.sum("n_convs").alias("n_convs"))
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in key], *[F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")],
        *[zero.alias(c) for c in ("depth", "chars", "above")], "conv_id", "n_convs")
    known = cut_lineage(known.union(root))
    children = known.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    known = cut_lineage(known.join(children, key, "left").fillna(0, ["n_children"]))

    # what each conversation owns begins at the topmost prefix that it is the smallest of
    owned = known.groupBy("conv_id").agg(
        F.min(F.struct("depth", "above")).alias("top"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = cut_lineage(whole.select("conv_id", "chars").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("top.above", "chars").alias("shared"),
        F.coalesce(F.col("top.depth") - 1, F.lit(_DEEP)).alias("shared_depth"), F.coalesce("leaf", zero).alias("leaf")))
    figures = _found(started.join(shares, "conv_id")).groupBy(*key).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    figures = figures.union(shares.agg(F.sum("leaf").alias("n_leaves"), F.sum("shared").alias("saved_tokens")).select(*[zero.alias(c) for c in key], "*"))

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = whole.select(*key, "conv_id").repartition(n, *key).sortWithinPartitions(*key, "conv_id").mapInArrow(
        _id_digests, "a long, b long, ends_sha256 string")
    parents = known.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return known.join(figures, key).join(ends, key, "left").join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
