"""Chat formatting with a prefix tree of conversations.

Conversations that begin with the same turns share these turns' text. They
are merged into a prefix tree, which is written out depth first, so a shared
turn appears once. Every turn carries its position, counted from
the start of its conversation, and the intervals of the written text that
hold its ancestors: a model that attends to these and to the turn itself
sees each conversation as if it stood alone.

A turn is known by a running hash of its conversation up to there, so a row for
each tree node comes from one grouping, however many conversations meet in it.
Of the conversations that share a node, the one with the smallest hash writes it.
What a conversation writes is the end of its path, one stretch of text. It
hangs on a turn of another one's stretch, and so on up to the first turn. As
hashes are random, such a chain grows with the logarithm of the number of
conversations only. Sorting stretches by their chains, later turns first, gives the depth-first order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.running import running_totals
from lakeload.llm.salted import join_one

# A turn is "<turn ROLE>", its escaped text, and "</turn>". Inside texts and roles a
# backslash is doubled and an angle bracket gets one before it, so no control
# string can appear there, and unescaping gives back the exact text.
_END = "</turn>\n"
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _in_order(turns: DataFrame) -> DataFrame:
    """Formatted turns with ``at``, which grows along each conversation. ``conv`` is its id as text, empty for null."""
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long").cast("string"), F.lit("")).alias("conv"),
                        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = ["conv", "turn", "role", "text"]
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("at"), "conv", (F.col("role") == "assistant").alias("loss"),
        F.char_length(head).cast("long").alias("head"), F.concat(head, escape(F.col("text")), F.lit(_END)).alias("text"))
    return cut_lineage(rows.withColumn("chars", F.char_length("text").cast("long")))


def _nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, each with the conversation that writes it, and the last node of every conversation.

    A node is known by two hashes, a and b, of all turns down to it; above_a and above_b are those of the node before.
    """
    one = F.lit(1).cast("long")
    hashed = rows.select("conv", "at", "chars", F.xxhash64("text").alias("x"), F.xxhash64(one, "text").alias("y"))
    placed = running_totals(hashed, "conv", [F.col("at")], {"before": ("sum", one), "position": ("sum", F.col("chars"))}, ["at", "chars", "x", "y"])
    turn = F.col("before") + 1
    own = placed.select("conv", "at", "chars", "position", turn.alias("turn"), F.xxhash64("x", "y", turn).alias("x"), F.xxhash64(turn, "y", "x").alias("y"))
    paths = running_totals(own, "conv", [F.col("at")], {"above_a": ("bit_xor", F.col("x")), "above_b": ("bit_xor", F.col("y"))},
                           ["at", "chars", "position", "turn", "x", "y"])
    paths = cut_lineage(paths.select("*", F.col("above_a").bitwiseXOR(F.col("x")).alias("a"), F.col("above_b").bitwiseXOR(F.col("y")).alias("b")))
    alike = ["above_a", "above_b", "turn", "position", "chars"]  # the same for all conversations of a node
    nodes = paths.groupBy("a", "b").agg(*[F.min(c).alias(c) for c in alike], F.min(F.struct(F.xxhash64("conv"), "conv", "at")).alias("writer"))
    last = paths.groupBy("conv").agg(F.max(F.struct("turn", "a", "b")).alias("last")).select("conv", "last.*")
    return cut_lineage(nodes.select("a", "b", *alike, F.col("writer.conv").alias("writer"), F.col("writer.at").alias("at"))), last


def _stretches(nodes: DataFrame) -> DataFrame:
    """What each conversation writes: writer, tree, segment (where it starts in the tree's text), from_position and
    from_turn (what its conversation has before it), and above, the intervals of the text that hold that."""
    first = nodes.groupBy("writer").agg(F.min(F.struct("turn", "position", "above_a", "above_b")).alias("first"), F.sum("chars").alias("size"))
    first = cut_lineage(first.select("writer", "size", "first.*"))
    link = F.array(F.struct((-F.col("turn")).alias("back"), F.col("writer").alias("of"), "position"))
    hanging = join_one(first.where("turn > 1").withColumnsRenamed({"above_a": "a", "above_b": "b"}),
                       nodes.select("a", "b", F.col("writer").alias("up")), ["a", "b"], "writer")
    chains = cut_lineage(hanging.select("writer", "size", "up", link.alias("chain")).union(
        first.where("turn = 1").select("writer", "size", F.lit(None).cast("string"), link)))
    while not (rising := chains.where("up is not null")).isEmpty():  # each round doubles the part of a chain that is known
        higher = chains.select(F.col("writer").alias("up"), F.col("up").alias("next"), F.col("chain").alias("higher"))
        risen = join_one(rising, higher, ["up"], "writer").select("writer", "size", F.col("next").alias("up"), F.concat("higher", "chain").alias("chain"))
        chains = cut_lineage(chains.where("up is null").union(risen))

    chains = chains.withColumn("tree", F.col("chain")[0]["of"])
    placed = cut_lineage(running_totals(chains, "tree", [F.col("chain")], {"segment": ("sum", F.col("size"))}, ["writer", "chain"]))
    higher = F.transform(F.slice("chain", 1, F.size("chain") - 1), lambda link, i: F.struct(
        link["of"].alias("of"), (-link["back"]).alias("turn"), (F.get("chain", i + 1)["position"] - link["position"]).alias("size")))
    steps = cut_lineage(placed.select("writer", F.explode(higher).alias("step")).select("writer", "step.*"))
    above = join_one(steps, placed.select(F.col("writer").alias("of"), "segment"), ["of"], "writer").groupBy("writer").agg(
        F.sort_array(F.collect_list(_interval(F.col("segment"), F.col("segment") + F.col("size"), F.col("turn")))).alias("above"))
    last = F.element_at("chain", -1)
    return cut_lineage(placed.join(above, "writer", "left").select(
        "writer", "tree", "segment", last["position"].alias("from_position"), (-last["back"]).alias("from_turn"),
        F.coalesce("above", F.array().cast("array<struct<start:long,end:long,turn:long>>")).alias("above")))


def _interval(start: Column, end: Column, turn: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), turn.alias("turn"))


def format_trees(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prefix trees of all conversations in ``turns`` (conv_id, turn, role, text), and where each conversation lies in them.

    The first result has a row for each node, a turn that follows the same turns: tree, start and end (its place in
    the tree's text), text, turn (its number, from 1), position (characters of its conversation before it), ancestors
    (the intervals of the tree's text that hold these, each with the number of its first turn), segment (start of
    the interval that it lies in) and loss_from and loss_to (what an assistant says, else empty). The tree's text is that of its nodes by start.
    The second has a row for each conversation: conv_id, tree, turns (how many) and seen, the intervals that make it up.

    Conversations with the same first turn share a tree. Turns are ordered by turn, null first, then
    role and text, so repeated turns stay, next to each other. A null role or
    text counts as empty, a null conv_id as one conversation. Other columns are not used.
    """
    rows = _in_order(turns)
    nodes, last = _nodes(rows)
    start = F.col("segment") + F.col("position") - F.col("from_position")
    own = F.when(start > F.col("segment"), F.array(_interval(F.col("segment"), start, F.col("from_turn")))).otherwise(
        F.array().cast("array<struct<start:long,end:long,turn:long>>"))
    places = cut_lineage(join_one(nodes, _stretches(nodes), ["writer"], "at").select(
        "a", "b", "at", "tree", "segment", "from_turn", start.alias("start"), (start + F.col("chars")).alias("end"), "turn", "position",
        "above", F.concat("above", own).alias("ancestors")))
    said = F.col("start") + F.when(F.col("loss"), F.col("head")).otherwise(0)
    written = places.join(rows.drop("conv", "chars"), "at").select(
        "tree", "start", "end", "text", "turn", "position", "ancestors", "segment",
        said.alias("loss_from"), F.when(F.col("loss"), F.col("end") - len(_END)).otherwise(said).alias("loss_to"))
    seen = F.concat("above", F.array(_interval(F.col("segment"), F.col("end"), F.col("from_turn"))))
    whole = join_one(last, places.select("a", "b", "tree", seen.alias("seen")), ["a", "b"], "conv").select(
        F.when(F.col("conv") != "", F.col("conv")).cast("long").alias("conv_id"), "tree", F.col("turn").alias("turns"), "seen")
    return written, whole


def read(written: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns of all conversations, read back from their trees: conv_id, turn, text (formatted), and said_from and said_to,
    the part of the text under the loss mask."""
    until = lambda i: F.coalesce(F.get("seen", i + 1)["turn"] - 1, F.col("turns"))
    spans = F.transform("seen", lambda x, i: F.struct(x["start"].alias("segment"), F.sequence(x["turn"], until(i)).alias("turn")))
    parts = conversations.select("conv_id", "tree", F.explode(spans).alias("span")).select(
        "conv_id", "tree", "span.segment", F.explode("span.turn").alias("turn"))
    nodes = written.select("tree", "segment", "turn", "text", (F.col("loss_from") - F.col("start")).alias("said_from"),
                           (F.col("loss_to") - F.col("start")).alias("said_to"))
    return join_one(cut_lineage(parts), nodes, ["tree", "segment", "turn"], "conv_id").select("conv_id", "turn", "text", "said_from", "said_to")


class _Digest:
    """What can be told of one conversation whose turns come one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.lost, self.chars = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, start: int, end: int) -> None:
        for role, said in _TURN.findall(text):
            self.turns += 1
            self.said.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
        loss = unescape(text[start:end])
        self.loss.update(loss.encode("utf-8", "surrogatepass"))
        self.lost, self.chars = self.lost + len(loss), self.chars + len(text)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.said.hexdigest(), "loss_chars": self.lost,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digests(written: DataFrame, conversations: DataFrame) -> DataFrame:
    """What can be read back from trees: conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each
    turn), loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars. A conversation is read as a stream."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "said_from", "said_to"))):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(text, start, end)
            yield pa.RecordBatch.from_pylist(done, schema=_DIGESTS)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=_DIGESTS)

    n = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = read(written, conversations).repartition(n, "conv_id").sortWithinPartitions("conv_id", "turn")
    return turns.mapInArrow(each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
