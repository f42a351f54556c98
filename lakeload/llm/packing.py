"""Best-fit packing of documents into sequences, planned on counts of lengths.

How many pieces have each length is a histogram of at most ``size`` numbers,
whatever the corpus. Best-fit-decreasing runs on it: full patterns of lengths
are laid out many sequences at a time. The plan is a list of runs, such as "pieces of length 700 with
ranks 100 to 249 are the second in sequences 40 to 189". A piece finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.byte_bpe import read_ranks
from lakeload.llm.pieces import PATTERN, Known, split
from lakeload.llm.rows import map_rows

SIZE = 2048
END = 0  # the id that ends each document

Run = tuple[int, int, int, int, int]  # length, first rank, number of pieces, first sequence, offset


class Encoder:
    """Token ids of a text as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        encode = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = Known(lambda piece: array("I", encode(piece)).tobytes())

    def __reduce__(self):
        return Encoder, (self.ranks,)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, split(text)))


def plan(histogram: dict[int, int], size: int = SIZE) -> list[Run]:
    """Best fit, longest pieces first, over counts of lengths.

    Open sequences with the same free space and the same history are kept as
    one group. All pieces of a length go into the groups with the least space that
    takes them, a group at a time, so the work depends on the number of
    lengths and not on that of pieces.
    """
    runs: list[Run] = []
    open_by_space: dict[int, list[tuple[int, int]]] = {}  # free space: groups of (first sequence, how many)
    spaces: list[int] = []  # its keys in order
    sequences = 0

    def leave(space: int, first: int, many: int) -> None:
        if space and many:
            if space not in open_by_space:
                insort(spaces, space)
            open_by_space.setdefault(space, []).append((first, many))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, many = open_by_space[space].pop()
                if not open_by_space[space]:
                    del open_by_space[space], spaces[at]
                used = min(many, left)
                leave(space, first + used, many - used)
                runs.append((length, rank, used, first, size - space))
                leave(space - length, first, used)
                rank, left = rank + used, left - used
            else:
                # No open sequence takes this length: fill new ones with as many pieces as fit.
                fit = size // length
                used = max(1, left // fit)
                each = min(fit, left)
                for k in range(each):
                    runs.append((length, rank, used, sequences, k * length))
                    rank, left = rank + used, left - used
                leave(size - each * length, sequences, used)
                sequences += used
    return runs


def pieces_of(documents: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """The documents' pieces: doc_id, piece, start, length and ids_crc32.

    Only documents longer than ``size`` are cut, from the end, so that all
    pieces but the first are full.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    def start():
        encoder = sent.value

        def each(doc_id, text):
            ids = encoder.encode(text or "") + END.to_bytes(4, "little")
            n = len(ids) // 4
            at, end = 0, n % size or size
            for piece in range(-(-n // size)):
                yield doc_id, piece, at, end - at, zlib.crc32(memoryview(ids)[4 * at : 4 * end])
                at, end = end, end + size

        return each

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    A null text counts as empty and makes a piece of the end id alone. Rows
    keep their doc_id, null or repeated; other columns are not used.
    """
    spark = documents.sparkSession
    # The pieces are written once: ranks hold only if every later step sees the same rows in the same partitions.
    pieces = cut_lineage(pieces_of(documents, ranks_path, size).withColumn("part", F.spark_partition_id())
                         .withColumn("row", F.monotonically_increasing_id()))
    counts = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most size rows
    runs = spark.createDataFrame(plan(histogram, size) or [(0, 0, 0, 0, 0)],
                                 "length long, first_rank long, many long, first_sequence long, offset long")
    # Rank within a length: the rows of earlier parts, then the place within the part.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part", "length").orderBy("row")
    ranked = (
        pieces.withColumn("within", F.row_number().over(within) - 1)
        .join(earlier, ["length", "part"])
        .withColumn("rank", F.col("earlier") + F.col("within"))
    )
    placed = ranked.alias("p").join(
        F.broadcast(runs).alias("r"),  # a few runs for each of at most size lengths
        (F.col("p.length") == F.col("r.length")) & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("many")),
    )
    return placed.select("doc_id", "piece", "start", "p.length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
