"""Resharding stored documents with the fewest bytes moved.

Old shard sizes and new capacities are the supplies and demands of a
minimum-cost flow in which a byte that stays costs nothing. The flow says how much each shard sends to
which other. Each old shard is a sequence of files; what stays is its
beginning, what goes are the blocks after it, so only files in those blocks are
rewritten and the others stay as they are.
"""

from __future__ import annotations

import uuid
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.lineage import checkpoint_dir, cut_lineage


#: Rows about files that are sent to all tasks, at most, so that stored documents are not shuffled to meet them.
SENT = 100_000


def _sent(files: DataFrame) -> DataFrame:
    return F.broadcast(files) if files.count() <= SENT else files


def size_of(text: Column) -> Column:
    """Bytes of a document: those of its text in UTF-8 (none if null) and a line end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (k < total % shards) for k in range(shards)]


def cheapest_flow(have: list[int], want: list[int], cost=lambda old, new: int(old != new)) -> dict[tuple[int, int], int]:
    """How much goes from each old to each new shard, at the least total cost.

    Augments along cheapest paths. ``have`` and ``want`` must have equal sums. The number
    of shards is small, so this runs where the job is planned.
    """
    if sum(have) != sum(want):
        raise ValueError("old sizes and new capacities differ in total")
    flow: dict[tuple[int, int], int] = {}
    left, free = list(have), list(want)
    while any(left):
        # Cheapest path from an old shard with a rest to a new one with room; used edges can be undone.
        best = {("old", i): 0 for i, rest in enumerate(left) if rest}
        came: dict = {}
        queue = deque(best)
        while queue:
            side, i = queue.popleft()
            if side == "old":
                steps = [(("new", j), cost(i, j)) for j in range(len(want))]
            else:
                steps = [(("old", k), -cost(k, i)) for k in range(len(have)) if flow.get((k, i))]
            for to, price in steps:
                if best[side, i] + price < best.get(to, float("inf")):
                    best[to], came[to] = best[side, i] + price, (side, i)
                    queue.append(to)
        at = min((("new", j) for j, room in enumerate(free) if room), key=best.__getitem__)
        path = [at]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "new"]
        amount = min([left[path[0][1]], free[at[1]], *back])
        for a, b in zip(path, path[1:]):
            edge, change = ((a[1], b[1]), amount) if a[0] == "old" else ((b[1], a[1]), -amount)
            flow[edge] = flow.get(edge, 0) + change
        left[path[0][1]] -= amount
        free[at[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def new_folder(spark: SparkSession) -> str:
    """A path not used before in the folder that the cluster shares."""
    return f"{checkpoint_dir(spark)}/shards-{uuid.uuid4()}"


def write_shards(documents: DataFrame, shard: Column, folder: str) -> None:
    """Write the rows into a folder for each shard; a column named shard is replaced."""
    documents.withColumn("shard", shard.cast("int")).write.partitionBy("shard").parquet(folder)


def _rows(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A shard folder's rows with the file and place that each lies at."""
    return spark.read.schema(schema).parquet(folder).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def reshard(spark: SparkSession, folder: str, shards: int, moved_folder: str, schema) -> DataFrame:
    """Bring the shards stored in ``folder`` to near equal bytes.

    Rows that change shard, and those that share a file with them, are
    written to ``moved_folder``; all other files stay. Returns the
    rows of the new shards, read from both folders, with their slot, which
    counts from 0 without gaps in each shard. Sizes differ by less than
    twice the largest document. ``schema`` is that of the stored rows with shard;
    text is the only column whose content matters.
    """
    rows = _rows(spark, folder, schema)
    files = cut_lineage(rows.groupBy("shard", "_file").agg(F.sum(size_of(F.col("text"))).alias("bytes")))
    have = [0] * shards
    for r in files.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():  # one row for each shard
        have[r["shard"]] = r["bytes"]
    flow = cheapest_flow(have, equal_capacities(sum(have), shards))

    # Byte ranges of each old shard and where they go: first what stays.
    ranges = []
    for old in range(shards):
        at = 0
        for new in sorted(range(shards), key=lambda new: (new != old, new)):
            if amount := flow.get((old, new)):
                ranges.append((old, at, at + amount, new))
                at += amount
    ranges = F.broadcast(spark.createDataFrame(ranges or [(0, 0, 0, 0)], "shard int, from_byte long, to_byte long, to_shard int"))

    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("first_byte", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    parts = cut_lineage(
        files.join(ranges, "shard").where("first_byte < to_byte and first_byte + bytes > from_byte")
        .groupBy("_file", "shard", "first_byte").agg(F.collect_set("to_shard").alias("to_shards")))
    changed = parts.where(F.expr("size(to_shards) > 1 or to_shards[0] != shard"))

    # In files that a range ends in, the rows where it does; there are no more such files than ranges.
    # A document goes where its middle lies.
    cut = _sent(changed.where("size(to_shards) > 1").select("_file", "first_byte"))
    earlier = Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.select("shard", "_file", "_row", size_of(F.col("text")).alias("size")).join(cut, "_file")
        .withColumn("at", F.col("first_byte") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.expr("size div 2"))
    )
    cut_blocks = (
        starts.join(ranges, "shard").where("at >= from_byte and at < to_byte")
        .groupBy("_file", "to_shard").agg(F.min("_row").alias("first_row"), F.max("_row").alias("last_row"))
    )
    whole = changed.where("size(to_shards) = 1").select(
        "_file", F.expr("to_shards[0]").alias("to_shard"), F.lit(0).cast("long").alias("first_row"), F.lit(2**62).alias("last_row"))
    blocks = _sent(cut_lineage(whole.unionByName(cut_blocks)))

    (rows.join(blocks, "_file").where("_row between first_row and last_row")
     .withColumn("shard", F.col("to_shard")).drop("_file", "_row", "to_shard", "first_row", "last_row")
     .write.partitionBy("shard").parquet(moved_folder))

    kept = rows.join(_sent(blocks.select("_file").distinct()), "_file", "left_anti")
    placed = kept.unionByName(_rows(spark, moved_folder, schema))
    counts = cut_lineage(placed.groupBy("shard", "_file").agg(F.count("*").alias("n")))
    first = _sent(counts.select("shard", "_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")))
    return placed.join(first, ["shard", "_file"]).withColumn("slot", F.col("first_slot") + F.col("_row")).drop("_file", "_row", "first_slot")


def balance(documents: DataFrame, group: Column, shards: int) -> DataFrame:
    """Lay documents out by ``group``, then even the shards out.

    Documents of a group start in one shard, which leaves the shards as
    unequal as the groups; ``reshard`` then moves the fewest bytes that make
    them equal. Returns the stored rows with shard and slot. Rows may repeat
    and hold nulls; a null text has one byte, its line end.
    """
    spark = documents.sparkSession
    folder, moved = new_folder(spark), new_folder(spark)
    write_shards(documents, F.pmod(F.xxhash64(group), F.lit(shards)), folder)
    schema = documents.drop("shard").withColumn("shard", F.lit(0)).schema
    return reshard(spark, folder, shards, moved, schema)
