"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage

TOTALS = {"sum": (F.sum, lambda a, b: a + b), "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running_totals(rows: DataFrame, group: str, order: list[Column], totals: dict[str, tuple[str, Column]], keep: list[str]) -> DataFrame:
    """``group``, the columns in ``keep`` and, for each name in ``totals``, the total of all rows before this one in its group.

    A total is a pair of "sum" or "bit_xor" and a whole-number column without nulls. Rows are dealt out by ranges, so
    a large group is shared by several tasks; each then adds what the ranges before it hold of its first group.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranged = cut_lineage(ranged.select(
        group, *keep, *[value.alias(f"_{name}") for name, (_, value) in totals.items()],
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))
    parts = ranged.groupBy(group, "_part").agg(*[TOTALS[kind][0](f"_{name}").alias(f"_{name}") for name, (kind, _) in totals.items()])
    # at most one group goes on from one range to the next, so this is a short list
    shared = parts.groupBy(group).agg(F.count("*").alias("_parts")).where("_parts > 1")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.join(shared, group, "left_semi").select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        *[TOTALS[kind][0](f"_{name}").over(before).alias(f"_earlier_{name}") for name, (kind, _) in totals.items()])
    inside = Window.partitionBy(group, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[TOTALS[kind][0](f"_{name}").over(inside).alias(f"_local_{name}") for name, (kind, _) in totals.items()])
    joined = local.join(F.broadcast(earlier), (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")), "left")
    zero = F.lit(0).cast("long")
    return joined.select(group, *keep, *[
        TOTALS[kind][1](F.coalesce(f"_local_{name}", zero), F.coalesce(f"_earlier_{name}", zero)).alias(name)
        for name, (kind, _) in totals.items()])
