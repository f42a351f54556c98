"""Joining many rows with the one row that each key has, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage

#: A key with more than this part of all rows, and more than LEAST rows, is shared by several tasks. At most PARTS keys are.
PARTS, LEAST = 1000, 1000


def join_one(many: DataFrame, one: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """The rows of ``many`` whose ``keys`` are in ``one``, with its other columns.

    ``one`` has one row for each key. The rows of a frequent key are dealt out by a hash of the column ``spread``, and
    its row in ``one`` is repeated for each part. ``many`` is read three times. Null keys match nothing.
    """
    most = max(LEAST, many.count() // PARTS)
    hot = many.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most)
    hot = cut_lineage(hot.select(*keys, F.ceil(F.col("_rows") / most).alias("_parts")))
    if hot.isEmpty():
        return many.join(one, keys)
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = many.join(F.broadcast(hot), keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts)).drop("_parts")
    repeated = one.join(F.broadcast(hot), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")
