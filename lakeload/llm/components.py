"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage


#: Links that a single task joins by itself (16 MB); more are joined by all tasks, step by step.
FEW = 1_000_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and component of all links: each end takes the smaller label of the two, and labels are followed to their own, until all agree."""
    parts = [np.stack([batch[c].to_numpy() for c in ("a", "b")]) for batch in batches]
    if not parts:
        return
    nodes, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low, x, y = np.minimum(label[a], label[b]), label[a], label[b]
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links lead to, for every node in ``links`` (a, b).

    Alternates two steps until each component is a star around its smallest node: each node passes its smallest
    neighbour to the larger ones, then to the smaller ones and itself. The
    number of rounds grows with the logarithm of the graph's size, and no step
    needs all links of a node in memory.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if links.count() <= FEW:
        return cut_lineage(links.coalesce(1).mapInArrow(_joined, "node long, component long"))
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # links now run from larger to smaller nodes
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        passed = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(passed.union(least).where("a != b").distinct())
        ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
