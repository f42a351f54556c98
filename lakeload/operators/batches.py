"""Input batches: ids, file lists, replay guards and replays between manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import keys as K
from lakeload.sources import manifests as M


def manifest_batches(verdicts: DataFrame, entries: DataFrame) -> DataFrame:
    """(manifest_key, batch_id, n_files, last_modified) of passing manifests."""
    passed = verdicts.where("passed")
    counts = entries.groupBy("manifest_key").agg(F.count(F.lit(1)).alias("n_files"))
    return passed.select(
        "manifest_key", M.resolved_batch_id(F.col("m"), F.col("manifest_key")).alias("batch_id"), "last_modified",
    ).join(counts, "manifest_key", "left").select(
        "manifest_key", "batch_id", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"), "last_modified")


def input_batch_files(verdicts: DataFrame, entries: DataFrame, root: str) -> DataFrame:
    """One row per entry of each passing manifest: batch id, position, key, URI."""
    batches = manifest_batches(verdicts, entries).select("manifest_key", "batch_id")
    return entries.join(batches, "manifest_key").select(
        "batch_id", "manifest_key", "pos", "key", K.source_uri(F.col("key"), root).alias("uri"))


def loaded_batch_ids(targets: dict[str, DataFrame]) -> DataFrame | None:
    """(target_table, batch_id) present in each existing target table."""
    frames = [df.select(F.lit(name).alias("target_table"), F.col("_batch_id").alias("batch_id"))
              for name, df in targets.items() if df is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_loaded_flag(candidates: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``loaded``: the candidate's batch_id already has rows in its target.

    A semi join of the candidate ids against the target's _batch_id column;
    when the target is partitioned by _batch_id, dynamic partition pruning
    keeps the scan to the candidate partitions."""
    present = loaded_batch_ids(targets)
    if present is None:
        return candidates.withColumn("loaded", F.lit(False))
    hits = (
        present.join(candidates.select("target_table", "batch_id").distinct(), ["target_table", "batch_id"], "left_semi")
        .distinct().withColumn("_hit", F.lit(True))
    )
    return candidates.join(hits, ["target_table", "batch_id"], "left").withColumn(
        "loaded", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def file_sets(entries: DataFrame) -> DataFrame:
    """(manifest_key, fileset): a digest of each manifest's set of keys."""
    return entries.groupBy("manifest_key").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_set("key"))), 256).alias("fileset"))


def manifest_replays(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Passing manifests that resend an earlier batch id ('resend') or, failing
    that, re-issue an earlier file set under another batch id ('reissue')."""
    b = batches.join(file_sets(entries), "manifest_key").withColumn(
        "_o", F.struct("last_modified", "manifest_key"))
    # resend: the first earlier manifest with the same batch id
    first_of_batch = b.groupBy("batch_id").agg(F.min("_o").alias("_first"))
    resend = (
        b.join(first_of_batch, "batch_id")
        .where(F.col("_first") < F.col("_o"))
        .select("manifest_key", F.lit("resend").alias("kind"), F.col("_first.manifest_key").alias("earlier_manifest_key"))
    )
    # reissue: the earliest earlier manifest with the same file set and another
    # batch id is the first manifest of the set, unless that one shares this
    # row's batch id, in which case it is the first of any other batch id.
    first_per = b.groupBy("fileset", "batch_id").agg(F.min("_o").alias("_fo"))
    g1 = first_per.groupBy("fileset").agg(F.min(F.struct("_fo", "batch_id")).alias("_g1"))
    g2 = (
        first_per.join(g1, "fileset").where(F.col("batch_id") != F.col("_g1.batch_id"))
        .groupBy("fileset").agg(F.min(F.struct("_fo", "batch_id")).alias("_g2"))
    )
    cand = (
        b.join(g1, "fileset").join(g2, "fileset", "left")
        .withColumn("_c", F.when(F.col("_g1.batch_id") != F.col("batch_id"), F.col("_g1")).otherwise(F.col("_g2")))
        .where(F.col("_c").isNotNull() & (F.col("_c._fo") < F.col("_o")))
        .select("manifest_key", F.lit("reissue").alias("kind"), F.col("_c._fo.manifest_key").alias("earlier_manifest_key"))
    )
    reissue = cand.join(resend.select("manifest_key"), "manifest_key", "left_anti")
    return resend.unionByName(reissue)


def loaded_keys(target: DataFrame, root: str) -> DataFrame:
    """Keys of the files a table of earlier loads holds rows from; those loads percent-encoded their URIs."""
    return target.select("_source_file").distinct().select(K.key_from_uri(F.col("_source_file"), root).alias("key"))


def new_files(listing: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Listed files (key, ...) whose key is not among the loaded ones, compared exactly."""
    return listing if loaded is None else listing.join(loaded.select("key"), "key", "left_anti")
