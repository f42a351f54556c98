"""Streams over the objects and manifests tables.

The tables are not streams, so their rows arrive in waves: each wave is written, in order
of upload, to a folder that a file stream reads, and the stream then runs on from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import queries as Q
from lakeload.load_queries import seeded_store
from lakeload.plans.ingest import Loader
from lakeload.sources import records as R
from lakeload.streaming.manifest_stream import MANIFEST_COLUMNS, manifest_stream
from lakeload.streaming.prefix_stream import OBJECT_SCHEMA, prefix_stream

WAVES = 4


def in_waves(rows: DataFrame, path: str, run: Callable[[], None]) -> None:
    """Write ``rows`` to ``path`` in WAVES parts by upload time and run the stream after each, and once more."""
    at = F.unix_micros("last_modified")
    cuts = rows.select(F.percentile_approx(at, [k / WAVES for k in range(1, WAVES)])).first()[0] or []
    wave = sum((F.when(at > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for k in range(len(cuts) + 1):
        rows.where(wave == k).write.mode("append").parquet(path)
        run()
    run()  # nothing new has arrived, so this must add nothing


def ingest_prefix_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = Q.work_dir(spark)
    landing = Q.landing_of(spark, folder)
    files = landing.listing(Q.GAUGE_PREFIX).select("key")
    recs = R.records(landing.objects.join(files, "key", "left_semi"), False)
    st = R.collect_stats(R.stats(recs.withColumn("_all", F.lit(1)), ["_all"]).collect(), "_all").get(1)
    payload = R.batch_schema(st["fields"] if st else [], bool(st and st["corrupt"]))
    store = Q.scratch_store(spark)

    def run() -> None:
        arrivals = spark.readStream.schema(OBJECT_SCHEMA).parquet(f"{work}/arrivals")
        prefix_stream(spark, arrivals, Q.GAUGE_PREFIX, Q.ROOT, store, Q.GAUGE_TARGET, payload,
                      f"{work}/checkpoint").awaitTermination()

    in_waves(landing.objects.select(*OBJECT_SCHEMA.names), f"{work}/arrivals", run)
    target = store.read(Q.GAUGE_TARGET)
    base = Q.ROOT + "/"
    key = F.substring(F.col("_source_file"), len(base) + 1, 1 << 30)
    corrupt = F.col(R.CORRUPT).isNotNull() if R.CORRUPT in target.columns else F.lit(False)
    return target.groupBy(key.alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(corrupt).alias("corrupt_rows"))


def ingest_manifest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Document manifests arrive in upload order against a copy of bronze_docs."""
    work = Q.work_dir(spark)
    manifests = Q.table(spark, folder, "manifests").where(F.col("manifest_key").startswith(Q.DOCS_MANIFESTS))
    schema = manifests.select(*MANIFEST_COLUMNS).schema
    store = seeded_store(spark, folder)
    loader = Loader(spark, Q.landing_of(spark, folder), store, Q.INSTANT)

    def run() -> None:
        arrivals = spark.readStream.schema(schema).parquet(f"{work}/manifest_arrivals")
        manifest_stream(arrivals, loader, Q.DOCS_TARGET, False, f"{work}/checkpoint").awaitTermination()

    in_waves(manifests.select(*MANIFEST_COLUMNS), f"{work}/manifest_arrivals", run)
    target = store.read(Q.DOCS_TARGET)
    return target.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.min(F.struct("_ingested_at", "_manifest_key")).alias("_first"),
        F.count_distinct("_source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    ).select("batch_id", F.col("_first._manifest_key").alias("manifest_key"), "files", "rows")
