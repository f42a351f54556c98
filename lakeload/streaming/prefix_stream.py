"""Prefix loads as a Structured Streaming query: each arriving file lands once.

The stream reads object rows (key, size_bytes, last_modified, content) as they
arrive. Each micro-batch keeps the listable JSON files under the prefix, drops
files the target already holds, parses them as JSON lines under a schema fixed
before the stream starts, stamps lineage and appends to the target.

Exactly once: the checkpoint records which arrivals were processed, and each
micro-batch writes under the batch id ``stream:<prefix>:<epoch>``. If a run
stops after loading an epoch but before committing it, the restart replays the
epoch, finds its files in the target and writes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import keys as K
from lakeload.lineage import cut_lineage
from lakeload.operators import batches as B
from lakeload.plans.tables import TableStore
from lakeload.sources import records as R
from lakeload.sources.landing import Landing

OBJECT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])


def prefix_stream(spark: SparkSession, arrivals: DataFrame, prefix: str, root: str, store: TableStore,
                  target: str, payload: T.StructType, checkpoint: str):
    """Start the stream over ``arrivals`` (a streaming DataFrame of object rows)
    and return the StreamingQuery; the target is created with ``payload``."""
    if store.schema(target) is None:
        store.create(target, payload)

    def load(batch: DataFrame, epoch: int) -> None:
        # epochs count from 0 again under a new checkpoint, which gives the query a new id
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = f"stream:{prefix}:{query}:{epoch}"
        files = batch.where(K.under_prefix(F.col("key"), prefix) & K.is_listable(F.col("key")))
        # the new keys are fixed before the append, so it never re-reads its own output
        # files the target holds are left out, also if this epoch ran before
        new_keys = cut_lineage(B.new_files(files.select("key"), store.loaded_files(target)))
        n_new = new_keys.count()
        if n_new == 0:
            return
        recs = Landing.from_table(files, root).records(new_keys, False, ["key"], n_new)
        rows = R.typed_payload(
            recs.withColumn("_ingested_at", F.lit(datetime.now(timezone.utc)).cast("timestamp"))
            .withColumn("_batch_id", F.lit(batch_id))
            .withColumn("_manifest_key", F.lit(None).cast("string"))
            .withColumn("_source_file", K.source_uri(F.col("key"), root)),
            payload, ["_ingested_at", "_batch_id", "_manifest_key", "_source_file"])
        loaded = store.append(target, rows, payload, lambda uri: K.key_of_source(uri, root))
        n = loaded.agg(F.sum("rows")).first()[0] or 0
        store.append_audit(target, [(datetime.now(timezone.utc), None, batch_id, "loaded", None, n_new, n, n, target)])

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
