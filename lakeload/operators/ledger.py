"""The load ledger: what a raw table says about the loads that wrote it.

A target table keeps no separate ledger; its lineage columns are the ledger.
A load run is a distinct (_batch_id, _ingested_at); a file is the key decoded
from _source_file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import keys as K


def with_file_key(target: DataFrame, root: str) -> DataFrame:
    return target.withColumn("key", K.key_from_uri(F.col("_source_file"), root))


def loaded_files(target: DataFrame, root: str) -> DataFrame:
    """(key, batches, loads, rows, first_ingested_at, last_ingested_at) per file."""
    t = with_file_key(target, root)
    return t.groupBy("key").agg(
        F.count_distinct("_batch_id").alias("batches"),
        F.count_distinct("_batch_id", "_ingested_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def files_loaded_twice(target: DataFrame, root: str) -> DataFrame:
    """Files whose rows entered the table in two or more load runs."""
    t = with_file_key(target, root).select("key", "_batch_id", "_ingested_at").distinct()
    return (
        t.groupBy("key").agg(
            F.count(F.lit(1)).alias("loads"),
            F.array_sort(F.collect_set("_batch_id")).alias("batch_ids"))
        .where(F.col("loads") >= 2)
    )


def batches_loaded_twice(target: DataFrame) -> DataFrame:
    """Batch ids written by more than one run: (batch_id, runs, rows)."""
    return (
        target.groupBy(F.col("_batch_id").alias("batch_id"))
        .agg(F.count_distinct("_ingested_at").alias("runs"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("runs") >= 2)
    )


def load_runs(target: DataFrame, root: str, target_table: str) -> DataFrame:
    """One audit row per load run found in the table."""
    t = with_file_key(target, root)
    return t.groupBy(F.col("_batch_id").alias("batch_id"), F.col("_ingested_at").alias("ingested_at")).agg(
        F.max("_manifest_key").alias("manifest_key"),
        F.count_distinct("key").alias("source_files"),
        F.count(F.lit(1)).alias("written_rows"),
    ).select("batch_id", "ingested_at", "manifest_key", "source_files", "written_rows",
             F.lit(target_table).alias("target_table"))


# The same views stated in DuckDB SQL over the tables, for cross-checking.
# The root 's3a://raw-intake/' is stripped and the rest percent-decoded with
# '+' kept literal.
LOADED_FILES_SQL = """
WITH t AS (
  SELECT url_decode(replace(substr(_source_file, length('s3a://raw-intake/') + 1), '+', '%2B')) AS key,
         _batch_id, _ingested_at
  FROM bronze_docs)
SELECT key, count(DISTINCT _batch_id) AS batches,
       count(DISTINCT (_batch_id, _ingested_at)) AS loads, count(*) AS rows,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM t GROUP BY key
"""

FILES_LOADED_TWICE_SQL = """
WITH t AS (
  SELECT DISTINCT url_decode(replace(substr(_source_file, length('s3a://raw-intake/') + 1), '+', '%2B')) AS key,
         _batch_id, _ingested_at
  FROM bronze_docs)
SELECT key, count(*) AS loads, list_sort(list_distinct(list(_batch_id))) AS batch_ids
FROM t GROUP BY key HAVING count(*) >= 2
"""

BATCHES_LOADED_TWICE_SQL = """
SELECT _batch_id AS batch_id, count(DISTINCT _ingested_at) AS runs, count(*) AS rows
FROM bronze_docs GROUP BY _batch_id HAVING count(DISTINCT _ingested_at) >= 2
"""

LOAD_RUNS_SQL = """
SELECT _batch_id AS batch_id, _ingested_at AS ingested_at, max(_manifest_key) AS manifest_key,
       count(DISTINCT url_decode(replace(substr(_source_file, length('s3a://raw-intake/') + 1), '+', '%2B')))
         AS source_files,
       count(*) AS written_rows, 'lake.bronze.inbound_docs' AS target_table
FROM bronze_docs GROUP BY _batch_id, _ingested_at
"""


def repeated_rows(target: DataFrame) -> DataFrame:
    """Load runs that wrote whole payload rows more than once, as repeated
    source lines do: (batch_id, ingested_at, rows, repeated_rows), where
    repeated_rows counts the copies beyond the first.

    Rows are compared by a SHA-256 of their payload and source file, so the
    grouping key stays small however wide the payload is."""
    payload = [c for c in target.columns if c not in ("_ingested_at", "_batch_id", "_manifest_key")]
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in payload])), 256)
    per_row = target.groupBy("_batch_id", "_ingested_at", digest.alias("_d")).count()
    return (
        per_row.groupBy(F.col("_batch_id").alias("batch_id"), F.col("_ingested_at").alias("ingested_at"))
        .agg(F.sum("count").cast("bigint").alias("rows"),
             F.sum(F.col("count") - 1).cast("bigint").alias("repeated_rows"))
        .where(F.col("repeated_rows") > 0)
    )
