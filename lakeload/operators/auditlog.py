"""Completion log lines of load runs, and their reconciliation with a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETE_LINE = (
    r"\Abatch_complete batch_id=(.*?) source_files=([0-9]+) source_rows=([0-9]+) "
    r"written_rows=([0-9]+) target=(.*)\z"
)
COMPLETE_PREFIX = "batch_complete batch_id="


def parse_completions(run_log: DataFrame) -> DataFrame:
    """Batch result rows from 'batch_complete ...' lines; a line shipped twice
    (same logged_at, host and message) counts once."""
    lines = run_log.select("logged_at", "host", "message").distinct().where(F.col("message").rlike(COMPLETE_LINE))
    m = F.col("message")
    return lines.select(
        "logged_at", "host",
        F.regexp_extract(m, COMPLETE_LINE, 1).alias("batch_id"),
        F.regexp_extract(m, COMPLETE_LINE, 2).try_cast("bigint").alias("source_files"),
        F.regexp_extract(m, COMPLETE_LINE, 3).try_cast("bigint").alias("source_rows"),
        F.regexp_extract(m, COMPLETE_LINE, 4).try_cast("bigint").alias("written_rows"),
        F.regexp_extract(m, COMPLETE_LINE, 5).alias("target_table"),
    )


def reconcile(completions: DataFrame, target: DataFrame, target_table: str) -> DataFrame:
    """(batch_id, logged_rows, table_rows, status) per batch id in either side."""
    logged = completions.where(F.col("target_table") == target_table).groupBy("batch_id").agg(
        F.sum("written_rows").alias("logged_rows"))
    rows = target.groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("table_rows"))
    status = (
        F.when(F.col("logged_rows").isNull(), "missing_log")
        .when(F.col("table_rows").isNull(), "missing_rows")
        .when(F.col("logged_rows") == F.col("table_rows"), "match")
        .otherwise("count_differs")
    )
    return logged.join(rows, "batch_id", "full").select(
        "batch_id", F.col("logged_rows").cast("bigint").alias("logged_rows"),
        F.col("table_rows").cast("bigint").alias("table_rows"), status.alias("status"))


def completed_batch_ids(run_log: DataFrame) -> DataFrame:
    """Every id a completion line could name: each prefix of the text after
    'batch_id=' that ends right before a space. An id matches a line exactly
    when the line starts with 'batch_complete batch_id=<id> '; spelling all
    candidates out turns that prefix test into an equi-join."""
    info = run_log.where((F.col("level") == "INFO") & F.col("message").startswith(COMPLETE_PREFIX))
    rest = F.substring(F.col("message"), len(COMPLETE_PREFIX) + 1, 1 << 30)
    parts = F.split(rest, " ")
    n = F.size(parts)
    cands = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(parts, 1, i), " "))
    return (
        info.select(F.explode(F.when(n >= 2, cands).otherwise(F.array())).alias("batch_id"))
        .distinct()
    )


# The completion-line parse stated in DuckDB SQL, for cross-checking.
COMPLETIONS_SQL = r"""
WITH l AS (SELECT DISTINCT logged_at, host, message FROM run_log),
m AS (
  SELECT logged_at, host,
         regexp_extract(message, '^batch_complete batch_id=(.*?) source_files=([0-9]+) source_rows=([0-9]+) written_rows=([0-9]+) target=(.*)$',
                        ['batch_id', 'source_files', 'source_rows', 'written_rows', 'target_table']) AS p
  FROM l
  WHERE regexp_full_match(message, '^batch_complete batch_id=(.*?) source_files=([0-9]+) source_rows=([0-9]+) written_rows=([0-9]+) target=(.*)$'))
SELECT logged_at, host, p.batch_id AS batch_id, CAST(p.source_files AS BIGINT) AS source_files,
       CAST(p.source_rows AS BIGINT) AS source_rows, CAST(p.written_rows AS BIGINT) AS written_rows,
       p.target_table AS target_table
FROM m
"""

# Reconciliation of logged results with table rows, stated in DuckDB SQL.
RECONCILE_SQL = r"""
WITH parsed AS (""" + COMPLETIONS_SQL + r"""),
logged AS (SELECT batch_id, sum(written_rows) AS logged_rows FROM parsed
           WHERE target_table = 'lake.bronze.inbound_docs' GROUP BY batch_id),
t AS (SELECT _batch_id AS batch_id, count(*) AS table_rows FROM bronze_docs GROUP BY _batch_id)
SELECT coalesce(logged.batch_id, t.batch_id) AS batch_id, CAST(logged_rows AS BIGINT) AS logged_rows,
       CAST(table_rows AS BIGINT) AS table_rows,
       CASE WHEN logged_rows IS NULL THEN 'missing_log' WHEN table_rows IS NULL THEN 'missing_rows'
            WHEN logged_rows = table_rows THEN 'match' ELSE 'count_differs' END AS status
FROM logged FULL OUTER JOIN t ON logged.batch_id = t.batch_id
"""
