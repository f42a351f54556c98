"""The raw document table against its sources, and its current state."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.lineage import cut_lineage
from lakeload.operators import schema as S
from lakeload.operators.ledger import with_file_key
from lakeload.sources import records as R
from lakeload.sources.landing import Landing

VERSION_COLUMNS = ["status", "doc_no", "org_code", "title", "received_at"]


def current_documents(table: DataFrame, root: str) -> DataFrame:
    """The latest version of each document: id, VERSION_COLUMNS, key, arrived_at and files.

    A file arrives when its first row is ingested, so loading an old file again
    changes nothing. A document's row is from the file that arrived last, of
    equally late ones that with the greatest key; of several rows in it the
    least by VERSION_COLUMNS, nulls last. Rows without id are left out.
    """
    rows = with_file_key(table, root)
    arrived = rows.groupBy("key").agg(F.min("_ingested_at").alias("arrived_at"))
    order = F.struct(*[x for c in VERSION_COLUMNS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    in_file = rows.where(F.col("id").isNotNull()).groupBy("id", "key").agg(F.min(order).alias("version"))
    latest = in_file.join(arrived, "key").groupBy("id").agg(
        F.max(F.struct("arrived_at", "key", "version")).alias("last"), F.count(F.lit(1)).alias("files"))
    return latest.select("id", *[F.col(f"last.version.{c}").alias(c) for c in ("doc_no", "org_code", "title", "status", "received_at")],
                         "last.key", "last.arrived_at", "files")


# The current documents stated in DuckDB SQL, for cross-checking.
CURRENT_DOCUMENTS_SQL = r"""
WITH r AS (
  SELECT *, url_decode(replace(substr(_source_file, length('s3a://raw-intake/') + 1), '+', '%2B')) AS key FROM bronze_docs),
a AS (SELECT key, min(_ingested_at) AS arrived_at FROM r GROUP BY key),
v AS (
  SELECT r.*, a.arrived_at, row_number() OVER (
    PARTITION BY id ORDER BY a.arrived_at DESC, key DESC, status NULLS LAST, doc_no NULLS LAST, org_code NULLS LAST,
    title NULLS LAST, received_at NULLS LAST) AS n
  FROM r JOIN a USING (key) WHERE id IS NOT NULL),
f AS (SELECT id, count(DISTINCT key) AS files FROM r WHERE id IS NOT NULL GROUP BY id)
SELECT id, doc_no, org_code, title, status, received_at, key, arrived_at, files FROM v JOIN f USING (id) WHERE n = 1
"""


def _plain(value):
    """A JSON value without null fields, and with whole numbers as integers."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


@F.pandas_udf(T.StringType())
def payload_digest(objects: pd.Series) -> pd.Series:
    """A digest of each JSON object that is equal for equal payloads: absent is null, and numbers count by value."""
    return objects.map(lambda text: hashlib.sha256(json.dumps(_plain(json.loads(text or "{}")), sort_keys=True).encode()).hexdigest())


def source_differences(table: DataFrame, named: DataFrame, landing: Landing) -> DataFrame:
    """Records of the files (read by lines) against the table's rows, per file.

    Columns key, source_rows, table_rows, lost_rows (records without an equal
    row) and extra_rows (rows without an equal record). Covers the files that
    the table holds rows of and those in ``named`` (key). Equal records and rows pair off one to one.
    """
    payload = [R.quote(f.name) for f in S.payload_schema(table.schema).fields]
    rows = with_file_key(table, landing.root).select("key", F.to_json(F.struct(*payload)).alias("payload"), F.lit(0).alias("source"))
    files = cut_lineage(rows.select("key").union(named.select("key")).distinct())
    recs = landing.records(files, False, ["key"]).select(
        "key", F.when(F.col("corrupt_text").isNotNull(), F.to_json(F.struct(F.col("corrupt_text").alias(R.CORRUPT))))
        .otherwise(F.to_json("v")).alias("payload"), F.lit(1).alias("source"))
    both = rows.unionByName(recs).select("key", payload_digest("payload").alias("digest"), "source")
    alike = both.groupBy("key", "digest").agg(F.sum("source").alias("s"), F.sum(1 - F.col("source")).alias("t"))
    counts = alike.groupBy("key").agg(
        F.sum("s").alias("source_rows"), F.sum("t").alias("table_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("lost_rows"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("extra_rows"))
    return files.join(counts, "key", "left").fillna(0)
