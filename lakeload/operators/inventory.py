"""Landing-area monitoring: inventory, layout checks, corrupt records, drift.

All of these read each registered dataset's prefix listing in one scan (the
registry's prefixes become pushed-down StartsWith filters) and parse records
the way a load of that dataset would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import jsonvalues as J
from lakeload.functions import keys as K
from lakeload.sources import records as R
from lakeload.sources.landing import Landing
from lakeload.sources.registry import Registry



def landing_inventory(landing: Landing, registry: Registry) -> DataFrame:
    """Objects, bytes, loadable JSON files, empty JSON files and other objects
    per (dataset, upload day); each object counted under its longest prefix."""
    key = F.col("key")
    objs = landing.metadata().select(
        registry.dataset_of_object(key).alias("dataset"), K.utc_day(F.col("last_modified")).alias("day"),
        "size_bytes", K.is_listable(key).alias("_json"))
    return objs.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if("_json").alias("json_files"),
        F.count_if(F.col("_json") & (F.col("size_bytes") == 0)).alias("empty_json"),
    ).withColumn("other_files", F.col("objects") - F.col("json_files"))


def dataset_records(landing: Landing, registry: Registry, with_meta: bool = False) -> DataFrame:
    """Records of every dataset's listed files read in its mode:
    (dataset, key[, last_modified], line_no, elem_no, v, corrupt_text)."""
    listed = registry.listed_objects(landing.objects)
    carry = ["dataset", "key"] + (["last_modified"] if with_meta else [])
    return R.records(listed, "multiline", carry=carry)


def file_record_counts(landing: Landing, registry: Registry) -> DataFrame:
    """(dataset, key, rows, corrupt_rows) for every listed file, 0 when it has no records."""
    files = registry.listed_objects(landing.metadata()).select("dataset", "key")
    counts = R.record_counts(dataset_records(landing, registry), ["dataset", "key"])
    return files.join(counts, ["dataset", "key"], "left").select(
        "dataset", "key",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("corrupt_rows", F.lit(0)).cast("bigint").alias("corrupt_rows"))


def corrupt_summary(landing: Landing, registry: Registry) -> DataFrame:
    days = registry.listed_objects(landing.metadata()).select(
        "dataset", "key", K.utc_day(F.col("last_modified")).alias("day"))
    counts = file_record_counts(landing, registry).join(days, ["dataset", "key"])
    return counts.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("records"),
        F.sum("corrupt_rows").cast("bigint").alias("corrupt"),
    ).withColumn("corrupt_share", F.when(F.col("records") > 0, F.col("corrupt") / F.col("records")))


def corrupt_records(landing: Landing, registry: Registry) -> DataFrame:
    """(dataset, key, _corrupt_record) for every malformed record, raw text kept."""
    return dataset_records(landing, registry).where(F.col("corrupt_text").isNotNull()).select(
        "dataset", "key", F.col("corrupt_text").alias(R.CORRUPT))


def multiline_mismatch(landing: Landing, registry: Registry) -> DataFrame:
    """Files whose layout does not fit the dataset's multiline setting.

    'dropped_records': read whole, but two or more JSON values follow one
    another, so a whole read keeps only the first. 'split_document': read by
    lines, but the whole text is one JSON value over two or more lines."""
    listed = registry.listed_objects(landing.objects).withColumn("_t", F.decode("content", "UTF-8"))
    one = J.with_value(listed, "_v", F.col("_t")).withColumn("_one", F.col("_v").isNotNull())
    # only texts that are not one value, so few, are looked at in Python
    whole = one.where("multiline and not _one").where(R.leading_json_values(F.col("_t")) >= 2).select(
        "dataset", "key", F.lit("dropped_records").alias("issue"))
    non_blank_lines = F.size(F.filter(F.split(F.col("_t"), "\n"), lambda s: s.rlike(r"\S")))
    split = one.where("_one and not multiline").where(non_blank_lines >= 2).select(
        "dataset", "key", F.lit("split_document").alias("issue"))
    return whole.unionByName(split)


def manifests_in_data_prefix(landing: Landing, registry: Registry) -> DataFrame:
    """Listed data files whose whole content is one JSON object with both a
    'status' and a 'files' field: a manifest a prefix load would ingest."""
    listed = registry.listed_objects(landing.objects)
    parsed = J.with_value(listed, "_v", F.decode(F.col("content"), "UTF-8"))
    v = F.col("_v")
    shaped = (J.is_object(v) & F.try_variant_get(v, "$.status", "variant").isNotNull()
              & F.try_variant_get(v, "$.files", "variant").isNotNull())
    return parsed.where(shaped).select("dataset", "key")


def field_first_seen(landing: Landing, registry: Registry) -> DataFrame:
    """Per (dataset, top-level field): when it first carried a value, in how
    many files and in how many records."""
    recs = dataset_records(landing, registry, with_meta=True)
    vals = R.field_values(recs, ["dataset", "key", "last_modified"]).where(~F.is_variant_null("value"))
    return vals.groupBy("dataset", F.col("name").alias("field")).agg(
        F.min("last_modified").alias("first_seen"),
        F.count_distinct("key").alias("files"),
        F.count(F.lit(1)).alias("records"),
    )


def json_type_conflicts(landing: Landing, registry: Registry) -> DataFrame:
    """Fields whose non-null values arrive in two or more JSON kinds, beyond a
    plain mix of integers and fractions."""
    recs = dataset_records(landing, registry)
    vals = R.field_values(recs, ["dataset"]).where(~F.is_variant_null("value"))
    kinds = vals.groupBy("dataset", F.col("name").alias("field")).agg(
        F.array_sort(F.collect_set(J.json_kind(F.col("value")))).alias("kinds"),
        F.count(F.lit(1)).alias("n_values"),
    )
    numeric_only = F.forall("kinds", lambda k: k.isin("integer", "fraction"))
    return kinds.where((F.size("kinds") >= 2) & ~numeric_only)


def json_schema_union(landing: Landing, registry: Registry) -> DataFrame:
    """(dataset, name, data_type): the schema each dataset's files are read under."""
    recs = dataset_records(landing, registry)
    collected = R.collect_stats(R.stats(recs, ["dataset"]).collect(), "dataset")
    rows = []
    for ds in sorted(collected):
        g = collected[ds]
        if g["rows"] == 0:
            continue
        schema = R.batch_schema(g["fields"], g["corrupt"] > 0)
        rows.extend((ds, f.name, f.dataType.simpleString()) for f in schema.fields)
    return landing.objects.sparkSession.createDataFrame(rows, "dataset string, name string, data_type string")


def unreadable_names(landing: Landing, named: DataFrame) -> DataFrame:
    """JSON objects with a hidden segment, whether they read when named, and
    how many manifests name them. ``named`` is (manifest_key, key)."""
    key = F.col("key")
    hidden = landing.metadata().where(K.has_json_suffix(key) & K.has_hidden_segment(key))
    counts = named.join(hidden.select("key"), "key", "left_semi").groupBy("key").agg(
        F.count_distinct("manifest_key").alias("named_by"))
    return hidden.join(counts, "key", "left").select(
        "key", "size_bytes", (~K.has_hidden_name(key)).alias("readable_when_named"),
        F.coalesce("named_by", F.lit(0)).cast("bigint").alias("named_by"))


def orphan_objects(landing: Landing, registry: Registry, named: DataFrame) -> DataFrame:
    """Listed files of manifest-mode datasets that no manifest names."""
    datasets = [d for d in registry.datasets if d.load_mode == "manifest"]
    listed = registry.listed_objects(landing.metadata(), datasets)
    names = named.select("key").where(F.col("key").isNotNull()).distinct()
    return listed.join(names, "key", "left_anti").select("dataset", "key", "size_bytes", "last_modified")


# The inventory stated in DuckDB SQL, for cross-checking: each object under
# its longest matching dataset prefix, counted per UTC upload day.
LANDING_INVENTORY_SQL = r"""
WITH o AS (
  SELECT key, size_bytes, CAST(timezone('UTC', last_modified) AS DATE) AS day,
         (lower(key) LIKE '%.json' AND NOT regexp_matches(key, '(^|/)[_.]')) AS is_json
  FROM landing_objects),
m AS (
  SELECT o.key, arg_max(d.dataset, length(ltrim(d.prefix, '/'))) AS dataset
  FROM o JOIN datasets d ON starts_with(o.key, ltrim(d.prefix, '/'))
  GROUP BY o.key)
SELECT m.dataset, o.day, count(*) AS objects, sum(o.size_bytes) AS bytes,
       count(*) FILTER (WHERE o.is_json) AS json_files,
       count(*) FILTER (WHERE o.is_json AND o.size_bytes = 0) AS empty_json,
       count(*) - count(*) FILTER (WHERE o.is_json) AS other_files
FROM o LEFT JOIN m USING (key)
GROUP BY m.dataset, o.day
"""


# A date in a key's folders: 2026/07/02/ or 2026-07-02/.
FOLDER_DATE = r"(^|/)([0-9]{4})[/-]([0-9]{2})[/-]([0-9]{2})/"


def late_arrivals(landing: Landing, registry: Registry) -> DataFrame:
    """Listed files uploaded on a later UTC day than the date their folder
    names: (dataset, key, folder_day, upload_day, days_late). Late files
    land in a later prefix run than their folder-mates, under another batch."""
    key = F.col("key")
    listed = registry.listed_objects(landing.metadata())
    folder_day = F.try_to_date(F.concat_ws(
        "-", F.regexp_extract(key, FOLDER_DATE, 2), F.regexp_extract(key, FOLDER_DATE, 3),
        F.regexp_extract(key, FOLDER_DATE, 4)), "yyyy-MM-dd")
    dated = listed.select("dataset", "key", F.when(key.rlike(FOLDER_DATE), folder_day).alias("folder_day"),
                          K.utc_day(F.col("last_modified")).alias("upload_day"))
    return dated.where(F.col("upload_day") > F.col("folder_day")).withColumn(
        "days_late", F.datediff("upload_day", "folder_day").cast("bigint"))


# Late arrivals stated in DuckDB SQL, for cross-checking.
LATE_ARRIVALS_SQL = r"""
WITH listed AS (
  SELECT d.dataset, o.key, CAST(timezone('UTC', o.last_modified) AS DATE) AS upload_day,
         regexp_extract(o.key, '(^|/)([0-9]{4})[/-]([0-9]{2})[/-]([0-9]{2})/', ['a', 'y', 'm', 'd']) AS p
  FROM landing_objects o JOIN datasets d ON starts_with(o.key, ltrim(d.prefix, '/'))
  WHERE lower(o.key) LIKE '%.json' AND NOT regexp_matches(o.key, '(^|/)[_.]')),
dated AS (
  SELECT dataset, key, upload_day, try_cast(p.y || '-' || p.m || '-' || p.d AS DATE) AS folder_day
  FROM listed WHERE p.y <> '')
SELECT dataset, key, folder_day, upload_day, CAST(date_diff('day', folder_day, upload_day) AS BIGINT) AS days_late
FROM dated WHERE upload_day > folder_day
"""
