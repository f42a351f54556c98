"""Named queries over a folder of tables that describe a landing area.

Each function takes ``(spark, folder)``, where the folder holds Parquet tables
``landing_objects`` (the stored objects), ``manifests``, ``datasets`` (the
registry), ``bronze_docs`` (the raw documents table as earlier loads left it)
and ``run_log`` (their log lines), and returns a DataFrame. Jobs that write
tables write under ``spark.checkpoint.dir``, the folder the cluster shares.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import jsonvalues as J
from lakeload.functions import keys as K
from lakeload.lineage import checkpoint_dir, cut_lineage
from lakeload.operators import auditlog as A
from lakeload.operators import batches as B
from lakeload.operators import current as C
from lakeload.operators import integrity as I
from lakeload.operators import inventory as V
from lakeload.operators import ledger as G
from lakeload.operators import schema as S
from lakeload.plans import ingest as P
from lakeload.plans.dry_run import manifest_outcomes
from lakeload.sources import landing as L
from lakeload.sources import manifests as M
from lakeload.sources import records as R
from lakeload.sources.landing import Landing
from lakeload.sources.registry import Registry, valid_table_name

# The bucket the landing keys are relative to, and the instant loads stamp.
ROOT = "s3a://raw-intake"
INSTANT = datetime(2027, 1, 1, tzinfo=timezone.utc)
DOCS_TARGET = "lake.bronze.inbound_docs"
DOCS_PREFIX = "landing/harbor_office/inbound_docs/"
DOCS_MANIFESTS = "manifests/inbound_docs/"
TASKS_PREFIX = "landing/science_dept/research_tasks/"
GAUGE_PREFIX = "landing/hydro/gauge_readings/"
GAUGE_TARGET = "lake.bronze.gauge_readings"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_of(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_table(table(spark, folder, "landing_objects"), ROOT)


def registry_of(spark: SparkSession, folder: str) -> Registry:
    return Registry.from_df(table(spark, folder, "datasets"))


def verification(spark: SparkSession, folder: str, manifest_prefix: str | None = None) -> I.Verification:
    manifests = table(spark, folder, "manifests")
    if manifest_prefix is not None:
        manifests = manifests.where(F.col("manifest_key").startswith(manifest_prefix))
    return I.Verification(manifests, landing_of(spark, folder))


def work_dir(spark: SparkSession) -> str:
    """A fresh folder under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lakeload-{uuid.uuid4().hex}"


# -- scans and sources --------------------------------------------------------

def landing_list(spark: SparkSession, folder: str, prefix: str = "landing/h") -> DataFrame:
    listing = landing_of(spark, folder).listing(prefix)
    return L.with_rank(listing, "key").select("key", "size_bytes", "pos")


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return M.scan(table(spark, folder, "manifests")).select("manifest_key", "code", "status", "n_entries")


def json_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    landing = landing_of(spark, folder)
    files = landing.listing(DOCS_PREFIX).select("key")
    recs = landing.records(files, False, ["key"])
    v = F.col("v")
    return recs.select(
        "key", F.when(J.json_kind(F.try_variant_get(v, "$.id", "variant")) == "integer",
                      F.try_variant_get(v, "$.id", "bigint")).alias("id"),
        F.try_variant_get(v, "$.org_code", "string").alias("org_code"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.col("corrupt_text").alias("_corrupt_record"))


def json_multiline_scan(spark: SparkSession, folder: str) -> DataFrame:
    landing = landing_of(spark, folder)
    files = landing.listing(TASKS_PREFIX).select("key")
    recs = landing.records(files, True, ["key"])
    v = F.col("v")
    return recs.select(
        "key", F.try_variant_get(v, "$.task_code", "string").alias("task_code"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.budget", "double").alias("budget"),
        F.col("corrupt_text").alias("_corrupt_record"))


def json_schema_union(spark: SparkSession, folder: str) -> DataFrame:
    return V.json_schema_union(landing_of(spark, folder), registry_of(spark, folder))


def corrupt_record_capture(spark: SparkSession, folder: str) -> DataFrame:
    return V.corrupt_records(landing_of(spark, folder), registry_of(spark, folder))


def file_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.file_record_counts(landing_of(spark, folder), registry_of(spark, folder))


# -- keys, manifests and integrity ---------------------------------------------

def source_uri(spark: SparkSession, folder: str) -> DataFrame:
    objs = table(spark, folder, "landing_objects").select("key")
    return objs.select("key", K.source_uri(F.col("key"), ROOT).alias("uri"))


def manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return ver.entries.select("manifest_key", "pos", "bare", "key", "code")


def integrity_metadata_check(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return ver.meta.select("manifest_key", "pos", "size_bytes", "sha256", F.col("meta_code").alias("code"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_keys(verification(spark, folder).entries)


def missing_objects(spark: SparkSession, folder: str) -> DataFrame:
    return verification(spark, folder).missing_objects()


def size_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return verification(spark, folder).size_reconcile()


def checksum_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return verification(spark, folder).checksum_reconcile()


def verify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return I.verify_payloads(ver.entries, ver.landing)


def manifest_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return verification(spark, folder).verdicts().select("manifest_key", "passed", "code", "phase", "pos", "key")


def manifest_findings(spark: SparkSession, folder: str) -> DataFrame:
    return verification(spark, folder).findings()


def manifest_batch(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return B.manifest_batches(ver.verdicts(), ver.entries).select("manifest_key", "batch_id", "n_files")


def input_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return B.input_batch_files(ver.verdicts(), ver.entries, ROOT)


def manifest_replays(spark: SparkSession, folder: str) -> DataFrame:
    ver = verification(spark, folder)
    return B.manifest_replays(B.manifest_batches(ver.verdicts(), ver.entries), ver.entries)


def verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    v = verification(spark, folder).verdicts()
    return v.groupBy(
        reg.dataset_of_manifest(F.col("manifest_key")).alias("dataset"),
        K.utc_day(F.col("last_modified")).alias("day"),
        F.coalesce(F.col("code"), F.lit("PASSED")).alias("code"),
    ).agg(F.count(F.lit(1)).alias("n"))


# -- batches and replay guards --------------------------------------------------

def prefix_batch(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    prefixes = sorted({d.prefix for d in reg.datasets} | {"landing/harbor_office/", "/landing/hydro/"})
    fps = L.fingerprints(landing_of(spark, folder).listings(prefixes))
    return fps.select("prefix", L.prefix_batch_id(F.col("prefix"), F.col("fingerprint")).alias("batch_id"), "n_files")


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    landing = landing_of(spark, folder)
    listing = landing.listing(DOCS_PREFIX).withColumn("prefix", F.lit(DOCS_PREFIX))
    fp = L.fingerprints(listing).collect()
    batch_id = f"prefix:{DOCS_PREFIX}:{fp[0]['fingerprint']}" if fp else None
    ranked = L.with_rank(listing.select("key"), "key")
    fresh = B.new_files(ranked, B.loaded_keys(table(spark, folder, "bronze_docs"), ROOT))
    return fresh.select("key", "pos", F.lit(batch_id).cast("string").alias("batch_id"))


def _targets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {DOCS_TARGET: table(spark, folder, "bronze_docs")}


def batch_loaded(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    scanned = M.scan(table(spark, folder, "manifests")).where(F.col("code").isNull())
    cands = scanned.select(
        "manifest_key", M.resolved_batch_id(F.col("m"), F.col("manifest_key")).alias("batch_id"),
        reg.target_of(reg.dataset_of_manifest(F.col("manifest_key"))).alias("target_table"))
    return B.with_loaded_flag(cands, _targets(spark, folder)).select("manifest_key", "batch_id", "loaded")


def _passing_batches(spark: SparkSession, folder: str, manifest_prefix: str | None = None):
    ver = verification(spark, folder, manifest_prefix)
    batches = cut_lineage(B.manifest_batches(ver.verdicts(), ver.entries))  # used more than once, and each use would hash all files
    files = ver.entries.join(batches.select("manifest_key"), "manifest_key", "left_semi")
    return ver, batches, files


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    landing = landing_of(spark, folder)
    ver, batches, files = _passing_batches(spark, folder)
    files = files.select("manifest_key", "key",
                         F.coalesce(reg.multiline_of(reg.dataset_of_manifest(F.col("manifest_key"))),
                                    F.lit(False)).alias("multiline"))
    recs = landing.records(files, "multiline", ["manifest_key", "key", "multiline"])
    counts = R.record_counts(recs, ["manifest_key"])
    return batches.select("manifest_key").join(counts, "manifest_key", "left").select(
        "manifest_key", F.coalesce("rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("corrupt_rows", F.lit(0)).cast("bigint").alias("corrupt_rows"),
    ).withColumn("empty", F.col("source_rows") == 0)


def corrupt_only_batches(spark: SparkSession, folder: str) -> DataFrame:
    counts = batch_row_count(spark, folder)
    return counts.where((F.col("source_rows") > 0) & (F.col("corrupt_rows") == F.col("source_rows"))).select(
        "manifest_key", "source_rows")


def field_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    landing = landing_of(spark, folder)
    _, _, files = _passing_batches(spark, folder)
    files = files.select("manifest_key", "key",
                         F.coalesce(reg.multiline_of(reg.dataset_of_manifest(F.col("manifest_key"))),
                                    F.lit(False)).alias("multiline"))
    recs = landing.records(files, "multiline", ["manifest_key", "key", "multiline"])
    return S.field_collisions(recs, ["manifest_key"])


def lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    landing = landing_of(spark, folder)
    _, batches, files = _passing_batches(spark, folder, DOCS_MANIFESTS)
    plan = batches.select(F.col("manifest_key").alias("run_key"), F.col("batch_id").alias("_batch_id"),
                          F.col("manifest_key").alias("_manifest_key"))
    return P.lineage_rows(landing, files.select(F.col("manifest_key").alias("run_key"), "key"), plan, False, INSTANT)


def schema_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    landing = landing_of(spark, folder)
    bronze = table(spark, folder, "bronze_docs")
    _, batches, files = _passing_batches(spark, folder, DOCS_MANIFESTS)
    pending = batches.join(bronze.select(F.col("_batch_id").alias("batch_id")).distinct(), "batch_id", "left_anti")
    files = files.join(pending.select("manifest_key"), "manifest_key", "left_semi").select(
        F.col("manifest_key").alias("run_key"), "key")
    stats = cut_lineage(R.stats(landing.records(files, False, ["run_key", "key"]), ["run_key"]))
    corrupt = stats.where("name is null and bad > 0").select("run_key", F.lit(R.CORRUPT).alias("name"), F.lit("STRING").alias("vt"))
    fields = stats.where("name is not null").select("run_key", "name", "vt").unionByName(corrupt)
    return S.field_differences(fields, S.payload_schema(bronze.schema)).select(
        F.col("run_key").alias("manifest_key"), "path", "table_type", "batch_type", "verdict")


# -- the target table's own ledger ---------------------------------------------

def loaded_files_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return G.loaded_files(table(spark, folder, "bronze_docs"), ROOT)


def files_loaded_twice(spark: SparkSession, folder: str) -> DataFrame:
    return G.files_loaded_twice(table(spark, folder, "bronze_docs"), ROOT)


def batches_loaded_twice(spark: SparkSession, folder: str) -> DataFrame:
    return G.batches_loaded_twice(table(spark, folder, "bronze_docs"))


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return G.repeated_rows(table(spark, folder, "bronze_docs"))


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return G.load_runs(table(spark, folder, "bronze_docs"), ROOT, DOCS_TARGET)


def audit_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_completions(table(spark, folder, "run_log"))


def audit_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return A.reconcile(A.parse_completions(table(spark, folder, "run_log")), table(spark, folder, "bronze_docs"),
                       DOCS_TARGET)


def incomplete_batches(spark: SparkSession, folder: str) -> DataFrame:
    bronze = G.with_file_key(table(spark, folder, "bronze_docs"), ROOT).where(F.col("_manifest_key").isNotNull())
    loaded = bronze.groupBy(F.col("_batch_id").alias("batch_id"), F.col("_manifest_key").alias("manifest_key")).agg(
        F.count_distinct("key").alias("loaded_files"))
    ents = M.entries(M.scan(table(spark, folder, "manifests"))).where(F.col("key").isNotNull())
    declared = ents.groupBy("manifest_key").agg(F.count_distinct("key").alias("declared_files"))
    audited = A.completed_batch_ids(table(spark, folder, "run_log")).withColumn("has_audit", F.lit(True))
    out = (
        loaded.join(declared, "manifest_key", "left").join(audited, "batch_id", "left")
        .select("batch_id", "manifest_key", F.coalesce("declared_files", F.lit(0)).cast("bigint").alias("declared_files"),
                F.col("loaded_files").cast("bigint"), F.coalesce("has_audit", F.lit(False)).alias("has_audit"))
    )
    return out.where((F.col("loaded_files") < F.col("declared_files")) | ~F.col("has_audit"))


def documents_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each document; rows without an id are written to a table of their own."""
    bronze = table(spark, folder, "bronze_docs")
    bronze.where(F.col("id").isNull()).write.parquet(f"{work_dir(spark)}/documents_without_id")
    return C.current_documents(bronze, ROOT)


def table_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, how many records are missing from the document table and how many rows it has too many."""
    bronze = table(spark, folder, "bronze_docs")
    ver = verification(spark, folder)
    held = bronze.select(F.col("_batch_id").alias("batch_id")).distinct()
    named = B.input_batch_files(ver.verdicts(), ver.entries, ROOT).join(held, "batch_id", "left_semi").select("key")
    return C.source_differences(bronze, named, landing_of(spark, folder))


# -- landing-area monitoring ----------------------------------------------------

def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return V.late_arrivals(landing_of(spark, folder), registry_of(spark, folder))


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return V.landing_inventory(landing_of(spark, folder), registry_of(spark, folder))


def orphan_objects(spark: SparkSession, folder: str) -> DataFrame:
    return V.orphan_objects(landing_of(spark, folder), registry_of(spark, folder),
                            M.named_keys(table(spark, folder, "manifests")))


def unreadable_names(spark: SparkSession, folder: str) -> DataFrame:
    return V.unreadable_names(landing_of(spark, folder), M.named_keys(table(spark, folder, "manifests")))


def multiline_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return V.multiline_mismatch(landing_of(spark, folder), registry_of(spark, folder))


def manifests_in_data_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return V.manifests_in_data_prefix(landing_of(spark, folder), registry_of(spark, folder))


def field_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return V.field_first_seen(landing_of(spark, folder), registry_of(spark, folder))


def json_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return V.json_type_conflicts(landing_of(spark, folder), registry_of(spark, folder))


def corrupt_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.corrupt_summary(landing_of(spark, folder), registry_of(spark, folder))


def target_name_check(spark: SparkSession, folder: str) -> DataFrame:
    rows = []
    for d in registry_of(spark, folder).datasets:
        ok = valid_table_name(d.target_table)
        parts = d.target_table.split(".") if ok else [None, None, None]
        rows.append((d.dataset, d.target_table, ok, *parts))
    return spark.createDataFrame(
        rows, "dataset string, target_table string, valid boolean, catalog string, namespace string, name string")


# -- dry runs and loads ---------------------------------------------------------

def manifest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What a load of each manifest would do, judged alone against the current
    targets; nothing is written."""
    return manifest_outcomes(verification(spark, folder), registry_of(spark, folder), _targets(spark, folder))


def prefix_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry_of(spark, folder)
    landing = landing_of(spark, folder)
    targets = _targets(spark, folder)
    rows = []
    for d in reg.datasets:
        if d.load_mode != "prefix":
            continue
        listing = landing.listing(d.prefix).withColumn("prefix", F.lit(d.prefix))
        fp = L.fingerprints(listing).collect()
        if not fp:
            continue
        batch_id = f"prefix:{d.prefix}:{fp[0]['fingerprint']}"
        target = targets.get(d.target_table)
        fresh = B.new_files(listing, None if target is None else B.loaded_keys(target, ROOT)).select("key")
        n_new = fresh.count()
        recs = landing.records(fresh, d.multiline, ["key"], n_new)
        n_rows = recs.count() if n_new else 0
        if not valid_table_name(d.target_table):
            outcome = P.FAILED
        elif n_new == 0:
            outcome = P.SKIPPED
        else:
            outcome = P.LOADED
        rows.append((d.dataset, batch_id, outcome, n_new, n_rows))
    return spark.createDataFrame(rows, "dataset string, batch_id string, outcome string, new_files bigint, source_rows bigint")
