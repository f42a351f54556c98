"""What loads would do, judged from the same facts as the loads but without writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.operators import batches as B
from lakeload.operators import schema as S
from lakeload.operators.integrity import Verification
from lakeload.plans import ingest as P
from lakeload.sources import manifests as M
from lakeload.sources import records as R
from lakeload.sources.registry import Registry


def manifest_outcomes(ver: Verification, registry: Registry, targets: dict[str, DataFrame]) -> DataFrame:
    """The outcome that a load of each manifest would have, alone, against ``targets`` as they are.

    Columns manifest_key, batch_id, outcome, code, source_files, source_rows.
    A manifest's target is that of its dataset; targets not given are absent.
    The driver only sees the distinct types of fields, never a row for each manifest.
    """
    counts = ver.entries.groupBy("manifest_key").agg(F.count(F.lit(1)).alias("n_files"))
    judged = (
        ver.verdicts().withColumn("dataset", registry.dataset_of_manifest(F.col("manifest_key")))
        .join(counts, "manifest_key", "left")
        .select("manifest_key", "passed", "code", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                F.when(F.col("passed") | (F.col("phase") > 0), M.resolved_batch_id(F.col("m"), F.col("manifest_key"))).alias("batch_id"),
                registry.target_of(F.col("dataset")).alias("target_table"),
                F.coalesce(registry.multiline_of(F.col("dataset")), F.lit(False)).alias("multiline"))
    )
    judged = cut_lineage(B.with_loaded_flag(judged, targets))
    todo = judged.where("passed and not loaded")
    files = ver.entries.select("manifest_key", "key").join(todo.select("manifest_key", "multiline"), "manifest_key")
    recs = ver.landing.records(files, "multiline", ["manifest_key", "key", "multiline"])
    stats = cut_lineage(R.stats(recs, ["manifest_key"]))
    rows = stats.where("name is null").select("manifest_key", F.col("n").alias("rows"))
    found = judged.join(rows, "manifest_key", "left").join(_problems(stats, todo, targets), "manifest_key", "left")
    failure = (
        F.when(F.coalesce("rows", F.lit(0)) == 0, P.EMPTY_BATCH).when(F.col("clashes"), P.FIELD_COLLISION)
        .when(F.col("conflicts"), P.SCHEMA_CONFLICT).when(F.col("ambiguous"), P.FIELD_COLLISION)
    )
    outcome = (
        F.when(~F.col("passed"), P.REJECTED).when(F.col("loaded"), P.SKIPPED)
        .when(failure.isNotNull(), P.FAILED).otherwise(P.LOADED)
    )
    return found.withColumn("outcome", outcome).select(
        "manifest_key", "batch_id", "outcome",
        F.when(F.col("outcome") == P.REJECTED, F.col("code")).when(F.col("outcome") == P.FAILED, failure).alias("code"),
        F.when(F.col("passed"), F.col("n_files")).otherwise(0).cast("bigint").alias("source_files"),
        F.when(F.col("outcome") == P.LOADED, F.col("rows")).otherwise(0).cast("bigint").alias("source_rows"))


def _problems(stats: DataFrame, todo: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """manifest_key, and whether its fields clash by name, conflict in type, or are ambiguous inside structs."""
    held = F.when(F.col("target_table").isin(*targets), F.col("target_table")).otherwise("")
    fields = stats.where("name is not null").select("manifest_key", "name", "vt").join(
        todo.select("manifest_key", held.alias("held")), "manifest_key")
    schemas = {name: S.payload_schema(df.schema) for name, df in targets.items()}
    facts = []
    for r in fields.select("held", "name", "vt").distinct().collect():
        schema, own = schemas.get(r["held"]), S.batch_fields([r])
        conflicts = any(verdict == S.REJECT for *_, verdict in S.compatibility(own, schema))
        facts.append((r["held"], r["name"], r["vt"], P.names_collide([r["name"]], schema), conflicts,
                      not conflicts and S.has_ambiguous_names(S.evolve(schema, own, False))))
    facts = stats.sparkSession.createDataFrame(
        facts, "held string, name string, vt string, clashes boolean, conflicts boolean, ambiguous boolean")
    return fields.join(facts, ["held", "name", "vt"]).groupBy("manifest_key").agg(
        (F.max("clashes") | (F.count_distinct(F.lower("name")) < F.count(F.lit(1)))).alias("clashes"),
        F.max("conflicts").alias("conflicts"), F.max("ambiguous").alias("ambiguous"))
