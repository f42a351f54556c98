"""Jobs that mend a loaded table: damaged batches, files read in the wrong way, and columns too narrow for new data.

Each prepares the loads it changes anew and puts them into the table in one
step (``TableStore.replace``), so a stop leaves the old rows or the new ones.
Loads that hold nothing to mend are not rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import jsonvalues as J
from lakeload.lineage import cut_lineage
from lakeload.operators import schema as S
from lakeload.plans.ingest import FAILED, LOADED, SCHEMA_CONFLICT, Candidate, Loader, decide
from lakeload.plans.tables import LOAD_ID
from lakeload.sources import records as R


def _holding(loader: Loader, target: str, found: DataFrame, *on: str) -> list[str]:
    """Ids of the loads with files that ``found`` names."""
    held = loader.store.loaded_files(target).join(found, list(on), "left_semi")
    return [r[0] for r in held.select(LOAD_ID).distinct().collect()]


def repair_batches(loader: Loader, manifests: DataFrame, target: str, multiline: bool, damaged: DataFrame) -> DataFrame:
    """Put one complete load in place of all rows of each ``damaged`` batch (batch_id) of the table.

    A batch is loaded from the first passing manifest that has its id, as if the table did not hold it. Without such
    a manifest, or where that load would fail, it stays as it is. One row per damaged batch: batch_id,
    action (reloaded or kept), rows_before, rows_after and files_after. Each reloaded batch has an audit row.
    """
    damaged = cut_lineage(damaged.where("batch_id is not null").distinct())
    ids = {r[0] for r in damaged.collect()}
    found, files = loader.manifest_candidates(manifests)
    chosen: dict[str, Candidate] = {}
    for c in found:
        if c.passed and c.batch_id in ids:
            chosen.setdefault(c.batch_id, c)
    before = _counts(loader.store.read(target), damaged)
    todo = [c for c in found if chosen.get(c.batch_id) is c]
    if todo:
        keys = loader.spark.createDataFrame([(c.run_key,) for c in todo], "run_key string")
        stats = loader.stats(files.join(keys, "run_key", "left_semi"), multiline, sum(c.n_files for c in todo))
        for c in todo:
            c.stats = stats.get(c.run_key, {})
    runs, schema, accepted = decide(todo, loader.payload(target), set(), target)
    renewed = loader.spark.createDataFrame([(c.batch_id,) for c in accepted], "_batch_id string")
    if accepted:
        loads = _holding(loader, target, renewed, "_batch_id")
        others = loader.store.rows_of(target, loads).join(renewed, "_batch_id", "left_anti")
        rows = reduce(DataFrame.unionByName, loader.rows_of(accepted, schema, files, multiline))
        stay = loader.store.loaded_files(target).join(renewed, "_batch_id", "left_anti")
        loader.store.replace(target, loads, _typed(others, schema).unionByName(rows), schema, loader.key_of, stay)
        loader.store.append_audit(target, [(loader.instant, *r.row()) for r in runs if r.status == LOADED])
    after = _counts(loader.store.read(target), damaged)
    actions = renewed.select(F.col("_batch_id").alias("batch_id"), F.lit("reloaded").alias("action"))
    return before.select("batch_id", F.col("rows").alias("rows_before")).join(after, "batch_id").join(actions, "batch_id", "left").select(
        "batch_id", F.coalesce("action", F.lit("kept")).alias("action"), "rows_before", F.col("rows").alias("rows_after"),
        F.col("files").alias("files_after"))


def _counts(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows and distinct files of each batch, counted now."""
    held = table.groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count("*").alias("rows"), F.count_distinct("_source_file").alias("files"))
    return cut_lineage(batches.join(held, "batch_id", "left").fillna(0, ["rows", "files"]))


def repair_shredded_files(loader: Loader, target: str, shredded: DataFrame) -> DataFrame:
    """Read the ``shredded`` files (key) whole, and put their records in place of the rows that a read by lines gave.

    The records carry the lineage of the rows they replace. Files whose fields or types the table cannot take keep their rows.
    One row per load and file: batch_id, ingested_at, key, repaired, rows_before and rows_after.
    """
    ledger = cut_lineage(loader.store.loaded_files(target))
    named = cut_lineage(ledger.join(shredded.select("key").distinct(), "key", "left_semi").select("_batch_id", "_source_file", "key").distinct())
    held = loader.store.read(target).join(named, ["_batch_id", "_source_file"]).groupBy("_batch_id", "_ingested_at", "key").agg(
        F.count("*").alias("rows_before"), F.first("_manifest_key").alias("_manifest_key"), F.first("_source_file").alias("_source_file"))
    held = cut_lineage(held)
    files = held.select("key").distinct().withColumn("run_key", F.col("key"))
    stats = loader.stats(files, True)
    found = [Candidate(key, None, key, True, None, 1, stats[key]) for key in sorted(stats)]
    _, schema, accepted = decide(found, loader.payload(target), set(), target)
    fit = loader.spark.createDataFrame([(c.run_key, c.stats["rows"]) for c in accepted], "key string, records bigint")
    if accepted:
        renewed = held.join(fit, "key")
        recs = loader.landing.records(fit.select("key"), True, ["key"]).join(renewed, "key")
        loads = _holding(loader, target, renewed.select("_batch_id", "key"), "_batch_id", "key")
        others = loader.store.rows_of(target, loads).join(renewed, ["_batch_id", "_source_file"], "left_anti")
        rows = R.typed_payload(recs, schema, list(S.LINEAGE_COLUMNS))
        loader.store.replace(target, loads, _typed(others, schema).unionByName(rows), schema, loader.key_of, ledger)
    return held.join(fit, "key", "left").select(
        F.col("_batch_id").alias("batch_id"), F.col("_ingested_at").alias("ingested_at"), "key",
        F.col("records").isNotNull().alias("repaired"), "rows_before", F.coalesce("records", "rows_before").alias("rows_after"))


def widen_columns(loader: Loader, manifests: DataFrame, target: str, multiline: bool) -> DataFrame:
    """Load the manifests, give each column that refused a batch a type for its old and its new values, and load the refused ones again.

    Stored values are kept; where text replaces numbers, booleans or objects they become their JSON text. One row per changed
    column: column_name, old_type, new_type, and its non-null values before the change and after the last load.
    """
    refused = {r.manifest_key for r in loader.load_manifests(manifests, target, multiline) if r.status == FAILED and r.code == SCHEMA_CONFLICT}
    kind = "column_name string, old_type string, new_type string, values_before bigint, values_after bigint"
    if not refused:
        return loader.spark.createDataFrame([], kind)
    again = cut_lineage(manifests.join(loader.spark.createDataFrame([(k,) for k in refused], "manifest_key string"), "manifest_key", "left_semi"))
    found, files = loader.manifest_candidates(again)
    stats = loader.stats(files, multiline, sum(c.n_files for c in found))
    old = loader.payload(target)
    wider = {f.name: f.dataType for f in old.fields}
    fields = [f for s in stats.values() for f in S.batch_fields(s["fields"]) if f.name in wider]
    blocking = {f.name for f in fields if any(verdict == S.REJECT for *_, verdict in S.compatibility([f], old))}
    for f in fields:
        if f.name in blocking and not isinstance(f.raw, T.NullType):
            wider[f.name] = J.join_types(wider[f.name], f.reader)
    new = T.StructType([T.StructField(f.name, wider[f.name], True) for f in old.fields])
    names = sorted(f.name for f in old.fields if wider[f.name] != f.dataType)
    count = lambda: loader.store.read(target).agg(*[F.count(R.quote(n)).alias(str(k)) for k, n in enumerate(names)]).first() if names else ()
    before = count()
    if names:
        loads = loader.store.loads(target)
        loader.store.replace(target, loads, _typed(loader.store.rows_of(target, loads), new), new, loader.key_of,
                             loader.store.loaded_files(target))
    loader.load_manifests(again, target, multiline)
    after, types = count(), {f.name: f.dataType.simpleString() for f in old.fields}
    return loader.spark.createDataFrame(
        [(n, types[n], wider[n].simpleString(), before[k], after[k]) for k, n in enumerate(names)], kind)


def _typed(rows: DataFrame, payload: T.StructType) -> DataFrame:
    """Stored rows under a payload schema that holds all their values, lineage columns last."""
    own = {f.name: f.dataType for f in rows.schema.fields}
    columns = [converted(F.col(R.quote(f.name)), own.get(f.name), f.dataType).alias(f.name) for f in payload.fields]
    return rows.select(*columns, *S.LINEAGE_COLUMNS)


def converted(value: Column, old: T.DataType | None, new: T.DataType) -> Column:
    """A stored value under a type that ``join_types`` made from its own, or null where there was none."""
    if old is None:
        return F.lit(None).cast(new)
    if old == new:
        return value
    if isinstance(new, T.StructType) and isinstance(old, T.StructType):
        kinds = {f.name: f.dataType for f in old.fields}
        fields = [converted(value[f.name], kinds.get(f.name), f.dataType).alias(f.name) for f in new.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(new, T.ArrayType) and isinstance(old, T.ArrayType):
        return F.transform(value, lambda e: converted(e, old.elementType, new.elementType))
    if isinstance(new, T.StringType) and isinstance(old, (T.StructType, T.ArrayType)):
        return F.to_json(value)
    return value.cast(new)
