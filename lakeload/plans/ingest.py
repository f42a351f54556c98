"""Load jobs: verified manifest loads and incremental prefix loads.

A run loads one batch into a raw target table, at most once per batch id:

  manifest  verify every entry (integrity.Verification), resolve the batch
            id, skip it if the target already has it, read the files
  prefix    list the prefix, fingerprint the listing into the batch id, drop
            files the target already holds, skip a batch id already present

then: zero records fail with EMPTY_BATCH; payload field names that collide by
case or with lineage columns fail with FIELD_COLLISION; a type the target
cannot take fails with SCHEMA_CONFLICT; otherwise the target is created or its
schema evolved, the rows appended with lineage, and an audit row written last.

Many runs are planned together. One distributed pass computes every batch's
record counts and field schemas; the run-by-run decisions (which depend on the
target schema as earlier runs leave it) are then made on that small metadata,
and all accepted batches are appended as one load, which readers see whole or
not at all. The result is the same as running the loads one after another.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import keys as K
from lakeload.lineage import cut_lineage
from lakeload.operators import batches as B
from lakeload.operators import schema as S
from lakeload.operators.integrity import Verification
from lakeload.plans.tables import LOAD_ID, TableStore
from lakeload.sources import landing as L
from lakeload.sources import manifests as M
from lakeload.sources import records as R
from lakeload.sources.landing import Landing
from lakeload.sources.registry import valid_table_name

LOADED, SKIPPED, REJECTED, FAILED = "loaded", "skipped", "rejected", "failed"
NO_MANIFEST_PREFIX, LOAD_ERROR = "NO_MANIFEST_PREFIX", "LOAD_ERROR"
EMPTY_BATCH, FIELD_COLLISION, SCHEMA_CONFLICT = "EMPTY_BATCH", "FIELD_COLLISION", "SCHEMA_CONFLICT"
INVALID_TABLE_NAME, NO_FILES = "INVALID_TABLE_NAME", "NO_FILES"

#: Columns that name a file and the batch it is loaded with.
PLANNED = ["key", "_batch_id", "_manifest_key"]

RUN_SCHEMA = T.StructType([
    T.StructField("manifest_key", T.StringType(), True),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("code", T.StringType(), True),
    T.StructField("source_files", T.LongType(), True),
    T.StructField("source_rows", T.LongType(), True),
    T.StructField("written_rows", T.LongType(), True),
    T.StructField("target_table", T.StringType(), True),
])


@dataclass
class Run:
    manifest_key: str | None
    batch_id: str | None
    status: str
    code: str | None
    source_files: int
    source_rows: int
    written_rows: int
    target_table: str

    def row(self) -> tuple:
        return (self.manifest_key, self.batch_id, self.status, self.code,
                self.source_files, self.source_rows, self.written_rows, self.target_table)


@dataclass
class Candidate:
    """One batch to decide on: identity, verdict and its files' statistics."""

    run_key: str
    manifest_key: str | None
    batch_id: str | None
    passed: bool
    code: str | None
    n_files: int
    stats: dict = field(default_factory=dict)


def names_collide(names: list[str], table: T.StructType | None) -> bool:
    """Whether field names equal lineage columns, or differ only by case from each other or the table's."""
    if any(n in S.LINEAGE_COLUMNS or n.lower() == LOAD_ID for n in names):
        return True
    lowered = {}
    for n in [*names, *(table.names if table else [])]:
        lowered.setdefault(n.lower(), set()).add(n)
    return any(len(v) > 1 for v in lowered.values())


def decide(cands: list[Candidate], table: T.StructType | None, present: set[str],
           target: str) -> tuple[list[Run], T.StructType | None, list[Candidate]]:
    """Decide each candidate in order against the target as earlier loads in this job leave it.

    Returns the runs, the target payload schema afterwards, and the accepted
    candidates."""
    schema = table
    loaded = set(present)
    runs, accepted = [], []
    for c in cands:
        if not c.passed:
            runs.append(Run(c.manifest_key, c.batch_id, REJECTED, c.code, 0, 0, 0, target))
            continue
        if c.batch_id in loaded:
            runs.append(Run(c.manifest_key, c.batch_id, SKIPPED, None, c.n_files, 0, 0, target))
            continue
        st = c.stats or {"rows": 0, "corrupt": 0, "fields": []}
        code = None
        if st["rows"] == 0:
            code = EMPTY_BATCH
        elif names_collide([f["name"] for f in st["fields"]], schema):
            code = FIELD_COLLISION
        else:
            fields = S.batch_fields(st["fields"])
            if any(v == S.REJECT for *_, v in S.compatibility(fields, schema)):
                code = SCHEMA_CONFLICT
            elif S.has_ambiguous_names(S.evolve(schema, fields, st["corrupt"] > 0)):
                code = FIELD_COLLISION
        if code is not None:
            runs.append(Run(c.manifest_key, c.batch_id, FAILED, code, c.n_files, 0, 0, target))
            continue
        runs.append(Run(c.manifest_key, c.batch_id, LOADED, None, c.n_files, st["rows"], st["rows"], target))
        accepted.append(c)
        schema = S.evolve(schema, S.batch_fields(st["fields"]), st["corrupt"] > 0)
        loaded.add(c.batch_id)
    return runs, schema, accepted


def stamped(recs: DataFrame, instant: datetime, root: str) -> DataFrame:
    """Records that carry PLANNED, with the rest of their lineage."""
    return recs.withColumn("_ingested_at", F.lit(instant).cast("timestamp")).withColumn(
        "_source_file", K.source_uri(F.col("key"), root))


class Loader:
    """Runs loads from a landing area into tables of a store."""

    def __init__(self, spark: SparkSession, landing: Landing, store: TableStore, instant: datetime | None = None):
        self.spark = spark
        self.landing = landing
        self.store = store
        self.instant = instant or datetime.now(timezone.utc)

    # -- shared steps -------------------------------------------------------

    def stats(self, files: DataFrame, multiline: bool | str, n_files: int | None = None) -> dict:
        """Per run_key record counts and field schemas, in one pass over content."""
        found: dict = {}
        for landing, part in self.landing.groups(files, n_files):
            recs = landing.records(part, multiline, ["run_key", "key"], 0)
            R.collect_stats(R.stats(recs, ["run_key"]).collect(), "run_key", found)
        return found

    def _ids(self, ids) -> DataFrame:
        return self.spark.createDataFrame([(b,) for b in sorted({i for i in ids if i is not None})],
                                          "_batch_id string")

    def _present(self, target: str, batch_ids: list[str]) -> set[str]:
        """Which of the run's batch ids the target has rows of."""
        held = self.store.loaded_files(target)
        if held is None or not batch_ids:
            return set()
        found = held.select("_batch_id").join(self._ids(batch_ids), "_batch_id", "left_semi").distinct().collect()
        return {r[0] for r in found}

    def key_of(self, uri: Column) -> Column:
        return K.key_of_source(uri, self.landing.root)

    def rows_of(self, accepted: list[Candidate], schema: T.StructType, files: DataFrame, multiline: bool) -> Iterator[DataFrame]:
        """The records of the accepted batches under ``schema``, with their lineage, for one group of files after the other."""
        plan = self.spark.createDataFrame(
            [(c.run_key, c.batch_id, c.manifest_key) for c in accepted],
            "run_key string, _batch_id string, _manifest_key string")
        # the names of the files take their batch along: records of one batch would all meet in one task
        chosen = files.join(F.broadcast(plan) if len(accepted) <= L.GROUP_FILES else plan, "run_key")
        for landing, part in self.landing.groups(chosen.select(*PLANNED), sum(c.n_files for c in accepted)):
            recs = stamped(landing.records(part, multiline, PLANNED, 0), self.instant, self.landing.root)
            yield R.typed_payload(recs, schema, list(S.LINEAGE_COLUMNS))

    def _write(self, target: str, runs: list[Run], schema: T.StructType | None, accepted: list[Candidate],
               files: DataFrame, multiline: bool) -> list[Run]:
        """Append the accepted batches as one load, then fill in measured written_rows."""
        if accepted:
            loaded = self.store.append(target, self.rows_of(accepted, schema, files, multiline), schema, self.key_of)
            written = {r[0]: r[1] for r in loaded.groupBy("_batch_id").agg(F.sum("rows")).collect()}
            for r in runs:
                if r.status == LOADED:
                    r.written_rows = int(written.get(r.batch_id, 0))
        self.store.append_audit(target, [(self.instant, *r.row()) for r in runs])
        return runs

    def failed(self, target: str, code: str) -> list[Run]:
        """A run that loaded nothing, recorded like the others. If even that fails, the log says so and loads go on."""
        run = Run(None, None, FAILED, code, 0, 0, 0, target)
        try:
            self.store.append_audit(target, [(self.instant, *run.row())])
        except Exception:
            logging.getLogger(__name__).exception("no audit row for %s", target)
        return [run]

    def runs_frame(self, runs: list[Run]) -> DataFrame:
        return self.spark.createDataFrame([r.row() for r in runs], RUN_SCHEMA)

    # -- manifest loads -----------------------------------------------------

    def manifest_candidates(self, manifests: DataFrame) -> tuple[list[Candidate], DataFrame]:
        """Verdicts and batch ids of the manifests, in arrival order, and their
        files as (run_key, key)."""
        ver = Verification(manifests, self.landing)
        verdicts = ver.verdicts()
        counts = ver.entries.groupBy("manifest_key").agg(F.count(F.lit(1)).alias("n"))
        rows = (
            verdicts.join(counts, "manifest_key", "left")
            .select("manifest_key", "last_modified", "passed", "code", "phase",
                    M.resolved_batch_id(F.col("m"), F.col("manifest_key")).alias("batch_id"), "n")
            .collect()
        )
        rows = sorted(rows, key=lambda r: (r["last_modified"], r["manifest_key"]))
        cands = [Candidate(r["manifest_key"], r["manifest_key"],
                           None if (r["code"] is not None and r["phase"] == 0) else r["batch_id"],
                           bool(r["passed"]), r["code"], int(r["n"] or 0)) for r in rows]
        files = ver.entries.where(F.col("code").isNull()).select(
            F.col("manifest_key").alias("run_key"), "key")
        return cands, files

    def load_manifests(self, manifests: DataFrame, target: str, multiline: bool) -> list[Run]:
        """Run the manifest load for each manifest in arrival order."""
        if not valid_table_name(target):
            raise ValueError(f"invalid table name: {target!r}")
        cands, files = self.manifest_candidates(manifests)
        present = self._present(target, [c.batch_id for c in cands if c.passed])
        todo = [c for c in cands if c.passed and c.batch_id not in present]
        if todo:
            keys = self.spark.createDataFrame([(c.run_key,) for c in todo], "run_key string")
            stats = self.stats(files.join(keys, "run_key", "left_semi"), multiline, sum(c.n_files for c in todo))
            for c in todo:
                c.stats = stats.get(c.run_key, {})
        runs, schema, accepted = decide(cands, self.payload(target), present, target)
        return self._write(target, runs, schema, accepted, files, multiline)

    def load(self, target: str, multiline: bool, manifests: DataFrame | None = None, prefix: str | None = None) -> list[Run]:
        """Load from manifests or from a prefix; exactly one of them must be given, and an empty prefix is none."""
        if (manifests is None) == (not prefix):
            raise ValueError("name either manifests or a prefix")
        if manifests is not None:
            return self.load_manifests(manifests, target, multiline)
        return self.load_prefix(prefix, target, multiline)

    def payload(self, target: str) -> T.StructType | None:
        s = self.store.schema(target)
        return None if s is None else S.payload_schema(s)

    # -- prefix loads -------------------------------------------------------

    def load_prefix(self, prefix: str, target: str, multiline: bool) -> list[Run]:
        """Load every listed file of ``prefix`` the target does not hold yet."""
        if not valid_table_name(target):
            raise ValueError(f"invalid table name: {target!r}")
        listing = self.landing.listing(prefix).withColumn("prefix", F.lit(prefix))
        fp = L.fingerprints(listing).collect()
        if not fp:
            raise FileNotFoundError(f"no JSON files under prefix {prefix!r}")
        batch_id = f"prefix:{prefix}:{fp[0]['fingerprint']}"
        # Fix the list of new files before anything is written, so the append
        # never re-reads the table it is writing to.
        fresh = cut_lineage(B.new_files(listing, self.store.loaded_files(target))
                            .select(F.lit(batch_id).alias("run_key"), "key"))
        n_new = fresh.count()
        cand = Candidate(batch_id, None, batch_id, True, None, n_new)
        if n_new == 0:
            runs = [Run(None, batch_id, SKIPPED, None, 0, 0, 0, target)]
            return self._write(target, runs, None, [], fresh, multiline)
        present = self._present(target, [batch_id])
        if batch_id not in present:
            cand.stats = self.stats(fresh, multiline, n_new).get(batch_id, {})
        runs, schema, accepted = decide([cand], self.payload(target), present, target)
        return self._write(target, runs, schema, accepted, fresh, multiline)


def lineage_rows(landing: Landing, files: DataFrame, plan: DataFrame, multiline: bool,
                 instant: datetime, schema: T.StructType | None = None) -> DataFrame:
    """Records of ``files`` (run_key, key) typed and stamped with lineage from
    ``plan`` (run_key, _batch_id, _manifest_key). The schema is inferred over
    all the records when not given."""
    named = cut_lineage(files.join(plan, "run_key").select(*PLANNED))  # records are not joined, so they are not shuffled
    recs = landing.records(named, multiline, PLANNED)
    if schema is None:
        st = R.collect_stats(R.stats(recs.withColumn("_all", F.lit(1)), ["_all"]).collect(), "_all").get(1)
        schema = R.batch_schema(st["fields"], st["corrupt"] > 0) if st else T.StructType([])
    typed = R.typed_payload(stamped(recs, instant, landing.root), schema, list(S.LINEAGE_COLUMNS))
    return typed.toDF(*distinct_names(schema.names, ["id", R.CORRUPT, *S.LINEAGE_COLUMNS]), *S.LINEAGE_COLUMNS)


def distinct_names(names: list[str], reserved: list[str]) -> list[str]:
    """The names, with a number added to those that equal an earlier or a reserved one when case is ignored.

    A reserved name that is spelled exactly so and no lineage column is kept."""
    taken, out = {r.lower() for r in reserved}, []
    for name in names:
        new, n = name, 1
        if name not in reserved or name in S.LINEAGE_COLUMNS:
            while new.lower() in taken:
                n += 1
                new = f"{name}_{n}"
        taken.add(new.lower())
        out.append(new)
    return out


REGISTRY_RUN_SCHEMA = T.StructType([T.StructField("dataset", T.StringType(), True), *RUN_SCHEMA.fields])


def run_registry(loader: Loader, registry, manifests: DataFrame) -> DataFrame:
    """Entry point: for each active registered dataset, in dataset order, run
    its load mode into its target and report every run.

    A malformed target name fails that dataset before any read; manifest
    datasets run their manifests in arrival order; prefix datasets run one
    prefix load, and an empty listing fails with NO_FILES. A manifest dataset
    without manifest prefix fails with NO_MANIFEST_PREFIX. One dataset's
    failure, of whatever kind, does not stop the others; it has an audit row too, unless
    its target has no valid name to keep one under."""
    rows = []
    for d in registry.datasets:
        if not d.active:
            continue
        if not valid_table_name(d.target_table):
            rows.append((d.dataset, None, None, FAILED, INVALID_TABLE_NAME, 0, 0, 0, d.target_table))
            continue
        if d.load_mode == "manifest" and not d.manifest_prefix:
            rows.extend((d.dataset, *r.row()) for r in loader.failed(d.target_table, NO_MANIFEST_PREFIX))
            continue
        try:
            if d.load_mode == "manifest":
                subset = manifests.where(F.col("manifest_key").startswith(d.manifest_prefix))
                runs = loader.load_manifests(subset, d.target_table, d.multiline)
            else:
                runs = loader.load_prefix(d.prefix, d.target_table, d.multiline)
        except FileNotFoundError:
            runs = loader.failed(d.target_table, NO_FILES)
        except Exception:
            logging.getLogger(__name__).exception("load of %s failed", d.dataset)
            runs = loader.failed(d.target_table, LOAD_ERROR)
        rows.extend((d.dataset, *r.row()) for r in runs)
    return loader.spark.createDataFrame(rows, REGISTRY_RUN_SCHEMA)
