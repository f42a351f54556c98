"""Integrity checks of manifest entries against stored objects, and the verdict.

Checks run in the order a producer's mistakes should be reported:

  phase 0  the manifest itself (INVALID_MANIFEST, NOT_COMPLETE, NO_FILES)
  phase 1  entry keys (INVALID_KEY, NOT_JSON, UNREADABLE_NAME)
  phase 2  repeated keys (DUPLICATE_KEY)
  phase 3  per entry: MISSING_INTEGRITY_FIELDS, INVALID_SIZE_METADATA,
           INVALID_SHA256_METADATA, OBJECT_NOT_FOUND, SIZE_MISMATCH,
           SHA256_MISMATCH

The verdict of a manifest is its failure with the lowest phase, then lowest
entry position. Sizes are compared without reading content; only objects whose
size matched are read and hashed, in bounded groups and right where they are
read, so content never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import jsonvalues as J
from lakeload.lineage import cut_lineage
from lakeload.sources import manifests as M
from lakeload.sources.landing import Landing

MISSING_INTEGRITY_FIELDS = "MISSING_INTEGRITY_FIELDS"
INVALID_SIZE_METADATA = "INVALID_SIZE_METADATA"
INVALID_SHA256_METADATA = "INVALID_SHA256_METADATA"
OBJECT_NOT_FOUND = "OBJECT_NOT_FOUND"
SIZE_MISMATCH = "SIZE_MISMATCH"
SHA256_MISMATCH = "SHA256_MISMATCH"
DUPLICATE_KEY = "DUPLICATE_KEY"

SHA256_HEX = r"\A[0-9a-f]{64}\z"


def integrity_metadata(entries: DataFrame) -> DataFrame:
    """Entries with a valid key, plus declared size and digest and their code.

    size_bytes must be a JSON integer from 1 to 2**63-1 (not a boolean, not a
    fraction, not quoted); sha256 exactly 64 characters of 0-9a-f. Bare string
    entries carry no metadata at all."""
    df = (
        entries.where(F.col("code").isNull())
        .withColumn("_size", F.try_variant_get(F.col("e"), "$.size_bytes", "variant"))
        .withColumn("_sha", F.try_variant_get(F.col("e"), "$.sha256", "variant"))
    )
    df = (
        df.withColumn("_size_v", F.when(F.schema_of_variant(F.col("_size")) == "BIGINT",
                                        F.try_variant_get(F.col("_size"), "$", "bigint")))
        .withColumn("_sha_t", F.when(J.json_kind(F.col("_sha")) == "string",
                                     F.try_variant_get(F.col("_sha"), "$", "string")))
    )
    size_ok = F.coalesce(F.col("_size_v") >= 1, F.lit(False))
    sha_ok = F.coalesce(F.col("_sha_t").rlike(SHA256_HEX), F.lit(False))
    code = (
        F.when(F.col("bare"), F.lit(MISSING_INTEGRITY_FIELDS))
        .when(~size_ok, F.lit(INVALID_SIZE_METADATA))
        .when(~sha_ok, F.lit(INVALID_SHA256_METADATA))
    )
    df = df.withColumn("meta_code", code)
    return (
        df.withColumn("size_bytes", F.when(F.col("meta_code").isNull(), F.col("_size_v")))
        .withColumn("sha256", F.when(F.col("meta_code").isNull(), F.col("_sha_t")))
        .drop("_size", "_sha")
    )


def duplicate_keys(entries: DataFrame) -> DataFrame:
    """(manifest_key, key, n, first_pos, repeat_pos) for keys named twice or more."""
    ok = entries.where(F.col("code").isNull())
    return (
        ok.groupBy("manifest_key", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("pos")).alias("_p"))
        .where(F.col("n") >= 2)
        .select("manifest_key", "key", F.col("n").cast("bigint").alias("n"),
                F.col("_p")[0].alias("first_pos"), F.col("_p")[1].alias("repeat_pos"))
    )


def repeated_entries(entries: DataFrame) -> DataFrame:
    """Entries whose normalised key equals an earlier entry's: (manifest_key, pos, key).

    One aggregation per (manifest, key); a group holds the positions of one
    key inside one manifest, so it is bounded by the manifest's own size."""
    ok = entries.where(F.col("code").isNull())
    return (
        ok.groupBy("manifest_key", "key")
        .agg(F.array_sort(F.collect_list("pos")).alias("_p"))
        .where(F.size("_p") >= 2)
        .select("manifest_key", "key", F.explode(F.slice("_p", 2, 1 << 30)).alias("pos"))
        .select("manifest_key", "pos", "key")
    )


def with_stored_size(meta: DataFrame, landing: Landing) -> DataFrame:
    """Entries joined to the stored object's size (NULL when no such object).
    Only the named objects' metadata is looked up."""
    stored = landing.metadata_of(meta).select("key", F.col("size_bytes").alias("stored_size"))
    return meta.join(stored, "key", "left")


def digests(landing: Landing, keys: DataFrame) -> DataFrame:
    """(key, actual_sha256) of the stored objects named in ``keys``."""
    return landing.facts(keys, [F.sha2(F.col("content"), 256).alias("actual_sha256")])


class Verification:
    """All integrity facts for a set of manifests against a landing area."""

    def __init__(self, manifests: DataFrame, landing: Landing):
        self.landing = landing
        self.scanned = cut_lineage(M.scan(manifests))
        self.entries = cut_lineage(M.entries(self.scanned))
        self.meta = integrity_metadata(self.entries)
        self._checks: DataFrame | None = None

    def checks(self) -> DataFrame:
        """One row per entry passing phase 1: declared and stored facts and its
        first failing phase-3 code (``check_code``)."""
        if self._checks is None:
            sized = cut_lineage(with_stored_size(self.meta, self.landing))
            size_ok = F.col("meta_code").isNull() & (F.col("stored_size") == F.col("size_bytes"))
            need = sized.where(size_ok).select("key")
            hashed = digests(self.landing, need)
            joined = sized.join(hashed, "key", "left")
            code = (
                F.when(F.col("meta_code").isNotNull(), F.col("meta_code"))
                .when(F.col("stored_size").isNull(), F.lit(OBJECT_NOT_FOUND))
                .when(F.col("stored_size") != F.col("size_bytes"), F.lit(SIZE_MISMATCH))
                .when(F.col("actual_sha256") != F.col("sha256"), F.lit(SHA256_MISMATCH))
            )
            self._checks = joined.withColumn("check_code", code)
        return self._checks

    def missing_objects(self) -> DataFrame:
        ok = self.entries.where(F.col("code").isNull())
        stored = self.landing.metadata_of(ok).select("key")
        return ok.join(stored, "key", "left_anti").select("manifest_key", "pos", "key")

    def size_reconcile(self) -> DataFrame:
        sized = with_stored_size(self.meta.where(F.col("meta_code").isNull()), self.landing)
        return sized.where(F.col("stored_size").isNotNull()).select(
            "manifest_key", "pos", "key",
            F.col("size_bytes").alias("declared_size"), "stored_size",
            (F.col("size_bytes") == F.col("stored_size")).alias("matches"),
        )

    def checksum_reconcile(self) -> DataFrame:
        matched = self.size_reconcile().where("matches")
        hashed = digests(self.landing, matched.select("key"))
        return (
            matched.join(self.meta.select("manifest_key", "pos", "sha256"), ["manifest_key", "pos"])
            .join(hashed, "key")
            .select("manifest_key", "pos", "key", F.col("sha256").alias("declared_sha256"), "actual_sha256",
                    (F.col("sha256") == F.col("actual_sha256")).alias("matches"))
        )

    def findings(self) -> DataFrame:
        """Every finding: (manifest_key, phase, pos, key, code, expected, actual)."""
        null_s = F.lit(None).cast("string")
        p0 = self.scanned.where(F.col("code").isNotNull()).select(
            "manifest_key", F.lit(0).alias("phase"), F.lit(None).cast("bigint").alias("pos"),
            null_s.alias("key"), "code", null_s.alias("expected"), null_s.alias("actual"))
        p1 = self.entries.where(F.col("code").isNotNull()).select(
            "manifest_key", F.lit(1).alias("phase"), "pos", "key", "code",
            null_s.alias("expected"), null_s.alias("actual"))
        p2 = repeated_entries(self.entries).select(
            "manifest_key", F.lit(2).alias("phase"), "pos", "key", F.lit(DUPLICATE_KEY).alias("code"),
            null_s.alias("expected"), null_s.alias("actual"))
        c = self.checks().where(F.col("check_code").isNotNull())
        expected = (
            F.when(F.col("check_code") == SIZE_MISMATCH, F.col("size_bytes").cast("string"))
            .when(F.col("check_code") == SHA256_MISMATCH, F.col("sha256"))
        )
        actual = (
            F.when(F.col("check_code") == SIZE_MISMATCH, F.col("stored_size").cast("string"))
            .when(F.col("check_code") == SHA256_MISMATCH, F.col("actual_sha256"))
        )
        p3 = c.select("manifest_key", F.lit(3).alias("phase"), "pos", "key", F.col("check_code").alias("code"),
                      expected.alias("expected"), actual.alias("actual"))
        return p0.unionByName(p1).unionByName(p2).unionByName(p3).withColumn("phase", F.col("phase").cast("int"))

    def verdicts(self) -> DataFrame:
        """One row per manifest: (manifest_key, passed, code, phase, pos, key)
        plus last_modified and the parsed body ``m``."""
        first = self.findings().groupBy("manifest_key").agg(
            F.min(F.struct("phase", "pos", "code", "key")).alias("_f"))
        return (
            self.scanned.select("manifest_key", "last_modified", "m")
            .join(first, "manifest_key", "left")
            .select("manifest_key", F.col("_f").isNull().alias("passed"),
                    F.col("_f.code").alias("code"), F.col("_f.phase").alias("phase"),
                    F.col("_f.pos").alias("pos"), F.col("_f.key").alias("key"),
                    "last_modified", "m")
        )


def verify_payloads(entries: DataFrame, landing: Landing) -> DataFrame:
    """Check bytes in hand: metadata validity, then length, then SHA-256, for
    every object entry that names a stored object.

    Length and digest are computed right after the object scan, for the named
    objects only, so content is not shuffled."""
    meta = integrity_metadata(entries).where(~F.col("bare"))
    facts = landing.facts(meta.select("key"), [
        F.octet_length("content").alias("_len"), F.sha2(F.col("content"), 256).alias("_digest")])
    joined = meta.join(facts, "key", "inner")
    code = (
        F.when(F.col("meta_code").isNotNull(), F.col("meta_code"))
        .when(F.col("_len") != F.col("_size_v"), F.lit(SIZE_MISMATCH))
        .when(F.col("_digest") != F.col("sha256"), F.lit(SHA256_MISMATCH))
    )
    return joined.select("manifest_key", "pos", "key", code.alias("code"))
