"""Manifests: the batch-level gate and the files list as entry rows.

A manifest is one JSON object ``{batch_id, status, files: [...]}`` written by a
producer when an upload is complete. Each manifest is one row; its entries are
exploded in place, so no shuffle is needed to turn files lists into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions import jsonvalues as J
from lakeload.functions import keys as K

# Gate codes, checked in this order.
INVALID_MANIFEST = "INVALID_MANIFEST"
NOT_COMPLETE = "NOT_COMPLETE"
NO_FILES = "NO_FILES"
# Entry key codes.
INVALID_KEY = "INVALID_KEY"
NOT_JSON = "NOT_JSON"
UNREADABLE_NAME = "UNREADABLE_NAME"


def parsed_manifests(manifests: DataFrame) -> DataFrame:
    """Manifest rows with their parsed body ``m`` (NULL when not one JSON value)."""
    return manifests.withColumn("m", J.parse_strict(F.col("body")))


def scan(manifests: DataFrame) -> DataFrame:
    """Gate every manifest: (manifest_key, code, status, n_entries) plus the
    parsed body ``m`` and last_modified for downstream operators.

    INVALID_MANIFEST when the body is not exactly one JSON object (repeated
    field names included), files is present but not an array, or a truthy
    batch_id is neither a string nor an integer; then NOT_COMPLETE unless
    status is exactly "COMPLETE"; then NO_FILES when files is absent, null or
    empty."""
    m = F.col("m")
    df = (
        parsed_manifests(manifests)
        .withColumn("_obj", m.isNotNull() & J.is_object(m))
        .withColumn("_files", F.try_variant_get(m, "$.files", "variant"))
        .withColumn("_batch", F.try_variant_get(m, "$.batch_id", "variant"))
        .withColumn("_status", F.try_variant_get(m, "$.status", "variant"))
    )
    df = (
        df.withColumn("_fk", J.json_kind(F.col("_files")))
        .withColumn("_bk", J.json_kind(F.col("_batch")))
        .withColumn("_bfalsy", J.is_falsy(F.col("_batch")))
        .withColumn("_st", F.when(J.json_kind(F.col("_status")) == "string",
                                  F.try_variant_get(F.col("_status"), "$", "string")))
        .withColumn("_n", F.size(J.as_array(F.col("_files"))))
    )
    code = (
        F.when(~F.col("_obj"), F.lit(INVALID_MANIFEST))
        .when(F.col("_files").isNotNull() & ~F.col("_fk").isin("null", "array"), F.lit(INVALID_MANIFEST))
        .when(~F.col("_bfalsy") & ~F.col("_bk").isin("string", "integer"), F.lit(INVALID_MANIFEST))
        .when(F.coalesce(F.col("_st"), F.lit("")) != "COMPLETE", F.lit(NOT_COMPLETE))
        .when(F.col("_files").isNull() | (F.col("_fk") == "null") | (F.col("_n") == 0), F.lit(NO_FILES))
    )
    return df.withColumn("code", code).select(
        "manifest_key", "last_modified", "code",
        F.when(F.col("_obj"), F.col("_st")).alias("status"),
        F.when(F.col("code").isNull(), F.col("_n").cast("bigint")).alias("n_entries"),
        "m",
    )


def resolved_batch_id(m: Column, manifest_key: Column) -> Column:
    """Batch id of a manifest: a non-empty string batch_id as is, a non-zero
    integer as decimal text, else the manifest key."""
    batch = F.try_variant_get(m, "$.batch_id", "variant")

    def pick(b):
        kind = J.json_kind(b)
        return (
            F.when(J.is_falsy(b), manifest_key)
            .when(kind.isin("string", "integer"), F.try_variant_get(b, "$", "string"))
            .otherwise(manifest_key)
        )

    return F.transform(F.array(batch), pick)[0]


def _entry_key(df: DataFrame) -> DataFrame:
    """Add bare (the element is a string) and raw_key (its key text, if any)."""
    return (
        df.withColumn("_kind", J.json_kind(F.col("e")))
        .withColumn("_raw", F.when(F.col("_kind") == "string", F.col("e"))
                    .when(F.col("_kind") == "object", F.try_variant_get(F.col("e"), "$.key", "variant")))
        .withColumn("bare", F.coalesce(F.col("_kind") == "string", F.lit(False)))
        .withColumn("raw_key", F.when(J.json_kind(F.col("_raw")) == "string",
                                      F.try_variant_get(F.col("_raw"), "$", "string")))
    )


def entries(scanned: DataFrame) -> DataFrame:
    """One row per files element of every manifest that passed the gate:
    (manifest_key, pos, bare, key, code, e) where ``e`` is the element.

    code: INVALID_KEY (no key, not a string, or blank), NOT_JSON, or
    UNREADABLE_NAME (file name starts with '_' or '.'); key is the key with
    leading '/' removed, NULL with INVALID_KEY."""
    ok = scanned.where(F.col("code").isNull())
    exploded = ok.select(
        "manifest_key", "last_modified", "m",
        F.posexplode(J.as_array(F.try_variant_get(F.col("m"), "$.files", "variant"))).alias("pos", "e"),
    )
    df = _entry_key(exploded).withColumn("_key", K.strip_leading_slashes(F.col("raw_key")))
    key = F.col("_key")
    code = (
        F.when(F.col("raw_key").isNull() | F.col("raw_key").rlike(r"(?U)^\s*$"), F.lit(INVALID_KEY))
        .when(~K.has_json_suffix(key), F.lit(NOT_JSON))
        .when(K.has_hidden_name(key), F.lit(UNREADABLE_NAME))
    )
    df = df.withColumn("code", code)
    return df.select(
        "manifest_key", "last_modified", "m", F.col("pos").cast("bigint").alias("pos"), "bare",
        F.when(F.col("code").isNull() | (F.col("code") != INVALID_KEY), key).alias("key"), "code", "e",
    )


def named_keys(manifests: DataFrame) -> DataFrame:
    """(manifest_key, key) for every files entry of every manifest whose body
    is valid JSON, whatever its gate or verdict and also if it repeats a field: a bare string or an object's
    string 'key', with leading '/' removed."""
    parsed = J.with_value(manifests, "_m", F.col("body"))
    exploded = parsed.select("manifest_key", F.explode(J.as_array(F.try_variant_get("_m", "$.files", "variant"))).alias("e"))
    return (
        _entry_key(exploded)
        .select("manifest_key", K.strip_leading_slashes(F.col("raw_key")).alias("key"))
        .where(F.col("key").isNotNull())
    )
