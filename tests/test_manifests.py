"""Manifest gate, entry keys, integrity checks and the verdict order."""

import hashlib

import pytest
from pyspark.sql import functions as F

from helpers import complete, entry, landing, manifests
from lakeload.operators import batches as B
from lakeload.operators import integrity as I
from lakeload.sources import landing as L
from lakeload.sources import manifests as M

# Made-up payloads: a gauge reading and a task.
A = b'{"station": "ST-7", "level_cm": 31}\n'
BDATA = b'{"task_code": "T-12", "budget": 2.5}\n'
OTHER = hashlib.sha256(b"something else").hexdigest()


def verdicts(spark, objects, bodies):
    ver = I.Verification(manifests(spark, bodies), landing(spark, objects))
    return {r["manifest_key"]: r for r in ver.verdicts().collect()}, ver


def test_string_and_object_entries_keep_order_and_case(spark):
    ver = I.Verification(manifests(spark, {"m": complete(["hydro/ST-7.json", {"key": "hydro/st-7.JSON"}])}),
                         landing(spark, {}))
    rows = ver.entries.orderBy("pos").collect()
    assert [(r["key"], r["bare"], r["code"]) for r in rows] == [
        ("hydro/ST-7.json", True, None), ("hydro/st-7.JSON", False, None)]


def test_duplicate_keys_after_normalisation(spark):
    ver = I.Verification(manifests(spark, {"m": complete([
        entry("a.json", A), entry("/a.json", A), entry("A.json", A)])}), landing(spark, {"a.json": A, "A.json": A}))
    dups = I.duplicate_keys(ver.entries).collect()
    assert [(r["key"], r["n"], r["first_pos"], r["repeat_pos"]) for r in dups] == [("a.json", 2, 0, 1)]
    v = {r["manifest_key"]: r for r in ver.verdicts().collect()}["m"]
    assert (v["code"], v["phase"], v["pos"]) == ("DUPLICATE_KEY", 2, 1)


def test_matching_object_passes(spark):
    v, _ = verdicts(spark, {"a.json": A}, {"m": complete([entry("a.json", A)])})
    assert v["m"]["passed"] and v["m"]["code"] is None


def test_wrong_size_is_size_mismatch(spark):
    v, ver = verdicts(spark, {"a.json": A}, {"m": complete([entry("a.json", A, size_bytes=9)])})
    assert v["m"]["code"] == "SIZE_MISMATCH"
    assert ver.checksum_reconcile().count() == 0  # not hashed


def test_wrong_digest_is_sha_mismatch(spark):
    v, _ = verdicts(spark, {"a.json": A}, {"m": complete([entry("a.json", A, sha256="0" * 64)])})
    assert v["m"]["code"] == "SHA256_MISMATCH"


def test_bare_string_fails_verification(spark):
    v, _ = verdicts(spark, {"a.json": A}, {"m": complete(["a.json"])})
    assert v["m"]["code"] == "MISSING_INTEGRITY_FIELDS"


@pytest.mark.parametrize("override,code", [
    ({}, None),
    ({"size_bytes": len(BDATA) + 1}, "SIZE_MISMATCH"),
    ({"size_bytes": len(BDATA) + 1, "sha256": OTHER}, "SIZE_MISMATCH"),
    ({"sha256": OTHER}, "SHA256_MISMATCH"),
    ({"size_bytes": None}, "INVALID_SIZE_METADATA"),
    ({"size_bytes": 2**63}, "INVALID_SIZE_METADATA"),
    ({"size_bytes": [len(BDATA)]}, "INVALID_SIZE_METADATA"),
    ({"size_bytes": float(len(BDATA))}, "INVALID_SIZE_METADATA"),
    ({"size_bytes": False, "sha256": None}, "INVALID_SIZE_METADATA"),
    ({"sha256": None}, "INVALID_SHA256_METADATA"),
    ({"sha256": OTHER[:-1]}, "INVALID_SHA256_METADATA"),
    ({"sha256": OTHER.upper()}, "INVALID_SHA256_METADATA"),
])
def test_payload_checks(spark, override, code):
    ver = I.Verification(manifests(spark, {"m": complete([entry("b.json", BDATA, **override)])}),
                         landing(spark, {"b.json": BDATA}))
    got = I.verify_payloads(ver.entries, ver.landing).collect()
    assert [r["code"] for r in got] == [code]


def test_digest_with_trailing_newline_is_invalid(spark):
    good = entry("b.json", BDATA)
    v, _ = verdicts(spark, {"b.json": BDATA}, {"m": complete([dict(good, sha256=good["sha256"] + "\n")])})
    assert v["m"]["code"] == "INVALID_SHA256_METADATA"


def test_empty_object_with_positive_size_is_size_mismatch(spark):
    v, _ = verdicts(spark, {"e.json": b""}, {"m": complete([entry("e.json", b"", size_bytes=5)])})
    assert v["m"]["code"] == "SIZE_MISMATCH"


def test_bad_digest_first_beats_missing_object_later(spark):
    v, _ = verdicts(spark, {"a.json": A}, {"m": complete([entry("a.json", A, sha256="1" * 64), entry("gone.json", A)])})
    assert (v["m"]["code"], v["m"]["pos"]) == ("SHA256_MISMATCH", 0)


def test_gate_codes(spark):
    bodies = {
        "bad": '{"status": "COMPLETE", "files": ["a.json"]',  # made-up truncated manifest
        "dup": '{"status": "COMPLETE", "status": "COMPLETE", "files": ["a.json"]}',
        "pending": {"status": "UPLOADING", "files": ["a.json"]},
        "nofiles": {"status": "COMPLETE", "files": []},
        "notarray": {"status": "COMPLETE", "files": "a.json"},
        "floatid": {"batch_id": 1.5, "status": "COMPLETE", "files": ["a.json"]},
        "ok": {"batch_id": 0, "status": "COMPLETE", "files": ["a.json"]},
    }
    got = {r["manifest_key"]: r["code"] for r in M.scan(manifests(spark, bodies)).collect()}
    assert got == {"bad": "INVALID_MANIFEST", "dup": "INVALID_MANIFEST", "pending": "NOT_COMPLETE",
                   "nofiles": "NO_FILES", "notarray": "INVALID_MANIFEST", "floatid": "INVALID_MANIFEST", "ok": None}


def test_entry_key_codes(spark):
    body = complete([{"key": "  "}, {"key": 5}, "x.csv", "dir/_hidden.json", "/lead/ok.json", {"nokey": 1}])
    rows = M.entries(M.scan(manifests(spark, {"m": body}))).orderBy("pos").collect()
    assert [(r["key"], r["code"]) for r in rows] == [
        (None, "INVALID_KEY"), (None, "INVALID_KEY"), ("x.csv", "NOT_JSON"),
        ("dir/_hidden.json", "UNREADABLE_NAME"), ("lead/ok.json", None), (None, "INVALID_KEY")]


def test_batch_id_resolution(spark):
    bodies = {
        "k1": complete([entry("a.json", A)], batch_id=" b "),
        "k2": complete([entry("a.json", A)], batch_id=42),
        "k3": complete([entry("a.json", A)], batch_id=""),
        "k4": complete([entry("a.json", A)], batch_id=False),
        "k5": {"status": "COMPLETE", "files": [entry("a.json", A)]},
    }
    ver = I.Verification(manifests(spark, bodies), landing(spark, {"a.json": A}))
    got = {r["manifest_key"]: r["batch_id"] for r in B.manifest_batches(ver.verdicts(), ver.entries).collect()}
    assert got == {"k1": " b ", "k2": "42", "k3": "k3", "k4": "k4", "k5": "k5"}


def test_prefix_listing_and_fingerprint(spark):
    lnd = landing(spark, {"hydro/st-2.json": A, "hydro/north/st-9.json": A, "hydro/map.png": A,
                          "hydro/.draft/st-3.json": A, "hydrology/x.JSON": b""})
    inside = ["hydro/north/st-9.json", "hydro/st-2.json"]
    assert [r["key"] for r in lnd.listing("//hydro").orderBy("key").collect()] == [*inside, "hydrology/x.JSON"]
    fp = L.fingerprints(lnd.listing("hydro/").withColumn("prefix", F.lit("hydro/"))).collect()
    assert fp[0]["fingerprint"] == hashlib.sha256("\n".join(inside).encode()).hexdigest()[:16] and fp[0]["n_files"] == 2


def test_rank_is_global_code_point_order(spark):
    keys = {f"k/{i:04d}-{'é' if i % 7 == 0 else 'e'}.json": A for i in range(300)}
    lnd = landing(spark, keys)
    ranked = L.with_rank(lnd.listing("k/").select("key"), "key").collect()
    assert sorted((r["pos"], r["key"]) for r in ranked) == list(enumerate(sorted(keys)))


def test_verification_against_files_on_disk(spark, scratch):
    """Stored files give the same verdicts as the same objects in a table."""
    import os

    from lakeload.sources.landing import Landing

    objs = {"d/a b.json": A, "d/x[1].json": BDATA}
    for k, v in objs.items():
        path = os.path.join(scratch, k)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(v)
    bodies = {
        "ok": complete([entry("d/a b.json", A), entry("/d/x[1].json", BDATA)]),
        "size": complete([entry("d/a b.json", A, size_bytes=9)]),
        "digest": complete([entry("d/x[1].json", BDATA, sha256="0" * 64)]),
        "gone": complete([entry("d/none.json", A)]),
    }
    on_disk = I.Verification(manifests(spark, bodies), Landing.from_files(spark, "file://" + scratch))
    in_table = I.Verification(manifests(spark, bodies), landing(spark, objs))
    got = {r["manifest_key"]: r["code"] for r in on_disk.verdicts().collect()}
    assert got == {r["manifest_key"]: r["code"] for r in in_table.verdicts().collect()}
    assert got == {"ok": None, "size": "SIZE_MISMATCH", "digest": "SHA256_MISMATCH", "gone": "OBJECT_NOT_FOUND"}


def test_large_input_paths_give_the_same_verdicts(spark, monkeypatch):
    """With groups of one file every lookup takes its large-input
    form; verdicts do not change."""
    import lakeload.sources.landing as landing_module

    objs = {"a.json": A, "b.json": BDATA}
    bodies = {"ok": complete([entry("a.json", A), entry("b.json", BDATA)]),
              "bad": complete([entry("b.json", BDATA, sha256="0" * 64), entry("gone.json", A)])}
    small = {r["manifest_key"]: r["code"] for r in
             I.Verification(manifests(spark, bodies), landing(spark, objs)).verdicts().collect()}
    monkeypatch.setattr(landing_module, "GROUP_FILES", 1)
    large = {r["manifest_key"]: r["code"] for r in
             I.Verification(manifests(spark, bodies), landing(spark, objs)).verdicts().collect()}
    assert small == large == {"ok": None, "bad": "SHA256_MISMATCH"}
