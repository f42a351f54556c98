"""Per-entry integrity queries compared with one plain-Python model, at sf0.01."""

import hashlib
import json
import re

import pyarrow.parquet as pq
import pytest

from lakeload import queries as Q
from test_bruteforce import HEX, _no_dups, _verdict

HIDDEN_LAST = re.compile(r"(^|/)[_.][^/]*$")


@pytest.fixture(scope="module")
def model(data_dir):
    folder = f"{data_dir}/sf0.01"
    objects = {r["key"]: r["content"] for r in
               pq.read_table(f"{folder}/landing_objects.parquet", columns=["key", "content"]).to_pylist()}
    entries = []
    for r in pq.read_table(f"{folder}/manifests.parquet").to_pylist():
        code, phase, _ = _verdict(r["body"], objects)
        if phase == 0:
            continue
        m = json.loads(r["body"], object_pairs_hook=_no_dups)
        for pos, e in enumerate(m["files"]):
            raw = e if isinstance(e, str) else (e.get("key") if isinstance(e, dict) else None)
            bare = isinstance(e, str)
            if not isinstance(raw, str) or not raw.strip():
                entries.append(dict(mk=r["manifest_key"], pos=pos, bare=bare, key=None, code="INVALID_KEY", e=e))
                continue
            key = raw.lstrip("/")
            c = None
            if not key.lower().endswith(".json"):
                c = "NOT_JSON"
            elif HIDDEN_LAST.search(key):
                c = "UNREADABLE_NAME"
            entries.append(dict(mk=r["manifest_key"], pos=pos, bare=bare, key=key, code=c, e=e))
    for x in entries:
        if x["code"] is not None:
            continue
        e = x["e"]
        if x["bare"]:
            x["meta"] = "MISSING_INTEGRITY_FIELDS"
        elif type(e.get("size_bytes")) is not int or not 1 <= e["size_bytes"] < 2**63:
            x["meta"] = "INVALID_SIZE_METADATA"
        elif not isinstance(e.get("sha256"), str) or not HEX.fullmatch(e["sha256"]) or e["sha256"].endswith("\n"):
            x["meta"] = "INVALID_SHA256_METADATA"
        else:
            x["meta"] = None
    return folder, objects, entries


def test_manifest_entries(spark, model):
    folder, _, entries = model
    expected = {(x["mk"], x["pos"], x["bare"], x["key"], x["code"]) for x in entries}
    assert {tuple(r) for r in Q.manifest_entries(spark, folder).collect()} == expected


def test_integrity_metadata_check(spark, model):
    folder, _, entries = model
    expected = {(x["mk"], x["pos"], x["e"]["size_bytes"] if x["meta"] is None else None,
                 x["e"]["sha256"] if x["meta"] is None else None, x["meta"])
                for x in entries if x["code"] is None}
    assert {tuple(r) for r in Q.integrity_metadata_check(spark, folder).collect()} == expected


def test_duplicates_and_missing(spark, model):
    folder, objects, entries = model
    groups = {}
    for x in entries:
        if x["code"] is None:
            groups.setdefault((x["mk"], x["key"]), []).append(x["pos"])
    dups = {(mk, k, len(p), sorted(p)[0], sorted(p)[1]) for (mk, k), p in groups.items() if len(p) > 1}
    assert {tuple(r) for r in Q.duplicate_keys(spark, folder).collect()} == dups
    missing = {(x["mk"], x["pos"], x["key"]) for x in entries if x["code"] is None and x["key"] not in objects}
    assert {tuple(r) for r in Q.missing_objects(spark, folder).collect()} == missing


def test_size_and_checksum_reconcile(spark, model):
    folder, objects, entries = model
    ok = [x for x in entries if x["code"] is None and x.get("meta") is None and x["key"] in objects]
    sizes = {(x["mk"], x["pos"], x["key"], x["e"]["size_bytes"], len(objects[x["key"]]),
              x["e"]["size_bytes"] == len(objects[x["key"]])) for x in ok}
    assert {tuple(r) for r in Q.size_reconcile(spark, folder).collect()} == sizes
    sums = set()
    for x in ok:
        if x["e"]["size_bytes"] == len(objects[x["key"]]):
            actual = hashlib.sha256(objects[x["key"]]).hexdigest()
            sums.add((x["mk"], x["pos"], x["key"], x["e"]["sha256"], actual, actual == x["e"]["sha256"]))
    assert {tuple(r) for r in Q.checksum_reconcile(spark, folder).collect()} == sums


def test_verify_payloads(spark, model):
    folder, objects, entries = model
    expected = set()
    for x in entries:
        if x["code"] is not None or x["bare"] or x["key"] not in objects:
            continue
        data = objects[x["key"]]
        code = x["meta"]
        if code is None and len(data) != x["e"]["size_bytes"]:
            code = "SIZE_MISMATCH"
        elif code is None and hashlib.sha256(data).hexdigest() != x["e"]["sha256"]:
            code = "SHA256_MISMATCH"
        expected.add((x["mk"], x["pos"], x["key"], code))
    assert {tuple(r) for r in Q.verify_payloads(spark, folder).collect()} == expected


def test_manifest_findings(spark, model):
    folder, objects, entries = model
    expected = set()
    for r in pq.read_table(f"{folder}/manifests.parquet").to_pylist():
        code, phase, _ = _verdict(r["body"], objects)
        if phase == 0:
            expected.add((r["manifest_key"], 0, None, None, code, None, None))
    seen = {}
    for x in entries:
        if x["code"] is not None:
            expected.add((x["mk"], 1, x["pos"], x["key"], x["code"], None, None))
            continue
        if (x["mk"], x["key"]) in seen:
            expected.add((x["mk"], 2, x["pos"], x["key"], "DUPLICATE_KEY", None, None))
        seen.setdefault((x["mk"], x["key"]), x["pos"])
        if x["meta"] is not None:
            expected.add((x["mk"], 3, x["pos"], x["key"], x["meta"], None, None))
        elif x["key"] not in objects:
            expected.add((x["mk"], 3, x["pos"], x["key"], "OBJECT_NOT_FOUND", None, None))
        elif len(objects[x["key"]]) != x["e"]["size_bytes"]:
            expected.add((x["mk"], 3, x["pos"], x["key"], "SIZE_MISMATCH", str(x["e"]["size_bytes"]),
                          str(len(objects[x["key"]]))))
        elif hashlib.sha256(objects[x["key"]]).hexdigest() != x["e"]["sha256"]:
            expected.add((x["mk"], 3, x["pos"], x["key"], "SHA256_MISMATCH", x["e"]["sha256"],
                          hashlib.sha256(objects[x["key"]]).hexdigest()))
    assert {tuple(r) for r in Q.manifest_findings(spark, folder).collect()} == expected
