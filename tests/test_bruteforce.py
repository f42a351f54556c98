"""manifest_verdict compared with a plain-Python statement of the same rules."""

import hashlib
import json
import re

import pyarrow.parquet as pq

from lakeload import queries as Q

HEX = re.compile(r"[0-9a-f]{64}")


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field")
    return dict(pairs)


def _verdict(body, objects):
    try:
        m = json.loads(body, object_pairs_hook=_no_dups)
    except ValueError:
        return "INVALID_MANIFEST", 0, None
    if not isinstance(m, dict):
        return "INVALID_MANIFEST", 0, None
    files = m.get("files")
    if "files" in m and files is not None and not isinstance(files, list):
        return "INVALID_MANIFEST", 0, None
    b = m.get("batch_id")
    falsy = b is None or b == "" or b is False or (type(b) in (int, float) and b == 0)
    if not falsy and not (isinstance(b, str) or type(b) is int):
        return "INVALID_MANIFEST", 0, None
    if m.get("status") != "COMPLETE":
        return "NOT_COMPLETE", 0, None
    if not files:
        return "NO_FILES", 0, None
    found = []
    keys = []
    for pos, e in enumerate(files):
        raw = e if isinstance(e, str) else (e.get("key") if isinstance(e, dict) else None)
        if not isinstance(raw, str) or not raw.strip():
            found.append((1, pos, "INVALID_KEY"))
            keys.append(None)
            continue
        key = raw.lstrip("/")
        keys.append(key)
        if not key.lower().endswith(".json"):
            found.append((1, pos, "NOT_JSON"))
        elif key.rsplit("/", 1)[-1][:1] in ("_", "."):
            found.append((1, pos, "UNREADABLE_NAME"))
    ok = [p for p in range(len(files)) if not any(f[1] == p and f[0] == 1 for f in found)]
    seen = set()
    for p in ok:
        if keys[p] in seen:
            found.append((2, p, "DUPLICATE_KEY"))
        seen.add(keys[p])
    for p in ok:
        e, key = files[p], keys[p]
        if isinstance(e, str):
            code = "MISSING_INTEGRITY_FIELDS"
        elif type(e.get("size_bytes")) is not int or not 1 <= e["size_bytes"] < 2**63:
            code = "INVALID_SIZE_METADATA"
        elif not isinstance(e.get("sha256"), str) or not HEX.fullmatch(e["sha256"]) or e["sha256"].endswith("\n"):
            code = "INVALID_SHA256_METADATA"
        elif key not in objects:
            code = "OBJECT_NOT_FOUND"
        elif len(objects[key]) != e["size_bytes"]:
            code = "SIZE_MISMATCH"
        elif hashlib.sha256(objects[key]).hexdigest() != e["sha256"]:
            code = "SHA256_MISMATCH"
        else:
            continue
        found.append((3, p, code))
    if not found:
        return None, None, None
    phase, pos, code = min(found)
    return code, phase, pos


def test_manifest_verdict_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    objs = pq.read_table(f"{folder}/landing_objects.parquet", columns=["key", "content"]).to_pylist()
    objects = {r["key"]: r["content"] for r in objs}
    mans = pq.read_table(f"{folder}/manifests.parquet", columns=["manifest_key", "body"]).to_pylist()
    expected = {r["manifest_key"]: _verdict(r["body"], objects) for r in mans}
    got = {r["manifest_key"]: (r["code"], r["phase"], r["pos"]) for r in Q.manifest_verdict(spark, folder).collect()}
    assert got == expected


def _records(text, multiline):
    """(rows, corrupt) of one file read by lines or whole."""
    def one(t):
        try:
            v = json.loads(t)
        except ValueError:
            return 1, 1
        if isinstance(v, dict):
            return 1, 0
        if isinstance(v, list) and all(isinstance(x, dict) for x in v):
            return len(v), 0
        return 1, 1

    if multiline:
        return one(text) if text.strip(" \t\r\n") else (0, 0)
    rows = corrupt = 0
    for line in text.split("\n"):
        line = line[:-1] if line.endswith("\r") else line
        if not line.strip(" \t\r\n\x0b\x0c"):
            continue
        r, c = one(line)
        rows, corrupt = rows + r, corrupt + c
    return rows, corrupt


def test_file_record_counts_match_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    objs = pq.read_table(f"{folder}/landing_objects.parquet", columns=["key", "content"]).to_pylist()
    sets = pq.read_table(f"{folder}/datasets.parquet").to_pylist()
    expected = {}
    for d in sets:
        p = d["prefix"].lstrip("/")
        for o in objs:
            k = o["key"]
            if k.startswith(p) and k.lower().endswith(".json") and not re.search(r"(^|/)[_.]", k):
                expected[(d["dataset"], k)] = _records(o["content"].decode("utf-8", "replace"), d["multiline"])
    got = {(r["dataset"], r["key"]): (r["rows"], r["corrupt_rows"]) for r in Q.file_record_counts(spark, folder).collect()}
    assert got == expected


def test_schema_union_matches_spark_json_reader_by_lines(spark, data_dir, scratch):
    """For datasets read by lines, the inferred schema equals what Spark's own
    JSON reader infers (case-sensitively) over the same files."""
    folder = f"{data_dir}/sf0.01"
    objs = pq.read_table(f"{folder}/landing_objects.parquet", columns=["key", "content"]).to_pylist()
    sets = [d for d in pq.read_table(f"{folder}/datasets.parquet").to_pylist() if not d["multiline"]]
    ours = {}
    for r in Q.json_schema_union(spark, folder).collect():
        ours.setdefault(r["dataset"], []).append((r["name"], r["data_type"]))
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        for d in sets:
            p = d["prefix"].lstrip("/")
            paths = []
            for i, o in enumerate(objs):
                k = o["key"]
                if k.startswith(p) and k.lower().endswith(".json") and not re.search(r"(^|/)[_.]", k):
                    path = f"{scratch}/{d['dataset']}-{i}.json"
                    with open(path, "wb") as f:
                        f.write(o["content"])
                    paths.append(path)
            if not paths:
                continue
            theirs = [(f.name, f.dataType.simpleString()) for f in spark.read.json(paths).schema.fields]
            assert ours.get(d["dataset"], []) == theirs, d["dataset"]
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
