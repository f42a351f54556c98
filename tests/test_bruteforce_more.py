"""More queries compared with plain-Python statements of their rules, at sf0.01."""

import hashlib
import json
import re
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from lakeload import queries as Q
from test_bruteforce import _no_dups, _verdict

HIDDEN = re.compile(r"(^|/)[_.]")


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = f"{data_dir}/sf0.01"

    def read(name, cols=None):
        return pq.read_table(f"{folder}/{name}.parquet", columns=cols).to_pylist()

    return folder, {
        "objects": read("landing_objects", ["key", "size_bytes", "last_modified", "content"]),
        "manifests": read("manifests"),
        "datasets": read("datasets"),
        "bronze": read("bronze_docs", ["_batch_id", "_source_file"]),
    }


def listing(objects, prefix):
    p = prefix.lstrip("/")
    return sorted(o["key"] for o in objects
                  if o["key"].startswith(p) and o["key"].lower().endswith(".json") and not HIDDEN.search(o["key"]))


def fingerprint(keys):
    return hashlib.sha256("\n".join(keys).encode("utf-8")).hexdigest()[:16]


def batch_id(m, key):
    b = m.get("batch_id")
    if b is None or b == "" or b is False or (type(b) in (int, float) and b == 0):
        return key
    return b if isinstance(b, str) else str(b)


def passing(t):
    objects = {o["key"]: o["content"] for o in t["objects"]}
    out = []
    for r in t["manifests"]:
        if _verdict(r["body"], objects)[0] is None:
            m = json.loads(r["body"])
            keys = [(e if isinstance(e, str) else e["key"]).lstrip("/") for e in m["files"]]
            out.append((r["last_modified"], r["manifest_key"], batch_id(m, r["manifest_key"]), keys))
    return sorted(out)


def test_prefix_batch(spark, tables):
    folder, t = tables
    prefixes = {d["prefix"] for d in t["datasets"]} | {"landing/harbor_office/", "/landing/hydro/"}
    expected = set()
    for p in prefixes:
        keys = listing(t["objects"], p)
        if keys:
            expected.add((p, f"prefix:{p}:{fingerprint(keys)}", len(keys)))
    assert {tuple(r) for r in Q.prefix_batch(spark, folder).collect()} == expected


def test_new_files(spark, tables):
    folder, t = tables
    p = Q.DOCS_PREFIX
    keys = listing(t["objects"], p)
    loaded = {unquote(r["_source_file"][len("s3a://raw-intake/"):]) for r in t["bronze"]}
    bid = f"prefix:{p}:{fingerprint(keys)}"
    expected = {(k, i, bid) for i, k in enumerate(keys) if k not in loaded}
    assert {tuple(r) for r in Q.new_files(spark, folder).collect()} == expected


def test_manifest_batch(spark, tables):
    folder, t = tables
    expected = {(mk, b, len(keys)) for _, mk, b, keys in passing(t)}
    assert {tuple(r) for r in Q.manifest_batch(spark, folder).collect()} == expected


def test_manifest_replays(spark, tables):
    folder, t = tables
    seen = []
    expected = set()
    for _, mk, b, keys in passing(t):
        fs = frozenset(keys)
        same_id = [e for e in seen if e[1] == b]
        if same_id:
            expected.add((mk, "resend", same_id[0][0]))
        else:
            same_set = [e for e in seen if e[2] == fs and e[1] != b]
            if same_set:
                expected.add((mk, "reissue", same_set[0][0]))
        seen.append((mk, b, fs))
    assert {tuple(r) for r in Q.manifest_replays(spark, folder).collect()} == expected


def _dataset_records(t):
    for d in t["datasets"]:
        for o in t["objects"]:
            k = o["key"]
            if k not in listing([o], d["prefix"]):
                continue
            text = o["content"].decode("utf-8", "replace")
            sources = [text] if d["multiline"] else [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
            for s in sources:
                if not s.strip(" \t\r\n\x0b\x0c"):
                    continue
                try:
                    v = json.loads(s)
                except ValueError:
                    continue
                recs = [v] if isinstance(v, dict) else (v if isinstance(v, list) and all(isinstance(x, dict) for x in v) else [])
                for rec in recs:
                    yield d["dataset"], o, rec


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def test_json_type_conflicts(spark, tables):
    folder, t = tables
    kinds, counts = {}, {}
    for ds, _, rec in _dataset_records(t):
        for f, v in rec.items():
            if v is None:
                continue
            kinds.setdefault((ds, f), set()).add(_kind(v))
            counts[(ds, f)] = counts.get((ds, f), 0) + 1
    expected = {(ds, f, tuple(sorted(k)), counts[(ds, f)]) for (ds, f), k in kinds.items()
                if len(k) >= 2 and not k <= {"integer", "fraction"}}
    got = {(r["dataset"], r["field"], tuple(r["kinds"]), r["n_values"]) for r in Q.json_type_conflicts(spark, folder).collect()}
    assert got == expected


def test_field_first_seen(spark, tables):
    folder, t = tables
    acc = {}
    for ds, o, rec in _dataset_records(t):
        for f, v in rec.items():
            if v is None:
                continue
            first, files, n = acc.get((ds, f), (o["last_modified"], set(), 0))
            acc[(ds, f)] = (min(first, o["last_modified"]), files | {o["key"]}, n + 1)
    expected = {(ds, f, first.replace(tzinfo=None), len(files), n) for (ds, f), (first, files, n) in acc.items()}
    got = {(r["dataset"], r["field"], r["first_seen"].replace(tzinfo=None), r["files"], r["records"])
           for r in Q.field_first_seen(spark, folder).collect()}
    assert got == expected


def test_batch_row_count(spark, tables):
    folder, t = tables
    from test_bruteforce import _records

    objects = {o["key"]: o["content"] for o in t["objects"]}
    mode = {d["manifest_prefix"]: d["multiline"] for d in t["datasets"] if d["manifest_prefix"]}
    expected = set()
    for _, mk, _, keys in passing(t):
        ml = next((m for p, m in mode.items() if mk.startswith(p)), False)
        rows = corrupt = 0
        for k in keys:
            r, c = _records(objects[k].decode("utf-8", "replace"), ml)
            rows, corrupt = rows + r, corrupt + c
        expected.add((mk, rows, corrupt, rows == 0))
    assert {tuple(r) for r in Q.batch_row_count(spark, folder).collect()} == expected


def test_manifest_scan_status_and_entries(spark, tables):
    folder, t = tables
    objects = {o["key"]: o["content"] for o in t["objects"]}
    expected = set()
    for r in t["manifests"]:
        code, phase, _ = _verdict(r["body"], objects)
        gate = code if phase == 0 else None
        try:
            m = json.loads(r["body"], object_pairs_hook=_no_dups)
        except ValueError:
            m = None
        status = m.get("status") if isinstance(m, dict) and isinstance(m.get("status"), str) else None
        n = len(m["files"]) if gate is None else None
        expected.add((r["manifest_key"], gate, status, n))
    assert {tuple(r) for r in Q.manifest_scan(spark, folder).collect()} == expected


def test_unreadable_names_and_orphans(spark, tables):
    folder, t = tables
    named = {}
    for r in t["manifests"]:
        try:
            m = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(m, dict) or not isinstance(m.get("files"), list):
            continue
        for e in m["files"]:
            k = e if isinstance(e, str) else (e.get("key") if isinstance(e, dict) else None)
            if isinstance(k, str):
                named.setdefault(k.lstrip("/"), set()).add(r["manifest_key"])
    expected = set()
    for o in t["objects"]:
        k = o["key"]
        if k.lower().endswith(".json") and HIDDEN.search(k):
            last_hidden = k.rsplit("/", 1)[-1][:1] in ("_", ".")
            expected.add((k, o["size_bytes"], not last_hidden, len(named.get(k, ()))))
    assert {tuple(r) for r in Q.unreadable_names(spark, folder).collect()} == expected
    orphans = set()
    for d in t["datasets"]:
        if d["load_mode"] != "manifest":
            continue
        for k in listing(t["objects"], d["prefix"]):
            if k not in named:
                orphans.add((d["dataset"], k))
    assert {(r["dataset"], r["key"]) for r in Q.orphan_objects(spark, folder).collect()} == orphans


def test_manifests_in_data_prefix(spark, tables):
    folder, t = tables
    expected = set()
    for d in t["datasets"]:
        for o in t["objects"]:
            if o["key"] not in listing([o], d["prefix"]):
                continue
            try:
                v = json.loads(o["content"].decode("utf-8"), object_pairs_hook=_no_dups)
            except ValueError:
                continue
            if isinstance(v, dict) and "status" in v and "files" in v:
                expected.add((d["dataset"], o["key"]))
    assert {tuple(r) for r in Q.manifests_in_data_prefix(spark, folder).collect()} == expected


def test_incomplete_batches(spark, tables, data_dir):
    folder, t = tables
    run_log = pq.read_table(f"{folder}/run_log.parquet").to_pylist()
    bronze = [r for r in t["bronze"]]
    manifest_of = {}
    for r in pq.read_table(f"{folder}/bronze_docs.parquet", columns=["_batch_id", "_manifest_key", "_source_file"]).to_pylist():
        if r["_manifest_key"] is not None:
            manifest_of.setdefault((r["_batch_id"], r["_manifest_key"]), set()).add(
                unquote(r["_source_file"][len("s3a://raw-intake/"):]))
    declared = {}
    for r in t["manifests"]:
        try:
            m = json.loads(r["body"], object_pairs_hook=_no_dups)
        except ValueError:
            continue
        if not isinstance(m, dict) or not isinstance(m.get("files"), list):
            continue
        keys = set()
        for e in m["files"]:
            k = e if isinstance(e, str) else (e.get("key") if isinstance(e, dict) else None)
            if isinstance(k, str) and k.strip():
                keys.add(k.lstrip("/"))
        declared[r["manifest_key"]] = len(keys)
    def audited(bid):
        return any(x["level"] == "INFO" and x["message"].startswith(f"batch_complete batch_id={bid} ") for x in run_log)

    expected = set()
    for (bid, mk), files in manifest_of.items():
        d, has = declared.get(mk, 0), audited(bid)
        if len(files) < d or not has:
            expected.add((bid, mk, d, len(files), has))
    assert len(bronze) > 0
    assert {tuple(r) for r in Q.incomplete_batches(spark, folder).collect()} == expected


def _file_records(text, multiline):
    """(record dict or None, raw text when corrupt) of one file."""
    sources = [text] if multiline else [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    for s in sources:
        if not s.strip(" \t\r\n\x0b\x0c"):
            continue
        try:
            v = json.loads(s)
        except ValueError:
            yield None, s
            continue
        if isinstance(v, dict):
            yield v, None
        elif isinstance(v, list) and all(isinstance(x, dict) for x in v):
            for x in v:
                yield x, None
        else:
            yield None, s


def _as(v, kind):
    if v is None:
        return None
    if kind == "bigint":
        return v if type(v) is int else None
    if kind == "double":
        return float(v) if type(v) in (int, float) else None
    return v if isinstance(v, str) else None


def test_json_lines_scan(spark, tables):
    folder, t = tables
    expected = []
    for o in t["objects"]:
        if o["key"] in listing([o], Q.DOCS_PREFIX):
            for rec, bad in _file_records(o["content"].decode("utf-8", "replace"), False):
                r = rec or {}
                expected.append((o["key"], _as(r.get("id"), "bigint"), _as(r.get("org_code"), "string"),
                                 _as(r.get("title"), "string"), bad))
    got = [tuple(r) for r in Q.json_lines_scan(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_json_multiline_scan(spark, tables):
    folder, t = tables
    expected = []
    for o in t["objects"]:
        if o["key"] in listing([o], Q.TASKS_PREFIX):
            for rec, bad in _file_records(o["content"].decode("utf-8", "replace"), True):
                r = rec or {}
                expected.append((o["key"], _as(r.get("task_code"), "string"), _as(r.get("title"), "string"),
                                 _as(r.get("budget"), "double"), bad))
    got = [tuple(r) for r in Q.json_multiline_scan(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_corrupt_record_capture(spark, tables):
    folder, t = tables
    expected = []
    for d in t["datasets"]:
        for o in t["objects"]:
            if o["key"] in listing([o], d["prefix"]):
                for _, bad in _file_records(o["content"].decode("utf-8", "replace"), d["multiline"]):
                    if bad is not None:
                        expected.append((d["dataset"], o["key"], bad))
    got = [tuple(r) for r in Q.corrupt_record_capture(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_repeated_rows(spark, tables, data_dir):
    folder, _ = tables
    rows = pq.read_table(f"{folder}/bronze_docs.parquet").to_pylist()
    groups = {}
    for r in rows:
        run = (r["_batch_id"], r["_ingested_at"].replace(tzinfo=None))
        body = repr(sorted((k, v) for k, v in r.items() if k not in ("_ingested_at", "_batch_id", "_manifest_key")))
        per = groups.setdefault(run, {})
        per[body] = per.get(body, 0) + 1
    expected = {(b, at, sum(c.values()), sum(n - 1 for n in c.values()))
                for (b, at), c in groups.items() if any(n > 1 for n in c.values())}
    got = {(r["batch_id"], r["ingested_at"].replace(tzinfo=None), r["rows"], r["repeated_rows"])
           for r in Q.repeated_rows(spark, folder).collect()}
    assert got == expected


def test_field_name_collisions(spark, tables):
    folder, t = tables
    objects = {o["key"]: o["content"] for o in t["objects"]}
    mode = {d["manifest_prefix"]: d["multiline"] for d in t["datasets"] if d["manifest_prefix"]}
    lineage = {"_ingested_at", "_batch_id", "_manifest_key", "_source_file"}
    expected = set()
    for _, mk, _, keys in passing(t):
        ml = next((m for p, m in mode.items() if mk.startswith(p)), False)
        names = set()
        for k in keys:
            for rec, _ in _file_records(objects[k].decode("utf-8", "replace"), ml):
                if rec is not None:
                    names |= set(rec)
        for n in names:
            if any(o != n and o.lower() == n.lower() for o in names):
                expected.add((mk, n, "case"))
            if n in lineage:
                expected.add((mk, n, "lineage"))
    assert {tuple(r) for r in Q.field_name_collisions(spark, folder).collect()} == expected


def test_multiline_mismatch(spark, tables):
    folder, t = tables
    from lakeload.sources.records import _count_values

    expected = set()
    for d in t["datasets"]:
        for o in t["objects"]:
            if o["key"] not in listing([o], d["prefix"]):
                continue
            text = o["content"].decode("utf-8", "replace")
            if d["multiline"] and _count_values(text) >= 2:
                expected.add((d["dataset"], o["key"], "dropped_records"))
            if not d["multiline"]:
                try:
                    json.loads(text, object_pairs_hook=_no_dups)
                    one = True
                except ValueError:
                    one = False
                if one and sum(1 for ln in text.split("\n") if ln.strip()) >= 2:
                    expected.add((d["dataset"], o["key"], "split_document"))
    assert {tuple(r) for r in Q.multiline_mismatch(spark, folder).collect()} == expected


def test_verdict_summary_and_batch_guard(spark, tables):
    folder, t = tables
    objects = {o["key"]: o["content"] for o in t["objects"]}
    mp = {d["manifest_prefix"]: d for d in t["datasets"] if d["manifest_prefix"]}
    summary = {}
    for r in t["manifests"]:
        code = _verdict(r["body"], objects)[0] or "PASSED"
        ds = next((d["dataset"] for p, d in mp.items() if r["manifest_key"].startswith(p)), None)
        day = r["last_modified"].date()
        summary[(ds, day, code)] = summary.get((ds, day, code), 0) + 1
    got = {(r["dataset"], r["day"], r["code"]): r["n"] for r in Q.verdict_summary(spark, folder).collect()}
    assert got == summary
    loaded_ids = {r["_batch_id"] for r in t["bronze"]}
    guard = {}
    for r in t["manifests"]:
        code, phase, _ = _verdict(r["body"], objects)
        if phase == 0:
            continue
        m = json.loads(r["body"])
        bid = batch_id(m, r["manifest_key"])
        target_is_docs = r["manifest_key"].startswith(Q.DOCS_MANIFESTS)
        guard[r["manifest_key"]] = (bid, target_is_docs and bid in loaded_ids)
    assert {r["manifest_key"]: (r["batch_id"], r["loaded"]) for r in Q.batch_loaded(spark, folder).collect()} == guard
