"""Exactness of the JSON parse, inferred types, ranks, names and stream identity."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import landing, manifests
from lakeload.functions import jsonvalues as J
from lakeload.plans.ingest import Loader, distinct_names
from lakeload.sources import manifests as M
from lakeload.sources import records as R
from lakeload.sources.landing import with_rank


def test_only_one_whole_value_parses(spark):
    texts = ['{"id":1}', ' [1, 2] ', "5", '{"id":1}] junk', '{"id":2}]', '{"id":1},{"id":2}', "", '{"id":1', '{"a":1} x', '1],[2']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.to_json(J.parse_strict(F.col("t")))).collect()]
    assert got == ['{"id":1}', "[1,2]", "5"] + [None] * 7


@pytest.mark.parametrize("lines, kind", [
    ('{"a":5.0}', "double"), ('{"a":1}\n{"a":3.0}', "double"), ('{"a":1}\n{"a":2}', "bigint"),
    ('{"a":12345678901234567890}', "decimal(20,0)"), ('{"a":1.25}\n{"a":null}', "double"), ('{"a":{"b":5.0}}', "struct<b:double>"),
    ('{"a":{"b":[{"c":1}]}}\n{"a":{"b":[{"c":5.0}]}}\n{"a":{"d":7}}', "struct<b:array<struct<c:double>>,d:bigint>"),
    ('{"a":[1,5.0,2]}', "array<double>"), ('{"a":{"b":12345678901234567890}}\n{"a":{"b":1}}', "struct<b:decimal(20,0)>")])
def test_numbers_are_typed_as_the_json_reader_does(spark, lines, kind):
    recs = landing(spark, {"p/a.json": lines.encode()}).objects.transform(lambda o: R.records(o, False))
    stats = R.collect_stats(R.stats(recs, ["key"]).collect(), "key")["p/a.json"]
    own = R.batch_schema(stats["fields"], False)["a"].dataType.simpleString()
    reader = spark.read.json(spark.createDataFrame([(x,) for x in lines.split("\n")], "value string").rdd.map(lambda r: r[0]))
    assert own == kind == reader.schema["a"].dataType.simpleString()


def test_the_gate_rejects_batch_ids_that_are_no_text_or_integer(spark):
    body = lambda b: json.dumps({"batch_id": b, "status": "COMPLETE", "files": ["a.json"]})
    cases = {"list": ["x"], "map": {"k": 1}, "float": 2.0, "text": "b", "int": 3, "zero": 0, "none": None, "empty": []}
    got = {r["manifest_key"]: r["code"] for r in M.scan(manifests(spark, {k: body(v) for k, v in cases.items()})).collect()}
    assert {k for k, code in got.items() if code == M.INVALID_MANIFEST} >= {"list", "map", "float"}
    assert all(got[k] is None for k in ("text", "int", "zero", "none"))


def test_a_repeated_field_does_not_hide_named_keys(spark):
    text = '{"status":"X","status":"COMPLETE","files":["/a.json",{"key":"b.json"}]}'
    got = M.named_keys(manifests(spark, {"m": text, "cut": text[:-1], "more": text + "]"})).collect()
    assert sorted((r["manifest_key"], r["key"]) for r in got) == [("m", "a.json"), ("m", "b.json")]


def test_ranks_are_exact_over_many_partitions(spark):
    df = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key")).repartition(7)
    got = [r["pos"] for r in with_rank(df, "key").orderBy("key").collect()]
    assert got == list(range(20_000))


def test_names_stay_apart_when_case_is_ignored():
    assert distinct_names(["ID", "id", "Tag", "tag", "_batch_id"], ["id", "_batch_id"]) == ["ID_2", "id", "Tag", "tag_2", "_batch_id_2"]


# Made-up lines: near misses of JSON, and objects that repeat a field at some depth.
NOT_JSON = ['{"id":1},"x":2', "{'id':3}", "{id:4}", '{"id":05}', '{"id":NaN}', '{"id":1}]', '[{"id":1}] x', '{"a":"\x01"}']
REPEATED = {'{"o":{"a":1,"a":2}}': {"o": {"a": 2}}, '{"l":[{"a":1,"a":"x"},{"a":3}]}': {"l": [{"a": "x"}, {"a": 3}]},
            '{"a":{"b":1},"a":{"c":2}}': {"a": {"c": 2}}, '[{"a":1,"a":{"b":{"c":1,"c":[]}}}]': {"a": {"b": {"c": []}}}}


@pytest.mark.parametrize("whole", [False, True])
def test_nothing_but_json_gives_records_and_the_last_value_counts(spark, whole):
    texts = {f"{n}.json": t.encode() for n, t in enumerate([*NOT_JSON, *REPEATED])}
    rows = R.records(landing(spark, texts).objects, whole).select("key", F.to_json("v").alias("v"), "corrupt_text").collect()
    got = {r["key"]: r for r in rows}
    assert len(rows) == len(texts)
    assert [got[f"{n}.json"]["corrupt_text"] for n in range(len(NOT_JSON))] == NOT_JSON
    assert [json.loads(got[f"{n}.json"]["v"]) for n in range(len(NOT_JSON), len(texts))] == list(REPEATED.values())


def test_repeated_fields_survive_a_self_join_and_are_refused_in_manifests(spark):
    recs = R.records(landing(spark, {"a.json": b'{"o":{"a":1,"a":2}}'}).objects, False).select("key", F.to_json("v").alias("v"))
    assert [tuple(r) for r in recs.join(recs.select("key", F.col("v").alias("w")), "key").collect()] == [("a.json", '{"o":{"a":2}}', '{"o":{"a":2}}')]
    body = '{"status":"COMPLETE","note":"say \\"hi\\" \\\\","files":[%s]}'
    cases = {"good": body % '{"key":"a.json"}', "twice": body % '{"key":"a.json","key":"b.json"}'}
    assert {r["manifest_key"]: r["code"] for r in M.scan(manifests(spark, cases)).collect()} == {"good": None, "twice": "INVALID_MANIFEST"}
