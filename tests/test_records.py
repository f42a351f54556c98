"""JSON record parsing, schema inference and layout checks."""

from pyspark.sql import functions as F

from helpers import landing
from lakeload.operators import schema as S
from lakeload.sources import records as R

# Made-up JSON-lines file with odd rows: CRLF ends, a blank line, a truncated
# line, a bare scalar, a one-line array of objects, an empty array, trailing
# garbage after an object, and no final newline.
LINES = (
    b'{"id": 1, "name": "a"}\r\n'
    b'\n'
    b'{"id": 2, "na\n'
    b'42\n'
    b'[{"id": 3}, {"id": 4.5}]\n'
    b'[]\n'
    b'{"id": 5} junk\n'
    b'{"ID": 6, "nested": {"x": null, "e": {}}, "tags": []}'
)


def recs(spark, data, multiline=False):
    lnd = landing(spark, {"f.json": data})
    return R.records(lnd.objects, multiline).orderBy("line_no", "elem_no").collect()


def test_json_lines_records(spark):
    rows = recs(spark, LINES)
    corrupt = [r["corrupt_text"] for r in rows if r["corrupt_text"] is not None]
    assert corrupt == ['{"id": 2, "na', "42", '{"id": 5} junk']
    assert len(rows) == 7  # 1 + 3 corrupt + 2 array elements + 1


def test_multiline_whole_documents(spark):
    assert [r["corrupt_text"] for r in recs(spark, b'[\n {"a": 1},\n {"a": 2}\n]\n', True)] == [None, None]
    assert len(recs(spark, b"", True)) == 0
    broken = recs(spark, b'{"a": 1}\n{"a": 2}\n', True)
    assert [r["corrupt_text"] for r in broken] == ['{"a": 1}\n{"a": 2}\n']


def test_inferred_schema_matches_json_reader_rules(spark):
    lnd = landing(spark, {"f.json": LINES})
    st = R.collect_stats(R.stats(R.records(lnd.objects, False).withColumn("g", F.lit(1)), ["g"]).collect(), "g")[1]
    schema = R.batch_schema(st["fields"], st["corrupt"] > 0)
    assert schema.simpleString() == (
        "struct<ID:bigint,_corrupt_record:string,id:double,name:string,nested:struct<x:string>,tags:array<string>>")
    assert st["rows"] == 7 and st["corrupt"] == 3


def test_typed_payload_keeps_case_apart(spark):
    lnd = landing(spark, {"f.json": b'{"id": 1}\n{"ID": 2}\nbad\n'})
    rs = R.records(lnd.objects, False)
    st = R.collect_stats(R.stats(rs.withColumn("g", F.lit(1)), ["g"]).collect(), "g")[1]
    schema = R.batch_schema(st["fields"], True)
    out = R.typed_payload(rs.orderBy("line_no"), schema, []).collect()
    assert [tuple(r) for r in out] == [(None, None, 1), (2, None, None), (None, "bad", None)]


def test_collisions_and_compatibility(spark):
    lnd = landing(spark, {"f.json": b'{"id": 1, "ID": 2, "_batch_id": "x", "n": 7.9, "s": 3, "new": {"a": 1}}\n'})
    rs = R.records(lnd.objects, False).withColumn("g", F.lit("m"))
    kinds = sorted((r["field"], r["kind"]) for r in S.field_collisions(rs, ["g"]).collect())
    assert kinds == [("ID", "case"), ("_batch_id", "lineage"), ("id", "case")]
    st = R.collect_stats(R.stats(rs, ["g"]).collect(), "g")["m"]
    from pyspark.sql import types as T
    table = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType()),
                          T.StructField("id", T.DoubleType())])
    got = {p: v for p, _, _, v in S.compatibility(S.batch_fields(st["fields"]), table)}
    assert got["n"] == "reject" and got["s"] == "to_string" and got["id"] == "widen"
    assert got["new.a"] == "add"


def test_leading_values_counter():
    assert R._count_values('{"a":1}\n{"b":2}') == 2
    assert R._count_values('{"a":1}') == 1
    assert R._count_values('{"a":1} x') == 1
    assert R._count_values("") == 0
