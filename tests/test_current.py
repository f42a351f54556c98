"""Record rules of data files, and the document table against its sources."""

from collections import Counter

from pyspark.sql import functions as F

from helpers import ROOT, landing
from lakeload.operators import current as C
from lakeload.sources import records as R


def test_repeated_fields_and_arrays_of_anything(spark):
    # Made-up files: the last value of a repeated field counts, a whole array gives a record per element.
    lines = b'{"a":1,"a":2,"b":null}\n{"a":{"x":1,"x":2}}\n[{"q":1},5]\r\n{"a":1}] x'
    objs = landing(spark, {"lines": lines, "array": b'[{"q":1},\n5]', "object": b'{"a":"x",\n"a":"y"}'}).objects
    recs = R.records(objs.withColumn("whole", F.col("key") != "lines"), "whole", ["key"])
    got = Counter(map(tuple, recs.select("key", F.to_json("v"), "corrupt_text").collect()))
    assert got == Counter([
        ("lines", '{"a":2,"b":null}', None), ("lines", '{"a":{"x":2}}', None), ("lines", None, '[{"q":1},5]'),
        ("lines", None, '{"a":1}] x'), ("array", '{"q":1}', None), ("array", "5", None), ("object", '{"a":"y"}', None)])


def test_lost_doubled_and_altered_rows_are_counted(spark):
    # Made-up records; in the table one is lost, one doubled, one altered and one corrupt line kept.
    lnd = landing(spark, {"a b.json": b'{"id":1,"fee":5}\n{"id":2,"who":{"n":"x","m":null}}\n{"id":3}\nbroken\n', "new.json": b'{"id":9,"more":1}\n'})
    uri = f"{ROOT}/a%20b.json"
    rows = [(None, 1, 5.0, None, uri), (None, 1, 5.0, None, uri), (None, 2, None, ("x",), uri), (None, 4, None, None, uri),
            ("broken", None, None, None, uri), (None, 7, None, None, f"{ROOT}/gone.json")]
    table = spark.createDataFrame(rows, "_corrupt_record string, id long, fee double, who struct<n:string>, _source_file string")
    named = spark.createDataFrame([("new.json",), ("a b.json",), ("none.json",)], "key string")
    got = {tuple(r) for r in C.source_differences(table, named, lnd).collect()}
    assert got == {("a b.json", 4, 5, 1, 2), ("new.json", 1, 0, 1, 0), ("gone.json", 0, 1, 0, 1), ("none.json", 0, 0, 0, 0)}
