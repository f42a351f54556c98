"""Content read in several bounded groups gives what one read gives."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import  landing
from lakeload.operators.integrity import digests
from lakeload.plans import ingest as P
from lakeload.sources import landing as L

T1 = datetime(2027, 1, 1, tzinfo=timezone.utc)
# fields and types that only some groups see, and a fraction without decimals
FILES = {f"d/{n:02d}.json": f'{{"id": {n}, "v": {n if n % 5 else 5.0}, "s": {{"f{n % 3}": 1}}}}\n'.encode() for n in range(20)} | {"d/x.json": b"bad\n"}


def test_no_plan_shuffles_content(spark, monkeypatch):
    monkeypatch.setattr(L, "GROUP_FILES", 7)
    area = landing(spark, FILES)
    keys = area.metadata().select("key")
    plan = area.with_content(keys)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = {r["key"]: r["actual_sha256"] for r in digests(area, keys).collect()}
    want = {r["key"]: r["h"] for r in area.objects.select("key", F.sha2("content", 256).alias("h")).collect()}
    assert got == want


def test_records_of_one_batch_stay_where_they_are_read(spark):
    area = landing(spark, FILES)
    files = spark.createDataFrame([("b", key) for key in FILES], "run_key string, key string")
    batch = P.Candidate("b", None, "b", True, None, len(FILES))
    schema = T.StructType([T.StructField("id", T.LongType())])
    (rows,) = P.Loader(spark, area, None, T1).rows_of([batch], schema, files, False)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert rows.select("_batch_id").distinct().collect() == [("b",)] and rows.count() == len(FILES)


def test_lineage_is_stamped_without_a_shuffle(spark):
    area = landing(spark, FILES)
    files = spark.createDataFrame([("m", key) for key in FILES], "run_key string, key string")
    plan = spark.createDataFrame([("m", "b", "m")], "run_key string, _batch_id string, _manifest_key string")
    rows = P.lineage_rows(area, files, plan, False, T1)
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
    got = {(r["_source_file"], r["_batch_id"], r["_manifest_key"], r["_corrupt_record"]) for r in rows.collect()}
    assert got == {(f"s3a://bucket/{key}", "b", "m", "bad" if key == "d/x.json" else None) for key in FILES}
