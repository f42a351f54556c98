"""Properties of loads and verification, and plan checks."""

import contextlib
import io
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import complete, entry, landing, manifests
from lakeload.operators import integrity as I
from lakeload.sources.landing import Landing

FILES = {f"in/f{i}.json": (f'{{"id": {i}, "v": {i}.5}}\n' * (i + 1)).encode() + b"oops\n" for i in range(6)}
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def payload(store, name):
    return sorted((repr(r["id"]), repr(r["v"]), repr(r["_corrupt_record"]), r["_source_file"])
                  for r in store.read(name).collect())


DATA = b'{"id": 1, "name": "x"}\n{"id": 2}\n'


@SETTINGS
@given(pos=st.integers(min_value=0, max_value=len(DATA) - 1), delta=st.integers(min_value=1, max_value=255))
def test_any_one_byte_change_fails_verification(spark, pos, delta):
    changed = bytearray(DATA)
    changed[pos] = (changed[pos] + delta) % 256
    ver = I.Verification(manifests(spark, {"m": complete([entry("a.json", DATA)])}),
                         landing(spark, {"a.json": bytes(changed)}))
    assert [r["code"] for r in ver.verdicts().collect()] == ["SHA256_MISMATCH"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_listing_plans_never_read_content(spark, scratch):
    path = os.path.join(scratch, "objects")
    landing(spark, {"in/a.json": DATA, "x/b.json": DATA}).objects.write.parquet(path)
    lnd = Landing.from_table(spark.read.parquet(path), "s3a://bucket")
    for df in (lnd.listing("in/"), lnd.listings(["in/", "x/"])):
        schemas = [ln for ln in plan_text(df).splitlines() if ln.startswith("ReadSchema")]
        assert schemas and all("content" not in ln for ln in schemas)
        assert "StringStartsWith(key,in/)" in plan_text(df)
