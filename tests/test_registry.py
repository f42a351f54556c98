"""The dataset registry: many datasets, names and prefix membership."""

from pyspark.sql import functions as F

from helpers import landing
from lakeload.sources.registry import Registry, valid_table_name

COLS = ("dataset string, prefix string, target_table string, load_mode string, multiline boolean, "
        "manifest_prefix string, owner_team string, active boolean")


def test_a_registry_may_hold_over_a_thousand_datasets(spark):
    rows = [(f"d{i}", f"p{i}/", "a.b.c", "prefix", False, None, None, True) for i in range(1001)]
    reg = Registry.from_df(spark.createDataFrame(rows, COLS))
    lnd = landing(spark, {"p7/a.json": b"{}", "p1000/b.json": b"{}", "q/c.json": b"{}"})
    got = sorted((r["dataset"], r["key"]) for r in reg.listed_objects(lnd.metadata()).collect())
    assert got == [("d1000", "p1000/b.json"), ("d7", "p7/a.json")]


def test_table_names():
    assert valid_table_name("lake.bronze.inbound_docs")
    for bad in ["lake.bronze", "lake.bronze.permit-forms", "a.b.c.d", " a.b.c", "a.b.c ", "1a.b.c", "à.b.c", None]:
        assert not valid_table_name(bad)


def test_overlapping_prefixes_list_an_object_once_per_dataset(spark):
    reg = Registry.from_df(spark.createDataFrame([
        ("outer", "landing/", "a.b.c", "prefix", False, None, None, True),
        ("inner", "/landing/x/", "a.b.d", "prefix", True, None, None, True)], COLS))
    lnd = landing(spark, {"landing/x/a.json": b"{}", "landing/y.json": b"{}", "other/z.json": b"{}"})
    got = sorted((r["dataset"], r["key"], r["multiline"]) for r in reg.listed_objects(lnd.metadata()).collect())
    assert got == [("inner", "landing/x/a.json", True), ("outer", "landing/x/a.json", False),
                   ("outer", "landing/y.json", False)]
    longest = {r["key"]: r["d"] for r in lnd.metadata().select("key", reg.dataset_of_object(F.col("key")).alias("d")).collect()}
    assert longest == {"landing/x/a.json": "inner", "landing/y.json": "outer", "other/z.json": None}
