"""Queries compared with the same result stated in DuckDB SQL, at sf0.01."""

import duckdb
import pytest

from lakeload import queries as Q
from lakeload.functions import keys
from lakeload.operators import auditlog, current, inventory, ledger
from lakeload.sources import landing, registry

TABLES = ["landing_objects", "manifests", "datasets", "bronze_docs", "run_log"]

CASES = [
    (Q.source_uri, keys.SOURCE_URI_SQL),
    (Q.audit_log_parse, auditlog.COMPLETIONS_SQL),
    (Q.loaded_files_ledger, ledger.LOADED_FILES_SQL),
    (Q.files_loaded_twice, ledger.FILES_LOADED_TWICE_SQL),
    (Q.batches_loaded_twice, ledger.BATCHES_LOADED_TWICE_SQL),
    (Q.batch_audit, ledger.LOAD_RUNS_SQL),
    (Q.landing_inventory, inventory.LANDING_INVENTORY_SQL),
    (Q.audit_reconcile, auditlog.RECONCILE_SQL),
    (Q.target_name_check, registry.TARGET_NAME_SQL),
    (Q.landing_list, landing.LANDING_LIST_SQL),
    (Q.documents_current, current.CURRENT_DOCUMENTS_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in query(spark, folder).collect()), key=repr)
    assert got == expected


def test_late_arrivals_match_sql_at_a_scale_with_late_files(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("landing_objects", "datasets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(tuple(r) for r in con.execute(inventory.LATE_ARRIVALS_SQL).fetchall())
    got = sorted(tuple(r) for r in Q.late_arrivals(spark, folder).collect())
    assert got == expected and len(got) > 0
