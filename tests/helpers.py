"""Small landing areas built inside tests."""

import hashlib
import json
import zlib
from datetime import datetime, timedelta, timezone
from lakeload.sources.landing import Landing

ROOT = "s3a://bucket"
T0 = datetime(2026, 7, 1, tzinfo=timezone.utc)


def landing(spark, objects: dict[str, bytes]) -> Landing:
    rows = [(k, len(v), T0 + timedelta(minutes=i), bytearray(v)) for i, (k, v) in enumerate(objects.items())]
    df = spark.createDataFrame(rows, "key string, size_bytes bigint, last_modified timestamp, content binary")
    return Landing.from_table(df, ROOT)


def manifests(spark, bodies: dict[str, object]):
    rows = []
    for i, (k, b) in enumerate(bodies.items()):
        text = b if isinstance(b, str) else json.dumps(b)
        rows.append((k, T0 + timedelta(hours=i), len(text.encode()), text))
    return spark.createDataFrame(rows, "manifest_key string, last_modified timestamp, size_bytes bigint, body string")


def entry(key: str, data: bytes, **override) -> dict:
    e = {"key": key, "size_bytes": len(data), "sha256": hashlib.sha256(data).hexdigest()}
    e.update(override)
    return e


def complete(files, batch_id="b1") -> dict:
    return {"batch_id": batch_id, "status": "COMPLETE", "files": files}
