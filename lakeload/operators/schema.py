"""Schema checks before an append: field-name collisions, per-path type
compatibility with the target, and the evolved target schema.

Schemas are small metadata, so these are plain functions over StructTypes; the
distributed part, inferring a batch's schema, is in ``sources.records``.

Accepted per leaf: equal types; a batch field holding only nulls (it takes the
target's type); bigint into double or decimal; any scalar into string. New
fields are added at any depth. Anything else rejects the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import jsonvalues as J
from lakeload.sources import records as R

LINEAGE_COLUMNS = ("_ingested_at", "_batch_id", "_manifest_key", "_source_file")

ADD, NULL_FILL, WIDEN, TO_STRING, REJECT = "add", "null_fill", "widen", "to_string", "reject"


def field_collisions(recs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., field, kind): 'case' for names equal after lower-casing but
    not before (every such name), 'lineage' for a payload field named like a
    lineage column."""
    names = R.field_values(recs, group).select(*group, "name").distinct()
    lowered = names.withColumn("_low", F.lower("name"))
    clash = lowered.groupBy(*group, "_low").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    case = lowered.join(clash, [*group, "_low"]).select(*group, F.col("name").alias("field"), F.lit("case").alias("kind"))
    lineage = names.where(F.col("name").isin(*LINEAGE_COLUMNS)).select(
        *group, F.col("name").alias("field"), F.lit("lineage").alias("kind"))
    return case.unionByName(lineage)


@dataclass(frozen=True)
class BatchField:
    """A batch's top-level field: raw VARIANT-derived type and reader type."""

    name: str
    raw: T.DataType

    @property
    def reader(self) -> T.DataType | None:
        return J.reader_type(self.raw)


def batch_fields(field_rows) -> list[BatchField]:
    out = []
    for r in field_rows:
        raw = J.variant_type(r["vt"])
        if J.reader_type(raw) is not None:
            out.append(BatchField(r["name"], raw))
    return sorted(out, key=lambda f: f.name)


def _is_null(raw: T.DataType) -> bool:
    return isinstance(raw, T.NullType)


def _leaves(raw: T.DataType, path: str):
    if isinstance(raw, T.StructType):
        for f in raw.fields:
            if J.reader_type(f.dataType) is not None:
                yield from _leaves(f.dataType, f"{path}.{f.name}")
    elif isinstance(raw, T.ArrayType) and not isinstance(raw.elementType, T.NullType):
        yield from _leaves(raw.elementType, path + "[]")
    else:
        yield path, raw


def _scalar_verdict(raw: T.DataType, table: T.DataType) -> str | None:
    batch = J.reader_type(raw)
    if batch == table:
        return None
    if _is_null(raw):
        return NULL_FILL
    if isinstance(batch, T.LongType) and isinstance(table, (T.DoubleType, T.DecimalType)):
        return WIDEN
    if isinstance(table, T.StringType) and not isinstance(batch, (T.StructType, T.ArrayType)):
        return TO_STRING
    return REJECT


def compare(raw: T.DataType, table: T.DataType | None, path: str):
    """Yield (path, table_type, batch_type, verdict) rows for one field."""
    if table is None:
        for p, leaf in _leaves(raw, path):
            yield p, None, J.reader_type(leaf).simpleString(), ADD
        return
    if _is_null(raw):
        if J.reader_type(raw) != table:
            yield path, table.simpleString(), J.reader_type(raw).simpleString(), NULL_FILL
        return
    if isinstance(raw, T.StructType) and isinstance(table, T.StructType):
        tfields = {f.name: f.dataType for f in table.fields}
        for f in raw.fields:
            if J.reader_type(f.dataType) is not None:
                yield from compare(f.dataType, tfields.get(f.name), f"{path}.{f.name}")
        return
    if isinstance(raw, T.ArrayType) and isinstance(table, T.ArrayType):
        if isinstance(raw.elementType, T.NullType):
            return
        yield from compare(raw.elementType, table.elementType, path + "[]")
        return
    verdict = _scalar_verdict(raw, table)
    if verdict is not None:
        yield path, table.simpleString(), J.reader_type(raw).simpleString(), verdict


def compatibility(fields: list[BatchField], table: T.StructType | None) -> list[tuple]:
    """(path, table_type, batch_type, verdict) for every differing batch path."""
    tfields = {f.name: f.dataType for f in table.fields} if table is not None else {}
    out = []
    for f in fields:
        out.extend(compare(f.raw, tfields.get(f.name), f.name))
    return out


def field_differences(fields: DataFrame, table: T.StructType) -> DataFrame:
    """``fields`` (name, vt, ...) with a row for each path that differs from the table's: path, table_type,
    batch_type and verdict. Each distinct field type is compared once, however many batches have it."""
    kinds = fields.select("name", "vt").distinct().collect()
    rows = [(r["name"], r["vt"], *found) for r in kinds for found in compatibility(batch_fields([r]), table)]
    found = fields.sparkSession.createDataFrame(
        rows, "name string, vt string, path string, table_type string, batch_type string, verdict string")
    return fields.join(found, ["name", "vt"])


def _merge(raw: T.DataType, table: T.DataType | None) -> T.DataType:
    if table is None:
        return J.reader_type(raw)
    if isinstance(raw, T.StructType) and isinstance(table, T.StructType):
        known = {f.name for f in table.fields}
        raws = {f.name: f.dataType for f in raw.fields}
        kept = [T.StructField(f.name, _merge(raws[f.name], f.dataType) if f.name in raws else f.dataType, True)
                for f in table.fields]
        added = [T.StructField(f.name, J.reader_type(f.dataType), True) for f in sorted(raw.fields, key=lambda f: f.name)
                 if f.name not in known and J.reader_type(f.dataType) is not None]
        return T.StructType(kept + added)
    if isinstance(raw, T.ArrayType) and isinstance(table, T.ArrayType):
        if isinstance(raw.elementType, T.NullType):
            return table
        return T.ArrayType(_merge(raw.elementType, table.elementType), True)
    return table


def evolve(table: T.StructType | None, fields: list[BatchField], has_corrupt: bool) -> T.StructType:
    """The target's payload schema after appending a compatible batch: its own
    columns in order, new top-level columns after them in name order, new
    struct fields at the end of their structs."""
    batch = {f.name: f.raw for f in fields}
    if has_corrupt:
        batch[R.CORRUPT] = T.StringType()
    if table is None:
        return T.StructType([T.StructField(n, J.reader_type(batch[n]), True) for n in sorted(batch)])
    known = {f.name for f in table.fields}
    kept = [T.StructField(f.name, _merge(batch[f.name], f.dataType) if f.name in batch else f.dataType, True)
            for f in table.fields]
    added = [T.StructField(n, J.reader_type(batch[n]), True) for n in sorted(batch) if n not in known]
    return T.StructType(kept + added)


def payload_schema(table_schema: T.StructType) -> T.StructType:
    """A target's columns without the lineage columns."""
    return T.StructType([f for f in table_schema.fields if f.name not in LINEAGE_COLUMNS])


def has_ambiguous_names(dt: T.DataType) -> bool:
    """Whether a struct at any depth holds names that are equal when case is ignored; tables cannot store those."""
    if isinstance(dt, T.ArrayType):
        return has_ambiguous_names(dt.elementType)
    if not isinstance(dt, T.StructType):
        return False
    return len({f.name.lower() for f in dt.fields}) < len(dt.fields) or any(has_ambiguous_names(f.dataType) for f in dt.fields)
