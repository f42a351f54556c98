"""Parse landing objects into JSON records, infer their schema, and type them.

A record is one JSON object. Read by lines, every non-blank line (LF or CR LF
ends) is a record source: an object gives one record, an array of objects one
per element, anything else one corrupt record holding the line without its line
end. Read whole (multiline), the file's text is one value with the same rules,
except that each element of an array gives a record, one without fields if it is
no object. Of a field that an object repeats, the last value counts. Blank lines
and empty files give nothing.

Everything runs JVM-side on VARIANT values; the one Python helper counts
concatenated JSON values for the layout check.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import jsonvalues as J

CORRUPT = "_corrupt_record"


def _text(content: Column) -> Column:
    return F.decode(content, "UTF-8")


def _sources(objs: DataFrame, carry: list[str], whole: Column) -> DataFrame:
    """Record sources of objects read whole or by lines, in one pass over their content."""
    text = _text(F.col("content"))
    parts = objs.select(*carry, whole.alias("_whole"), F.posexplode(
        F.when(whole, F.array(text)).otherwise(F.split(text, "\n"))).alias("_no", "_part"))
    return parts.select(
        *carry, "_whole", F.when(~F.col("_whole"), F.col("_no")).cast("bigint").alias("line_no"),
        F.when(F.col("_whole"), F.col("_part")).otherwise(F.regexp_replace("_part", "\r$", "")).alias("line"),
    ).where(F.col("line").rlike(r"\S"))


def records(objs: DataFrame, multiline: bool | str, carry: list[str] | None = None) -> DataFrame:
    """One row per record of the objects in ``objs`` (which must hold ``content``).

    ``multiline`` is a bool for all objects or the name of a boolean column.
    Output: the ``carry`` columns (default: key), then line_no (NULL when read
    whole), elem_no (position inside a one-line array, else 0), v (the record's
    VARIANT object, NULL when corrupt) and corrupt_text (raw text when corrupt).
    """
    carry = list(carry or ["key"])
    whole = F.lit(multiline) if isinstance(multiline, bool) else F.coalesce(F.col(multiline), F.lit(False))
    return classify(_sources(objs, carry, whole), carry)


def text_line_sources(lines: DataFrame, carry: list[str]) -> DataFrame:
    """Record sources from a line-per-row frame (``line`` plus ``carry``), as
    Spark's text reader gives them: blank lines dropped, a trailing CR removed."""
    return (
        lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
        .where(F.col("line").rlike(r"\S"))
        .select(*carry, F.lit(False).alias("_whole"), F.lit(None).cast("bigint").alias("line_no"), "line")
    )


def classify(sources: DataFrame, carry: list[str]) -> DataFrame:
    """Turn record sources (carry, _whole, line_no, line) into records: an object
    gives one, an array one per element (read by lines, only if all are objects),
    anything else one corrupt record."""
    line, v, first = F.col("line"), F.col("_v"), F.regexp_extract(F.col("line"), r"^[ \t\r\n]*(.)", 1)
    parsed = J.with_value(sources, "_v", line)
    items = (
        F.when(v.isNotNull() & (first == "{"), F.array(v))
        .when(v.isNotNull() & (first == "[") & (F.col("_whole") | J.is_array_of_objects(v)), J.as_array(v))
    )
    parsed = parsed.withColumn("_items", items)
    exploded = parsed.select(
        *carry, "line_no", "line", F.col("_items").isNull().alias("_bad"),
        F.posexplode(F.coalesce(F.col("_items"), F.array(F.lit(None).cast("variant")))).alias("elem_no", "v"),
    )
    return exploded.select(
        *carry, "line_no", F.col("elem_no").cast("int").alias("elem_no"), "v",
        F.when(F.col("_bad"), F.col("line")).alias("corrupt_text"),
    )


def record_counts(recs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., rows, corrupt_rows) over records."""
    return recs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("corrupt_text")).alias("corrupt_rows"),
    )


def field_values(recs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., name, value) for every top-level field of every parsed record."""
    return recs.where(F.col("v").isNotNull()).select(
        *group, F.explode(J.as_object(F.col("v"))).alias("name", "value")
    )


def batch_schema(field_rows, has_corrupt: bool) -> T.StructType:
    """The StructType a batch is read under: reader types of its fields, sorted
    by name, plus _corrupt_record when some record is corrupt."""
    fields = J.field_types(field_rows)
    if has_corrupt:
        fields[CORRUPT] = T.StringType()
    return T.StructType([T.StructField(n, fields[n], True) for n in sorted(fields)])


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ddl(dt: T.DataType) -> str:
    """Type text for try_variant_get, with every field name quoted."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{quote(f.name)}:{ddl(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{ddl(dt.elementType)}>"
    return dt.simpleString()


def typed_payload(recs: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Records typed under ``schema``: its columns in order, then ``keep``.

    Parsed records are cast from their VARIANT by field name (case-sensitive);
    corrupt ones carry only _corrupt_record. Columns come out of one struct by
    position, so names that differ only in case stay apart."""
    if not schema.fields:
        return recs.select(*keep)
    base = F.coalesce(F.col("v"), F.parse_json(F.lit("{}")))
    typed = F.try_variant_get(base, "$", ddl(schema))
    if CORRUPT in schema.names:
        # bind the struct once: withField reads it again for every other field
        typed = F.transform(F.array(typed), lambda t: t.withField(CORRUPT, F.col("corrupt_text")))[0]
    return recs.withColumn("_typed", typed).select("_typed.*", *keep)


def _count_values(text: str | None) -> int:
    """How many JSON values follow one another from the start of the text."""
    if text is None:
        return 0
    decoder = json.JSONDecoder()
    pos, n, end = 0, 0, len(text)
    while True:
        while pos < end and text[pos] in " \t\r\n":
            pos += 1
        if pos >= end:
            return n
        try:
            _, pos = decoder.raw_decode(text, pos)
        except ValueError:
            return n
        n += 1


@F.pandas_udf(T.IntegerType())
def leading_json_values(texts: pd.Series) -> pd.Series:
    """Number of JSON values at the start of each text, one after another."""
    return texts.map(_count_values).astype("int32")


def stats(recs: DataFrame, group: list[str]) -> DataFrame:
    """One pass over records giving, per group, a row with name NULL holding
    (n = records, bad = corrupt records) and one row per top-level field name
    with (n = records carrying it, vt = merged VARIANT schema of its values).

    Each record contributes a marker row plus one row per field to a single
    aggregation, so content is read and parsed once for counts and schema."""
    marker = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("variant").alias("value")))
    obj = F.coalesce(J.as_object(F.col("v")), F.create_map().cast("map<string,variant>"))
    fields = F.transform(F.map_entries(obj), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    rows = recs.select(*group, F.col("corrupt_text").isNotNull().alias("_bad"),
                       F.explode(F.concat(marker, fields)).alias("_it"))
    return rows.groupBy(*group, F.col("_it.name").alias("name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_bad") & F.col("_it.name").isNull()).alias("bad"),
        J.joined_type(F.col("_it.value")).alias("vt"),
    )


def collect_stats(stat_rows, group_col: str, known: dict | None = None) -> dict:
    """{group: {"rows", "corrupt", "fields": [name and vt of each]}} from stats(), added to what is ``known`` from other files."""
    out = {} if known is None else known
    for r in stat_rows:
        g = out.setdefault(r[group_col], {"rows": 0, "corrupt": 0, "fields": []})
        if r["name"] is None:
            g["rows"] += int(r["n"])
            g["corrupt"] += int(r["bad"])
            continue
        same = next((f for f in g["fields"] if f["name"] == r["name"]), None) if known is not None else None
        if same is None:
            g["fields"].append({"name": r["name"], "vt": r["vt"]})
        else:
            same["vt"] = J.joined_texts(same["vt"], r["vt"])
    return out
