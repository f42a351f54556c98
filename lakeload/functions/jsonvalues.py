"""JSON text as Spark VARIANT values, and JSON-reader types derived from them.

Parsing is done JVM-side with ``try_parse_json``. That function accepts text
with trailing garbage after the first value (``{"a":1} x``), so the text is put
into an array before a hash of itself, which must then have exactly these
two elements: text that closes the array itself cannot hold its own hash.

Objects may repeat a field, at any depth; the last value counts. Spark decides
this by a setting of the session, which ``with_value`` turns on.

Type inference follows Spark's JSON reader: integers become bigint, any
fraction or exponent double, mixed kinds string, objects a struct of the union
of their fields sorted by name, always-empty arrays array<string>, always-null
fields string, and fields holding only ``{}`` are dropped.
"""

from __future__ import annotations

import json
import re
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"


def parse_value(text: Column) -> Column:
    """VARIANT of text that is exactly one JSON value (white space around it
    allowed); NULL for invalid JSON, several values and empty text."""
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    # bind the parsed array once; the lambda variable is read several times
    whole = lambda a: (F.size(a) == 2) & (F.try_variant_get(a[1], "$", "bigint") == mark)
    return F.transform(F.array(items), lambda a: F.when(whole(a), a[0]))[0]


def with_value(df: DataFrame, name: str, text: Column) -> DataFrame:
    """``df`` with ``parse_value`` of a text column; of a field that an object repeats, the last value counts."""
    df.sparkSession.conf.set(REPEATED_FIELDS, "true")
    return df.withColumn(name, parse_value(text))


def _quotes(text: Column) -> Column:
    """The number of quotes that begin or end a string of a JSON text."""
    return F.length(F.regexp_replace(F.regexp_replace(text, r"\\.", ""), '[^"]', ""))


def parse_strict(text: Column) -> Column:
    """As ``parse_value``, but NULL as well if an object repeats a field: its value then has fewer names than the text."""
    return F.transform(F.array(parse_value(text)), lambda v: F.when(_quotes(F.to_json(v)) == _quotes(text), v))[0]


def as_object(v: Column) -> Column:
    """map<string, variant> of an object value, NULL for any other kind."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """array<variant> of an array value, NULL for any other kind."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array_of_objects(v: Column) -> Column:
    """True for an array whose elements are all objects (an empty array too)."""
    return F.coalesce(
        F.forall(as_array(v), lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))),
        F.lit(False),
    )


_KINDS = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
    "BIGINT": "integer", "VOID": "null", "DECIMAL": "fraction", "DOUBLE": "fraction", "FLOAT": "fraction",
}


def json_kind(v: Column) -> Column:
    """Kind of a JSON value: object, array, string, boolean, integer (a number
    without fraction or exponent), fraction (any other number) or null.

    One schema_of_variant call. DECIMAL(p,0) is an integer only beyond 64 bits;
    with fewer digits it comes from text such as 5.0."""
    head = F.regexp_extract(
        F.regexp_replace(F.schema_of_variant(v), r"^DECIMAL\((19|[23]\d),0\)$", "BIGINT"), r"^[A-Z]+", 0)
    kinds = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    return F.element_at(kinds, head)


def is_falsy(v: Column) -> Column:
    """Absent, null, '', numeric zero or false."""
    return F.transform(
        F.array(F.to_json(v)),
        lambda t: t.isNull() | t.isin("null", '""', "false")
        | (~t.startswith('"') & F.coalesce(F.try_variant_get(v, "$", "double") == 0, F.lit(False))),
    )[0]


# Types of numbers with a fraction or exponent: of such as 5.0 no decimals are left, and an array
# that also holds integers has the type of an integer beyond 64 bits.
_SMALL, _WHOLE, _LARGE = r"DECIMAL\((\d|1[0-8]),\d+\)", r"DECIMAL\((\d|1[0-8]),0\)", r"DECIMAL\((19|[23]\d),0\)"


def joined_type(v: Column) -> Column:
    """Aggregate: the joined ``schema_of_variant`` of all values.

    Joined with integers, 5.0 would look like an integer beyond 64 bits, at any depth. Where such numbers occur
    the result is a JSON array of types to join: that of all values, then those that hold them, with DOUBLE for each fraction."""
    own = F.schema_of_variant(v)
    mixed = own.rlike(_LARGE) & ~F.to_json(v).rlike(r"\d{19}")
    marked = F.collect_set(F.when(mixed, F.regexp_replace(own, r"DECIMAL\(\d+,\d+\)", "DOUBLE"))
                           .when(own.rlike(_WHOLE), F.regexp_replace(own, _SMALL, "DOUBLE")))
    joined = F.schema_of_variant_agg(v)
    return F.when(F.size(marked) == 0, joined).otherwise(F.to_json(F.concat(F.array(joined), F.array_sort(marked))))


_OBJECT = re.compile(r"\bOBJECT<")


@cache
def variant_type(schema_text: str | None) -> T.DataType | None:
    """The DataType of a ``schema_of_variant`` or ``joined_type`` result (OBJECT is a STRUCT)."""
    if schema_text is None:
        return None
    if schema_text.startswith("["):
        return reduce(join_types, map(variant_type, json.loads(schema_text)))
    return T.DataType.fromDDL(_OBJECT.sub("STRUCT<", schema_text))


def joined_texts(a: str, b: str) -> str:
    """One text for the joined type of two ``joined_type`` results."""
    return a if a == b else json.dumps(sorted({t for text in (a, b) for t in (json.loads(text) if text.startswith("[") else [text])}))


def reader_type(dt: T.DataType | None) -> T.DataType | None:
    """Map a variant-derived type to the type Spark's JSON reader infers.

    Returns None for a type the reader drops (a struct with no fields left)."""
    if dt is None:
        return None
    if isinstance(dt, T.StructType):
        fields = []
        for f in dt.fields:
            t = reader_type(f.dataType)
            if t is not None:
                fields.append(T.StructField(f.name, t, True))
        if not fields:
            return None
        return T.StructType(sorted(fields, key=lambda f: f.name))
    if isinstance(dt, T.ArrayType):
        if isinstance(dt.elementType, T.NullType):
            return T.ArrayType(T.StringType(), True)
        e = reader_type(dt.elementType)
        return None if e is None else T.ArrayType(e, True)
    if isinstance(dt, (T.NullType, T.VariantType, T.StringType)):
        return T.StringType()
    if isinstance(dt, T.DecimalType):
        whole = dt.scale == 0 and dt.precision > 18  # an integer beyond 64 bits, not text such as 5.0
        return T.DecimalType(min(dt.precision, 38), 0) if whole else T.DoubleType()
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dt, T.BooleanType):
        return T.BooleanType()
    return T.StringType()


def join_types(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both: structs have the fields of both, by name, and kinds that do not fit are text."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        kinds = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            kinds[f.name] = join_types(kinds[f.name], f.dataType) if f.name in kinds else f.dataType
        return T.StructType([T.StructField(name, kinds[name], True) for name in sorted(kinds)])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(join_types(a.elementType, b.elementType), True)
    numbers = [T.LongType, T.DecimalType, T.DoubleType]
    ranks = [next((n for n, kind in enumerate(numbers) if isinstance(t, kind)), None) for t in (a, b)]
    if None in ranks:
        return T.StringType()
    if ranks == [1, 1]:
        return T.DecimalType(max(a.precision, b.precision), max(a.scale, b.scale))
    return (a, b)[ranks[1] > ranks[0]]


def field_types(rows, name_col: str = "name", type_col: str = "vt") -> dict[str, T.DataType]:
    """Reader types of top-level fields from (name, schema_of_variant_agg) rows."""
    out: dict[str, T.DataType] = {}
    for r in rows:
        t = reader_type(variant_type(r[type_col]))
        if t is not None:
            out[r[name_col]] = t
    return out
