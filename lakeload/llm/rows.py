"""Running a plain Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE = 200  # rows turned into Python objects at a time


def map_slices(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Any number of output rows for each slice of up to SLICE input rows.

    ``start()`` runs once in each task; what it returns is called with a list
    of values for each column and gives tuples in the order of ``schema``.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    out = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                rows = list(each(*(c.to_pylist() for c in batch.slice(first, SLICE).columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return df.mapInArrow(run, kind)


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As ``map_slices``, but the function gets the values of one row at a time."""

    def start_slices():
        each = start()
        return lambda *columns: (made for row in zip(*columns) for made in each(*row))

    return map_slices(df, start_slices, schema)
