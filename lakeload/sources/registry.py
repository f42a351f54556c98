"""The dataset registry: which prefix feeds which target, in which mode.

The registry is configuration, a row for each dataset, so it is read to the
driver and turned into literal prefix conditions. Those
conditions push down to the object scan as ``StartsWith`` filters instead of
joining every object against the registry.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions import keys as K

TABLE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*")


def valid_table_name(name: str | None) -> bool:
    """Three dot-separated parts, each [A-Za-z_][A-Za-z0-9_]*, ASCII only."""
    return name is not None and TABLE_NAME.fullmatch(name) is not None and name.isascii()


@dataclass(frozen=True)
class Dataset:
    dataset: str
    prefix: str
    target_table: str | None
    load_mode: str
    multiline: bool
    manifest_prefix: str | None = None
    owner_team: str | None = None
    active: bool = True


class Registry:
    """Registered datasets, ordered by name."""

    def __init__(self, datasets: list[Dataset]):
        self.datasets = sorted(datasets, key=lambda d: d.dataset)

    @classmethod
    def from_df(cls, df: DataFrame) -> Registry:
        rows = df.collect()  # configuration: one row for each dataset that someone set up
        return cls([
            Dataset(
                dataset=r["dataset"], prefix=r["prefix"], target_table=r["target_table"],
                load_mode=r["load_mode"], multiline=bool(r["multiline"]),
                manifest_prefix=r["manifest_prefix"], owner_team=r["owner_team"], active=bool(r["active"]),
            )
            for r in rows
        ])

    def get(self, name: str) -> Dataset:
        for d in self.datasets:
            if d.dataset == name:
                return d
        raise KeyError(name)

    def dataset_of_manifest(self, manifest_key: Column) -> Column:
        """Dataset whose manifest_prefix the key starts with (longest wins), else NULL."""
        longest_first = sorted(self.manifest_datasets_any(), key=lambda d: -len(d.manifest_prefix))
        return F.coalesce(*[F.when(manifest_key.startswith(d.manifest_prefix), F.lit(d.dataset)) for d in longest_first],
                          F.lit(None).cast("string"))

    def manifest_datasets_any(self) -> list[Dataset]:
        return [d for d in self.datasets if d.manifest_prefix]

    def dataset_of_object(self, key: Column) -> Column:
        """Dataset whose data prefix the key starts with (longest wins), else NULL."""
        longest_first = sorted(self.datasets, key=lambda d: -len(K.normalise_prefix(d.prefix)))
        return F.coalesce(*[F.when(K.under_prefix(key, d.prefix), F.lit(d.dataset)) for d in longest_first], F.lit(None).cast("string"))

    def multiline_of(self, dataset: Column) -> Column:
        return F.coalesce(*[F.when(dataset == d.dataset, F.lit(d.multiline)) for d in self.datasets], F.lit(None).cast("boolean"))

    def target_of(self, dataset: Column) -> Column:
        return F.coalesce(*[F.when(dataset == d.dataset, F.lit(d.target_table)) for d in self.datasets], F.lit(None).cast("string"))

    def listed_objects(self, objects: DataFrame, datasets: list[Dataset] | None = None) -> DataFrame:
        """(dataset, multiline, key, size_bytes, last_modified[, content]) for each
        dataset's prefix listing; an object under two prefixes appears twice."""
        datasets = self.datasets if datasets is None else datasets
        if not datasets:
            return objects.limit(0).select(F.lit(None).cast("string").alias("dataset"), F.lit(None).cast("boolean").alias("multiline"), *objects.columns)
        key = F.col("key")
        tags = [F.when(K.under_prefix(key, d.prefix), F.struct(F.lit(d.dataset).alias("dataset"), F.lit(d.multiline).alias("multiline")))
                for d in datasets]
        # joined in pairs, as a chain of a thousand conditions nests too deep
        any_prefix = [K.under_prefix(key, d.prefix) for d in datasets]
        while len(any_prefix) > 1:
            any_prefix = [a | b for a, b in zip(any_prefix[::2], any_prefix[1::2])] + any_prefix[len(any_prefix) // 2 * 2 :]
        return (
            objects.where(any_prefix[0] & K.is_listable(key))
            .withColumn("_ds", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
            .select(F.col("_ds.dataset").alias("dataset"), F.col("_ds.multiline").alias("multiline"), *objects.columns)
        )


# The target-name check stated in DuckDB SQL, for cross-checking.
TARGET_NAME_SQL = r"""
SELECT dataset, target_table,
       coalesce(regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*'), false) AS valid,
       CASE WHEN regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*')
            THEN split_part(target_table, '.', 1) END AS catalog,
       CASE WHEN regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*')
            THEN split_part(target_table, '.', 2) END AS namespace,
       CASE WHEN regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*')
            THEN split_part(target_table, '.', 3) END AS name
FROM datasets
"""
