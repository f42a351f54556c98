"""The landing area: stored objects, prefix listings and listing fingerprints.

Objects are rows ``(key, size_bytes, last_modified, content)``. They come either
from a table that mirrors the store (one row per object) or from files under a
root URI read with Spark's ``binaryFile`` source. Content is only read when an
operator uses it: Parquet and ``binaryFile`` both prune the column otherwise.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions import keys as K
from lakeload.lineage import cut_lineage

OBJECT_COLUMNS = ("key", "size_bytes", "last_modified", "content")
# Files whose content is read at once. Their names go to every task or, for stored files, to the
# reader: at most 300 MB with the names of a batch and its manifest each, as stores allow keys of 1,024 bytes.
GROUP_FILES = 100_000
GLOB_CHARS = re.compile(r"([\\{}\[\]*?])")


def glob_escape(key: str) -> str:
    """Escape Hadoop glob characters so a key is read as the one file it names."""
    return GLOB_CHARS.sub(r"\\\1", key)


@dataclass(frozen=True)
class Landing:
    """A landing area: its objects and the root URI their keys are relative to."""

    objects: DataFrame
    root: str
    splittable: bool = False

    @classmethod
    def from_table(cls, objects: DataFrame, root: str) -> Landing:
        """Objects held in a table with columns key, size_bytes, last_modified, content."""
        return cls(objects.select(*OBJECT_COLUMNS), root)

    @classmethod
    def from_files(cls, spark: SparkSession, root: str) -> Landing:
        """Objects stored as files under ``root``, keys relative to it.

        ``binaryFile`` returns no row for an empty file; those files are added
        back from the scan's own file index with length 0 (and no upload
        time), so listings and fingerprints still count them. Names starting
        with '_' or '.' stay invisible, as in every Spark file source.
        """
        root_path = urlparse(root).path.rstrip("/")
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
        )

        def key_of(path):
            return F.regexp_replace(path, "^.*?" + re.escape(root_path) + "/", "")

        objects = files.select(
            key_of(F.col("path")).alias("key"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("last_modified"),
            F.col("content"),
        )
        indexed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(
            key_of(F.try_url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))).alias("key"))
        empty = indexed.join(objects.select("key"), "key", "left_anti").select(
            "key", F.lit(0).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("timestamp").alias("last_modified"), F.lit(b"").cast("binary").alias("content"))
        return cls(objects.unionByName(empty), root, splittable=True)

    def groups(self, files: DataFrame, n_files: int | None = None) -> Iterator[tuple[Landing, DataFrame]]:
        """``files`` (key, ...) in groups of about GROUP_FILES at most, each with the part of this landing area that holds it.

        A group is a range of keys, which reaches the scan of the objects: a table that is stored in the order of
        its keys is read about once, however many groups there are. Work on one group should be done before the next is asked for."""
        n = files.count() if n_files is None else n_files
        if n <= GROUP_FILES:
            yield self, files
            return
        parts = -(-2 * n // GROUP_FILES)
        ranged = cut_lineage(files.repartitionByRange(parts, "key").withColumn("_group", F.spark_partition_id()))
        bounds = ranged.groupBy("_group").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("_group").collect()
        for group in bounds:
            objects = self.objects if self.splittable else self.objects.where(F.col("key").between(group["low"], group["high"]))
            yield replace(self, objects=objects), ranged.where(F.col("_group") == group["_group"]).drop("_group")

    def facts(self, keys: DataFrame, columns: list[Column]) -> DataFrame:
        """key and ``columns``, computed from the content of the objects named in ``keys`` right after it is read."""
        wanted = keys.select("key").distinct()
        found = []
        for landing, part in self.groups(wanted):
            read = landing.with_content(part).select("key", *columns)
            found.append(read if part is wanted else cut_lineage(read))
        return reduce(DataFrame.union, found)

    def metadata_of(self, keys: DataFrame) -> DataFrame:
        """(key, size_bytes, last_modified) of the stored objects named in
        ``keys``. A counted, bounded key set is broadcast so the object scan is
        filtered in place instead of shuffling every object's metadata."""
        wanted = keys.select("key").where(F.col("key").isNotNull()).distinct()
        if wanted.count() <= GROUP_FILES:
            return self.metadata().join(F.broadcast(wanted), "key", "left_semi")
        return self.metadata().join(wanted, "key", "left_semi")

    def with_content(self, files: DataFrame, n_files: int | None = None) -> DataFrame:
        """``files`` (..., key) with each object's content.

        The names are sent to the scan of the objects, or to the reader of stored files, so that content is read in
        place and never shuffled. More than GROUP_FILES files are read as several groups; jobs over so many
        had better go through ``groups`` themselves, so that only one group's names are held at a time."""
        return reduce(DataFrame.unionByName, [
            (landing._read_files(part, "binaryFile") if self.splittable else landing.objects).select("key", "content").join(F.broadcast(part), "key")
            for landing, part in self.groups(files, n_files)])

    def _read_files(self, keys: DataFrame, fmt: str) -> DataFrame:
        """Read exactly the stored files named in ``keys`` with ``fmt``; adds ``key``."""
        names = [r[0] for r in keys.select("key").distinct().collect()]
        spark = keys.sparkSession
        base = self.root.rstrip("/") + "/"
        root_path = urlparse(self.root).path.rstrip("/")
        if fmt == "binaryFile":
            schema = "path string, modificationTime timestamp, length bigint, content binary"
            if not names:
                return spark.createDataFrame([], schema).withColumn("key", F.lit(None).cast("string"))
            df = spark.read.format("binaryFile").load([base + glob_escape(k) for k in names])
            path = F.col("path")
        else:
            if not names:
                return spark.createDataFrame([], "value string").withColumn("key", F.lit(None).cast("string"))
            df = spark.read.text([base + glob_escape(k) for k in names])
            path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return df.withColumn("key", F.regexp_replace(path, "^.*?" + re.escape(root_path) + "/", ""))

    def records(self, files: DataFrame, multiline: bool | str, carry: list[str],
                n_files: int | None = None) -> DataFrame:
        """Records of the listed ``files`` (carry columns, key among them).

        Stored files read by lines go through Spark's text reader, which splits
        a large file across tasks; otherwise each object's content is parsed
        from its row."""
        from lakeload.sources import records as R

        if self.splittable and multiline is False:
            lines = reduce(DataFrame.unionByName, [self._text_lines(part, carry) for _, part in self.groups(files, n_files)])
            return R.classify(R.text_line_sources(lines, carry), carry)
        return R.records(self.with_content(files, n_files), multiline, carry=carry)

    def _text_lines(self, files: DataFrame, carry: list[str]) -> DataFrame:
        lines = self._read_files(files, "text").select("key", F.col("value").alias("line"))
        return lines.join(F.broadcast(files.select(*carry)), "key").select(*carry, "line")

    def metadata(self) -> DataFrame:
        """Objects without their content."""
        return self.objects.select("key", "size_bytes", "last_modified")

    def listing(self, prefix: str) -> DataFrame:
        """JSON objects a prefix load would pick up, empty ones included.

        Columns key, size_bytes, last_modified; the prefix filter reaches the scan.
        """
        return self.metadata().where(K.under_prefix(F.col("key"), prefix) & K.is_listable(F.col("key")))

    def listings(self, prefixes: list[str]) -> DataFrame:
        """Listings of several prefixes at once: (prefix, key, size_bytes, last_modified).

        One scan; a key under two prefixes appears once for each."""
        meta = self.metadata()
        any_prefix = F.lit(False)
        tags = []
        for p in prefixes:
            cond = K.under_prefix(F.col("key"), p)
            any_prefix = any_prefix | cond
            tags.append(F.when(cond, F.lit(p)))
        return (
            meta.where(any_prefix & K.is_listable(F.col("key")))
            .withColumn("prefix", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
            .select("prefix", "key", "size_bytes", "last_modified")
        )


def with_rank(df: DataFrame, order_col: str, name: str = "pos", group_col: str | None = None) -> DataFrame:
    """Add the 0-based rank of ``order_col`` (within ``group_col`` if given).

    The rows are range-partitioned on the group and order columns; each range
    partition numbers its own rows and adds the count of the partitions before
    it, so no single task sees the whole input.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [group_col, order_col] if group_col else [order_col]
    # written once: another pass over the rows could draw other range boundaries
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    key_cols = ["_part"] + ([group_col] if group_col else [])
    counts = ranged.groupBy(*key_cols).count().collect()
    offsets: dict[tuple, int] = {}
    running: dict = {}
    for r in sorted(counts, key=lambda r: r["_part"]):
        g = r[group_col] if group_col else None
        offsets[(r["_part"], g)] = running.get(g, 0)
        running[g] = running.get(g, 0) + r["count"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    offset_rows = [(p, g, o) for (p, g), o in offsets.items()]
    gtype = dict(df.dtypes)[group_col] if group_col else "string"
    offset_df = spark.createDataFrame(offset_rows, f"_part int, _grp {gtype}, _offset bigint")
    w = Window.partitionBy(*key_cols).orderBy(order_col)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    join_cond = [numbered["_part"] == offset_df["_part"]]
    if group_col:
        join_cond.append(numbered[group_col] == offset_df["_grp"])
    return (
        numbered.join(F.broadcast(offset_df), join_cond, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
        .drop("_part", "_rn", "_offset", "_grp")
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted (prefix, key) rows through one SHA-256 per prefix."""
    current = None
    digest = None
    count = 0
    out_prefix, out_fp, out_n = [], [], []

    def flush():
        if current is not None:
            out_prefix.append(current)
            out_fp.append(digest.hexdigest()[:16])
            out_n.append(count)

    for batch in batches:
        prefixes = batch.column("prefix").to_pylist()
        keys = batch.column("key").to_pylist()
        for p, k in zip(prefixes, keys):
            if p != current:
                flush()
                current, digest, count = p, hashlib.sha256(), 0
            else:
                digest.update(b"\n")
            digest.update(k.encode("utf-8"))
            count += 1
    flush()
    yield pa.RecordBatch.from_arrays(
        [pa.array(out_prefix, pa.string()), pa.array(out_fp, pa.string()), pa.array(out_n, pa.int64())],
        names=["prefix", "fingerprint", "n_files"],
    )


def fingerprints(listings: DataFrame) -> DataFrame:
    """(prefix, fingerprint, n_files) of (prefix, key) listings.

    The fingerprint is the first 16 hex digits of SHA-256 over the keys sorted
    in code point order and joined by '\\n'. SHA-256 is sequential, so each
    prefix's keys are streamed in order through one hash inside one task, with
    memory bounded by an Arrow batch rather than by the listing.
    """
    n = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        listings.select("prefix", "key")
        .repartition(n, "prefix")
        .sortWithinPartitions("prefix", "key")
        .mapInArrow(_fingerprint_batches, "prefix string, fingerprint string, n_files bigint")
    )


def prefix_batch_id(prefix: Column, fingerprint: Column) -> Column:
    """Batch id of a prefix load: 'prefix:' + prefix as given + ':' + fingerprint."""
    return F.concat(F.lit("prefix:"), prefix, F.lit(":"), fingerprint)


# The listing of prefix 'landing/h' stated in DuckDB SQL, for cross-checking:
# string prefix, JSON suffix in any case, no hidden segment, empty files kept,
# ranked in code point order.
LANDING_LIST_SQL = r"""
SELECT key, size_bytes, CAST(row_number() OVER (ORDER BY key) - 1 AS BIGINT) AS pos
FROM landing_objects
WHERE starts_with(key, 'landing/h') AND lower(key) LIKE '%.json' AND NOT regexp_matches(key, '(^|/)[_.]')
"""
