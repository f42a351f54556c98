"""Each operator of this package, applied to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    byte_bpe, near_copies, packing, page_text, personal_data, quality_ratio, quality_zip, resharding, url_filter,
    vector_graph,
)

#: Sites and sections with a known verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 8
#: Documents whose score is at least this are taken to be good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to block or allow every page, by its URL."""
    pages = _table(spark, folder, "pages")
    model = url_filter.train(url_filter.label_by_words(pages))
    return url_filter.judge(pages, model, URL_RULES)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_bpe.token_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return page_text.extract(_table(spark, folder, "pages"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in SHARDS stored shards of near equal bytes, each source's documents as far as possible in one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    stored = resharding.balance(documents, F.col("source"), SHARDS)
    return stored.select(
        "doc_id", resharding.size_of(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_graph.find_copies(_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, score and verdict of every document; those labelled good are the trusted ones."""
    trusted = _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_ratio.judge(_table(spark, folder, "documents"), trusted)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.classes(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good, learnt from four fifths of the labelled ones; the others are held out for tests."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scores = quality_zip.score(documents, quality_zip.train(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
