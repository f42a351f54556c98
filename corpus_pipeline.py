"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next stage. All but the last return
documents, so a stage can be left out or run alone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeload.lineage import checkpoint_dir
from lakeload.llm import near_copies, packing, personal_data, quality_ratio


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_ratio.keep_good(docs, trusted)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in place of the data."""
    return personal_data.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of each document its place in a training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results are stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
