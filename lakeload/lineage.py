"""The shared checkpoint folder, and cutting lineage of small frames.

Loads write their tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``. When it is unset in local mode (a single machine,
as in tests), a fresh temporary folder is set for the session; on a cluster an
unset folder is an error, since a machine-local path would not be shared.

Verification facts (parsed manifests, their entries, sizes) are metadata,
about one row per file, reused by several later steps. Materialising them with
``checkpoint()`` keeps later plans small and survives the loss of executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder the cluster shares")


def cut_lineage(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
