"""Manifest loads as a Structured Streaming query.

Manifests are read as they arrive; each micro-batch runs the verified manifest
load for its manifests in arrival order against the target as earlier
micro-batches left it. Batch ids already present are skipped, so a restart that
replays a micro-batch loads nothing twice, and the checkpoint keeps progress.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lakeload.plans.ingest import Loader

MANIFEST_COLUMNS = ("manifest_key", "last_modified", "size_bytes", "body")


def manifest_stream(arrivals: DataFrame, loader: Loader, target: str, multiline: bool, checkpoint: str):
    """Start the stream over ``arrivals`` (streaming manifest rows) and return
    the StreamingQuery. Each micro-batch stamps its own ingestion instant."""

    def load(batch: DataFrame, epoch: int) -> None:
        loader.instant = datetime.now(timezone.utc)
        loader.load_manifests(batch, target, multiline)

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
