"""Exactly-once output of ``foreachBatch`` jobs.

Every attempt at a micro-batch writes its tables into
``<table>/batch_id=<n>/attempt=<id>`` folders and then a row in ``_commits`` naming the
attempt.  Readers see only committed attempts.  A batch that Spark replays after a
failure keeps its id: a committed one is skipped, an uncommitted one is written again
under a new attempt, and the folders of the failed attempt are never read, so a
restart never applies a batch twice and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.sources.store import RunStore


class BatchStore(RunStore):
    """The view of a streaming store that one attempt at a micro-batch writes to."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        super().__init__(spark, root)
        self.batch_id = batch_id
        self.attempt = "a" + uuid.uuid4().hex

    def _folder(self, name: str) -> str:
        return f"{self.path(name)}/batch_id={self.batch_id}/attempt={self.attempt}"

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists") -> DataFrame:
        target = self._folder(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def commit(self) -> None:
        marker = self.spark.createDataFrame([(self.batch_id,)], "committed bigint")
        marker.write.mode("errorifexists").parquet(self._folder("_commits"))


def committed_batches(store: RunStore) -> DataFrame:
    """The committed attempt of every committed batch (one row each)."""
    if not store.exists("_commits"):
        return store.spark.createDataFrame([], "batch_id int, attempt string")
    return (store.read("_commits")
            .select(F.col("batch_id").cast("int").alias("batch_id"), F.col("attempt").cast("string"))
            .dropDuplicates(["batch_id"]))


def is_committed(store: RunStore, batch_id: int) -> bool:
    return not committed_batches(store).filter(F.col("batch_id") == batch_id).isEmpty()


def read_committed(store: RunStore, name: str, schema: str | None = None) -> DataFrame | None:
    """All rows of a table written by committed attempts, with their ``batch_id``.

    Returns an empty frame of ``schema`` (or None without one) when nothing exists.
    """
    if not store.exists(name):
        return store.spark.createDataFrame([], schema) if schema else None
    rows = store.read(name)
    if "batch_id" not in rows.columns:
        return rows
    done = committed_batches(store).select(F.col("batch_id").alias("_committed"), F.col("attempt").alias("_att"))
    # One row per batch; a shuffle by batch would put all rows of a batch in one task.
    kept = rows.join(F.broadcast(done), (rows["batch_id"].cast("int") == F.col("_committed"))
                     & (rows["attempt"].cast("string") == F.col("_att")), "left_semi")
    return kept.drop("attempt")
