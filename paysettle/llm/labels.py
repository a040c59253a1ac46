"""Labelled documents, split by a checksum of their id into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def training_labels(labels: DataFrame, name: str, folds: int, fold: int, most: int | None = None) -> DataFrame:
    """(doc_id, label) of the rows to learn from, one per document; null labels and ids drop out.

    With ``most``, a share of them is drawn by a hash of the id so that about that many stay.
    """
    rows = (labels.select("doc_id", F.col(name).cast("int").alias("label")).filter(f"doc_id is not null and label in (0, 1)")
            .filter(~held_out(folds, fold)).groupBy("doc_id").agg(F.max("label").alias("label")))
    if most is None:
        return rows
    share = min(1.0, most / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
