"""Token counts of the documents in flat token files.

Such a file is nothing but token ids in a row, with an end-of-document id behind each
document and no index.  Blocks of a file are searched independently; a prefix scan over
one short row per block then tells every block where it lies in its file, how many
documents ended before it and where the last one did, which joins the documents that
cross a block's edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysettle.sources.store import RunStore


def cut_files(files: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Blocks (file, block, ids) of whole files (path, content), as a binary file listing gives them.

    ``block_bytes`` is a multiple of an id's width.
    """
    last = F.floor((F.greatest(F.length("content"), F.lit(1)) - 1) / block_bytes)
    return (files.select(F.col("path").alias("file"), "content", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("block"))
            .select("file", "block", F.expr(f"substring(content, block * {block_bytes} + 1, {block_bytes})").alias("ids")))


def _find_ends(separator: int, width: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [np.frombuffer(ids.as_buffer() or b"", dtype=f"<u{width}") for ids in batch.column("ids")]
            yield pa.record_batch(
                [batch.column("file"), batch.column("block"), pa.array([len(ids) for ids in blocks], pa.int64()),
                 pa.array([np.flatnonzero(ids == separator) for ids in blocks], pa.list_(pa.int64()))],
                names=["file", "block", "length", "ends"])
    return find


def count_document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Start and length of every document in token files given as blocks (file, block, ids).

    ``block`` numbers the blocks of a file in order, ``ids`` holds little-endian unsigned
    ids of ``width`` bytes; a null or empty block holds none.  Returns file, ``document``
    (its number in the file, from 0), ``start`` (ids before it, separators included),
    ``n_tokens`` (without the separator) and ``ended``, which is false for ids behind the
    last separator of a file.  Other columns are ignored.
    """
    kind = blocks.schema["file"].dataType.simpleString()
    found = RunStore.fresh(blocks.sparkSession, "tokens").write("ends", blocks.select(
        "file", F.col("block").cast("long"), "ids").mapInArrow(
        _find_ends(separator, width), f"file {kind}, block long, length long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.select("file", "block", "length", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    placed = (sizes.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
              .withColumn("documents", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("last", F.col("offset") + F.col("last")))
    scanned = placed.withColumn("open", F.coalesce(F.last("last", ignorenulls=True).over(before) + 1, F.lit(0)))
    ended = (found.select("file", "block", "ends")
             .join(scanned.select("file", "block", "offset", "documents", "open"), ["file", "block"])
             .select("file", "documents", "offset", "open", "ends", F.posexplode("ends").alias("i", "end"))
             .withColumn("start", F.when(F.col("i") == 0, F.col("open"))
                         .otherwise(F.col("offset") + F.try_element_at("ends", F.col("i")) + 1))
             .select("file", (F.col("documents") + F.col("i")).alias("document"), "start",
                     (F.col("offset") + F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended")))
    tails = (scanned.groupBy("file").agg(
                F.sum("n").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"),
                F.sum("length").alias("all"))
             .select("file", "document", "start", (F.col("all") - F.col("start")).alias("n_tokens"),
                     F.lit(False).alias("ended")).filter("n_tokens > 0"))
    return ended.union(tails)
