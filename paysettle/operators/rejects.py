"""Rejected statement records in their original text, for staff to repair and load again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysettle.functions.text import split_lines
from paysettle.operators.ingest import header_rejections
from paysettle.operators.layouts import decode


def rejected_lines(headers: DataFrame, quarantine: DataFrame) -> DataFrame:
    """(path, line_no, reason) of every line with a rejected header or detail; the header's reason wins."""
    rejected = (header_rejections(headers).select("path", "line_no", "reason", F.lit(0).alias("rank"))
                .union(quarantine.select("path", "line_no", "reason", F.lit(1))).filter("reason is not null"))
    return rejected.groupBy("path", "line_no").agg(F.min_by("reason", "rank").alias("reason"))


def original_records(files: DataFrame, rejected: DataFrame, charset: Column) -> DataFrame:
    """The whole text of rejected lines, and their bytes as they stand in the file.

    A file's rejected line numbers travel to the file, which is split once more where it is
    read, so no accepted line moves.  Content read as ISO-8859-1 has one character per byte.
    """
    by_file = rejected.groupBy("path").agg(F.collect_list(F.struct("line_no", "reason")).alias("_rejected"))
    lines = split_lines(F.decode("content", "ISO-8859-1"))
    found = (files.select("path", "source", "file_name", charset.alias("_charset"), lines.alias("_lines"))
             .join(by_file, "path")
             .select("path", "source", "file_name", "_charset", F.explode(F.transform("_rejected", lambda r: F.struct(
                 r["line_no"].alias("line_no"), r["reason"].alias("reason"),
                 F.encode(F.element_at("_lines", r["line_no"].cast("int")), "ISO-8859-1").alias("record")))).alias("_r")))
    return found.select("path", "source", "file_name", "_r.line_no", "_r.reason",
                        decode(F.col("_r.record"), F.col("_charset")).alias("text"), "_r.record")


def write_bad_files(records: DataFrame, root: str) -> None:
    """Write the rejected records of each statement to one file, in line order and their own code page.

    The file of a statement lies in ``root``/source=<source>/file_name=<name>; a statement
    without rejected records has none.  Executors write the files side by side.
    """
    (records.repartition("source", "file_name").sortWithinPartitions("source", "file_name", "line_no")
     .select("source", "file_name", F.col("record").cast("string").alias("value"))
     .write.partitionBy("source", "file_name").text(root))
