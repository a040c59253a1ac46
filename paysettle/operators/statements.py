"""Statement files after loading: duplicate detection and file status.

A file sent twice has the same total and line count as an earlier one.  Instead of
re-aggregating all files for each new one, one aggregate gives every fingerprint and
one grouped minimum finds its first file; a group of many copies is reduced on the
map side and its one-row result is joined back (adaptive execution splits a hot key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import MONEY

FILE_STATUSES = {"00": "Just loaded", "01": "Checked", "02": "Processed", "10": "Duplicate file"}


def status_description(status):
    expr = None
    for code, text in FILE_STATUSES.items():
        expr = (F.when(status == code, F.lit(text)) if expr is None
                else expr.when(status == code, F.lit(text)))
    return expr


def file_fingerprints(files: DataFrame, payments: DataFrame, status: str | None = "00") -> DataFrame:
    """Sum of amounts and number of payments of each file in ``status`` (None: any) with payments."""
    chosen = files if status is None else files.filter(F.col("file_status") == status)
    return (payments.join(chosen.select("file_id"), "file_id", "left_semi").groupBy("file_id")
            .agg(F.sum("amount").cast(MONEY).alias("amount_sum"), F.count(F.lit(1)).alias("line_count")))


def flag_duplicate_files(fingerprints: DataFrame) -> DataFrame:
    """A file is a duplicate when a lower file id has the same sum and count."""
    first = fingerprints.groupBy("amount_sum", "line_count").agg(F.min("file_id").alias("_first"))
    dup = F.col("_first") < F.col("file_id")
    return (fingerprints.join(first, ["amount_sum", "line_count"])
            .select("file_id", dup.alias("duplicate"), F.when(dup, F.col("_first")).alias("duplicate_of")))


def advance_file_status(files: DataFrame, flags: DataFrame, payments: DataFrame) -> DataFrame:
    """One step of the status machine per file.

    ``00`` with a fingerprint becomes ``10`` (duplicate) or ``01``; ``00`` without one
    stays.  ``01`` becomes ``02`` once it has payments and all are processed.
    """
    progress = payments.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_and(F.coalesce(F.col("processed") == "X", F.lit(False))).alias("_done"))
    j = (files.join(flags.select("file_id", "duplicate", "duplicate_of"), "file_id", "left")
         .join(progress, "file_id", "left"))
    status = F.col("file_status")
    flagged = F.col("duplicate").isNotNull()
    new = (F.when((status == "00") & flagged & F.col("duplicate"), F.lit("10"))
           .when((status == "00") & flagged, F.lit("01"))
           .when((status == "01") & (F.coalesce(F.col("_n"), F.lit(0)) > 0) & F.col("_done"), F.lit("02"))
           .otherwise(status))
    return (j.withColumn("file_status", new)
            .withColumn("description", status_description(F.col("file_status")))
            .drop("_n", "_done", "duplicate"))
