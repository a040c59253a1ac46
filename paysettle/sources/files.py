"""Landed files in and bank files out.

Files land as a binary file listing: one row per file with ``path``,
``modification_time``, ``length`` and ``content``.  The same rows come from the
``binaryFile`` source over a landing folder or from a stored snapshot table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder``, recursively, as landed-file rows."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                    "length", "content"))


def stream_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``folder`` as a stream, oldest modification time first.

    The file source's checkpoint records every path it has handed out, so a path is
    never delivered twice, even after a restart or a change of its content.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length", "content")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text_files(lines: DataFrame, out_root: str, name_col: str = "fbname",
                     line_col: str = "line_no", text_col: str = "text",
                     folder_col: str = "folder", targets: DataFrame | None = None) -> list[tuple[str, str]]:
    """Write one text file per name, lines in ``line_col`` order, under ``out_root``.

    Each file goes to ``out_root`` + its folder + '/' + its name.  Lines are shuffled by
    name and sorted within the partition, so one task writes each file; only the final
    rename of each file runs on the driver.  ``targets`` is a small (name, folder) frame
    of the files expected, when one is at hand; otherwise it is taken from the lines.
    Returns the (name, path) pairs written.
    """
    # One row per file written: bounded by the number of request files in the run.
    source = targets if targets is not None else lines
    targets = source.select(name_col, folder_col).distinct().collect()
    if not targets:
        return []
    staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (lines.repartition(name_col).sortWithinPartitions(name_col, line_col)
     .select(name_col, text_col).write.partitionBy(name_col).text(staging))
    spark = lines.sparkSession
    written = []
    fs, staging_path = _hadoop_fs(spark, staging)
    for row in targets:
        name, folder = row[name_col], row[folder_col]
        part_dir = staging_path.suffix(f"/{name_col}={name}")
        parts = [s.getPath() for s in fs.listStatus(part_dir) if s.getPath().getName().startswith("part-")]
        dest = f"{out_root.rstrip('/')}/{folder.strip('/')}/{name}"
        _, dest_path = _hadoop_fs(spark, dest)
        fs.mkdirs(dest_path.getParent())
        if fs.exists(dest_path):
            raise FileExistsError(dest)
        fs.rename(parts[0], dest_path)
        written.append((name, dest))
    fs.delete(staging_path, True)
    return written
