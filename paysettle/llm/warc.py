"""WARC archives in which equal payloads are stored once.

Pages with the same large payload become one response record and revisit records that
refer to it.  Only short headers meet by payload digest; the payloads stay where they are
until the archives are written.  Reading gives the records back, and revisits get the
size and digest of the response they refer to.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 32 << 20  # about; an archive is read as a whole
VERSION = "WARC/1.1"
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, html) with ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of the pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, all but those with
    the largest page_id refer to it; ``refers_to`` is null for the others.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headed = (pages.withColumn("payload", F.coalesce("html", F.lit("")))
              .withColumn("payload_bytes", F.octet_length(payload).cast("long"))
              .withColumn("payload_digest", F.sha1(payload)))
    shared = (headed.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
              .groupBy("payload_digest").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n"))
              .filter("_n > 1").select("payload_digest", "_last"))
    return (headed.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("_last"), F.col("_last"))).drop("_last"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _record(date: Column) -> Column:
    """A record as text, without the blank lines that end it; null headers are left out."""
    revisit = F.col("refers_to").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    address = F.regexp_replace(F.trim("url"), r"[\x00-\x20\x7f]+", "%20")
    headers = [
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        header("WARC-Date", date),
        header("WARC-Target-URI", F.when(address != "", address)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.lit(VERSION), F.concat_ws("", *headers), F.lit(END_OF_RECORD),
                    F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into gzipped WARC files in ``path``.

    A null html is an empty payload, a null or empty url leaves its header out.
    """
    size = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)) + 500)).first()[0] or 1
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = resolve_revisits(pages.select("page_id", "url", "html")).select(_record(date).alias("value"))
    # The text writer puts its separator behind each row, which is what ends a record.
    (records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / size))).text(path))


HEADER_ID = re.compile(r"<urn:page:(-?\d+)>")
SCHEMA = ("page_id long, record_type string, refers_to long, url string, digest string, "
          "payload_bytes long, payload_digest string, payload string")


def _parse(archive: bytes) -> Iterator[tuple]:
    position = 0
    while position < len(archive):
        end = archive.index(b"\r\n\r\n", position)
        version, *lines = archive[position:end].decode().split("\r\n")
        if version != VERSION:
            raise ValueError(f"no WARC record at byte {position}")
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        position = start + int(headers["Content-Length"])
        payload = archive[start:position]
        position += len(END_OF_RECORD)
        page, refers_to = (HEADER_ID.fullmatch(headers.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (page and int(page[1]), headers["WARC-Type"], refers_to and int(refers_to[1]),
               headers.get("WARC-Target-URI"), headers["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload),
               hashlib.sha1(payload).hexdigest(), payload.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``; size and digest are taken from the payload itself."""
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    types = [pa.string() if column.endswith("string") else pa.int64() for column in SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = list(_parse(gzip.decompress(content.as_py())))
                for i in range(0, len(rows), 1000):
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows[i:i + 1000]), types)],
                                          names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, SCHEMA)


def describe_records(records: DataFrame) -> DataFrame:
    """One row per record; a revisit has the size and digest of the response it refers to."""
    originals = (records.filter("record_type = 'response' and payload_bytes > 0")
                 .groupBy("payload_digest").agg(F.max("payload_bytes").alias("_bytes"))
                 .withColumnRenamed("payload_digest", "digest"))
    revisits = records.filter("record_type = 'revisit'").drop("payload", "payload_bytes", "payload_digest")
    resolved = revisits.join(originals, "digest", "left").select(
        "page_id", F.col("_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
        "refers_to")
    return records.filter("record_type = 'response'").select(*resolved.columns).union(resolved)


def run_archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages of a folder of tables as deduplicated archives and read them back."""
    path = RunStore.fresh(spark, "warc").path("archives")
    write_archives(read_table(spark, root, "pages"), path)
    return describe_records(read_archives(spark, path))
