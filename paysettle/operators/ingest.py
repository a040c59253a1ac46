"""Cash statement ingest: fixed-width files to payment files and customer payments.

Each landed file is one row until it is split into lines, so decoding, splitting and
classifying run in the scan stage.  Only narrow rows move after that: header lines
(few) and cut detail fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysettle.functions.money import as_timestamp
from paysettle.functions.sequences import LINE_BLOCK, carry_forward, number_rows
from paysettle.functions.text import char_at, cp866_lines, field, fixed_text, parse_amount, parse_integer, path_name

CASH_ROOT = "file:/landing/cash/"
# Names in the landing tree that are never statements: the loader's pipe and copies
# already handled.
PIPE_NAME = "payments.fifo"
HANDLED_SUFFIX = ".proc"


@dataclass(frozen=True)
class Source:
    """A statement source: its folder, layout, header digit and ledger account."""
    source: str
    layout: str
    digit: str | None
    gl_code: str


# The statement sources that have a layout.  The three center sources share one
# fixed-width layout and differ in the header digit and ledger account.
STATEMENT_SOURCES = (
    Source("center/bank_1", "center", "1", "2012010"),
    Source("center/bank_3", "center", "3", "2012050"),
    Source("center/bank_4", "center", "4", "2012020"),
    Source("east/east_1", "east", None, "2062010"),
)

# Field positions (1-based, inclusive) of the two layouts.
CENTER = {"line_num": (3, 5), "custcode": (28, 47), "phone_number": (54, 60), "amount": (62, 71)}
EAST = {"line_num": (3, 5), "custcode": (37, 46), "phone_number": (48, 73), "amount": (91, 97)}

# Length limits of the payment tables.
MAX_FILE_NAME = 15
MAX_CUSTCODE = 24
MAX_PHONE = 7


def sources_frame(spark: SparkSession, sources=STATEMENT_SOURCES) -> DataFrame:
    return spark.createDataFrame([(s.source, s.layout, s.digit, s.gl_code) for s in sources],
                                 "source string, layout string, digit string, gl_code string")


def discover_statement_files(landed: DataFrame, sources: DataFrame | None = None,
                             root: str = CASH_ROOT) -> DataFrame:
    """Statement files under ``root`` with the layout their folder picks.

    Handled copies (``*.proc``) and the loader pipe are left out; a file whose folder
    has no layout is kept with ``skipped`` true.  Content travels along for the reader.
    """
    sources = sources if sources is not None else sources_frame(landed.sparkSession)
    rest = F.substring(F.col("path"), F.lit(len(root) + 1), F.length("path"))
    files = (landed.filter(F.col("path").startswith(root))
             .withColumn("file_name", path_name(F.col("path")))
             .withColumn("source", F.regexp_extract(rest, r"^(.*)/[^/]*$", 1))
             .filter(~F.col("file_name").endswith(HANDLED_SUFFIX) & (F.col("file_name") != PIPE_NAME)))
    # The layout table is configuration: a few rows.
    return (files.join(F.broadcast(sources), "source", "left")
            .withColumn("skipped", F.col("layout").isNull()))


DISCOVER_STATEMENT_FILES_SQL = """
SELECT path,
       regexp_extract(substr(path, 20), '^(.*)/[^/]*$', 1) AS source,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CASE regexp_extract(substr(path, 20), '^(.*)/[^/]*$', 1)
            WHEN 'center/bank_1' THEN 'center' WHEN 'center/bank_3' THEN 'center'
            WHEN 'center/bank_4' THEN 'center' WHEN 'east/east_1' THEN 'east' END AS layout,
       CASE regexp_extract(substr(path, 20), '^(.*)/[^/]*$', 1)
            WHEN 'center/bank_1' THEN '1' WHEN 'center/bank_3' THEN '3'
            WHEN 'center/bank_4' THEN '4' END AS digit,
       CASE regexp_extract(substr(path, 20), '^(.*)/[^/]*$', 1)
            WHEN 'center/bank_1' THEN '2012010' WHEN 'center/bank_3' THEN '2012050'
            WHEN 'center/bank_4' THEN '2012020' WHEN 'east/east_1' THEN '2062010' END AS gl_code,
       regexp_extract(substr(path, 20), '^(.*)/[^/]*$', 1)
            NOT IN ('center/bank_1', 'center/bank_3', 'center/bank_4', 'east/east_1') AS skipped
FROM landed_files
WHERE starts_with(path, 'file:/landing/cash/')
  AND NOT ends_with(regexp_extract(path, '([^/]*)$', 1), '.proc')
  AND regexp_extract(path, '([^/]*)$', 1) <> 'payments.fifo'
"""


def read_statement_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of every statement file that has a layout, decoded from code page 866.

    Blank lines stay as empty text; the empty piece after a final line end is no line.
    The split and the explode run where the file was read.
    """
    return (files.filter(~F.col("skipped"))
            .select("path", "source", "layout", "digit", "gl_code", "modification_time",
                    F.posexplode(cp866_lines(F.col("content"))).alias("_pos", "text"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("bigint"))
            .drop("_pos"))


def classify_statement_records(lines: DataFrame) -> DataFrame:
    """Tag lines as header and/or detail by the characters at fixed positions.

    Center header: 7 is 'U' and 11 is the source's digit.  Center detail: 1 is '|', 51
    is not '0', 62 is blank and 7 is not blank.  East header: 55 and 56 are '3'.  East
    detail: 7 is ':' and 8 is blank.  The two tests are independent.
    """
    t = F.col("text")
    center = F.col("layout") == "center"
    east = F.col("layout") == "east"
    is_header = ((center & (char_at(t, 7) == "U") & (char_at(t, 11) == F.col("digit")))
                 | (east & (char_at(t, 55) == "3") & (char_at(t, 56) == "3")))
    is_detail = ((center & (char_at(t, 1) == "|") & (char_at(t, 51) != "0") & (char_at(t, 62) == " ")
                  & (char_at(t, 7) != " "))
                 | (east & (char_at(t, 7) == ":") & (char_at(t, 8) == " ")))
    return (lines.withColumn("is_header", F.coalesce(is_header, F.lit(False)))
            .withColumn("is_detail", F.coalesce(is_detail, F.lit(False))))


def extract_file_headers(lines: DataFrame, as_of: str) -> DataFrame:
    """One payment-file row per header line, named after its file, status ``00``."""
    return (lines.filter(F.col("is_header"))
            .select("path", "line_no", path_name(F.col("path")).alias("file_name"),
                    as_timestamp(as_of).alias("entdate"), "gl_code",
                    F.lit("00").alias("file_status"), "source", "modification_time"))


def _cut(layout: dict, east: bool):
    """The text of each field of a detail line."""
    t = F.col("text")
    if east:
        start = layout["phone_number"][0]
        phone = F.when(char_at(t, start) != " ", F.substring_index(field(t, *layout["phone_number"]), " ", 1))
    else:
        phone = fixed_text(field(t, *layout["phone_number"]))
    return {"line_num": field(t, *layout["line_num"]),
            "custcode": fixed_text(field(t, *layout["custcode"])),
            "phone_number": phone,
            "amount": field(t, *layout["amount"])}


def _parse(rows: DataFrame) -> DataFrame:
    """``rows`` with line number and amount as numbers; ``error`` names the first that is none.

    Cutting, parsing and judging are projections of their own, so every field is cut and
    parsed once.
    """
    parsed = rows.withColumns({"_line_num": parse_integer(F.col("line_num")), "_amount": parse_amount(F.col("amount"))})
    error = (F.when((F.trim("line_num") != "") & F.col("_line_num").isNull(), F.lit("line_num"))
             .when((F.trim("amount") != "") & F.col("_amount").isNull(), F.lit("amount")))
    return (parsed.withColumn("error", error)
            .withColumns({"line_num": F.col("_line_num"), "amount": F.col("_amount")}).drop("_line_num", "_amount"))


def extract_payments_center(lines: DataFrame) -> DataFrame:
    """Line number, customer code, phone and amount of center detail lines."""
    rows = lines.filter((F.col("layout") == "center") & F.col("is_detail"))
    return _parse(rows.select("path", "line_no", *[c.alias(n) for n, c in _cut(CENTER, east=False).items()]))


def extract_payments_east(lines: DataFrame) -> DataFrame:
    """The same fields from east detail lines; the phone ends at the first blank."""
    rows = lines.filter((F.col("layout") == "east") & F.col("is_detail"))
    return _parse(rows.select("path", "line_no", *[c.alias(n) for n, c in _cut(EAST, east=True).items()]))


def statement_records(lines: DataFrame) -> DataFrame:
    """One narrow row per classified line: flags and, for details, the cut fields.

    The raw text is dropped here, so later stages move only flags and fields.
    """
    center = F.col("layout") == "center"
    c = _cut(CENTER, east=False)
    e = _cut(EAST, east=True)
    cut = [F.when(F.col("is_detail"), F.when(center, c[n]).otherwise(e[n])).alias(n) for n in c]
    return _parse(lines.select("path", "line_no", "source", "gl_code", "modification_time", "is_header", "is_detail",
                               *cut))


def assign_file_ids(headers: DataFrame, existing: DataFrame | None = None,
                    order: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Number headers after the highest stored file id, in ``order`` (a unique key)."""
    base = existing.agg(F.max("file_id")) if existing is not None else None
    return number_rows(headers, list(order), "file_id", start=1, base=base)


def link_payments_to_files(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Each detail takes the id of the nearest header at or above it in its file, else 0.

    Header ids are carried down the lines of a file in blocks, so neither many headers nor a
    very long file gathers in one task.
    """
    heads = headers.select("path", "line_no", F.col("file_id").cast("bigint").alias("file_id"))
    lines = (payments.drop("file_id").withColumn("_is_payment", F.lit(True))
             .unionByName(heads, allowMissingColumns=True).withColumn("_lines", F.floor(F.col("line_no") / LINE_BLOCK)))
    return (carry_forward(lines, ["path"], "line_no", "_lines", ["file_id"]).filter("_is_payment")
            .withColumn("file_id", F.coalesce("file_id", F.lit(0)).cast("bigint")).drop("_is_payment", "_lines"))


def header_rejections(headers: DataFrame) -> DataFrame:
    """Headers the payment-file table refuses: a file name over 15 characters."""
    return headers.withColumn("reason", F.when(F.length("file_name") > MAX_FILE_NAME, F.lit("length")))


def quarantine_bad_payments(linked: DataFrame, headers: DataFrame) -> DataFrame:
    """The first broken rule of every detail, NULL for accepted rows.

    Rules in order: conversion, not_null, length, foreign_key (no header or a rejected
    one), primary_key (an earlier line of the same file id and line number passed all
    the rules before).  The key check ranks rows of one (file_id, line_num) that passed the
    earlier rules; other rows, which may share file id 0, are spread out.
    """
    good_heads = header_rejections(headers).filter(F.col("reason").isNull()).select("file_id") \
        .withColumn("_head_ok", F.lit(True))
    pre = (F.when(F.col("error").isNotNull(), F.lit("conversion"))
           .when(F.col("line_num").isNull() | F.col("amount").isNull(), F.lit("not_null"))
           .when((F.length("custcode") > MAX_CUSTCODE) | (F.length("phone_number") > MAX_PHONE), F.lit("length"))
           .when((F.col("file_id") == 0) | F.col("_head_ok").isNull(), F.lit("foreign_key")))
    checked = linked.join(good_heads, "file_id", "left").withColumn("_pre", pre)
    apart = F.when(F.col("_pre").isNotNull(), F.xxhash64("path", "line_no"))
    rank = F.row_number().over(Window.partitionBy("file_id", "line_num", apart).orderBy("line_no"))
    return (checked.withColumn("_rank", F.when(F.col("_pre").isNull(), rank))
            .withColumn("reason", F.when(F.col("_pre").isNotNull(), F.col("_pre"))
                        .when(F.col("_rank") > 1, F.lit("primary_key")))
            .drop("_pre", "_rank", "_head_ok"))


def load_summary(files: DataFrame, lines: DataFrame, headers: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per statement file: loaded, bad and discarded lines and the load outcome.

    ``warning`` (bad lines present) still counts as success; ``skipped`` (no layout) and
    ``failed`` (unreadable content) do not.  Line counts are partial aggregates per file.
    """
    discarded = (lines.filter(~F.col("is_header") & ~F.col("is_detail")).groupBy("path")
                 .agg(F.count(F.lit(1)).alias("_discarded")))
    heads = (header_rejections(headers).groupBy("path")
             .agg(F.count_if(F.col("reason").isNull()).alias("_h_ok"),
                  F.count_if(F.col("reason").isNotNull()).alias("_h_bad")))
    details = (quarantined.groupBy("path")
               .agg(F.count_if(F.col("reason").isNull()).alias("_d_ok"),
                    F.count_if(F.col("reason").isNotNull()).alias("_d_bad")))
    z = F.lit(0).cast("bigint")
    s = (files.select("path", "skipped", F.col("content").isNull().alias("_unreadable"))
         .join(discarded, "path", "left").join(heads, "path", "left").join(details, "path", "left"))
    loaded = F.coalesce(F.col("_h_ok"), z) + F.coalesce(F.col("_d_ok"), z)
    bad = F.coalesce(F.col("_h_bad"), z) + F.coalesce(F.col("_d_bad"), z)
    skipped = F.col("skipped")
    outcome = (F.when(skipped, "skipped").when(F.col("_unreadable"), "failed")
               .when(bad > 0, "warning").otherwise("ok"))
    return s.select("path",
                    F.when(skipped, z).otherwise(loaded).cast("bigint").alias("loaded"),
                    F.when(skipped, z).otherwise(bad).cast("bigint").alias("bad"),
                    F.when(skipped, z).otherwise(F.coalesce(F.col("_discarded"), z)).cast("bigint").alias("discarded"),
                    outcome.alias("outcome"),
                    (~outcome.isin("skipped", "failed")).alias("success"))


__all__ = ["discover_statement_files", "read_statement_lines", "classify_statement_records",
           "extract_file_headers", "extract_payments_center", "extract_payments_east", "statement_records",
           "assign_file_ids", "link_payments_to_files", "quarantine_bad_payments", "load_summary"]
