"""Statement layouts as table rows, so that a new source needs a new row and no new code.

A row names its source (``territory/source``), the charset, the ledger account, the tests
that mark header and detail lines, and the positions of the fields.  All positions count
characters from 1; a short line continues with blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysettle.functions.text import (cp866_lines, decode_cp866, fixed_text, is_bad_amount, is_bad_integer,
                                      parse_amount, parse_integer, split_lines)

# How content is decoded by charset; a file in another charset counts as unreadable.
DECODERS = {"IBM866": decode_cp866, "UTF-8": lambda content: F.make_valid_utf8(content.cast("string"))}


def decode(content: Column, charset: Column) -> Column:
    """Text of binary content; NULL for a charset without a decoder."""
    text = F.lit(None).cast("string")
    for name, decoder in DECODERS.items():
        text = F.when(charset == name, decoder(content)).otherwise(text)
    return text


def decode_lines(content: Column, charset: Column) -> Column:
    """Array of the lines of binary content; NULL for a charset without a decoder."""
    return F.when(charset == "IBM866", cp866_lines(content)).otherwise(split_lines(decode(content, charset)))


def layout_sources(layouts: DataFrame) -> DataFrame:
    """(source, gl_code, layout): what file discovery looks up by folder."""
    rest = [c for c in layouts.columns if c not in ("source", "gl_code")]
    return layouts.select("source", "gl_code", F.struct(*rest).alias("layout"))


def read_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of every discovered file that has a layout row."""
    lines = decode_lines(F.col("content"), F.col("layout.charset"))
    return (files.filter(~F.col("skipped"))
            .select("path", "source", "gl_code", "modification_time", "layout", F.posexplode(lines).alias("_pos", "text"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("bigint")).drop("_pos"))


def holds(tests: Column, text: Column) -> Column:
    """Whether every test (pos, ch, equal) is true of a line; a layout without tests marks no line."""
    def passes(test: Column) -> Column:
        found = F.substring(text, test["pos"].cast("int"), F.lit(1))
        return (F.when(found == "", " ").otherwise(found) == test["ch"]) == test["equal"]
    return F.coalesce((F.size(tests) > 0) & F.forall(tests, passes), F.lit(False))


def statement_records(lines: DataFrame) -> DataFrame:
    """One narrow row per line: whether it is a header or a detail, and a detail's fields.

    A phone field ends at its first blank where the layout says so.
    """
    text, layout = F.col("text"), F.col("layout")

    def cut(name: str) -> Column:
        start, end = layout[f"{name}_from"].cast("int"), layout[f"{name}_to"].cast("int")
        return F.substring(text, start, end - start + 1)

    first_word = F.regexp_extract(cut("phone"), "^([^ ]*)", 1)
    fields = {
        "line_num": parse_integer(cut("line_num")),
        "custcode": fixed_text(cut("custcode")),
        "phone_number": F.when(layout["phone_to_blank"], F.when(first_word != "", first_word)).otherwise(fixed_text(cut("phone"))),
        "amount": parse_amount(cut("amount")),
        "error": F.when(is_bad_integer(cut("line_num")), "line_num").when(is_bad_amount(cut("amount")), "amount")}
    tagged = lines.withColumn("is_header", holds(layout["header_when"], text)).withColumn(
        "is_detail", holds(layout["detail_when"], text))
    return tagged.select("path", "line_no", "source", "gl_code", "modification_time", "is_header", "is_detail",
                         *[F.when(F.col("is_detail"), value).alias(name) for name, value in fields.items()])
