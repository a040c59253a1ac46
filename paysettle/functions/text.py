"""Column expressions for fixed-width and delimited text.

All of them are Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The upper half of code page 866 (bytes 0x80-0xFF), taken from Python's standard codec.
# Decoding a byte string as ISO-8859-1 maps each byte to the code point of the same value;
# translating those 128 characters to their code page 866 meaning is an exact decoder.
_UPPER_BYTES = bytes(range(0x80, 0x100))
_LATIN1_UPPER = _UPPER_BYTES.decode("latin-1")
_CP866_UPPER = _UPPER_BYTES.decode("cp866")


def _from_latin1(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(F.translate(text, _LATIN1_UPPER, _CP866_UPPER))


def decode_cp866(content: Column) -> Column:
    """Binary content in code page 866 as text."""
    return _from_latin1(F.decode(content, "ISO-8859-1"))


def cp866_lines(content: Column) -> Column:
    """Array of the lines of binary content in code page 866.

    Line ends are the same bytes in both charsets, so lines are split first and only those
    with characters beyond ASCII, such as headers, are translated.
    """
    return F.transform(split_lines(F.decode(content, "ISO-8859-1")), _from_latin1)


def decode_ascii(content: Column) -> Column:
    """Binary content in ASCII as text; other bytes keep their ISO-8859-1 meaning."""
    return F.decode(content, "ISO-8859-1")


def split_lines(text: Column) -> Column:
    """Array of lines split at LF, with a CR right before the LF dropped.

    The empty piece after a final line end is not a line, so an empty text has none.
    """
    body = F.regexp_replace(text, "\r?\n\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\r?\n", -1))


def char_at(text: Column, pos: int) -> Column:
    """The character at a 1-based position; a position past the end holds a blank."""
    return F.rpad(F.substring(text, pos, 1), 1, " ")


def field(text: Column, start: int, end: int) -> Column:
    """Characters ``start..end`` (1-based, inclusive), blank-padded when the line is short."""
    return F.rpad(F.substring(text, start, end - start + 1), end - start + 1, " ")


def fixed_text(raw: Column) -> Column:
    """A fixed text field: trailing blanks removed, leading ones kept, NULL when blank."""
    trimmed = F.rtrim(raw)
    return F.when(trimmed != "", trimmed)


# A statement amount: optional minus, one to five digits, optional decimals.
AMOUNT_PATTERN = r"^-?[0-9]{1,5}(\.[0-9]{1,2})?\z"
# A whole number in base 10 that fits a long.
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


def parse_integer(raw: Column) -> Column:
    """A trimmed base-10 integer, NULL when blank or invalid."""
    value = F.trim(raw)
    return F.when(value.rlike(INTEGER_PATTERN), value.cast("bigint"))


def is_bad_integer(raw: Column) -> Column:
    """True when the trimmed text is non-blank and not a base-10 integer."""
    value = F.trim(raw)
    return (value != "") & ~value.rlike(INTEGER_PATTERN)


def parse_amount(raw: Column) -> Column:
    """A trimmed statement amount as decimal(18,2), NULL when blank or invalid."""
    value = F.trim(raw)
    return F.when(value.rlike(AMOUNT_PATTERN), value.cast("decimal(18,2)"))


def is_bad_amount(raw: Column) -> Column:
    value = F.trim(raw)
    return (value != "") & ~value.rlike(AMOUNT_PATTERN)


def join_names(last: Column, first: Column, separator: str, width: int) -> Column:
    """Last and first name joined by ``separator``, NULL parts as empty, cut to ``width``."""
    joined = F.concat(F.coalesce(last, F.lit("")), F.lit(separator), F.coalesce(first, F.lit("")))
    return F.substring(joined, 1, width)


def path_name(path: Column) -> Column:
    """The last part of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def path_folder(path: Column) -> Column:
    """Everything before the last '/' of a path."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
