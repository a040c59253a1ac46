"""Exact money arithmetic.

Major units are ``decimal(18,2)``; card files carry minor units as ``bigint``.  No
amount ever passes through a double.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def to_minor(major: Column) -> Column:
    """Major units to minor units, rounded half up to a whole number."""
    return F.round(major.cast("decimal(20,2)") * 100, 0).cast("bigint")


def to_major(minor: Column) -> Column:
    """Minor units to major units with two decimals."""
    return (minor.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def as_timestamp(as_of: str | datetime) -> Column:
    """The run time as a timestamp without zone."""
    value = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def as_day(as_of: str | datetime | date) -> Column:
    """The run day as a date."""
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(as_of, date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(as_of).cast("timestamp_ntz"))


def as_day_start(as_of: str | datetime) -> Column:
    """The run day at 00:00:00, as a timestamp without zone."""
    return as_day(as_of).cast("timestamp_ntz")
