"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("int"))


def norm_ticker(col: str | Column) -> Column:
    """Ticker as the vendor means it: surrounding white space dropped, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(" \t\n\v\f\r")))


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
