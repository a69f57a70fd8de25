"""Date and time helpers for wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(c: Column | str) -> Column:
    """English weekday name, Monday…Sunday."""
    return F.date_format(_c(c), "EEEE")


def date_text(c: Column | str, pattern: str) -> Column:
    """Format a date or timestamp with a Spark datetime pattern, e.g. dd/MM/yyyy or HH:mm."""
    return F.date_format(_c(c), pattern)


def midnights_between(start: Column | str, end: Column | str) -> Column:
    """Number of midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss'."""
    return F.to_timestamp_ntz(F.lit(value))
