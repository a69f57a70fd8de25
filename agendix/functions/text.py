"""Text keys.

The source database compares text without regard to case or trailing spaces; such
comparisons are made here on ``lower(rtrim(x))``. Enumerated labels stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(c: Column | str) -> Column:
    """Case- and trailing-space-insensitive comparison key: lower(rtrim(x))."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def digits_only(c: Column | str) -> Column:
    """The string with every character that is not 0-9 removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")


def text_or_empty(c: Column | str) -> Column:
    """NULL written as ''."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
