"""Output shaping: select and cast columns to a declared schema, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """'a BIGINT, b STRUCT<x: INT, y: STRING>' -> [('a', 'BIGINT'), ('b', 'STRUCT<...>')]."""
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    pairs = []
    for part in out:
        name, typ = part.split(None, 1)
        pairs.append((name, typ))
    return pairs


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto the columns of ``ddl`` (in that order), casting each to its type."""
    cols = []
    for name, typ in parse_columns(ddl):
        target = T._parse_datatype_string(typ) if "<" in typ else typ
        cols.append(F.col(name).cast(target).alias(name))
    return df.select(*cols)


def scalar(df: DataFrame, default=None):
    """The single value of a one-row, one-column aggregate (a bounded driver read)."""
    row = df.first()
    value = row[0] if row is not None else None
    return default if value is None else value


def max_key(df: DataFrame, key: str) -> int:
    """Current maximum of an id column (0 for an empty table); new ids are placed above it."""
    return int(scalar(df.agg(F.max(key)), 0))
