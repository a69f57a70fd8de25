"""Typed scans of the salon tables.

Every table is read with its explicit schema, so nothing is inferred and a scan of a few
columns reads only those columns (Parquet column pruning) and pushes filters to the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agendix.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full typed scan of one table (lazy)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy bundle of the tables under one folder; ``t.citas`` is a typed scan of citas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
