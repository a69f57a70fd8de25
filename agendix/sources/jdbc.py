"""Columnar snapshots of the operational database, read in parallel over key ranges.

Each table is read with Spark's JDBC source split into ``partitions`` range queries on its
numeric key (bounds from the table's own minimum and maximum key, read with one small query),
so the copy runs on all executors; rows are written as Parquet under a new snapshot version.
Needs the database's JDBC driver on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendix.operators.shape import conform
from agendix.schemas import BASE_TABLES, TABLES
from agendix.sources.output import write_tables

KEYS = {"usuarios": "id", "servicios": "id", "productos": "id", "citas": "id", "factura": "idFact",
        "detallefactura": "idDetalle", "alertas_inventario": "id"}


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel read of one table split into ``partitions`` ranges of ``key``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=max(1, partitions), properties=props)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].fields)
    return conform(df, ddl)


def snapshot_from_database(spark: SparkSession, url: str, out: str, partitions: int = 64,
                           tables: list[str] | None = None,
                           properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Copy the base tables into one Parquet snapshot set (committed together)."""
    frames = {t: scan_jdbc(spark, url, t, KEYS[t], partitions, properties) for t in (tables or BASE_TABLES)}
    return write_tables(spark, out, frames)
