"""Results as plain Parquet folders in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_base(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_base(spark)}/{name}-{uuid.uuid4().hex}"


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Writes each table to ``<folder>/<name>.parquet``, which must be new, and returns them read back.

    Such a folder can serve as input of any job. A run that stops half-way leaves a folder that nobody has been told of.
    """
    for name, table in tables.items():
        table.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{folder}/{name}.parquet")
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}.parquet").select(*table.columns) for name, table in tables.items()}


def publish(spark: SparkSession, out: str | None, job: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Writes the tables of a job to the new folder ``out``, by default one of its own under the checkpoint folder."""
    return write_tables(spark, out or new_folder(spark, job), tables, partition_by)
