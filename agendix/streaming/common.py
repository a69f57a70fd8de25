"""Shared streaming plumbing: sources, run-to-completion, and rows kept per micro-batch.

Micro-batches append their rows to plain Parquet folders. What a batch writes depends only on the batch, so one that runs again after a
failure appends equal rows, and readers that reduce by key see no difference.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agendix.sources.output import shared_base


def stream_folder(spark: SparkSession, root: str, out: str | None, name: str) -> str:
    """Where a stream keeps its rows and its checkpoint between runs: under ``out``, or by input under the session's checkpoint folder."""
    return f"{out or f'{shared_base(spark)}/streams-{crc32(root.encode()):08x}'}/{name}"


def source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet landing folder (files at any depth) read as a stream, a bounded number of files
    per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop (resumable from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.withColumn("lote", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)


def read_batches(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """All rows that batches appended to ``folder``, repeats left out, with their ``lote``; none before the first batch."""
    schema = T._parse_datatype_string(f"{columns}, lote BIGINT")
    try:
        return spark.read.schema(schema).parquet(folder).distinct()
    except AnalysisException:
        return spark.createDataFrame([], schema)
