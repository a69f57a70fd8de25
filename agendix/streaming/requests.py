"""Request ingestion and hourly request counts over the request log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.operators.shape import conform
from agendix.plans.requests import INGEST_COLUMNS
from agendix.schemas import SOLICITUDES
from agendix.sources.requests import parse_requests
from agendix.streaming.common import read_batches, run_available, source, stream_folder, write_batch

HOURLY_COLUMNS = "hora TIMESTAMP_NTZ, plantilla STRING, solicitudes BIGINT, invalidas BIGINT"


def stream_request_ingest(spark: SparkSession, root: str, landing: str, out: str | None = None,
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Continuous request ingestion: valid requests appended to the request table, invalid ones to
    a quarantine; a seq seen in an earlier micro-batch (or before a restart) is dropped by the
    streaming de-duplication state. Returns both sinks' rows once the landing folder is read."""
    base = stream_folder(spark, root, out, "request_ingest")
    stream = source(spark, landing, SOLICITUDES, max_files_per_trigger).dropDuplicates(["seq"])

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = conform(parse_requests(batch), INGEST_COLUMNS)
        parsed.persist()
        write_batch(parsed.filter(F.col("valido")), f"{base}/validas", batch_id)
        write_batch(parsed.filter(~F.col("valido")), f"{base}/cuarentena", batch_id)
        parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(each), f"{base}/_checkpoint")
    rows = read_batches(spark, f"{base}/validas", INGEST_COLUMNS).unionByName(read_batches(spark, f"{base}/cuarentena", INGEST_COLUMNS))
    return conform(rows, INGEST_COLUMNS)


def stream_hourly_bookings(spark: SparkSession, root: str, landing: str, out: str | None = None,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Requests per arrival hour and route, updated as rows arrive; late rows count in their own hour.

    A stateful streaming aggregation in update mode (no watermark, so nothing is dropped for
    lateness); each micro-batch writes the groups it changed, and the latest write per group is
    the current count.
    """
    base = stream_folder(spark, root, out, "hourly_bookings")
    stream = source(spark, landing, SOLICITUDES, max_files_per_trigger).dropDuplicates(["seq"])
    classified = parse_requests(stream).select(
        F.date_trunc("hour", F.col("recibido_en")).cast("timestamp_ntz").alias("hora"), "plantilla", "valido")
    counts = classified.groupBy("hora", "plantilla").agg(
        F.count(F.lit(1)).alias("solicitudes"), F.count_if(~F.col("valido")).alias("invalidas"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(conform(batch, HOURLY_COLUMNS), f"{base}/conteos", batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(each), f"{base}/_checkpoint")
    updates = read_batches(spark, f"{base}/conteos", HOURLY_COLUMNS)
    latest = updates.groupBy("hora", "plantilla").agg(
        F.max_by(F.struct("solicitudes", "invalidas"), F.col("lote")).alias("c"))
    return conform(latest.select("hora", "plantilla", "c.*"), HOURLY_COLUMNS)
