"""The user audit trail and the service change log produced continuously from their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.operators.shape import conform
from agendix.plans.changes import AUDIT_COLUMNS, SERVICE_LOG_COLUMNS, derive_audit, derive_service_log
from agendix.schemas import TABLES
from agendix.streaming.common import read_batches, run_available, source, stream_folder, write_batch

LOG_COLUMNS = ("origen STRING, seq BIGINT, campo STRING, entidad_id BIGINT, valor_anterior STRING, "
               "valor_nuevo STRING, fecha TIMESTAMP_NTZ, motivo STRING")


def stream_change_logs(spark: SparkSession, root: str, users_landing: str, services_landing: str,
                       out: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stateless per change: each feed is de-duplicated on seq across micro-batches and its derived
    rows appended per batch. Returns the union of both logs in one shape."""
    base = stream_folder(spark, root, out, "change_logs")
    users = source(spark, users_landing, TABLES["cambios_usuarios"], max_files_per_trigger).dropDuplicates(["seq"])
    services = source(spark, services_landing, TABLES["cambios_servicios"], max_files_per_trigger) \
        .dropDuplicates(["seq"])
    run_available(users.writeStream.foreachBatch(
        lambda b, i: write_batch(derive_audit(b), f"{base}/auditoria", i)), f"{base}/_checkpoint_auditoria")
    run_available(services.writeStream.foreachBatch(
        lambda b, i: write_batch(derive_service_log(b), f"{base}/historial", i)), f"{base}/_checkpoint_historial")
    audit = read_batches(spark, f"{base}/auditoria", AUDIT_COLUMNS)
    history = read_batches(spark, f"{base}/historial", SERVICE_LOG_COLUMNS)
    a = audit.select(F.lit("auditoria").alias("origen"), "seq", F.col("campo_modificado").alias("campo"),
                     F.col("usuario_id").alias("entidad_id"), "valor_anterior", "valor_nuevo",
                     F.col("fecha_modificacion").alias("fecha"), F.col("accion").alias("motivo"))
    h = history.select(F.lit("servicios").alias("origen"), "seq", F.col("tipo").alias("campo"),
                       F.col("servicio_id").alias("entidad_id"),
                       F.col("precio_anterior").cast("string").alias("valor_anterior"),
                       F.col("precio_nuevo").cast("string").alias("valor_nuevo"),
                       F.col("fecha_cambio").alias("fecha"), "motivo")
    return conform(a.unionByName(h), LOG_COLUMNS)
