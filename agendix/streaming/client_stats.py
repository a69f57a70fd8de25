"""Client statistics kept current from the appointment feed read as a stream.

Each micro-batch appends the last change of every appointment it names, and the new statistics of the clients it touches. The
appointments are the given table with the latest change of each id in its place, by seq, so a change that arrives late changes nothing
newer. Neither table is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.operators.changes import last_changes
from agendix.operators.graph import kept
from agendix.operators.shape import conform
from agendix.plans.changes import REFRESH_COLUMNS, affected_clients
from agendix.plans.reports import compute_client_stats
from agendix.schemas import TABLES
from agendix.sources.tables import Tables
from agendix.streaming.common import read_batches, run_available, source, stream_folder, write_batch

VISIT = ["usuario_id", "servicio_id", "estado", "fecha_hora"]
CHANGES = "id BIGINT, seq BIGINT, borrada BOOLEAN, usuario_id BIGINT, servicio_id BIGINT, estado STRING, fecha_hora TIMESTAMP_NTZ"
STATS = REFRESH_COLUMNS.removesuffix(", actualizado BOOLEAN")


def latest(changes: DataFrame) -> DataFrame:
    """The newest change of each appointment."""
    return changes.groupBy("id").agg(F.max_by(F.struct("borrada", *VISIT), "seq").alias("now")).select("id", "now.*")


def stream_client_stats(spark: SparkSession, root: str, landing: str, out: str | None = None,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Statistics of all clients once the landing folder is read; ``actualizado`` tells whether a change named the client."""
    folder = stream_folder(spark, root, out, "client_stats")
    t = Tables(spark, root)
    feed = source(spark, landing, TABLES["cambios_citas"], max_files_per_trigger).dropDuplicates(["seq"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = kept(batch)
        changed = last_changes(batch).select(F.col("__key").alias("id"), F.col("__seq").alias("seq"), (F.col("__last.op") == "DELETE").alias("borrada"),
                                             *[F.col(f"__last.after.{c}").alias(c) for c in VISIT])
        write_batch(conform(changed, CHANGES), f"{folder}/cambios", batch_id)
        changes = read_batches(spark, f"{folder}/cambios", CHANGES).filter(F.col("lote") <= batch_id)
        # Whoever had one of the changed appointments before, if a change named them earlier, has other statistics now.
        ids = changed.select("id")
        before = latest(changes.filter(F.col("lote") < batch_id).join(ids, "id", "left_semi"))
        given = t.citas.select("id", "usuario_id").join(ids, "id", "left_semi").join(before, "id", "left_anti")
        known = read_batches(spark, f"{folder}/estadisticas", STATS).filter(F.col("lote") < batch_id).select("cliente_id")
        holders = before.select("usuario_id").unionByName(given.select("usuario_id")).select(F.col("usuario_id").alias("cliente_id")).join(known, "cliente_id", "left_semi")
        clients = kept(affected_clients(batch).unionByName(holders).distinct())
        theirs = clients.select(F.col("cliente_id").alias("usuario_id"))
        unchanged = t.citas.select("id", *VISIT).join(theirs, "usuario_id", "left_semi").join(changes.select("id"), "id", "left_anti")
        visits = unchanged.select(*VISIT).unionByName(latest(changes).filter("not borrada").select(*VISIT).join(theirs, "usuario_id", "left_semi").select(*VISIT))
        stats = clients.join(compute_client_stats(visits, t.servicios), "cliente_id", "left")
        # A client left without appointments counts one, as in the batch refresh.
        empty = {"total_citas": F.lit(1), "citas_completadas": F.lit(0), "citas_canceladas": F.lit(0), "gasto_total": F.lit(0)}
        write_batch(conform(stats.withColumns({c: F.coalesce(c, value) for c, value in empty.items()}), STATS), f"{folder}/estadisticas", batch_id)

    run_available(feed.writeStream.foreachBatch(each), f"{folder}/checkpoint")
    written = read_batches(spark, f"{folder}/estadisticas", STATS)
    values = [c for c in written.columns if c not in ("cliente_id", "lote")]
    fresh = written.groupBy("cliente_id").agg(F.max_by(F.struct(*values), "lote").alias("now")).select("cliente_id", "now.*", F.lit(True).alias("actualizado"))
    given = compute_client_stats(t.citas.select(*VISIT), t.servicios).join(fresh, "cliente_id", "left_anti").withColumn("actualizado", F.lit(False))
    return conform(given, REFRESH_COLUMNS).unionByName(conform(fresh, REFRESH_COLUMNS))
