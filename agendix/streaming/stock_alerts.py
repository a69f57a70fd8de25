"""Low-stock alerts maintained continuously from the product feed read as a stream.

State per product (``applyInPandasWithState``, no timeout, since an alert can stay open for
ever): whether an alert is open, the seq that opened it, and the last applied seq. Each
micro-batch applies a product's changes in seq order; a change at or below the last applied
seq (a redelivery or a straggler) is set aside. The operator emits alert events (opened,
resolved, set aside), which micro-batches append; the alert table is the seed alerts folded with the events.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agendix.operators.shape import conform
from agendix.plans.changes import ALERT_COLUMNS, LOW_STOCK
from agendix.schemas import TABLES
from agendix.sources.tables import Tables
from agendix.streaming.common import read_batches, run_available, source, stream_folder, write_batch

EVENT_SCHEMA = ("producto_id BIGINT, kind STRING, seq BIGINT, abierta_seq BIGINT, producto_nombre STRING, "
                "cantidad_actual INT, ts TIMESTAMP_NTZ")
STATE_SCHEMA = "open BOOLEAN, open_seq BIGINT, last_seq BIGINT"


def _step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq")
    if state.exists:
        is_open, open_seq, last_seq = state.get
    else:
        is_open, open_seq, last_seq = bool(pdf["seed_open"].iloc[0]), None, -1
    events = []
    for r in pdf.itertuples(index=False):
        if last_seq is not None and r.seq <= last_seq:
            events.append((key[0], "apartada", r.seq, None, None, None, r.ts))
            continue
        last_seq = r.seq
        if r.op == "DELETE" or pd.isna(r.qty):
            continue
        if r.qty < LOW_STOCK and not is_open:
            is_open, open_seq = True, r.seq
            events.append((key[0], "abierta", r.seq, r.seq, r.nombre, int(r.qty), r.ts))
        elif r.qty >= LOW_STOCK and is_open:
            events.append((key[0], "resuelta", r.seq, open_seq, None, None, r.ts))
            is_open, open_seq = False, None
    state.update((is_open, open_seq, last_seq))
    cols = ["producto_id", "kind", "seq", "abierta_seq", "producto_nombre", "cantidad_actual", "ts"]
    out = pd.DataFrame(events, columns=cols)
    if len(out):
        yield out.astype({"producto_id": "int64", "seq": "int64", "abierta_seq": "Int64", "cantidad_actual": "Int64"})


def fold_alerts(seed: DataFrame, events: DataFrame) -> DataFrame:
    """The alert table from the seed alerts and the opened / resolved events."""
    opened = events.filter(F.col("kind") == "abierta")
    closed = events.filter(F.col("kind") == "resuelta")
    closes_new = closed.filter(F.col("abierta_seq").isNotNull()).select(
        "producto_id", "abierta_seq", F.col("ts").alias("__closed_at"))
    new = opened.join(closes_new, ["producto_id", "abierta_seq"], "left").select(
        F.lit(None).cast("bigint").alias("alerta_id"), "producto_id", "abierta_seq", "producto_nombre",
        "cantidad_actual", F.coalesce(F.col("__closed_at"), F.col("ts")).alias("fecha_alerta"),
        F.when(F.col("__closed_at").isNotNull(), "RESUELTO").otherwise("PENDIENTE").alias("estado"))
    first_close = closed.filter(F.col("abierta_seq").isNull()).groupBy("producto_id").agg(
        F.min_by("ts", "seq").alias("__closed_at"))
    old = seed.join(first_close, "producto_id", "left")
    close = (F.col("estado") == "PENDIENTE") & F.col("__closed_at").isNotNull()
    old = old.select(F.col("id").alias("alerta_id"), "producto_id", F.lit(None).cast("bigint").alias("abierta_seq"),
                     "producto_nombre", "cantidad_actual",
                     F.when(close, F.col("__closed_at")).otherwise(F.col("fecha_alerta")).alias("fecha_alerta"),
                     F.when(close, "RESUELTO").otherwise(F.col("estado")).alias("estado"))
    return conform(old.unionByName(new), ALERT_COLUMNS)


def stream_stock_alerts(spark: SparkSession, root: str, landing: str, out: str | None = None,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """The alert table once the landing folder is read."""
    base = stream_folder(spark, root, out, "stock_alerts")
    seed = Tables(spark, root).alertas_inventario
    pending = seed.filter(F.col("estado") == "PENDIENTE").select("producto_id").where(
        F.col("producto_id").isNotNull()).distinct().withColumn("seed_open", F.lit(True))
    feed = source(spark, landing, TABLES["cambios_productos"], max_files_per_trigger)
    events_in = feed.filter(F.col("op").isin("INSERT", "UPDATE", "DELETE")).select(
        "seq", "op", "ts", F.coalesce(F.col("after.id"), F.col("before.id")).alias("producto_id"),
        F.col("after.nombre").alias("nombre"), F.col("after.cantidad_disponible").alias("qty")) \
        .where(F.col("producto_id").isNotNull()) \
        .join(pending, "producto_id", "left") \
        .withColumn("seed_open", F.coalesce(F.col("seed_open"), F.lit(False)))
    events = events_in.groupBy("producto_id").applyInPandasWithState(
        _step, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    run_available(events.writeStream.outputMode("append").foreachBatch(lambda b, i: write_batch(b, f"{base}/eventos", i)), f"{base}/checkpoint")
    return fold_alerts(seed, read_batches(spark, f"{base}/eventos", EVENT_SCHEMA).drop("lote"))
