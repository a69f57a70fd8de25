"""Streaming jobs equal their batch twins however the feed is cut, across a restart and a redelivery."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from agendix.operators.changes import dedupe_feed
from agendix.plans import changes
from agendix.schemas import TABLES
from agendix.sources.tables import Tables
from agendix.streaming import change_logs, stock_alerts

PARTS = 3


def land(spark, root, table, folder, parts):
    """Write the given seq-range parts of ``table`` as new files in ``folder``."""
    df = spark.read.schema(TABLES[table]).parquet(os.path.join(root, f"{table}.parquet"))
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo + PARTS) // PARTS
    for p in parts:
        df.filter(F.floor((F.col("seq") - lo) / width) == p).coalesce(1).write.parquet(os.path.join(folder, f"p{p}"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stock_alert_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    landing, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, root, "cambios_productos", landing, [0])
    stock_alerts.stream_stock_alerts(spark, root, landing, out=out)
    land(spark, root, "cambios_productos", landing, [1, 2])
    # A redelivered file: rows already applied must be set aside.
    land(spark, root, "cambios_productos", os.path.join(landing, "again"), [2])
    streamed = stock_alerts.stream_stock_alerts(spark, root, landing, out=out)
    t = Tables(spark, root)
    batch = changes.derive_stock_alerts(t.alertas_inventario, dedupe_feed(t.cambios_productos))
    assert rows(streamed) == rows(batch.select(*streamed.columns))


def test_change_log_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    users, services = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, root, "cambios_usuarios", users, [0, 1])
    land(spark, root, "cambios_servicios", services, [0])
    change_logs.stream_change_logs(spark, root, users, services, out=out)
    land(spark, root, "cambios_usuarios", users, [2])
    land(spark, root, "cambios_servicios", services, [1, 2])
    land(spark, root, "cambios_usuarios", os.path.join(users, "again"), [0])
    streamed = change_logs.stream_change_logs(spark, root, users, services, out=out)
    audit = changes.audit_user_changes(spark, root, out=None)
    assert rows(streamed.filter(F.col("origen") == "auditoria").select("seq", "campo", "valor_anterior")) == \
        rows(audit.select("seq", "campo_modificado", "valor_anterior"))
    hist = changes.service_change_log(spark, root, out=None)
    assert rows(streamed.filter(F.col("origen") == "servicios").select("seq", "campo")) == rows(hist.select("seq", "tipo"))
