"""Boundary cases of the business rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from agendix.plans import changes, reports
from agendix.schemas import ALERTAS_INVENTARIO, CITAS, DETALLEFACTURA, PRODUCTOS, SERVICIOS, TABLES

T0 = dt.datetime(2025, 7, 1, 9, 0)


def citas_rows(spark, rows):
    full = [dict(zip(CITAS.names, [None] * len(CITAS.names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in CITAS.names) for r in full], CITAS)


def servicios(spark, prices):
    return spark.createDataFrame([(i + 1, f"S{i + 1}", None, D(p), T0, None) for i, p in enumerate(prices)], SERVICIOS)


def test_spend_tiers(spark):
    users = spark.createDataFrame([(i, f"u{i}", f"c{i}", f"{i}", "x", "cliente", None, T0, None) for i in range(1, 7)],
                                  TABLES["usuarios"])
    spend = [0, "0.01", "19999.99", "20000", "50000", "100000"]
    stats = spark.createDataFrame([(i + 1, 1, 1, 0, D(str(s)), dt.date(2025, 6, 1)) for i, s in enumerate(spend)],
                                  "cliente_id long, total_citas long, citas_completadas long, citas_canceladas long, "
                                  "gasto_total decimal(12,2), ultima_cita date")
    got = dict((r.cliente_id, r.categoria_cliente) for r in reports.segment_clients(users, stats).collect())
    assert [got[i] for i in range(1, 7)] == ["Sin Compras", "Nuevo", "Nuevo", "Regular", "Frecuente", "Premium"]


def test_stock_labels(spark):
    qty = [-1, 0, 4, 5, 9, 10]
    prods = spark.createDataFrame([(i + 1, f"p{i}", None, D("1.00"), None, q, T0, None) for i, q in enumerate(qty)],
                                  PRODUCTOS)
    empty_alerts = spark.createDataFrame([], ALERTAS_INVENTARIO)
    empty_lines = spark.createDataFrame([], DETALLEFACTURA)
    got = dict((r.id, r.estado_inventario) for r in reports.product_status(prods, empty_alerts, empty_lines).collect())
    assert [got[i] for i in range(1, 7)] == ["Stock Bajo", "Agotado", "Stock Bajo", "Stock Medio", "Stock Medio",
                                             "Stock Suficiente"]


def test_occupancy_levels(spark):
    rows = [dict(id=1, servicio_id=1, fecha_hora=T0, estado="pendiente"),
            dict(id=2, servicio_id=1, fecha_hora=T0, estado="confirmada"),
            dict(id=3, servicio_id=1, fecha_hora=T0 + dt.timedelta(minutes=30), estado="pendiente"),
            dict(id=4, servicio_id=1, fecha_hora=T0, estado="cancelada")]
    c = citas_rows(spark, rows)
    s = servicios(spark, ["10"])
    slot = sorted((r.fecha_hora.minute, r.nivel_ocupacion) for r in reports.occupancy(c, s, "slot").collect())
    hour = [r.nivel_ocupacion for r in reports.occupancy(c, s, "hour").collect()]
    assert slot == [(0, "Alto"), (30, "Medio")] and hour == ["Completo"]


def test_ranks_share_and_leave_gaps(spark):
    rows = []
    n = 0
    for svc, count in [(1, 5), (2, 5), (3, 2)]:
        for _ in range(count):
            n += 1
            rows.append(dict(id=n, servicio_id=svc, fecha_hora=T0, estado="pendiente"))
    got = reports.rank_services(servicios(spark, ["1", "1", "1", "1"]), citas_rows(spark, rows),
                                spark.createDataFrame([], DETALLEFACTURA)).collect()
    assert sorted((r.id, r.ranking_popularidad) for r in got) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def feed(spark, table, rows):
    schema = TABLES[table]
    return spark.createDataFrame(rows, schema)


def user(i, nombre="Ana", correo="a@x", rol="cliente", tel=None, ced="1"):
    return (i, nombre, correo, ced, "h", rol, tel, T0, None)


def test_audit_phone_null_equals_empty_and_two_fields(spark):
    rows = [(1, "UPDATE", T0, "app", user(7, tel=None), user(7, tel="")),
            (2, "UPDATE", T0, "app", user(7), user(7, nombre="Eva", rol="admin")),
            (3, "UPDATE", T0, "app", user(7, nombre="Eva"), user(7, nombre="EVA  "))]
    got = sorted((r.seq, r.campo_modificado) for r in changes.derive_audit(feed(spark, "cambios_usuarios", rows)).collect())
    assert got == [(2, "nombre"), (2, "rol")]


def prod(i, q, nombre="P"):
    return (i, nombre, None, D("1.00"), None, q, T0, None)


def test_stock_alert_episodes(spark):
    qty = [6, 4, 2, 5, 0]
    rows = [(s + 1, "UPDATE", T0 + dt.timedelta(hours=s), "app", None, prod(9, q)) for s, q in enumerate(qty)]
    alerts = changes.derive_stock_alerts(spark.createDataFrame([], ALERTAS_INVENTARIO),
                                         feed(spark, "cambios_productos", rows)).collect()
    got = sorted((r.abierta_seq, r.cantidad_actual, r.estado) for r in alerts)
    assert got == [(2, 4, "RESUELTO"), (5, 0, "PENDIENTE")]


def svc(i, p, nombre="S"):
    return (i, nombre, None, D(p), T0, None)


def test_price_change_percentages(spark):
    rows = [(1, "UPDATE", T0, "app", svc(1, "0"), svc(1, "10")), (2, "UPDATE", T0, "app", svc(2, "100"), svc(2, "80")),
            (3, "UPDATE", T0, "app", svc(3, "1"), svc(3, "11"))]
    got = {r.seq: (r.porcentaje_cambio, r.motivo) for r in
           changes.derive_service_log(feed(spark, "cambios_servicios", rows)).collect()}
    assert got == {1: (D("0.00"), "Aumento de precio"), 2: (D("-20.00"), "Reducción de precio"),
                   3: (D("1000.00"), "Aumento de precio")}


def test_client_with_only_appointment_deleted_counts_one(spark):
    appt = dict(id=1, usuario_id=5, servicio_id=1, fecha_hora=T0, estado="finalizada")
    c = citas_rows(spark, [appt])
    img = tuple(appt.get(n) for n in CITAS.names)
    f = feed(spark, "cambios_citas", [(1, "DELETE", T0, "app", img, None)])
    got = changes.refresh_stats(c, f, servicios(spark, ["10"])).collect()
    assert [(r.cliente_id, r.total_citas, r.gasto_total, r.ultima_cita, r.actualizado) for r in got] == \
        [(5, 1, D("0.00"), None, True)]


def test_colones_format(spark):
    from agendix.functions import colones
    got = spark.range(1).select(colones(F.lit(D("1234567.50")).cast("decimal(10,2)")).alias("x")).first().x
    assert got == "₡1 234 567,50"
