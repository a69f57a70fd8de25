"""The request log run against one changing salon.

Bookings, edits, state changes and invoice requests are applied in the order of the log, each judged by the rules of its own job but
against the appointments and invoices as all earlier requests left them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import tax_13
from agendix.functions.json import get_string
from agendix.operators.graph import kept
from agendix.operators.ordering import global_position
from agendix.operators.replay import replay_requests
from agendix.operators.shape import conform, max_key, scalar
from agendix.operators.tables import appended
from agendix.plans.appointments import edit_requests, read_transitions
from agendix.plans.invoicing import next_invoice_number
from agendix.plans.requests import decide_bookings
from agendix.sources.output import publish
from agendix.sources.requests import requests_for
from agendix.sources.tables import Tables, scan_table

COLUMNS = ("seq BIGINT, plantilla STRING, cita_id BIGINT, aceptada BOOLEAN, motivo STRING, estado_resultante STRING, numero_factura STRING, "
           "total DECIMAL(10,2)")
PUBLISHED = ("citas", "factura", "detallefactura")


def numbered(rows: DataFrame, name: str, start: int) -> DataFrame:
    """Adds gapless numbers from ``start`` in the order of ``seq``."""
    places = global_position(rows.select("seq"), [F.col("seq")], name)
    return rows.join(places.select("seq", (F.col(name) + start - 1).alias(name)), "seq")


def appointment_requests(solicitudes: DataFrame, servicios: DataFrame, next_id: int) -> DataFrame:
    """The four kinds of requests in one form, accepted bookings with the id of their new appointment."""
    booked = kept(decide_bookings(solicitudes, servicios))
    ids = numbered(booked.filter("aceptada").select("seq"), "cita_id", next_id)
    new = booked.join(ids, "seq", "left").select(
        "seq", "recibido_en", "plantilla", "cita_id", F.lit("reservar").alias("tipo"), F.col("motivo").alias("previo"), F.col("servicio_id").alias("n_servicio"),
        F.col("fecha_hora").alias("n_fecha"), F.lit("pendiente").alias("n_estado"), "usuario_id", "nombre_invitado", "cedula_invitado", "telefono_invitado")
    edits = edit_requests(solicitudes, servicios)
    moves = read_transitions(solicitudes).select(
        "seq", "recibido_en", "plantilla", "cita_id", F.col("accion").alias("tipo"), F.col("__static").alias("previo"), F.col("__motivo_txt").alias("porque"))
    staff = F.coalesce(F.col("rol").isin("admin", "empleado"), F.lit(False))
    invoices = requests_for(solicitudes, "POST /cita/{id}/factura").select(
        "seq", "recibido_en", "plantilla", F.col("recurso_id").alias("cita_id"), F.lit("facturar").alias("tipo"), F.when(~staff, "permiso").alias("previo"),
        get_string(F.col("body"), "observaciones", None).alias("observaciones"))
    return kept(new.unionByName(edits, True).unionByName(moves, True).unionByName(invoices, True))


def changed_appointments(citas: DataFrame, decided: DataFrame) -> DataFrame:
    """All appointments after the log: new ones added, the others with the values that accepted requests left."""
    booked = decided.filter("aceptada and tipo = 'reservar'").select(
        F.col("cita_id").alias("id"), "usuario_id", F.col("n_servicio").alias("servicio_id"), F.col("n_fecha").alias("fecha_hora"), F.col("n_estado").alias("estado"),
        "cedula_invitado", "nombre_invitado", "telefono_invitado", F.col("recibido_en").alias("creado_en"))
    last = lambda value, kind: F.max_by(value, F.when(kind, F.col("seq")))
    edited, moved = F.col("tipo") == "editar", F.col("tipo").isin("confirmar", "rechazar", "cancelar", "finalizar")
    changes = decided.filter("aceptada and estado_resultante is not null").filter(edited | moved).groupBy(F.col("cita_id").alias("id")).agg(
        F.max_by(F.struct("estado_resultante", "recibido_en"), "seq").alias("w"), F.max(edited).alias("edited"),
        last(F.struct("n_servicio", "n_fecha", "n_empleado"), edited).alias("e"), F.max(F.col("tipo") == "cancelar").alias("cancelled"),
        last(F.col("porque"), F.col("tipo") == "cancelar").alias("porque"))
    rows = citas.unionByName(booked, allowMissingColumns=True).join(changes, "id", "left")
    new = lambda when, value, column: F.when(when, F.col(value)).otherwise(F.col(column)).alias(column)
    values = {"estado": new(F.col("w").isNotNull(), "w.estado_resultante", "estado"), "actualizado_en": new(F.col("w").isNotNull(), "w.recibido_en", "actualizado_en"),
              "servicio_id": new(F.col("edited"), "e.n_servicio", "servicio_id"), "fecha_hora": new(F.col("edited"), "e.n_fecha", "fecha_hora"),
              "empleado_id": new(F.col("edited"), "e.n_empleado", "empleado_id"), "cancelacion_motivo": new(F.col("cancelled"), "porque", "cancelacion_motivo")}
    return rows.select(*[values.get(c, F.col(c)) for c in citas.columns])


def replay(solicitudes: DataFrame, servicios: DataFrame, citas: DataFrame, factura: DataFrame, detallefactura: DataFrame) -> dict[str, DataFrame]:
    """What each request came to (``resultado``), and the three tables as the log leaves them."""
    requests = appointment_requests(solicitudes, servicios, max_key(citas, "id") + 1)
    billed = factura.select(F.col("idCita").alias("cita_id")).filter("cita_id is not null")
    decided = replay_requests(requests, citas, billed).withColumn("aceptada", F.col("motivo").isNull())
    prices = servicios.select(F.col("id").cast("string").alias("servicio"), "precio", "nombre")
    issued = numbered(decided.filter("aceptada and tipo = 'facturar'"), "n", 1).join(prices, "servicio", "left")
    start = scalar(next_invoice_number(factura), 1)
    number: Column = F.concat(F.lit("FAC-"), F.date_format("recibido_en", "yyyyMMdd"), F.lit("-"), F.format_string("%06d", F.col("n") + start - 1))
    tax = tax_13(F.col("precio"))
    issued = kept(issued.withColumns({"numero_factura": number, "impuesto": tax, "total": (F.col("precio") + tax).cast("decimal(10,2)")}))
    top_invoice, top_line = max_key(factura, "idFact"), max_key(detallefactura, "idDetalle")
    heads = issued.select(
        (F.col("n") + top_invoice).alias("idFact"), F.col("cita_id").alias("idCita"), F.to_date("recibido_en").alias("fecha"), "impuesto", F.col("precio").alias("subtotal"),
        "total", "observaciones", "numero_factura", F.col("recibido_en").alias("fecha_emision"), F.lit("pendiente").alias("estado"))
    lines = issued.select(
        (F.col("n") + top_line).alias("idDetalle"), (F.col("n") + top_invoice).alias("idFact"), F.col("servicio").alias("idServicio"), F.lit(1).alias("cant"), "precio",
        F.col("precio").alias("subtotal"), F.concat(F.lit("Servicio: "), "nombre").alias("descripcion"))
    result = decided.join(issued.select("seq", "numero_factura", "total"), "seq", "left")
    return {"resultado": conform(result, COLUMNS), "citas": changed_appointments(citas, decided), "factura": appended(factura, heads),
            "detallefactura": appended(detallefactura, lines)}


def replay_appointment_log(spark: SparkSession, root: str, previous: str | None = None, out: str | None = None) -> DataFrame:
    """Book, edit, confirm, reject, cancel, finalise and invoice appointments in the order of the log.

    The tables that the log changes are written to the new folder ``out`` together with the result and the refused requests. A later run
    over the next part of the log takes that folder as ``previous`` and goes on from it; ids and invoice numbers continue.
    """
    t = Tables(spark, root)
    tables = replay(t.solicitudes, t.servicios, *[scan_table(spark, previous or root, name) for name in PUBLISHED])
    tables["resultado"] = kept(tables["resultado"])
    written = publish(spark, out, "replay", tables | {"rechazadas": tables["resultado"].filter("not aceptada")})
    return written["resultado"]
