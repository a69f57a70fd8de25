"""Appointment operations from the request log: state transitions, cancellation with notice and
admin edits, each decided per request with the first failing reason.

Transitions are exact without a per-appointment loop. From 'pendiente' an appointment can be
confirmed, rejected or cancelled; from 'confirmada' cancelled or finalised; every other state is
final for these actions. So an appointment changes state at most twice, and the accepted
requests are: the first request (by seq) valid from the starting state, then the first later
request valid from the state it produced. Each is a per-appointment ``min`` aggregate.

The schedule guards do not change during a batch: a row in a slot shared with another live row
(same employee and time) can never leave that slot's live set, because cancelling or rejecting
it is itself refused for the conflict, so the conflict test is made against the table as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions.json import get_string, is_string
from agendix.operators.graph import kept
from agendix.operators.replay import replay_requests
from agendix.operators.shape import conform
from agendix.operators.tables import replaced
from agendix.plans.scheduling import CLOSING_HOUR, OPENING_HOUR
from agendix.sources.requests import requests_for
from agendix.sources.output import publish
from agendix.sources.tables import Tables

ACTIONS = {
    "PUT /citas/{id}/confirmar": "confirmar",
    "PUT /citas/{id}/rechazar": "rechazar",
    "PUT /citas/{id}/cancelar": "cancelar",
    "POST /cita/{id}/finalizar": "finalizar",
}
TARGET = {"confirmar": "confirmada", "rechazar": "rechazada", "cancelar": "cancelada", "finalizar": "finalizada"}


def _map(d: dict[str, str], c: Column) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])[c]


def valid_from(action: Column, state: Column) -> Column:
    """Whether ``action`` may be applied to an appointment in ``state``."""
    return F.coalesce(
        ((action.isin("confirmar", "rechazar")) & (state == "pendiente"))
        | ((action == "cancelar") & state.isin("pendiente", "confirmada"))
        | ((action == "finalizar") & (state == "confirmada")), F.lit(False))


def slot_guards(citas: DataFrame, ids: DataFrame) -> DataFrame:
    """Per requested appointment (``ids`` has cita_id): whether another live row shares its
    employee and exact slot, and whether its hour is outside opening hours.

    Only the slots of the requested appointments are counted, so the full table is filtered by
    semi joins instead of being aggregated and joined as a whole.
    """
    live = ~F.col("estado").isin("cancelada", "rechazada")
    c = citas.select("id", "empleado_id", "fecha_hora", "estado")
    wanted = c.join(ids.select(F.col("cita_id").alias("id")).distinct(), "id", "left_semi")
    slots_wanted = wanted.filter(F.col("empleado_id").isNotNull()).select("empleado_id", "fecha_hora").distinct()
    slots = c.join(slots_wanted, ["empleado_id", "fecha_hora"], "left_semi").groupBy("empleado_id", "fecha_hora") \
        .agg(F.count_if(live).alias("__live"))
    g = wanted.join(slots, ["empleado_id", "fecha_hora"], "left")
    others = F.coalesce(F.col("__live"), F.lit(0)) - F.when(live, 1).otherwise(0)
    h = F.hour("fecha_hora")
    return g.select(F.col("id").alias("cita_id"), F.col("estado").alias("__s0"),
                    (F.col("empleado_id").isNotNull() & (others >= 1)).alias("__conflict"),
                    ((h < OPENING_HOUR) | (h >= CLOSING_HOUR)).alias("__hours"))


def read_transitions(solicitudes: DataFrame) -> DataFrame:
    """State change requests with their action, the reason given, and what is wrong with the request itself (``__static``)."""
    req = requests_for(solicitudes, *ACTIONS).withColumns({
        "cita_id": F.col("recurso_id"), "accion": _map(ACTIONS, F.col("plantilla"))})
    b = F.col("body")
    a = F.col("accion")
    rol = F.col("rol")
    reason_text = F.when(is_string(b, "motivo"), get_string(b, "motivo"))
    permiso = ((a.isin("confirmar", "rechazar") & ~F.coalesce(rol == "admin", F.lit(False)))
               | ((a == "finalizar") & ~F.coalesce(rol.isin("admin", "empleado"), F.lit(False)))
               | ((a == "cancelar") & rol.isNull()))
    motivo_missing = (a == "cancelar") & (F.coalesce(reason_text, F.lit("")) == "")
    return req.withColumns({"__static": F.when(permiso, "permiso").when(motivo_missing, "motivo"), "__motivo_txt": reason_text})


def decide_transitions(solicitudes: DataFrame, citas: DataFrame) -> DataFrame:
    req, a = read_transitions(solicitudes), F.col("accion")
    req = req.join(slot_guards(citas, req.select("cita_id")), "cita_id", "left")
    req = req.withColumn("__static", F.coalesce("__static", F.when(F.col("__s0").isNull(), "no_existe")))
    clean = F.col("__static").isNull() & ~F.col("__conflict") & ~F.col("__hours")
    # Round 1: the first request valid from the starting state.
    first = req.filter(clean & valid_from(a, F.col("__s0"))).groupBy("cita_id").agg(
        F.min_by(F.struct(F.col("seq").alias("seq"), a.alias("accion")), F.col("seq")).alias("__r1"))
    req = req.join(first, "cita_id", "left").withColumn("__s1", _map(TARGET, F.col("__r1.accion")))
    # Round 2: the first later request valid from the state round 1 produced.
    second = req.filter(clean & (F.col("seq") > F.col("__r1.seq")) & valid_from(a, F.col("__s1"))) \
        .groupBy("cita_id").agg(F.min_by(F.struct(F.col("seq").alias("seq"), a.alias("accion")), F.col("seq"))
                                .alias("__r2"))
    req = req.join(second, "cita_id", "left").withColumn("__s2", _map(TARGET, F.col("__r2.accion")))
    seq = F.col("seq")
    before = F.when(F.col("__r1").isNull() | (seq <= F.col("__r1.seq")), F.col("__s0")) \
        .when(F.col("__r2").isNull() | (seq <= F.col("__r2.seq")), F.col("__s1")).otherwise(F.col("__s2"))
    req = req.withColumn("__before", before)
    motivo = F.coalesce(F.col("__static"), F.when(~valid_from(a, F.col("__before")), "estado")
                        .when(F.col("__conflict"), "conflicto").when(F.col("__hours"), "horario"))
    req = req.withColumn("motivo", motivo)
    req = req.withColumn("aceptada", F.col("motivo").isNull())
    after = F.when(F.col("aceptada"), _map(TARGET, a)).otherwise(F.col("__before"))
    return req.withColumn("estado_resultante", F.when(F.col("__s0").isNotNull(), after))


def apply_appointment_transitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply confirm, reject, cancel and finalise requests in log order under role, state and schedule guards."""
    t = Tables(spark, root)
    decided = kept(decide_transitions(t.solicitudes, t.citas))
    result = conform(decided, "seq BIGINT, cita_id BIGINT, accion STRING, aceptada BOOLEAN, motivo STRING, "
                             "estado_resultante STRING")
    acc = decided.filter(F.col("aceptada")).groupBy(F.col("cita_id").alias("id")).agg(F.max_by(F.struct(
        F.col("estado_resultante").alias("estado"), F.col("recibido_en").alias("at"),
        F.when(F.col("accion") == "cancelar", F.col("__motivo_txt")).alias("why")), F.col("seq")).alias("w"))
    new = t.citas.join(acc, "id", "inner")
    hit = F.col("w").isNotNull()
    new = new.withColumns({
        "estado": F.when(hit, F.col("w.estado")).otherwise(F.col("estado")),
        "cancelacion_motivo": F.when(hit & (F.col("w.estado") == "cancelada"), F.col("w.why"))
        .otherwise(F.col("cancelacion_motivo")),
        "actualizado_en": F.when(hit, F.col("w.at")).otherwise(F.col("actualizado_en")),
    }).select(*t.citas.columns)
    published = publish(spark, out, "transiciones_citas", {"resultado": result,
                                                     "citas": replaced(t.citas, "id", new),
                                                     "rechazadas": result.filter(~F.col("aceptada"))})
    return published["resultado"]


NOTICE_HOURS = 12  # a client may cancel only this many hours ahead, or more


def cancel_with_notice(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cancellation under the notice rule: an admin always; a client only their own appointment,
    at least twelve hours ahead. Decided against the table as given, so order does not matter."""
    t = Tables(spark, root)
    req = requests_for(t.solicitudes, "PUT /citas/{id}/cancelar").withColumn("cita_id", F.col("recurso_id"))
    appt = t.citas.select(F.col("id").alias("cita_id"), F.col("usuario_id").alias("__owner"), "fecha_hora",
                          F.lit(True).alias("__exists"))
    req = req.join(appt, "cita_id", "left")
    ahead = F.col("fecha_hora") >= F.timestamp_add("HOUR", F.lit(NOTICE_HOURS), F.col("recibido_en"))
    own = (F.col("rol") == "cliente") & F.col("usuario_id").eqNullSafe(F.col("__owner")) & F.col("__owner").isNotNull()
    motivo = F.when(F.col("__exists").isNull(), "no_existe").when(F.col("rol") == "admin", None) \
        .when(own & ahead, None).when(own, "aviso").otherwise("permiso")
    req = kept(req.withColumn("motivo", motivo).withColumn("aceptada", F.col("motivo").isNull()))
    result = conform(req, "seq BIGINT, cita_id BIGINT, aceptada BOOLEAN, motivo STRING")
    acc = req.filter(F.col("aceptada")).groupBy(F.col("cita_id").alias("id")).agg(
        F.max_by("recibido_en", "seq").alias("__at"))
    new = t.citas.join(acc, "id", "inner").withColumns({
        "estado": F.lit("cancelada"), "actualizado_en": F.col("__at")}).select(*t.citas.columns)
    published = publish(spark, out, "cancelaciones_aviso", {
        "resultado": result, "citas": replaced(t.citas, "id", new)})
    return published["resultado"]


EDITABLE_STATES = ["pendiente", "confirmada", "cancelada", "rechazada", "atendida"]


def read_edits(solicitudes: DataFrame, servicios: DataFrame) -> DataFrame:
    """Edit requests with their new values (``n_...``), what is wrong with the request itself (``__static``), whether the service
    exists and whether the new time is outside opening hours."""
    from agendix.functions.json import get_long, is_integer, wrong_type
    from agendix.plans.requests import RFC3339, wall_clock
    b = F.col("body")
    req = requests_for(solicitudes, "PUT /citas/{id}").withColumn("cita_id", F.col("recurso_id"))
    fh = get_string(b, "fecha_hora", None)
    bad = ~F.col("valido") | wrong_type(b, "servicio_id", is_integer) | wrong_type(b, "empleado_id", is_integer) \
        | wrong_type(b, "fecha_hora", is_string) | (fh.isNotNull() & ~(fh.rlike(RFC3339) & wall_clock(fh).isNotNull()))
    estado = get_string(b, "estado")
    sid = F.coalesce(get_long(b, "servicio_id"), F.lit(0))
    svc = servicios.select(F.col("id").alias("__sid"), F.lit(True).alias("__svc_ok"))
    req = req.withColumns({
        "__bad": bad, "n_estado": estado, "__sid": sid, "n_empleado": get_long(b, "empleado_id"),
        "n_fecha": F.when(fh.isNull(), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).otherwise(wall_clock(fh)),
    }).join(svc, "__sid", "left")
    static = F.when(~F.coalesce(F.col("rol") == "admin", F.lit(False)), "permiso").when(F.col("__bad"), "cuerpo") \
        .when(~F.col("n_estado").isin(EDITABLE_STATES), "estado")
    h = F.hour("n_fecha")
    return req.withColumns({"__static": static, "__hours": (h < OPENING_HOUR) | (h >= CLOSING_HOUR)})


def edit_requests(solicitudes: DataFrame, servicios: DataFrame) -> DataFrame:
    """Edit requests in the form that the replay of appointments takes."""
    return read_edits(solicitudes, servicios).select(
        "seq", "recibido_en", "plantilla", "cita_id", F.lit("editar").alias("tipo"), F.col("__static").alias("previo"), F.col("__sid").alias("n_servicio"),
        "n_empleado", "n_fecha", "n_estado", F.col("__hours").alias("n_fuera"), F.col("__svc_ok").isNull().alias("sin_servicio"))


def edit_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply admin edits of service, time, state and employee in seq order under the schedule rule."""
    t = Tables(spark, root)
    nothing = t.factura.select(F.col("idCita").alias("cita_id")).limit(0)
    decided = replay_requests(kept(edit_requests(t.solicitudes, t.servicios)), t.citas, nothing).withColumn("aceptada", F.col("motivo").isNull())
    result = conform(decided, "seq BIGINT, cita_id BIGINT, aceptada BOOLEAN, motivo STRING")
    acc = decided.filter(F.col("aceptada") & F.col("estado_resultante").isNotNull()).groupBy(F.col("cita_id").alias("id")).agg(
        F.max_by(F.struct(F.col("n_servicio").alias("servicio_id"), F.col("n_fecha").alias("fecha_hora"),
                          F.col("n_estado").alias("estado"), F.col("n_empleado").alias("empleado_id"),
                          F.col("recibido_en").alias("actualizado_en")), F.col("seq")).alias("w"))
    new = t.citas.join(acc, "id", "inner")
    hit = F.col("w").isNotNull()
    new = new.withColumns({c: F.when(hit, F.col(f"w.{c}")).otherwise(F.col(c))
                           for c in ("servicio_id", "fecha_hora", "estado", "empleado_id", "actualizado_en")}) \
        .select(*t.citas.columns)
    published = publish(spark, out, "ediciones_citas", {"resultado": result,
                                                  "citas": replaced(t.citas, "id", new),
                                                  "rechazadas": result.filter(~F.col("aceptada"))})
    return published["resultado"]
