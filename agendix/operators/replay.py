"""Appointments under an ordered log of requests, each of which sees what all earlier ones did.

What a request does to its appointment depends on that appointment alone, but for one question: whether somebody else has the
wanted employee at the wanted time. So the log is replayed per appointment, in parallel, with assumed answers. The replay tells who
takes and leaves which place when, and from that the answers follow anew. Answers to requests that only depend on right answers are
right, so each round settles at least the earliest open one, and the replay ends when a round changes nothing: that is the result of
the log read from start to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendix.operators.ordering import sum_before

NOT_LIVE = ("cancelada", "rechazada")
#: Action: the states it starts from, and the state it leads to.
MOVES = {"confirmar": (("pendiente",), "confirmada"), "rechazar": (("pendiente",), "rechazada"),
         "cancelar": (("pendiente", "confirmada"), "cancelada"), "finalizar": (("confirmada",), "finalizada")}
DECISIONS = "seq long, motivo string, estado_resultante string, servicio string, lugar string, propio boolean, deja string, toma string"


def place(employee: Column, time: Column) -> Column:
    """An employee's time as text; NULL without an employee."""
    return F.concat(employee.cast("string"), F.lit("|"), time.cast("string"))


class Appointment:
    """One appointment as the requests so far have left it; ``estado`` is None while it does not exist."""

    def __init__(self, first):
        self.estado, self.lugar, self.fuera, self.servicio, self.facturada = first.i_estado, first.i_lugar, first.i_fuera, first.i_servicio, first.i_facturada

    def taken(self) -> str | None:
        return None if self.estado is None or self.estado in NOT_LIVE else self.lugar

    def apply(self, r) -> tuple[str | None, str | None]:
        """Carries out a request unless something is against it; gives the reason and the place whose occupancy it asked about."""
        if r.previo is not None:
            return r.previo, None
        if r.tipo == "facturar":
            reason = "no_finalizada" if self.estado != "finalizada" else "ya_facturada" if self.facturada else None
            self.facturada = self.facturada or reason is None
            return reason, None
        if r.tipo == "editar":
            if self.estado is None:
                return None, None
            if r.sin_servicio:
                return "servicio", None
            reason, asked = "conflicto" if r.ocupado else "horario" if r.n_fuera else None, r.n_lugar
        elif r.tipo == "reservar":
            reason, asked = None, None
        else:
            if self.estado is None:
                return "no_existe", None
            before, after = MOVES[r.tipo]
            if self.estado not in before:
                return "estado", None
            reason = "conflicto" if r.ocupado else "horario" if self.fuera else None
            if reason is None:
                place, self.estado = self.lugar, after
                return None, place
            return reason, self.lugar
        if reason is None:
            self.estado, self.lugar, self.fuera, self.servicio = r.n_estado, r.n_lugar, r.n_fuera, r.n_servicio
        return reason, asked


def replayed_per_appointment(requests: DataFrame) -> DataFrame:
    """Rows of DECISIONS. Requests stream by in the order of their appointment and seq, so that only one appointment is held at a time."""
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = appointment = None
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if r.grupo != group:
                    group, appointment = r.grupo, Appointment(r)
                before = appointment.taken()
                reason, asked = appointment.apply(r)
                after = appointment.taken()
                moved = before != after
                rows.append((r.seq, reason, appointment.estado, appointment.servicio, asked, asked is not None and asked == before,
                             before if moved else None, after if moved else None))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in DECISIONS.split(", ")])

    return requests.repartition("grupo").sortWithinPartitions("grupo", "seq").mapInPandas(replay, DECISIONS)


def replay_requests(requests: DataFrame, citas: DataFrame, billed: DataFrame) -> DataFrame:
    """The requests with ``motivo`` (NULL: accepted), ``estado_resultante`` and ``servicio``, the service they left the appointment with.

    ``requests`` has ``seq`` (unique), ``cita_id``, ``tipo`` (reservar, editar, facturar or one of MOVES), ``previo`` (a reason against the
    request whatever the state) and, for bookings and edits, ``n_servicio``, ``n_empleado``, ``n_fecha``, ``n_estado``, ``n_fuera`` (outside opening hours)
    and ``sin_servicio`` (the service is unknown). ``billed`` has the ``cita_id`` of appointments with an invoice.
    """
    from agendix.operators.graph import kept
    from agendix.plans.scheduling import CLOSING_HOUR, OPENING_HOUR
    hour, live = F.hour("fecha_hora"), ~F.col("estado").isin(*NOT_LIVE)
    start = citas.select(F.col("id").alias("cita_id"), F.col("estado").alias("i_estado"), F.col("empleado_id").alias("i_empleado"),
                         F.col("fecha_hora").alias("i_fecha"), F.col("servicio_id").cast("string").alias("i_servicio"),
                         F.coalesce((hour < OPENING_HOUR) | (hour >= CLOSING_HOUR), F.lit(False)).alias("i_fuera"))
    touched = requests.select("cita_id").distinct()
    start = start.join(touched, "cita_id", "left_semi").join(billed.select("cita_id", F.lit(True).alias("i_facturada")).distinct(), "cita_id", "left")
    rows = kept(requests.join(start, "cita_id", "left"))
    # How many live appointments each place has at the start, for the places that requests may ask about.
    asked = rows.select(F.inline(F.array(*[F.struct(F.col(f"{x}_empleado").alias("empleado_id"), F.col(f"{x}_fecha").alias("fecha_hora")) for x in "in"]))) \
        .filter("empleado_id is not null").distinct()
    at_start = kept(citas.filter(live).select("empleado_id", "fecha_hora").join(asked, ["empleado_id", "fecha_hora"], "left_semi")
                    .groupBy("empleado_id", "fecha_hora").count())
    # Nobody can move to a place outside opening hours. Unless somebody has it from the start, there is nothing to ask.
    has = at_start.select(F.col("empleado_id").alias("n_empleado"), F.col("fecha_hora").alias("n_fecha"), F.lit(True).alias("__has"))
    rows = rows.join(has, ["n_empleado", "n_fecha"], "left")
    to_ask = F.when(~F.coalesce("n_fuera", F.lit(False)) | F.col("__has"), place(F.col("n_empleado"), F.col("n_fecha")))
    no = F.lit(False)
    rows = kept(rows.select(
        F.coalesce("cita_id", -F.col("seq") - 1).alias("grupo"), "seq", "tipo", "previo", F.coalesce("sin_servicio", no).alias("sin_servicio"), "n_estado",
        F.col("n_servicio").cast("string").alias("n_servicio"), F.coalesce("n_fuera", no).alias("n_fuera"), to_ask.alias("n_lugar"),
        "i_estado", "i_servicio", "i_fuera", place(F.col("i_empleado"), F.col("i_fecha")).alias("i_lugar"), F.coalesce("i_facturada", no).alias("i_facturada")))
    counts = at_start.select(place(F.col("empleado_id"), F.col("fecha_hora")).alias("lugar"), "count")
    ends = rows.agg(F.min("seq"), F.max("seq")).first()
    width = max(1, ((ends[1] or 0) - (ends[0] or 0)) // 1000)
    taken = None
    while True:
        assumed = rows.withColumn("ocupado", no) if taken is None else rows.join(taken, "seq", "left").withColumn("ocupado", F.coalesce("ocupado", no))
        decided = kept(replayed_per_appointment(assumed))
        change = lambda name, by: F.struct(F.col(name).alias("lugar"), F.lit(by).alias("cambio"), no.alias("pregunta"), no.alias("propio"))
        events = decided.select("seq", F.inline(F.array(change("deja", -1), change("toma", 1), F.struct(
            "lugar", F.lit(0).alias("cambio"), F.lit(True).alias("pregunta"), "propio")))).filter("lugar is not null")
        answers = sum_before(events, "lugar", "seq", "cambio", "antes", width).filter("pregunta").join(counts, "lugar", "left")
        others = F.coalesce("count", F.lit(0)) + F.col("antes") - F.col("propio").cast("int")
        now = kept(answers.filter(others > 0).select("seq", F.lit(True).alias("ocupado")))
        before, taken = taken, now
        changed = now.count() if before is None else before.join(now, "seq", "left_anti").unionByName(now.join(before, "seq", "left_anti")).count()
        if not changed:
            return requests.join(decided.select("seq", "motivo", "estado_resultante", "servicio"), "seq")
