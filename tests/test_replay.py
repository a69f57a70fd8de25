"""The replayed appointment log against a plain loop over the requests, and cut in two."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from agendix.operators.ordering import sum_before
from agendix.operators.replay import MOVES, NOT_LIVE, replay_requests
from agendix.plans.replay import PUBLISHED, replay_appointment_log
from agendix.sources.output import write_tables
from agendix.sources.tables import scan_table

SLOTS = [dt.datetime(2025, 7, 1, hour) for hour in (9, 10, 17, 20)]
REQUESTS = ("seq long, cita_id long, tipo string, previo string, n_servicio long, n_empleado long, n_fecha timestamp_ntz, n_estado string, "
            "n_fuera boolean, sin_servicio boolean")


def small_salon(seed: int):
    """Few employees and slots, so that appointments are often in each other's way."""
    rng = random.Random(seed)
    states = ["pendiente", "confirmada", "cancelada", "rechazada", "atendida", "finalizada"]
    citas = [(i, rng.choice([None, 1, 2]), rng.choice(SLOTS), rng.choice(states), 1) for i in range(1, 15)]
    requests, new = [], 100
    for seq in range(400):
        kind = rng.choice([*MOVES, "editar", "editar", "editar", "facturar", "reservar"])
        when = rng.choice(SLOTS)
        refused = "permiso" if rng.random() < 0.1 else None
        if kind == "reservar":
            new += refused is None
            requests.append((seq, None if refused else new, kind, refused, 2, None, when, "pendiente", when.hour >= 18, None))
        else:
            edit = (rng.choice([1, 2, 3]), rng.choice([None, 1, 2]), when, rng.choice(states[:5]), when.hour >= 18, rng.random() < 0.1) if kind == "editar" else (None,) * 6
            requests.append((seq, rng.choice([None, *range(1, 17), *range(101, 112)]), kind, refused, *edit))
    return citas, requests, {1, 5, 101}


def one_by_one(citas, requests, billed):
    """The rules, request by request over the whole salon."""
    now = {i: [estado, emp, when, servicio] for i, emp, when, estado, servicio in citas}
    billed, out = set(billed), {}
    for seq, cita, kind, why, servicio, emp, when, estado, outside, unknown in requests:
        taken = lambda e, w, own=cita: e is not None and any(i != own and x[1] == e and x[2] == w and x[0] not in NOT_LIVE for i, x in now.items())
        own = now.get(cita)
        if why is None and kind == "reservar":
            now[cita] = [estado, None, when, servicio]
        elif why is None and kind == "facturar":
            why = "no_finalizada" if not own or own[0] != "finalizada" else "ya_facturada" if cita in billed else None
            billed |= {cita} if why is None else set()
        elif why is None and kind == "editar" and own:
            why = "servicio" if unknown else "conflicto" if taken(emp, when) else "horario" if outside else None
            if why is None:
                now[cita] = [estado, emp, when, servicio]
        elif why is None and kind in MOVES:
            before, after = MOVES[kind]
            why = "no_existe" if not own else "estado" if own[0] not in before else "conflicto" if taken(own[1], own[2]) else "horario" if own[2].hour >= 18 else None
            if why is None:
                own[0] = after
        out[seq] = (why, now[cita][0] if cita in now else None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_a_loop(spark, seed):
    citas, requests, billed = small_salon(seed)
    want = one_by_one(citas, requests, billed)
    got = replay_requests(
        spark.createDataFrame(requests, REQUESTS).repartition(5), spark.createDataFrame(citas, "id long, empleado_id long, fecha_hora timestamp_ntz, estado string, servicio_id long"),
        spark.createDataFrame([(i,) for i in billed] * 2, "cita_id long"))
    assert {r.seq: (r.motivo, r.estado_resultante) for r in got.collect()} == want
    assert {"conflicto", "horario", "estado", "no_existe", "servicio", "no_finalizada"} <= {why for why, _ in want.values()}


def test_replay_of_nothing(spark):
    citas = spark.createDataFrame([], "id long, empleado_id long, fecha_hora timestamp_ntz, estado string, servicio_id long")
    assert replay_requests(spark.createDataFrame([], REQUESTS), citas, citas.select(F.col("id").alias("cita_id"))).count() == 0


def test_sums_of_earlier_rows(spark):
    rows = [(i % 3, i * 7 % 50, i) for i in range(120)]
    got = sum_before(spark.createDataFrame(rows, "k long, o long, v long"), "k", "o", "v", "s", 9).collect()
    assert sorted(map(tuple, got)) == sorted((k, o, v, sum(x for a, b, x in rows if a == k and b < o)) for k, o, v in rows)


def test_a_cut_log_gives_the_same_rows_and_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    whole = replay_appointment_log(spark, root, out=str(tmp_path / "whole")).collect()
    log = scan_table(spark, root, "solicitudes")
    middle = log.agg(F.median("seq")).first()[0]
    parts = []
    for name, part in (("first", log.filter(F.col("seq") < middle)), ("second", log.filter(F.col("seq") >= middle))):
        folder = str(tmp_path / name)
        write_tables(spark, folder, {"solicitudes": part, "servicios": scan_table(spark, root, "servicios"),
                                     **{x: scan_table(spark, root if not parts else str(tmp_path / "first-out"), x) for x in PUBLISHED}})
        parts += replay_appointment_log(spark, folder, out=f"{folder}-out").collect()
    assert sorted(parts) == sorted(whole) and sum(r.aceptada for r in whole) > 50
    for name in PUBLISHED:
        once, twice = (sorted(map(str, spark.read.parquet(f"{tmp_path}/{x}/{name}.parquet").collect())) for x in ("whole", "second-out"))
        assert once == twice
