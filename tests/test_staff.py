"""Free employees for waiting appointments: as many as there can be, nobody twice."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from agendix.plans.scheduling import assign_free_staff, match_free_staff
from agendix.sources.tables import scan_table

AS_OF = dt.datetime(2025, 7, 1)
CITAS = "id long, empleado_id long, fecha_hora timestamp_ntz, estado string"


def check(citas, staff, got):
    """``got`` holds rows (id, fecha_hora, asignada, empleado_id) for exactly the waiting appointments."""
    busy, waiting = defaultdict(set), defaultdict(list)
    for c in citas:
        if c.empleado_id is None and c.estado in ("pendiente", "confirmada") and c.fecha_hora >= AS_OF:
            waiting[c.fecha_hora].append(c.id)
        if c.empleado_id in staff and c.estado not in ("cancelada", "rechazada"):
            busy[c.fecha_hora].add(c.empleado_id)
    found = {r.id: r for r in got}
    assert len(found) == len(got) and sorted(found) == sorted(i for ids in waiting.values() for i in ids)
    for when, ids in waiting.items():
        served = [i for i in sorted(ids) if found[i].asignada]
        free = staff - busy[when] if 8 <= when.hour < 18 else set()
        assert served == sorted(ids)[:len(free)]
        given = [found[i].empleado_id for i in served]
        assert len(set(given)) == len(given) and set(given) <= free
        assert all(found[i].empleado_id is None for i in ids if i not in served)


@pytest.mark.parametrize("employees", [0, 1, 4, 9])
def test_few_slots_and_many_appointments(spark, employees):
    rng = random.Random(employees)
    when = [AS_OF + dt.timedelta(hours=h) for h in (-5, 7, 8, 9, 10, 17, 18)]
    rows = [(i * 3, rng.choice([None, None, *range(10, 20)]), rng.choice(when), rng.choice(["pendiente", "confirmada", "cancelada", "finalizada"])) for i in range(150)]
    citas = spark.createDataFrame(rows, CITAS)
    staff = spark.createDataFrame([(10 + i,) for i in range(employees)], "empleado_id long")
    check(citas.collect(), {10 + i for i in range(employees)}, match_free_staff(citas, staff, str(AS_OF)).collect())


def test_given_tables_and_published_appointments(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    got = assign_free_staff(spark, root, out=str(tmp_path / "staff")).collect()
    citas = scan_table(spark, root, "citas").collect()
    check(citas, {r.id for r in scan_table(spark, root, "usuarios").collect() if r.rol == "empleado"}, got)
    new = {r.id: r.empleado_id for r in got if r.asignada}
    after = {r.id: r for r in spark.read.parquet(str(tmp_path / "staff" / "citas.parquet")).collect()}
    assert new and after == {r.id: type(r)(**(r.asDict() | {"empleado_id": new.get(r.id, r.empleado_id)})) for r in citas}
