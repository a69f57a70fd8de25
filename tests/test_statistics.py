"""Client statistics kept by differences equal those counted from all appointments, over feeds made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal


from agendix.plans import changes
from agendix.schemas import TABLES

COLUMNS = ["id", "usuario_id", "servicio_id", "fecha_hora", "estado"]


def appointment(rng: random.Random, key: int) -> dict:
    return {"id": key, "usuario_id": rng.choice([None, 1, 2, 3, 4, 5, 6]), "servicio_id": rng.choice([1, 2, 3, 9]),
            "fecha_hora": dt.datetime(2025, 1, rng.randint(1, 9), 10), "estado": rng.choice(["pendiente", "finalizada", "cancelada"])}


def made_up_feed(rng: random.Random, rows: dict[int, dict], first: int, n: int) -> list[dict]:
    """Changes that really happened one after the other; ``rows`` ends as they leave it."""
    feed = []
    for seq in range(first, first + n):
        key = rng.randint(1, 40)
        before = rows.get(key)
        after = None if before and rng.random() < 0.4 else appointment(rng, key)
        feed.append({"seq": seq, "op": "DELETE" if not after else "UPDATE" if before else "INSERT", "before": before, "after": after})
        rows.pop(key, None)
        if after:
            rows[key] = after
    return feed


def counted(rows: dict[int, dict], prices: dict[int, int]) -> dict[int, tuple]:
    out = {}
    for r in rows.values():
        if r["usuario_id"]:
            out.setdefault(r["usuario_id"], []).append(r)
    return {u: (len(v), sum(r["estado"] == "finalizada" for r in v), sum(r["estado"] == "cancelada" for r in v),
                sum(prices.get(r["servicio_id"], 0) for r in v if r["estado"] == "finalizada"), max(r["fecha_hora"] for r in v).date()) for u, v in out.items()}


def write(spark, root: str, name: str, rows: list[dict]) -> None:
    schema = TABLES[name]
    full = lambda fields, row: None if row is None else tuple(full(f.dataType.fields, row.get(f.name)) if f.dataType.typeName() == "struct" else row.get(f.name) for f in fields)
    spark.createDataFrame([full(schema.fields, r) for r in rows], schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_differences_equal_a_full_count(spark, tmp_path):
    """Three runs over a growing feed, each going on from the last; a price changes before the third."""
    rng, root = random.Random(1), str(tmp_path)
    rows = {key: appointment(rng, key) for key in range(1, 25)}
    prices = {1: 10, 2: 20, 3: 30}
    write(spark, root, "citas", list(rows.values()))
    want, feed, previous = counted(rows, prices), [], None
    for run, n in enumerate([25, 6, 8]):
        if run == 2:
            prices[1] = 11
        write(spark, root, "servicios", [{"id": k, "nombre": str(k), "precio": Decimal(v)} for k, v in prices.items()])
        new = made_up_feed(rng, rows, len(feed) + 1, n)
        feed += new
        write(spark, root, "cambios_citas", feed)
        touched = {image["usuario_id"] for change in new for image in (change["before"], change["after"]) if image} - {None}
        now = counted(rows, prices)
        want |= {u: now.get(u, (1, 0, 0, 0, None)) for u in touched}
        out = f"{root}/run-{run}"
        got = changes.refresh_client_stats(spark, root, out, previous).collect()
        assert {r.cliente_id: tuple(r)[1:6] for r in got} == want
        assert {r.cliente_id for r in got if r.actualizado} == touched
        previous = out
