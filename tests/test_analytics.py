"""Analytics checked against exact or brute-force answers."""

from __future__ import annotations

import os
import re

import pandas as pd

from agendix.plans import analytics
from agendix.sources.tables import Tables


def citas(data_dir, folder="sf0.01"):
    return pd.read_parquet(os.path.join(data_dir, folder, "citas.parquet"))


def test_approx_distinct_within_tolerance(spark, data_dir):
    c = citas(data_dir)
    digits = c.cedula_invitado.fillna("").map(lambda s: re.sub(r"[^0-9]", "", s))
    c["cliente"] = ["u" + str(int(u)) if pd.notna(u) else ("g" + d if d else None)
                    for u, d in zip(c.usuario_id, digits)]
    exact = c.dropna(subset=["cliente"]).groupby("servicio_id").cliente.nunique()
    got = {r.servicio_id: r.clientes_aprox for r in
           analytics.approx_distinct_clients_per_service(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for sid, n in exact.items():
        tol = 2 if n < 40 else 0.05 * n
        assert abs(got[sid] - n) <= tol, (sid, got[sid], n)


def test_identity_components_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    users = pd.read_parquet(os.path.join(root, "usuarios.parquet"))
    c = citas(data_dir)
    nodes = [("u", int(r.id), r.cedula, r.telefono) for r in users.itertuples()]
    nodes += [("c", int(r.id), r.cedula_invitado, r.telefono_invitado) for r in c[c.usuario_id.isna()].itertuples()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for t, i, ced, tel in nodes:
        ck = re.sub(r"[^0-9]", "", ced or "")
        tk = re.sub(r"[^0-9]", "", tel or "")
        keys = (["c" + ck] if ck else []) + (["t" + tk] if len(tk) == 8 and tk != "00000000" else [])
        for k in keys:
            parent[find((t, i))] = find(k)
        find((t, i))
    groups = {}
    for t, i, _, _ in nodes:
        groups.setdefault(find((t, i)), []).append((t, i))
    expect = {}
    for members in groups.values():
        us = sorted(i for t, i in members if t == "u")
        name = f"u:{us[0]}" if us else f"c:{min(i for _, i in members)}"
        for m in members:
            expect[m] = (name, len(members))
    got = {(r.tipo, r.id): (r.persona, r.tamano) for r in analytics.guest_identity_resolution(spark, root).collect()}
    assert got == expect


def test_cohort_retention_matches_pandas(spark, data_dir):
    c = citas(data_dir)
    live = c[c.usuario_id.notna() & ~c.estado.isin(["cancelada", "rechazada"])].copy()
    live["m"] = live.fecha_hora.dt.year * 12 + live.fecha_hora.dt.month - 1
    first = live.groupby("usuario_id").m.min().rename("c")
    live = live.join(first, on="usuario_id")
    size = first.value_counts()
    act = live.assign(k=live.m - live.c).groupby(["c", "k"]).usuario_id.nunique()
    expect = {(f"{c // 12:04d}-{c % 12 + 1:02d}", int(k)): (int(size[c]), int(n)) for (c, k), n in act.items()}
    got = {(r.cohorte, r.mes_relativo): (r.tamano_cohorte, r.activos) for r in
           analytics.client_cohort_retention(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == expect


def test_risk_model_quality(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = analytics.cancellation_risk_model(spark, root, out=None).toPandas()
    c = citas(data_dir)[["id", "estado"]]
    df = scores.merge(c, on="id")
    y = df.estado.isin(["cancelada", "rechazada"])
    assert len(df) >= 1000 and df.probabilidad.between(0, 1).all()
    ranks = df.probabilidad.rank()
    n1, n0 = y.sum(), (~y).sum()
    auc = (ranks[y].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.62
    assert abs(df.probabilidad.mean() - y.mean()) <= 0.05


def test_forecast_beats_zero_on_held_out_weeks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    c = citas(data_dir, "sf0.1")
    made = c.creado_en.fillna(c.fecha_hora)
    week = made.dt.to_period("W-SUN").dt.start_time
    cut = pd.Timestamp("2025-05-05")
    fc = analytics.service_demand_forecast(spark, root, until=str(cut.date())).toPandas()
    actual = c.assign(w=week).groupby(["servicio_id", "w"]).size()
    fc["real"] = [actual.get((s, pd.Timestamp(w)), 0) for s, w in zip(fc.servicio_id, fc.semana)]
    mae = (fc.citas_previstas - fc.real).abs().mean()
    assert len(fc) == 4 * c.servicio_id.nunique()
    assert mae < fc.real.abs().mean()


def test_profiles_hold_every_visit_of_a_person(spark, data_dir):
    """Against a plain loop over the appointments, with the people of the identity job."""
    root = os.path.join(data_dir, "odd")
    persona = {(r.tipo, r.id): r.persona for r in analytics.guest_identity_resolution(spark, root).collect()}
    tables = Tables(spark, root)
    price = {r.id: r.precio for r in tables.servicios.collect()}
    names = {f"u:{r.id}": r.nombre for r in tables.usuarios.collect()}
    want = {p: [0, 0, 0, 0, 0, []] for p in persona.values()}
    for kind, _ in persona:
        want[persona[kind, _]][0] += kind == "u"
    for r in tables.citas.collect():
        if r.usuario_id is None:
            names[f"c:{r.id}"] = r.nombre_invitado
        person = persona.get(("c", r.id) if r.usuario_id is None else ("u", r.usuario_id))
        if person:
            row = want[person]
            row[1 if r.usuario_id is not None else 2] += 1
            if r.estado == "finalizada":
                row[3] += 1
                row[4] += price.get(r.servicio_id) or 0
            row[5] += [r.fecha_hora]
    got = analytics.person_profiles(spark, root).collect()
    assert len(got) == len(want)
    assert {r.persona: tuple(r)[1:] for r in got} == {
        p: (names[p], *x[:5], min(x[5], default=None), max(x[5], default=None)) for p, x in want.items()}
