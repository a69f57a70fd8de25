"""Round trips and whole-table recomputations of jobs without reference SQL."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

from agendix.plans import changes, quality


def _load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_refresh_matches_pandas_recomputation(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    citas = _load(root, "citas")
    feed = _load(root, "cambios_citas").drop_duplicates("seq").sort_values("seq")
    price = dict(zip(_load(root, "servicios").id, _load(root, "servicios").precio))
    rows = {int(r["id"]): r for r in citas.to_dict("records")}
    touched = set()
    for ch in feed.to_dict("records"):
        b, a = ch["before"], ch["after"]
        for img in (b, a):
            if img is not None and img.get("usuario_id") is not None and not pd.isna(img.get("usuario_id")):
                touched.add(int(img["usuario_id"]))
        key = (b or {}).get("id") if ch["op"] == "DELETE" else (a or {}).get("id")
        if key is None:
            continue
        if ch["op"] == "DELETE":
            rows.pop(int(key), None)
        else:
            rows[int(key)] = a

    def stats(table):
        out = {}
        for r in table:
            u = r.get("usuario_id")
            if u is None or pd.isna(u):
                continue
            s = out.setdefault(int(u), [0, 0, 0, 0, None])
            s[0] += 1
            if r["estado"] == "finalizada":
                s[1] += 1
                s[3] += price.get(r["servicio_id"], 0) or 0
            if r["estado"] == "cancelada":
                s[2] += 1
            d = pd.Timestamp(r["fecha_hora"]).date()
            s[4] = d if s[4] is None or d > s[4] else s[4]
        return out
    prior = stats(citas.to_dict("records"))
    after = stats(rows.values())
    expect = {}
    for c, s in prior.items():
        if c not in touched:
            expect[c] = tuple(s[:3]) + (float(s[3]), s[4], False)
    for c in touched:
        s = after.get(c, [1, 0, 0, 0, None])
        expect[c] = tuple(s[:3]) + (float(s[3]), s[4], True)
    got = {r.cliente_id: (r.total_citas, r.citas_completadas, r.citas_canceladas, float(r.gasto_total), r.ultima_cita,
                          r.actualizado) for r in changes.refresh_client_stats(spark, root, out=None).collect()}
    assert got == expect


def test_constraint_violations_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    from agendix.plans.quality import DOMAINS, KEY, MAX_LENGTH, REFERENCES, REQUIRED
    t = {n: _load(root, n) for n in KEY}
    expect = Counter()
    for table, df in t.items():
        key = KEY[table]
        clave = lambda v: None if pd.isna(v) else str(int(v))  # key as decimal text
        for r in df.to_dict("records"):
            k = clave(r[key])
            for c in REQUIRED[table]:
                if pd.isna(r[c]) if not isinstance(r[c], str) else False:
                    if not (table == "factura" and c == "idCita" and not pd.isna(r["usuario_id"])):
                        expect[(table, k, "nulo", c)] += 1
            for c, n in MAX_LENGTH.get(table, {}).items():
                if isinstance(r[c], str) and len(r[c]) > n:
                    expect[(table, k, "longitud", c)] += 1
            for (tb, c), values in DOMAINS.items():
                if tb == table and isinstance(r[c], str) and r[c] not in values:
                    expect[(table, k, "dominio", c)] += 1
            if table == "detallefactura" and pd.isna(r["idProducto"]) == pd.isna(r["idServicio"]):
                expect[(table, k, "exclusivo", None)] += 1
        counts = df[key].dropna().value_counts()
        for v in df[key].dropna():
            if counts[v] > 1:
                expect[(table, str(int(v)), "duplicado", key)] += 1
    for col in ("correo", "cedula"):
        keys = t["usuarios"][col].map(lambda s: s.rstrip(" ").lower() if isinstance(s, str) else None)
        counts = keys.dropna().value_counts()
        for i, k in zip(t["usuarios"].id, keys):
            if k is not None and counts[k] > 1:
                expect[("usuarios", str(int(i)), "unico", col)] += 1
    for table, col, ref, rcol in REFERENCES:
        have = set(t[ref][rcol].dropna().astype("int64"))
        for k, v in zip(t[table][KEY[table]], t[table][col]):
            if not pd.isna(v) and int(v) not in have:
                expect[(table, None if pd.isna(k) else str(int(k)), "clave_ajena", col)] += 1
    got = Counter(map(tuple, quality.check_constraints(spark, root).collect()))
    assert got == expect
