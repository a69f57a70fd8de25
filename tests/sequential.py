"""Row-at-a-time reference implementations of the order-dependent request jobs.

They walk the request log in seq order exactly as the rules read, keeping state in plain
Python dictionaries, and serve as brute-force checks of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
ROUTES = {
    "POST /citas", "POST /citas/invitado", "POST /usuarios", "POST /admin/usuarios", "POST /servicios",
    "PUT /servicios/{id}", "DELETE /servicios/{id}", "POST /productos", "PUT /productos/{id}",
    "DELETE /productos/{id}", "PUT /citas/{id}/confirmar", "PUT /citas/{id}/rechazar", "PUT /citas/{id}/cancelar",
    "POST /cita/{id}/finalizar", "PUT /citas/{id}", "POST /cita/{id}/factura",
    "PUT /alertas/inventario/{id}/resolver", "POST /facturas/{id}/items", "PUT /facturas/{id}/estado",
}


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def nn(v):
    """None for pandas missing values."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def template(metodo: str, ruta: str) -> tuple[str, int | None]:
    path = ruta[:-1] if ruta.endswith("/") else ruta
    parts = path.split("/")
    rid = None
    for i, seg in enumerate(parts):
        if i > 0 and seg.isdigit() and seg.isascii():
            parts[i] = "{id}"
            rid = int(seg) if int(seg) < 2 ** 63 else None
    return f"{metodo} {'/'.join(parts)}", rid


def body_of(text):
    text = nn(text)
    if text is None:
        return None
    try:
        return json.loads(text.strip())
    except ValueError:
        return None


def requests(root: str, *templates: str) -> list[dict]:
    log = load(root, "solicitudes").drop_duplicates("seq").sort_values("seq")
    out = []
    for r in log.to_dict("records"):
        plantilla, rid = template(r["metodo"], r["ruta"])
        if plantilla in templates:
            r = {k: nn(v) for k, v in r.items()}
            r.update(plantilla=plantilla, recurso_id=rid, body=body_of(r["cuerpo"]))
            out.append(r)
    return out


def present(body, name):
    return isinstance(body, dict) and body.get(name) is not None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def fold(s):
    return None if s is None else s.rstrip(" ").lower()


def wall_clock(text):
    local = re.sub(r"(Z|[+-]\d{2}:\d{2})$", "", text)
    try:
        return dt.datetime.fromisoformat(local)
    except ValueError:
        return None


def transitions(root: str) -> dict[int, tuple]:
    citas = load(root, "citas")
    state = {int(r.id): r.estado for r in citas.itertuples()}
    slots: dict = {}
    for r in citas.itertuples():
        if nn(r.empleado_id) is not None and r.estado not in ("cancelada", "rechazada"):
            slots[(r.empleado_id, r.fecha_hora)] = slots.get((r.empleado_id, r.fecha_hora), 0) + 1
    guard = {}
    for r in citas.itertuples():
        live = r.estado not in ("cancelada", "rechazada")
        others = slots.get((r.empleado_id, r.fecha_hora), 0) - (1 if live else 0) if nn(r.empleado_id) is not None else 0
        guard[int(r.id)] = (others >= 1, r.fecha_hora.hour < 8 or r.fecha_hora.hour >= 18)
    actions = {"PUT /citas/{id}/confirmar": "confirmar", "PUT /citas/{id}/rechazar": "rechazar",
               "PUT /citas/{id}/cancelar": "cancelar", "POST /cita/{id}/finalizar": "finalizar"}
    target = {"confirmar": "confirmada", "rechazar": "rechazada", "cancelar": "cancelada", "finalizar": "finalizada"}
    valid = {"confirmar": {"pendiente"}, "rechazar": {"pendiente"}, "cancelar": {"pendiente", "confirmada"},
             "finalizar": {"confirmada"}}
    out = {}
    for r in requests(root, *actions):
        a = actions[r["plantilla"]]
        cid = r["recurso_id"]
        rol = r["rol"]
        why = None
        b = r["body"]
        reason = b.get("motivo") if isinstance(b, dict) else None
        if (a in ("confirmar", "rechazar") and rol != "admin") or (a == "finalizar" and rol not in ("admin", "empleado")) \
                or (a == "cancelar" and rol is None):
            why = "permiso"
        elif a == "cancelar" and not (isinstance(reason, str) and reason != ""):
            why = "motivo"
        elif cid not in state:
            why = "no_existe"
        elif state[cid] not in valid[a]:
            why = "estado"
        elif guard[cid][0]:
            why = "conflicto"
        elif guard[cid][1]:
            why = "horario"
        if why is None:
            state[cid] = target[a]
        out[r["seq"]] = (cid, a, why is None, why, state.get(cid))
    return out


def edits(root: str) -> dict[int, tuple]:
    citas = load(root, "citas")
    servicios = set(int(x) for x in load(root, "servicios").id)
    pos = {}
    for r in citas.itertuples():
        pos[int(r.id)] = (nn(r.empleado_id), r.fecha_hora.to_pydatetime(), r.estado)
    out = {}
    for r in requests(root, "PUT /citas/{id}"):
        b = r["body"]
        cid = r["recurso_id"]
        why = None
        fh = b.get("fecha_hora") if isinstance(b, dict) else None
        if r["rol"] != "admin":
            why = "permiso"
        elif not isinstance(b, dict) or (present(b, "servicio_id") and not is_int(b["servicio_id"])) \
                or (present(b, "empleado_id") and not is_int(b["empleado_id"])) \
                or (fh is not None and not (isinstance(fh, str) and RFC3339.match(fh) and wall_clock(fh))):
            why = "cuerpo"
        if why is None:
            est = b.get("estado") if isinstance(b.get("estado"), str) else ""
            sid = b.get("servicio_id") or 0
            emp = b.get("empleado_id")
            when = wall_clock(fh) if fh is not None else dt.datetime(1, 1, 1)
            if est not in ("pendiente", "confirmada", "cancelada", "rechazada", "atendida"):
                why = "estado"
            elif cid in pos:
                if sid == 0 or sid not in servicios:
                    why = "servicio"
                elif emp is not None and any(k != cid and p[0] == emp and p[1] == when
                                           and p[2] not in ("cancelada", "rechazada") for k, p in pos.items()):
                    why = "conflicto"
                elif when.hour < 8 or when.hour >= 18:
                    why = "horario"
                if why is None:
                    pos[cid] = (emp, when, est)
        out[r["seq"]] = (cid, why is None, why)
    return out


def signups(root: str) -> dict[int, tuple]:
    users = load(root, "usuarios")
    correos = set(fold(nn(x)) for x in users.correo if nn(x) is not None)
    cedulas = set(fold(nn(x)) for x in users.cedula if nn(x) is not None)
    fields = ["nombre", "correo", "cedula", "telefono", "contrasena", "rol"]
    out = {}
    for r in requests(root, "POST /usuarios", "POST /admin/usuarios"):
        b = r["body"]
        admin = r["plantilla"] == "POST /admin/usuarios"
        why = None
        if not isinstance(b, dict) or any(present(b, f) and not isinstance(b[f], str) for f in fields):
            why = "cuerpo"
            vals = {f: None for f in fields}
        else:
            vals = {f: b.get(f) if isinstance(b.get(f), str) else "" for f in fields}
        if why is None:
            if admin and r["rol"] != "admin":
                why = "permiso"
            elif admin and vals["rol"] not in ("admin", "empleado", "cliente"):
                why = "rol"
            elif fold(vals["correo"]) in correos:
                why = "correo"
            elif fold(vals["cedula"]) in cedulas:
                why = "cedula"
        if why is None:
            correos.add(fold(vals["correo"]))
            cedulas.add(fold(vals["cedula"]))
        rol = (vals["rol"] if admin else "cliente") if why is None else None
        out[r["seq"]] = (why is None, why, rol, vals["correo"], vals["cedula"])
    return out


def sales(root: str) -> dict[int, tuple]:
    prods = load(root, "productos")
    stock = {int(r.id): int(r.cantidad_disponible) for r in prods.itertuples()}
    lines = load(root, "detallefactura")
    lines = lines[lines.idProducto.notna()].sort_values("idDetalle")
    out = {}
    for r in lines.itertuples():
        p = int(r.idProducto)
        if p not in stock:
            out[int(r.idDetalle)] = (p, int(r.cant), False, None)
            continue
        s = stock[p]
        ok = s >= 0 and s - int(r.cant) >= 0
        if ok:
            stock[p] = s - int(r.cant)
        out[int(r.idDetalle)] = (p, int(r.cant), ok, stock[p])
    return out


NO_BODY = {"DELETE /servicios/{id}", "DELETE /productos/{id}", "PUT /citas/{id}/confirmar", "PUT /citas/{id}/rechazar",
           "POST /cita/{id}/finalizar", "POST /cita/{id}/factura", "PUT /alertas/inventario/{id}/resolver"}


def ingest(root: str) -> dict[int, tuple]:
    log = load(root, "solicitudes").drop_duplicates("seq")
    out = {}
    for r in log.to_dict("records"):
        r = {k: nn(v) for k, v in r.items()}
        path = r["ruta"][:-1] if r["ruta"].endswith("/") else r["ruta"]
        parts = path.split("/")
        rid, bad_id = None, False
        for i, seg in enumerate(parts):
            if i > 0 and seg.isdigit() and seg.isascii():
                parts[i] = "{id}"
                if int(seg) < 2 ** 63:
                    rid = int(seg)
                else:
                    bad_id = True
        plantilla = f"{r['metodo']} {'/'.join(parts)}"
        text = r["cuerpo"]
        empty = text is None or text.strip() == ""
        body = body_of(text)
        if plantilla not in ROUTES or bad_id:
            why = "ruta"
        elif not isinstance(body, dict) and not (empty and plantilla in NO_BODY):
            why = "cuerpo"
        else:
            why = None
        out[r["seq"]] = (plantilla, rid, why is None, why)
    return out


def bookings(root: str) -> dict[int, tuple]:
    servicios = set(int(x) for x in load(root, "servicios").id)
    out = {}
    plain = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    for r in requests(root, "POST /citas", "POST /citas/invitado"):
        b = r["body"]
        guest = r["plantilla"] == "POST /citas/invitado"
        fields = ["nombre_invitado", "cedula_invitado", "telefono_invitado"]
        fh = b.get("fecha_hora") if isinstance(b, dict) else None
        bad = not isinstance(b, dict) or (present(b, "servicio_id") and not is_int(b["servicio_id"])) \
            or (present(b, "fecha_hora") and not isinstance(fh, str)) \
            or (guest and any(present(b, f) and not isinstance(b[f], str) for f in fields)) \
            or (not guest and isinstance(fh, str) and not (RFC3339.match(fh) and wall_clock(fh)))
        why, sid, when = None, None, None
        if bad:
            why = "cuerpo"
        else:
            sid = b.get("servicio_id") or 0
            when = wall_clock(fh) if isinstance(fh, str) else None
            s = lambda f: b.get(f) if isinstance(b.get(f), str) else ""
            if guest and (any(s(f) == "" for f in fields + ["fecha_hora"]) or sid == 0):
                why = "datos"
            elif guest and not (plain.match(fh) and when):
                why = "fecha"
            elif (when or dt.datetime(1, 1, 1)) < r["recibido_en"]:
                why = "pasada"
            elif sid not in servicios:
                why = "servicio"
            elif when.hour < 8 or when.hour >= 18:
                why = "horario"
        ok = why is None
        out[r["seq"]] = (ok, why, None if guest else r["usuario_id"],
                         None if bad else (b.get("servicio_id") if is_int(b.get("servicio_id")) else None),
                         None if bad or fh is None else when, "pendiente" if ok else None)
    return out


def cancellations(root: str) -> dict[int, tuple]:
    owner = {int(r.id): (nn(r.usuario_id), r.fecha_hora.to_pydatetime()) for r in load(root, "citas").itertuples()}
    out = {}
    for r in requests(root, "PUT /citas/{id}/cancelar"):
        cid = r["recurso_id"]
        if cid not in owner:
            why = "no_existe"
        elif r["rol"] == "admin":
            why = None
        elif r["rol"] == "cliente" and owner[cid][0] is not None and r["usuario_id"] == owner[cid][0]:
            why = None if owner[cid][1] - r["recibido_en"] >= dt.timedelta(hours=12) else "aviso"
        else:
            why = "permiso"
        out[r["seq"]] = (cid, why is None, why)
    return out


def invoicing(root: str, staff_only: bool = True) -> dict[int, tuple]:
    citas = load(root, "citas")
    done = {int(r.id): int(r.servicio_id) for r in citas.itertuples() if r.estado == "finalizada"}
    billed = set(int(x) for x in load(root, "factura").idCita.dropna())
    out = {}
    for r in requests(root, "POST /cita/{id}/factura"):
        cid = r["recurso_id"]
        if staff_only and r["rol"] not in ("admin", "empleado"):
            why = "permiso"
        elif cid not in done:
            why = "no_finalizada"
        elif cid in billed:
            why = "ya_facturada"
        else:
            why = None
            billed.add(cid)
        out[r["seq"]] = (cid, why is None, why)
    return out


def item_additions(root: str) -> dict[int, tuple]:
    fact = {int(r.idFact): nn(r.estado) for r in load(root, "factura").itertuples()}
    cat = {("producto", int(r.id)): r.precio for r in load(root, "productos").itertuples()}
    cat.update({("servicio", int(r.id)): r.precio for r in load(root, "servicios").itertuples()})
    lines: dict = {}
    det = load(root, "detallefactura").sort_values("idDetalle")
    for r in det.itertuples():
        if nn(r.idProducto) is None and nn(r.idServicio) is None:
            continue
        key = (int(r.idFact), "producto" if nn(r.idProducto) is not None else "servicio",
               int(r.idProducto) if nn(r.idProducto) is not None else int(r.idServicio))
        lines.setdefault(key, [int(r.cant), r.precio])
    out = {}
    for r in requests(root, "POST /facturas/{id}/items"):
        b = r["body"]
        fid = r["recurso_id"]
        tipo = b.get("tipo_item") if isinstance(b, dict) else None
        bad = not isinstance(b, dict) or tipo not in ("producto", "servicio") \
            or (present(b, "item_id") and not is_int(b["item_id"])) \
            or (present(b, "cantidad") and not is_int(b["cantidad"]))
        item = None if bad else b.get("item_id")
        if bad:
            why = "cuerpo"
        elif fid not in fact or fact[fid] == "anulada":
            why = "factura"
        elif (tipo, item) not in cat:
            why = "item"
        else:
            why = None
        res = (None, None)
        if why is None:
            qty = b.get("cantidad") if b.get("cantidad") is not None else 1
            key = (fid, tipo, item)
            if key in lines:
                lines[key][0] += qty
            else:
                lines[key] = [qty, cat[(tipo, item)]]
            res = (lines[key][0], lines[key][1])
        out[r["seq"]] = (fid, None if bad else tipo, item, why is None, why) + res
    return out


def invoice_states(root: str) -> dict[int, tuple]:
    fact = {int(r.idFact): [nn(r.estado), nn(r.metodo_pago), nn(r.actualizado_en)] for r in load(root, "factura").itertuples()}
    for r in requests(root, "PUT /facturas/{id}/estado"):
        b = r["body"]
        fid = r["recurso_id"]
        if not isinstance(b, dict) or (present(b, "estado") and not isinstance(b["estado"], str)) \
                or (present(b, "metodo_pago") and not isinstance(b["metodo_pago"], str)):
            continue
        if b.get("estado") not in ("pendiente", "pagada", "anulada") or fid not in fact:
            continue
        fact[fid][0] = b["estado"]
        if b.get("metodo_pago") is not None:
            fact[fid][1] = b["metodo_pago"]
        fact[fid][2] = r["recibido_en"]
    return {k: tuple(v) for k, v in fact.items()}


PRICE_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
QTY_TEXT = re.compile(r"^[+-]?[0-9]+$")


def products(root: str) -> dict[int, tuple]:
    import decimal
    image = {int(r.id): nn(r.imagen) for r in load(root, "productos").itertuples()}
    fields = ["nombre", "descripcion", "precio", "cantidad", "imagen"]
    out = {}
    for r in requests(root, "POST /productos", "PUT /productos/{id}"):
        b = r["body"]
        crear = r["plantilla"] == "POST /productos"
        pid = None if crear else r["recurso_id"]
        if r["rol"] != "admin":
            why = "permiso"
        elif not isinstance(b, dict) or any(present(b, f) and not isinstance(b[f], str) for f in fields):
            why = "cuerpo"
        else:
            v = {f: b.get(f) if isinstance(b.get(f), str) else "" for f in fields}
            if not PRICE_TEXT.match(v["precio"]):
                why = "precio"
            elif not QTY_TEXT.match(v["cantidad"]) or not -2 ** 31 <= int(v["cantidad"]) < 2 ** 31:
                why = "cantidad"
            else:
                why = None
        price = qty = img = None
        if why is None:
            price = decimal.Decimal(v["precio"]).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            qty = int(v["cantidad"])
            if crear:
                img = v["imagen"] or None
            else:
                if v["imagen"] and pid in image:
                    image[pid] = v["imagen"]
                img = image.get(pid)
        out[r["seq"]] = ("crear" if crear else "actualizar", pid, why is None, why, price, qty, img)
    return out


def new_services(root: str) -> dict[int, tuple]:
    import decimal
    out = {}
    for r in requests(root, "POST /servicios"):
        b = r["body"]
        if r["rol"] != "admin":
            why = "permiso"
        elif not isinstance(b, dict) or (present(b, "nombre") and not isinstance(b["nombre"], str)) \
                or (present(b, "descripcion") and not isinstance(b["descripcion"], str)) \
                or (present(b, "precio") and (isinstance(b["precio"], bool) or not isinstance(b["precio"], (int, float)))):
            why = "cuerpo"
        elif not isinstance(b.get("nombre"), str) or b["nombre"] == "" or b.get("precio") is None or b["precio"] <= 0:
            why = "datos"
        else:
            why = None
        ok = why is None
        price = decimal.Decimal(str(b["precio"])).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) \
            if ok else None
        out[r["seq"]] = (ok, why, b["nombre"] if ok else None,
                         (b.get("descripcion") if isinstance(b.get("descripcion"), str) else "") if ok else None, price)
    return out


def service_edits(root: str) -> dict[int, tuple]:
    used = set(int(x) for x in load(root, "citas").servicio_id.dropna())
    out = {}
    for r in requests(root, "PUT /servicios/{id}"):
        b = r["body"]
        num = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)  # JSON number
        if r["rol"] != "admin":
            why = "permiso"
        elif not isinstance(b, dict) or (present(b, "nombre") and not isinstance(b["nombre"], str)) \
                or (present(b, "descripcion") and not isinstance(b["descripcion"], str)) \
                or (present(b, "precio") and not num(b["precio"])):
            why = "cuerpo"
        elif r["recurso_id"] in used:
            why = "en_uso"
        else:
            why = None
        out[r["seq"]] = (r["recurso_id"], why is None, why)
    return out


def deletions(root: str) -> dict[int, tuple]:
    citas = load(root, "citas")
    det = load(root, "detallefactura")
    svc_refs = set(int(x) for x in citas.servicio_id.dropna()) | set(int(x) for x in det.idServicio.dropna())
    prod_refs = set(int(x) for x in det.idProducto.dropna())
    out = {}
    for r in requests(root, "DELETE /servicios/{id}", "DELETE /productos/{id}"):
        tabla = "servicios" if r["plantilla"] == "DELETE /servicios/{id}" else "productos"
        refs = svc_refs if tabla == "servicios" else prod_refs
        why = "permiso" if r["rol"] != "admin" else ("referenciado" if r["recurso_id"] in refs else None)
        out[r["seq"]] = (tabla, r["recurso_id"], why is None, why)
    return out


def resolved_alerts(root: str) -> dict[int, tuple]:
    alerts = {int(r.id): [nn(r.fecha_alerta), r.estado] for r in load(root, "alertas_inventario").itertuples()}
    valid_text = {r["seq"]: r for r in requests(root, "PUT /alertas/inventario/{id}/resolver")}
    for seq in sorted(valid_text):
        r = valid_text[seq]
        if r["rol"] in ("admin", "empleado") and r["recurso_id"] in alerts:
            alerts[r["recurso_id"]] = [r["recibido_en"], "RESUELTO"]
    return {k: tuple(v) for k, v in alerts.items()}
