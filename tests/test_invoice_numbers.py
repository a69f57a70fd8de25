"""Numbered invoices on rows made up for this test: unknown services, amounts too large, and repeated requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from agendix.plans.invoicing import number_invoices
from agendix.schemas import TABLES
from agendix.sources.output import write_tables

NOW = dt.datetime(2025, 7, 2, 10)


def test_reasons_in_order(spark, tmp_path):
    taxes = [(1, "99999999999"), (1, "99999990"), (1, "5.125"), (1, "99999999999"), (2, "7"), (2, "1"), (3, "1"), (4, None), (5, "1")]
    rows = {
        "solicitudes": [{"seq": i, "recibido_en": NOW, "metodo": "POST", "ruta": f"/cita/{cita}/factura", "cuerpo": tax and f'{{"impuestos": {tax}}}'}
                        for i, (cita, tax) in enumerate(taxes)],
        "citas": [{"id": i, "servicio_id": service, "estado": "finalizada", "fecha_hora": NOW} for i, service in ((1, 1), (2, 99), (4, 1), (5, 1))],
        "servicios": [{"id": 1, "nombre": "Corte", "precio": 1000}],
        "factura": [{"idFact": 1, "idCita": 5, "numero_factura": "FAC-20250101-000041"}], "detallefactura": []}
    tables = {}
    for name, given in rows.items():
        schema = TABLES[name]
        typed = [tuple(Decimal(r[f.name]) if f.name == "precio" and f.name in r else r.get(f.name) for f in schema) for r in given]
        tables[name] = spark.createDataFrame(typed, schema)
    write_tables(spark, str(tmp_path / "salon"), tables)
    got = sorted(tuple(r)[:4] + (r.numero_factura, None if r.total is None else float(r.total)) for r in number_invoices(spark, str(tmp_path / "salon")).collect())
    assert got == [
        (0, 1, False, "cuerpo", None, None), (1, 1, False, "cuerpo", None, None), (2, 1, True, None, "FAC-20250702-000042", 1005.13),
        (3, 1, False, "ya_facturada", None, None), (4, 2, True, None, "FAC-20250702-000043", None), (5, 2, False, "ya_facturada", None, None),
        (6, 3, False, "no_finalizada", None, None), (7, 4, True, None, "FAC-20250702-000044", 1000.0), (8, 5, False, "ya_facturada", None, None)]
