"""Explicit schemas of the base tables, the change feeds and the request log.

Names and labels are Spanish, as in the source system; they are the data contract.
Timestamps are wall-clock times without zone (TIMESTAMP_NTZ); money is DECIMAL(10,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USUARIOS = _struct(
    ("id", T.LongType()), ("nombre", T.StringType()), ("correo", T.StringType()),
    ("cedula", T.StringType()), ("contrasena", T.StringType()), ("rol", T.StringType()),
    ("telefono", T.StringType()), ("creado_en", NTZ), ("actualizado_en", NTZ),
)

SERVICIOS = _struct(
    ("id", T.LongType()), ("nombre", T.StringType()), ("descripcion", T.StringType()),
    ("precio", MONEY), ("creado_en", NTZ), ("actualizado_en", NTZ),
)

PRODUCTOS = _struct(
    ("id", T.LongType()), ("nombre", T.StringType()), ("descripcion", T.StringType()),
    ("precio", MONEY), ("imagen", T.StringType()), ("cantidad_disponible", T.IntegerType()),
    ("creado_en", NTZ), ("actualizado_en", NTZ),
)

CITAS = _struct(
    ("id", T.LongType()), ("usuario_id", T.LongType()), ("empleado_id", T.LongType()),
    ("servicio_id", T.LongType()), ("fecha_hora", NTZ), ("estado", T.StringType()),
    ("notas", T.StringType()), ("cancelacion_motivo", T.StringType()),
    ("cedula_invitado", T.StringType()), ("nombre_invitado", T.StringType()),
    ("telefono_invitado", T.StringType()), ("creado_en", NTZ), ("actualizado_en", NTZ),
)

FACTURA = _struct(
    ("idFact", T.LongType()), ("idCita", T.LongType()), ("fecha", T.DateType()),
    ("impuesto", MONEY), ("subtotal", MONEY), ("total", MONEY), ("observaciones", T.StringType()),
    ("numero_factura", T.StringType()), ("fecha_emision", NTZ), ("estado", T.StringType()),
    ("metodo_pago", T.StringType()), ("actualizado_en", NTZ), ("usuario_id", T.LongType()),
)

DETALLEFACTURA = _struct(
    ("idDetalle", T.LongType()), ("idFact", T.LongType()), ("idProducto", T.LongType()),
    ("idServicio", T.LongType()), ("cant", T.IntegerType()), ("precio", MONEY),
    ("subtotal", MONEY), ("detallePersonalizado", T.StringType()), ("descripcion", T.StringType()),
)

ALERTAS_INVENTARIO = _struct(
    ("id", T.LongType()), ("producto_id", T.LongType()), ("producto_nombre", T.StringType()),
    ("cantidad_actual", T.IntegerType()), ("fecha_alerta", NTZ), ("estado", T.StringType()),
)


def change_feed(row: T.StructType) -> T.StructType:
    """Schema of a row-level change feed over a table with schema ``row``."""
    return _struct(
        ("seq", T.LongType()), ("op", T.StringType()), ("ts", NTZ), ("actor", T.StringType()),
        ("before", row), ("after", row),
    )


SOLICITUDES = _struct(
    ("seq", T.LongType()), ("recibido_en", NTZ), ("metodo", T.StringType()), ("ruta", T.StringType()),
    ("usuario_id", T.LongType()), ("rol", T.StringType()), ("cuerpo", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "usuarios": USUARIOS,
    "servicios": SERVICIOS,
    "productos": PRODUCTOS,
    "citas": CITAS,
    "factura": FACTURA,
    "detallefactura": DETALLEFACTURA,
    "alertas_inventario": ALERTAS_INVENTARIO,
    "cambios_usuarios": change_feed(USUARIOS),
    "cambios_productos": change_feed(PRODUCTOS),
    "cambios_servicios": change_feed(SERVICIOS),
    "cambios_citas": change_feed(CITAS),
    "solicitudes": SOLICITUDES,
}

BASE_TABLES = ["usuarios", "servicios", "productos", "citas", "factura", "detallefactura"]

# Appointment states accepted by the source schema.
ESTADOS_CITA = ["pendiente", "confirmada", "rechazada", "cancelada", "atendida", "finalizada"]
# User roles accepted by the source schema.
ROLES = ["admin", "empleado", "cliente"]
# Invoice payment states of the billing schema.
ESTADOS_FACTURA = ["pendiente", "pagada", "anulada"]
# Appointment states that do not occupy a slot.
ESTADOS_LIBRES = ["cancelada", "rechazada"]

# The API routes, as "METHOD template"; numeric path segments are written {id}.
ROUTES = [
    "POST /citas",
    "POST /citas/invitado",
    "POST /usuarios",
    "POST /admin/usuarios",
    "POST /servicios",
    "PUT /servicios/{id}",
    "DELETE /servicios/{id}",
    "POST /productos",
    "PUT /productos/{id}",
    "DELETE /productos/{id}",
    "PUT /citas/{id}/confirmar",
    "PUT /citas/{id}/rechazar",
    "PUT /citas/{id}/cancelar",
    "POST /cita/{id}/finalizar",
    "PUT /citas/{id}",
    "POST /cita/{id}/factura",
    "PUT /alertas/inventario/{id}/resolver",
    "POST /facturas/{id}/items",
    "PUT /facturas/{id}/estado",
]

# Routes that may be called without a body.
ROUTES_WITHOUT_BODY = [
    "DELETE /servicios/{id}",
    "DELETE /productos/{id}",
    "PUT /citas/{id}/confirmar",
    "PUT /citas/{id}/rechazar",
    "POST /cita/{id}/finalizar",
    "POST /cita/{id}/factura",
    "PUT /alertas/inventario/{id}/resolver",
]
