"""Read-side listings and lookups: appointment reports and lists, invoice lists and documents,
latest rows per key, sorted catalogues, directory, searches and role-scoped views.

Sorted listings end in a global ``orderBy``, which Spark runs as a range-partitioned sort
(sampled bounds, then per-partition sorts), so they scale with the data. Latest-per-key
picks use ``max_by`` over a struct ordering key, an aggregate with map-side partial results,
so a very active key costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import date_text, fold_key, text_or_empty
from agendix.operators.joins import left_join_nullable
from agendix.operators.ordering import global_position
from agendix.operators.shape import conform
from agendix.sources.tables import Tables

APPOINTMENTS_REPORT_COLUMNS = (
    "id BIGINT, cliente STRING, cedula STRING, servicio STRING, precio DECIMAL(10,2), fecha STRING, hora STRING, "
    "estado STRING, empleado STRING"
)


def appointments_report(spark: SparkSession, root: str, inicio: str = "2025-06-01", fin: str = "2025-06-30",
                        empleado_id: int | None = None) -> DataFrame:
    """Confirmed or attended appointments of registered clients whose date lies in [inicio, fin].

    The date test is written as a half-open timestamp range so it reaches the Parquet reader.
    """
    t = Tables(spark, root)
    c = t.citas.filter(
        F.col("estado").isin("confirmada", "atendida") & F.col("usuario_id").isNotNull()
        & (F.col("fecha_hora") >= F.to_timestamp_ntz(F.lit(inicio)))
        & (F.col("fecha_hora") < F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(fin)), 1).cast("string")))
    )
    if empleado_id is not None:
        c = c.filter(F.col("empleado_id") == F.lit(empleado_id))
    svc = t.servicios.select(F.col("id").alias("servicio_id"), F.col("nombre").alias("servicio"),
                                               "precio")
    users = t.usuarios.select(F.col("id").alias("usuario_id"), F.col("nombre").alias("cliente"), "cedula")
    df = c.join(svc, "servicio_id").join(users, "usuario_id")
    staff = t.usuarios.select(F.col("id").alias("empleado_id"), F.col("nombre").alias("empleado"))
    df = left_join_nullable(df, staff, "empleado_id", "empleado_id", spread="id")
    df = df.select("id", "cliente", "cedula", "servicio", "precio", date_text("fecha_hora", "yyyy-MM-dd").alias("fecha"),
                   date_text("fecha_hora", "HH:mm").alias("hora"), "estado",
                   text_or_empty("empleado").alias("empleado"), "fecha_hora").orderBy("fecha_hora", "id")
    return conform(df, APPOINTMENTS_REPORT_COLUMNS)


USER_APPOINTMENTS_COLUMNS = (
    "id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING, tipo STRING, "
    "servicio STRUCT<id: BIGINT, nombre: STRING, precio: DECIMAL(10,2)>, "
    "cliente STRUCT<id: BIGINT, nombre: STRING, cedula: STRING, correo: STRING>"
)


def user_appointments(spark: SparkSession, root: str, usuario_id: int | None = None) -> DataFrame:
    """Registered clients' appointments with nested service and client objects, newest first."""
    t = Tables(spark, root)
    c = t.citas.select("id", "usuario_id", "servicio_id", "fecha_hora", "estado").filter(F.col("usuario_id").isNotNull())
    if usuario_id is not None:
        c = c.filter(F.col("usuario_id") == F.lit(usuario_id))
    svc = t.servicios.select(
        F.col("id").alias("servicio_id"),
        F.struct(F.col("id"), F.col("nombre"), F.col("precio")).alias("servicio"))
    users = t.usuarios.select(F.col("id").alias("usuario_id"),
                              F.struct("id", "nombre", "cedula", "correo").alias("cliente"))
    df = c.join(svc, "servicio_id").join(users, "usuario_id").withColumn("tipo", F.lit("usuario"))
    return conform(df.orderBy(F.col("fecha_hora").desc(), F.col("id").desc()), USER_APPOINTMENTS_COLUMNS)


INVOICE_LIST_COLUMNS = (
    "idFact BIGINT, idCita BIGINT, nombre_cliente STRING, cedula_cliente STRING, fecha DATE, "
    "fecha_cita TIMESTAMP_NTZ, total DECIMAL(10,2), estado STRING"
)


def list_invoices(factura: DataFrame, citas: DataFrame, usuarios: DataFrame) -> DataFrame:
    appts = citas.select(F.col("id").alias("idCita"), F.col("fecha_hora").alias("fecha_cita"), "usuario_id",
                         "nombre_invitado", "cedula_invitado")
    df = factura.select("idFact", "idCita", "fecha", "total").join(appts, "idCita")
    users = usuarios.select(F.col("id").alias("u_id"), F.col("nombre").alias("u_nombre"),
                            F.col("cedula").alias("u_cedula"))
    df = left_join_nullable(df, users, "usuario_id", "u_id", spread="idFact")
    df = df.select("idFact", "idCita",
                   F.coalesce("u_nombre", "nombre_invitado").alias("nombre_cliente"),
                   F.coalesce("u_cedula", "cedula_invitado").alias("cedula_cliente"),
                   "fecha", "fecha_cita", "total", F.lit("activa").alias("estado"))
    return conform(df.orderBy(F.col("fecha").desc(), F.col("idFact").desc()), INVOICE_LIST_COLUMNS)


def invoice_list(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with client name and ID, appointment time and a constant active state, newest first."""
    t = Tables(spark, root)
    return list_invoices(t.factura, t.citas, t.usuarios)


INVOICE_SEARCH_COLUMNS = (
    "idFact BIGINT, numero_factura STRING, idCita BIGINT, cliente_nombre STRING, cliente_cedula STRING, "
    "cliente_correo STRING, subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2), estado STRING, "
    "metodo_pago STRING, fecha_emision TIMESTAMP_NTZ"
)


def invoice_search(spark: SparkSession, root: str, estado: str | None = "pendiente",
                   desde: str | None = "2025-01-01 00:00:00", hasta: str | None = "2025-06-30 23:59:59") -> DataFrame:
    """Invoices by optional payment state and issue-time range; counter sales are kept.

    Only the supplied predicates are added, so they reach the Parquet reader as pushed filters.
    """
    t = Tables(spark, root)
    f = t.factura
    if estado is not None:
        f = f.filter(F.col("estado") == F.lit(estado))
    if desde is not None:
        f = f.filter(F.col("fecha_emision") >= F.to_timestamp_ntz(F.lit(desde)))
    if hasta is not None:
        f = f.filter(F.col("fecha_emision") <= F.to_timestamp_ntz(F.lit(hasta)))
    f = f.select("idFact", "numero_factura", "idCita", "subtotal", "impuesto", "total", "estado", "metodo_pago",
                 "fecha_emision", F.col("usuario_id").alias("inv_user"))
    appts = t.citas.select(F.col("id").alias("c_id"), F.col("usuario_id").alias("cita_user"),
                           "nombre_invitado", "cedula_invitado")
    df = left_join_nullable(f, appts, "idCita", "c_id", spread="idFact")
    df = df.withColumn("__client", F.coalesce("inv_user", "cita_user"))
    users = t.usuarios.select(F.col("id").alias("u_id"), F.col("nombre").alias("u_nombre"),
                              F.col("cedula").alias("u_cedula"), F.col("correo").alias("u_correo"),
                              F.lit(True).alias("__found"))
    # The invoice's own user wins, then the appointment's user; a user id that names nobody
    # falls through to the next source.
    inv_u = users.select(*[F.col(c).alias("i" + c) for c in users.columns])
    cit_u = users.select(*[F.col(c).alias("c" + c) for c in users.columns])
    df = left_join_nullable(df, inv_u, "inv_user", "iu_id", spread="idFact")
    df = left_join_nullable(df, cit_u, "cita_user", "cu_id", spread="idFact")
    by_inv = F.col("i__found").isNotNull()
    by_cita = F.col("c__found").isNotNull()

    def pick(a, b, g):
        return F.when(by_inv, F.col(a)).when(by_cita, F.col(b)).otherwise(g)
    df = df.select("idFact", "numero_factura", "idCita",
                   pick("iu_nombre", "cu_nombre", F.col("nombre_invitado")).alias("cliente_nombre"),
                   pick("iu_cedula", "cu_cedula", F.col("cedula_invitado")).alias("cliente_cedula"),
                   pick("iu_correo", "cu_correo", F.lit(None).cast("string")).alias("cliente_correo"),
                   "subtotal", "impuesto", "total", "estado", "metodo_pago", "fecha_emision")
    return conform(df.orderBy(F.col("fecha_emision").desc(), F.col("idFact").desc()), INVOICE_SEARCH_COLUMNS)


INVOICE_DOCUMENTS_COLUMNS = (
    "idFact BIGINT, idCita BIGINT, fecha DATE, subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2), "
    "observaciones STRING, cliente STRUCT<usuario_id: BIGINT, nombre: STRING, cedula: STRING, correo: STRING>, "
    "detalles ARRAY<STRUCT<idDetalle: BIGINT, tipo: STRING, item_id: BIGINT, nombre: STRING, cant: INT, "
    "precio: DECIMAL(10,2), subtotal: DECIMAL(10,2)>>"
)


def build_invoice_documents(factura, detallefactura, citas, usuarios, productos, servicios) -> DataFrame:
    """One nested document per invoice: header, client block and the lines ordered by idDetalle.

    The line array is one invoice's lines, a naturally small group; it is sorted by idDetalle
    inside the aggregate, so no global ordering is needed.
    """
    appts = citas.select(F.col("id").alias("idCita"), "usuario_id", "nombre_invitado", "cedula_invitado")
    heads = factura.select("idFact", "idCita", "fecha", "subtotal", "impuesto", "total", "observaciones") \
        .join(appts, "idCita")
    users = usuarios.select(F.col("id").alias("u_id"), F.col("nombre").alias("u_nombre"),
                            F.col("cedula").alias("u_cedula"), F.col("correo").alias("u_correo"))
    heads = left_join_nullable(heads, users, "usuario_id", "u_id", spread="idFact")
    reg = F.col("usuario_id").isNotNull()
    heads = heads.withColumn("cliente", F.struct(
        F.when(reg, F.col("usuario_id")).otherwise(F.lit(0)).cast("bigint").alias("usuario_id"),
        text_or_empty(F.when(reg, F.col("u_nombre")).otherwise(F.col("nombre_invitado"))).alias("nombre"),
        text_or_empty(F.when(reg, F.col("u_cedula")).otherwise(F.col("cedula_invitado"))).alias("cedula"),
        text_or_empty(F.when(reg, F.col("u_correo")).otherwise(F.lit("No disponible"))).alias("correo"),
    ))
    prod = productos.select(F.col("id").alias("idProducto"), F.col("nombre").alias("p_nombre"))
    svc = servicios.select(F.col("id").alias("idServicio"), F.col("nombre").alias("s_nombre"))
    lines = detallefactura.select("idDetalle", "idFact", "idProducto", "idServicio", "cant", "precio", "subtotal")
    lines = left_join_nullable(lines, prod, "idProducto", "idProducto", spread="idDetalle").join(svc, "idServicio", "left")
    is_p = F.col("idProducto").isNotNull()
    lines = lines.select("idFact", F.struct(
        F.col("idDetalle"),
        F.when(is_p, "producto").otherwise("servicio").alias("tipo"),
        F.when(is_p, F.col("idProducto")).otherwise(F.col("idServicio")).alias("item_id"),
        F.when(is_p, F.col("p_nombre")).otherwise(F.col("s_nombre")).alias("nombre"),
        "cant", "precio", "subtotal").alias("d"))
    grouped = lines.groupBy("idFact").agg(F.array_sort(F.collect_list("d")).alias("detalles"))
    df = heads.join(grouped, "idFact", "left").withColumn(
        "detalles", F.coalesce(F.col("detalles"), F.array().cast(
            "array<struct<idDetalle:bigint,tipo:string,item_id:bigint,nombre:string,cant:int,"
            "precio:decimal(10,2),subtotal:decimal(10,2)>>")))
    return conform(df, INVOICE_DOCUMENTS_COLUMNS)


def invoice_documents(spark: SparkSession, root: str, invoices: list[int] | None = None,
                      appointments: list[int] | None = None) -> DataFrame:
    """One nested document per invoice (all invoices, or those of the given ids)."""
    t = Tables(spark, root)
    f = t.factura
    if invoices is not None:
        f = f.filter(F.col("idFact").isin(list(invoices)))
    if appointments is not None:
        f = f.filter(F.col("idCita").isin(list(appointments)))
    lines = t.detallefactura.join(f.select("idFact"), "idFact", "left_semi") if (invoices or appointments) \
        else t.detallefactura
    return build_invoice_documents(f, lines, t.citas, t.usuarios, t.productos, t.servicios)


INVOICE_ITEM_LISTING_COLUMNS = (
    "numero_factura STRING, idDetalle BIGINT, tipo_item STRING, item_id BIGINT, descripcion STRING, cant INT, "
    "precio DECIMAL(10,2), subtotal DECIMAL(10,2)"
)


def invoice_item_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every numbered invoice's lines, ordered by invoice number, item type and description."""
    t = Tables(spark, root)
    inv = t.factura.filter(F.col("numero_factura").isNotNull()).select("idFact", "numero_factura")
    is_p = F.col("idProducto").isNotNull()
    df = t.detallefactura.join(inv, "idFact").select(
        "numero_factura", "idDetalle", F.when(is_p, "producto").otherwise("servicio").alias("tipo_item"),
        F.when(is_p, F.col("idProducto")).otherwise(F.col("idServicio")).alias("item_id"),
        "descripcion", "cant", "precio", "subtotal")
    df = df.orderBy("numero_factura", "tipo_item", F.col("descripcion").asc_nulls_first(), "idDetalle")
    return conform(df, INVOICE_ITEM_LISTING_COLUMNS)


def invoice_statements(spark: SparkSession, root: str) -> DataFrame:
    """Printable statements: a file name and five text lines per listed invoice."""
    t = Tables(spark, root)
    inv = list_invoices(t.factura, t.citas, t.usuarios)
    df = inv.select(
        "idFact",
        F.concat(F.lit("factura_"), F.col("idFact").cast("string")).alias("nombre_archivo"),
        F.array(
            F.concat(F.lit("FACTURA #"), F.col("idFact").cast("string")),
            F.concat(F.lit("Cliente: "), text_or_empty("nombre_cliente")),
            F.concat(F.lit("Cedula: "), text_or_empty("cedula_cliente")),
            F.concat(F.lit("Fecha: "), text_or_empty(date_text("fecha", "yyyy-MM-dd"))),
            F.concat(F.lit("Total: $"), text_or_empty(F.col("total").cast("string"))),
        ).alias("lineas"))
    return conform(df, "idFact BIGINT, nombre_archivo STRING, lineas ARRAY<STRING>")


def _latest_by(df: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Row with the latest (fecha_hora, id) per key, as an aggregate (map-side partial max)."""
    best = F.max_by(F.struct(*payload), F.struct("fecha_hora", "id"))
    return df.groupBy(key).agg(best.alias("__b")).select(key, "__b.*")


def latest_guest_appointment(spark: SparkSession, root: str) -> DataFrame:
    """Latest appointment in any state per guest national ID (compared exactly as stored)."""
    t = Tables(spark, root)
    g = t.citas.filter(F.col("usuario_id").isNull() & F.col("cedula_invitado").isNotNull())
    df = _latest_by(g, "cedula_invitado", ["id", "fecha_hora", "estado", "servicio_id", "nombre_invitado",
                                           "telefono_invitado"])
    return conform(df, "cedula_invitado STRING, id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING, "
                       "servicio_id BIGINT, nombre_invitado STRING, telefono_invitado STRING")


def latest_client_appointment(spark: SparkSession, root: str) -> DataFrame:
    """Latest appointment per registered client, with the service nested."""
    t = Tables(spark, root)
    c = t.citas.filter(F.col("usuario_id").isNotNull())
    df = _latest_by(c, "usuario_id", ["id", "fecha_hora", "estado", "servicio_id"])
    svc = t.servicios.select(F.col("id").alias("servicio_id"),
                                               F.struct("id", "nombre", "precio").alias("servicio"))
    df = df.join(svc, "servicio_id", "left")
    return conform(df, "usuario_id BIGINT, id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING, "
                       "servicio STRUCT<id: BIGINT, nombre: STRING, precio: DECIMAL(10,2)>")


def services_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The service catalogue with its position by name, ignoring case and trailing spaces."""
    t = Tables(spark, root)
    df = global_position(t.servicios, [fold_key("nombre"), F.col("id")], "posicion")
    return conform(df, "id BIGINT, nombre STRING, descripcion STRING, precio DECIMAL(10,2), creado_en TIMESTAMP_NTZ, "
                       "actualizado_en TIMESTAMP_NTZ, posicion INT")


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """All users without passwords, with their 1-based position by name.

    The position is a global rank. It is computed without a single-partition window: users
    are range-partitioned by the sort key, each partition counts its rows, and a running sum
    of the (few) partition counts gives each partition's offset.
    """
    t = Tables(spark, root)
    df = t.usuarios.select("id", "nombre", "correo", "cedula", "rol", "telefono", "creado_en")
    return conform(global_position(df, [fold_key("nombre"), F.col("id")], "posicion"),
                   "id BIGINT, nombre STRING, correo STRING, cedula STRING, rol STRING, telefono STRING, "
                   "creado_en TIMESTAMP_NTZ, posicion BIGINT")


def latest_invoices(spark: SparkSession, root: str, n: int = 10, after_id: int | None = None) -> DataFrame:
    """The ``n`` invoices with the greatest idFact (optionally only above ``after_id``); a top-k report."""
    t = Tables(spark, root)
    f = t.factura
    if after_id is not None:
        f = f.filter(F.col("idFact") > F.lit(after_id))
    top = f.select("idFact", "idCita", "fecha", "total", "numero_factura", "estado") \
        .orderBy(F.col("idFact").desc()).limit(n)
    from pyspark.sql import Window
    df = top.withColumn("rango", F.row_number().over(Window.orderBy(F.col("idFact").desc())))
    return conform(df, "idFact BIGINT, idCita BIGINT, fecha DATE, total DECIMAL(10,2), numero_factura STRING, "
                       "estado STRING, rango INT")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per table with its stored row count (repeated rows included)."""
    t = Tables(spark, root)
    names = ["usuarios", "servicios", "productos", "citas", "factura", "detallefactura", "alertas_inventario",
             "cambios_usuarios", "cambios_productos", "cambios_servicios", "cambios_citas", "solicitudes"]
    parts = [t[n].select(F.lit(1).alias("x")).agg(F.count(F.lit(1)).alias("Registros"))
             .select(F.lit(n).alias("Tabla"), "Registros") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "Tabla STRING, Registros BIGINT")


def search_products(spark: SparkSession, root: str, term: str = "champú") -> DataFrame:
    """Products whose lower-cased name matches '%term%'; '%' and '_' in the term stay wildcards."""
    t = Tables(spark, root)
    pattern = "%" + term.lower().replace("\\", "\\\\") + "%"
    df = t.productos.filter(F.lower("nombre").like(pattern)).withColumn("imagen", text_or_empty("imagen"))
    return conform(df, "id BIGINT, nombre STRING, descripcion STRING, precio DECIMAL(10,2), imagen STRING, "
                       "cantidad_disponible INT")


def guest_appointments(spark: SparkSession, root: str, cedula: str | None = None) -> DataFrame:
    """Guest appointments (NULL user), or all appointments of one guest ID, newest first."""
    t = Tables(spark, root)
    c = t.citas
    c = c.filter(F.col("usuario_id").isNull()) if cedula is None else c.filter(F.col("cedula_invitado") == F.lit(cedula))
    df = c.withColumn("tipo", F.lit("invitado")).orderBy(F.col("fecha_hora").desc(), F.col("id").desc())
    return conform(df, "id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING, servicio_id BIGINT, nombre_invitado STRING, "
                       "cedula_invitado STRING, telefono_invitado STRING, tipo STRING")


def role_scoped_appointments(spark: SparkSession, root: str, alcance: str = "reporte", rol: str = "empleado",
                             usuario_id: int = 3) -> DataFrame:
    """Appointments a caller may see: own appointments ('propias'), or the staff report scope ('reporte')."""
    t = Tables(spark, root)
    c = t.citas.select("id", "usuario_id", "empleado_id", "servicio_id", "fecha_hora", "estado")
    c = scope_by_role(c, "citas" if alcance == "propias" else "reporte", rol, usuario_id)
    return conform(c, "id BIGINT, usuario_id BIGINT, empleado_id BIGINT, servicio_id BIGINT, fecha_hora TIMESTAMP_NTZ, "
                      "estado STRING")


def pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Open low-stock alerts, newest first."""
    t = Tables(spark, root)
    df = t.alertas_inventario.filter(F.col("estado") == "PENDIENTE") \
        .orderBy(F.col("fecha_alerta").desc(), F.col("id").desc())
    return conform(df, "id BIGINT, producto_id BIGINT, producto_nombre STRING, cantidad_actual INT, "
                       "fecha_alerta TIMESTAMP_NTZ, estado STRING")


def clients_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """Client statistics with the user's name and e-mail, highest spend first, any role."""
    from agendix.plans.reports import compute_client_stats
    t = Tables(spark, root)
    stats = compute_client_stats(t.citas.select("usuario_id", "servicio_id", "estado", "fecha_hora"), t.servicios)
    users = t.usuarios.select(F.col("id").alias("cliente_id"), "nombre", "correo")
    df = stats.join(users, "cliente_id").orderBy(F.col("gasto_total").desc(), F.col("cliente_id").desc())
    return conform(df, "cliente_id BIGINT, nombre STRING, correo STRING, total_citas BIGINT, citas_completadas BIGINT, "
                       "citas_canceladas BIGINT, gasto_total DECIMAL(12,2), ultima_cita DATE")


def reminder_messages(spark: SparkSession, root: str, ids: list[int] | None = None,
                      desde: str = "2025-07-01 00:00:00", hasta: str = "2025-07-08 00:00:00") -> DataFrame:
    """Reminder notices (e-mail, slot, text) for chosen appointments; guests drop out, nothing is sent."""
    t = Tables(spark, root)
    c = t.citas.select("id", "usuario_id", "fecha_hora").filter(F.col("usuario_id").isNotNull())
    if ids is None:
        c = c.filter((F.col("fecha_hora") >= F.to_timestamp_ntz(F.lit(desde)))
                     & (F.col("fecha_hora") < F.to_timestamp_ntz(F.lit(hasta))))
    else:
        c = c.filter(F.col("id").isin(list(ids)))
    users = t.usuarios.select(F.col("id").alias("usuario_id"), "correo")
    df = c.join(users, "usuario_id").select(
        F.col("id").alias("cita_id"), "correo", "fecha_hora",
        F.concat(F.lit("Notificación enviada a "), F.col("correo"), F.lit(" para su cita el "),
                 date_text("fecha_hora", "yyyy-MM-dd HH:mm")).alias("mensaje"))
    return conform(df, "cita_id BIGINT, correo STRING, fecha_hora TIMESTAMP_NTZ, mensaje STRING")


# Which roles may read each dataset: staff-only and admin-only data of the source system.
DATASET_ROLES = {
    "alertas": ["admin", "empleado"],
    "estadisticas": ["admin", "empleado"],
    "historial_precios": ["admin", "empleado"],
    "usuarios": ["admin", "empleado"],
    "auditoria": ["admin"],
    "facturas": ["admin"],
    "citas_usuarios": ["admin"],
    "citas_invitados": ["admin"],
}


def scope_by_role(df: DataFrame, dataset: str, rol: str | None, usuario_id: int | None = None) -> DataFrame:
    """Rows of ``dataset`` a caller may see.

    'citas' (own appointments): admin sees all, others the rows of their usuario_id.
    'reporte' (staff report): admin all, an employee the rows of their empleado_id, others none.
    Other datasets are visible whole to the roles listed in ``DATASET_ROLES``, else not at all.
    """
    if dataset == "citas":
        return df if rol == "admin" else df.filter(F.col("usuario_id") == F.lit(usuario_id))
    if dataset == "reporte":
        if rol == "admin":
            return df
        if rol == "empleado":
            return df.filter(F.col("empleado_id") == F.lit(usuario_id))
        return df.limit(0)
    return df if rol in DATASET_ROLES.get(dataset, []) else df.limit(0)


def sorted_listing(df: DataFrame, name: str) -> DataFrame:
    """Listing order of the source system: audit trail and price history newest first, services by name."""
    if name == "auditoria":
        return df.orderBy(F.col("fecha_modificacion").desc(), F.col("seq").desc())
    if name == "historial_precios":
        return df.orderBy(F.col("fecha_cambio").desc(), F.col("seq").desc())
    if name == "servicios":
        return df.orderBy(fold_key("nombre"), "id")
    raise ValueError(f"no listing order for {name}")
