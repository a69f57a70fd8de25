"""The reporting views: enriched appointments, invoice summaries and lines, client statistics
and tiers, stock status, occupancy calendar and the service ranking.

All are plain DataFrame plans. Per-key aggregates are computed before joining (partial
aggregation on the map side makes hot keys cheap), the fixed service catalogue is broadcast
after a bounded size check, and the large user dimension is joined with NULL guest keys
salted so they do not gather in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from agendix.functions import colones, date_text, fold_key, half_up, midnights_between, percent, weekday_name
from agendix.functions.dates import ts_literal
from agendix.operators.joins import join_small, left_join_nullable
from agendix.operators.shape import conform
from agendix.sources.output import publish
from agendix.sources.tables import Tables

DEFAULT_AS_OF = "2025-07-01 00:00:00"

SERVICE_RANKING_COLUMNS = (
    "id BIGINT, nombre STRING, descripcion STRING, precio DECIMAL(10,2), creado_en TIMESTAMP_NTZ, "
    "total_citas_solicitadas BIGINT, citas_completadas BIGINT, citas_pendientes BIGINT, citas_canceladas BIGINT, "
    "ingresos_por_citas_completadas DECIMAL(20,2), ingresos_facturados DECIMAL(20,2), "
    "porcentaje_completadas DECIMAL(5,2), ranking_popularidad INT, ranking_ingresos INT, precio_formatted STRING"
)


def rank_services(servicios: DataFrame, citas: DataFrame, detallefactura: DataFrame) -> DataFrame:
    """One row per service, zero-filled, with state counts, revenue and two gap-leaving ranks."""
    demand = citas.groupBy(F.col("servicio_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total_citas_solicitadas"),
        F.count_if(F.col("estado") == "finalizada").alias("citas_completadas"),
        F.count_if(F.col("estado").isin("pendiente", "confirmada")).alias("citas_pendientes"),
        F.count_if(F.col("estado") == "cancelada").alias("citas_canceladas"),
    )
    billed = (
        detallefactura.filter(F.col("idServicio").isNotNull())
        .groupBy(F.col("idServicio").alias("id"))
        .agg(F.sum("subtotal").alias("ingresos_facturados"))
    )
    zero = F.lit(0).cast("bigint")
    df = (
        servicios.join(demand, "id", "left").join(billed, "id", "left")
        .select(
            "id", "nombre", "descripcion", "precio", "creado_en",
            *[F.coalesce(c, zero).alias(c) for c in
              ("total_citas_solicitadas", "citas_completadas", "citas_pendientes", "citas_canceladas")],
            F.coalesce(F.col("ingresos_facturados"), F.lit(0)).cast("decimal(20,2)").alias("ingresos_facturados"),
        )
        .withColumn("ingresos_por_citas_completadas",
                    (F.col("citas_completadas").cast("decimal(10,0)") * F.col("precio")).cast("decimal(20,2)"))
        .withColumn("porcentaje_completadas", percent(F.col("citas_completadas"), F.col("total_citas_solicitadas")))
    )
    # One row per service: the catalogue is small, so the unpartitioned rank window is cheap.
    df = df.withColumn("ranking_popularidad", F.rank().over(Window.orderBy(F.col("total_citas_solicitadas").desc())))
    df = df.withColumn("ranking_ingresos", F.rank().over(Window.orderBy(F.col("ingresos_por_citas_completadas").desc())))
    df = df.withColumn("precio_formatted", colones(F.col("precio")))
    return conform(df, SERVICE_RANKING_COLUMNS)


def service_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank every service by bookings and by catalogue revenue of finalised visits."""
    t = Tables(spark, root)
    return rank_services(t.servicios, t.citas.select("servicio_id", "estado"),
                         t.detallefactura.select("idServicio", "subtotal"))


def _user_dim(usuarios: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return usuarios.select(F.col("id").alias(f"{prefix}_id"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def _referenced_users(usuarios: DataFrame, ids: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    """The users named by a small set of ids (e.g. staff), broadcast when provably small."""
    dim = _user_dim(usuarios, prefix, cols).join(
        ids.select(F.col(ids.columns[0]).alias(f"{prefix}_id")).where(F.col(f"{prefix}_id").isNotNull()).distinct(),
        f"{prefix}_id", "left_semi")
    return dim


APPOINTMENTS_FULL_COLUMNS = (
    "id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING, notas STRING, cancelacion_motivo STRING, "
    "creado_en TIMESTAMP_NTZ, actualizado_en TIMESTAMP_NTZ, cliente_nombre STRING, cliente_cedula STRING, "
    "cliente_telefono STRING, cliente_correo STRING, tipo_cliente STRING, servicio_nombre STRING, "
    "servicio_descripcion STRING, servicio_precio DECIMAL(10,2), empleado_nombre STRING, empleado_telefono STRING, "
    "estado_facturacion STRING, fecha_formatted STRING, hora_formatted STRING, dia_semana STRING"
)


def enrich_appointments(citas, usuarios, servicios, factura) -> DataFrame:
    svc = servicios.select(
        F.col("id").alias("servicio_id"), F.col("nombre").alias("servicio_nombre"),
        F.col("descripcion").alias("servicio_descripcion"), F.col("precio").alias("servicio_precio"))
    df = citas.join(svc, "servicio_id", "inner")
    clients = _user_dim(usuarios, "u", ["nombre", "cedula", "telefono", "correo"])
    df = left_join_nullable(df, clients, "usuario_id", "u_id", spread="id")
    staff = _referenced_users(usuarios, citas.select("empleado_id"), "e", ["nombre", "telefono"])
    df = join_small(df, staff.withColumnRenamed("e_id", "empleado_id"), "empleado_id", spread="id")
    billed = factura.select(F.col("idCita").alias("id")).where(F.col("id").isNotNull()).distinct() \
        .withColumn("__facturada", F.lit(True))
    df = df.join(billed, "id", "left")
    registered = F.col("usuario_id").isNotNull()
    df = df.select(
        "id", "fecha_hora", "estado", "notas", "cancelacion_motivo", "creado_en", "actualizado_en",
        F.when(registered, F.col("u_nombre")).otherwise(F.col("nombre_invitado")).alias("cliente_nombre"),
        F.when(registered, F.col("u_cedula")).otherwise(F.col("cedula_invitado")).alias("cliente_cedula"),
        F.when(registered, F.col("u_telefono")).otherwise(F.col("telefono_invitado")).alias("cliente_telefono"),
        F.when(registered, F.col("u_correo")).otherwise(F.lit("N/A")).alias("cliente_correo"),
        F.when(registered, F.lit("Registrado")).otherwise(F.lit("Invitado")).alias("tipo_cliente"),
        "servicio_nombre", "servicio_descripcion", "servicio_precio",
        F.col("e_nombre").alias("empleado_nombre"), F.col("e_telefono").alias("empleado_telefono"),
        F.when(F.col("__facturada"), F.lit("Facturada")).otherwise(F.lit("Sin Facturar")).alias("estado_facturacion"),
        date_text("fecha_hora", "dd/MM/yyyy").alias("fecha_formatted"),
        date_text("fecha_hora", "HH:mm").alias("hora_formatted"),
        weekday_name("fecha_hora").alias("dia_semana"),
    )
    return conform(df, APPOINTMENTS_FULL_COLUMNS)


def appointments_full(spark: SparkSession, root: str) -> DataFrame:
    """Enriched appointment list: resolved client, service, employee, billing status, formatted slot."""
    t = Tables(spark, root)
    return enrich_appointments(t.citas, t.usuarios, t.servicios, t.factura.select("idCita"))


INVOICE_SUMMARY_COLUMNS = (
    "idFact BIGINT, fecha_factura DATE, subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2), "
    "observaciones STRING, cita_id BIGINT, fecha_cita TIMESTAMP_NTZ, estado_cita STRING, cliente_nombre STRING, "
    "cliente_cedula STRING, servicio_principal STRING, precio_servicio DECIMAL(10,2), total_items BIGINT, "
    "fecha_factura_formatted STRING, total_formatted STRING, dias_desde_factura INT"
)


def _line_counts(detallefactura: DataFrame) -> DataFrame:
    return detallefactura.groupBy("idFact").agg(F.count(F.lit(1)).alias("__lineas"))


def summarize_invoices(factura, citas, usuarios, servicios, detallefactura, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    svc = servicios.select(F.col("id").alias("servicio_id"),
                                             F.col("nombre").alias("servicio_principal"),
                                             F.col("precio").alias("precio_servicio"))
    appts = citas.select(F.col("id").alias("idCita"), F.col("fecha_hora").alias("fecha_cita"),
                         F.col("estado").alias("estado_cita"), "usuario_id", "servicio_id",
                         "nombre_invitado", "cedula_invitado").join(svc, "servicio_id", "inner")
    df = factura.join(_line_counts(detallefactura), "idFact", "left").join(appts, "idCita", "inner")
    df = left_join_nullable(df, _user_dim(usuarios, "u", ["nombre", "cedula"]), "usuario_id", "u_id", spread="idFact")
    registered = F.col("usuario_id").isNotNull()
    df = df.select(
        "idFact", F.col("fecha").alias("fecha_factura"), "subtotal", "impuesto", "total", "observaciones",
        F.col("idCita").alias("cita_id"), "fecha_cita", "estado_cita",
        F.when(registered, F.col("u_nombre")).otherwise(F.col("nombre_invitado")).alias("cliente_nombre"),
        F.when(registered, F.col("u_cedula")).otherwise(F.col("cedula_invitado")).alias("cliente_cedula"),
        "servicio_principal", "precio_servicio",
        F.coalesce(F.col("__lineas"), F.lit(0)).alias("total_items"),
        date_text("fecha", "dd/MM/yyyy").alias("fecha_factura_formatted"),
        colones(F.col("total")).alias("total_formatted"),
        midnights_between(F.col("fecha"), ts_literal(as_of)).alias("dias_desde_factura"),
    )
    return conform(df, INVOICE_SUMMARY_COLUMNS)


def invoice_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Invoice summary with appointment, client, main service, line count and colón total."""
    t = Tables(spark, root)
    return summarize_invoices(t.factura.select("idFact", "idCita", "fecha", "subtotal", "impuesto", "total",
                                               "observaciones"),
                              t.citas, t.usuarios, t.servicios, t.detallefactura.select("idFact"), as_of)


INVOICE_LINE_DETAIL_COLUMNS = (
    "idDetalle BIGINT, idFact BIGINT, cantidad INT, precio_unitario DECIMAL(10,2), subtotal DECIMAL(10,2), "
    "detallePersonalizado STRING, descripcion STRING, tipo_item STRING, item_nombre STRING, item_descripcion STRING, "
    "fecha_factura DATE, total_factura DECIMAL(10,2), cliente_nombre STRING, porcentaje_del_total DECIMAL(10,2)"
)


def resolve_items(lines: DataFrame, productos: DataFrame, servicios: DataFrame) -> DataFrame:
    """Adds tipo_item, item_nombre and item_descripcion: product first, then service, then custom."""
    prod = productos.select(F.col("id").alias("idProducto"), F.col("nombre").alias("p_nombre"),
                            F.col("descripcion").alias("p_desc"))
    svc = servicios.select(F.col("id").alias("idServicio"), F.col("nombre").alias("s_nombre"),
                                             F.col("descripcion").alias("s_desc"))
    df = left_join_nullable(lines, prod, "idProducto", "idProducto", spread="idDetalle")
    df = df.join(svc, "idServicio", "left")
    is_p = F.col("idProducto").isNotNull()
    is_s = F.col("idServicio").isNotNull()
    return df.withColumns({
        "tipo_item": F.when(is_p, "Producto").when(is_s, "Servicio").otherwise("Personalizado"),
        "item_nombre": F.when(is_p, F.col("p_nombre")).when(is_s, F.col("s_nombre")).otherwise("Item Personalizado"),
        "item_descripcion": F.when(is_p, F.col("p_desc")).when(is_s, F.col("s_desc")).otherwise(F.col("descripcion")),
    }).drop("p_nombre", "p_desc", "s_nombre", "s_desc")


def detail_invoice_lines(detallefactura, factura, citas, usuarios, productos, servicios) -> DataFrame:
    inv = factura.select("idFact", "idCita", F.col("fecha").alias("fecha_factura"),
                         F.col("total").alias("total_factura"))
    appts = citas.select(F.col("id").alias("idCita"), "usuario_id", "nombre_invitado")
    heads = inv.join(appts, "idCita", "inner")
    heads = left_join_nullable(heads, _user_dim(usuarios, "u", ["nombre"]), "usuario_id", "u_id", spread="idFact")
    heads = heads.select("idFact", "fecha_factura", "total_factura",
                         F.when(F.col("usuario_id").isNotNull(), F.col("u_nombre"))
                         .otherwise(F.col("nombre_invitado")).alias("cliente_nombre"))
    df = detallefactura.join(heads, "idFact", "inner")
    df = resolve_items(df, productos, servicios)
    share = F.when(F.col("total_factura") > 0, half_up(F.col("subtotal") * 100 / F.col("total_factura"), 2, 10)) \
        .otherwise(F.lit(0))
    df = df.select("idDetalle", "idFact", F.col("cant").alias("cantidad"), F.col("precio").alias("precio_unitario"),
                   "subtotal", "detallePersonalizado", "descripcion", "tipo_item", "item_nombre", "item_descripcion",
                   "fecha_factura", "total_factura", "cliente_nombre", share.alias("porcentaje_del_total"))
    return conform(df, INVOICE_LINE_DETAIL_COLUMNS)


def invoice_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with item type and name, invoice date and total, client, share of the total."""
    t = Tables(spark, root)
    return detail_invoice_lines(t.detallefactura, t.factura, t.citas, t.usuarios, t.productos, t.servicios)


CLIENT_STATS_COLUMNS = (
    "cliente_id BIGINT, total_citas BIGINT, citas_completadas BIGINT, citas_canceladas BIGINT, "
    "gasto_total DECIMAL(12,2), ultima_cita DATE"
)


def compute_client_stats(citas: DataFrame, servicios: DataFrame) -> DataFrame:
    """Per non-null usuario_id: counts by outcome, catalogue spend on finalised visits, latest date."""
    prices = servicios.select(F.col("id").alias("servicio_id"), F.col("precio"))
    df = citas.filter(F.col("usuario_id").isNotNull()).join(prices, "servicio_id", "left")
    done = F.col("estado") == "finalizada"
    agg = df.groupBy(F.col("usuario_id").alias("cliente_id")).agg(
        F.count(F.lit(1)).alias("total_citas"),
        F.count_if(done).alias("citas_completadas"),
        F.count_if(F.col("estado") == "cancelada").alias("citas_canceladas"),
        F.coalesce(F.sum(F.when(done, F.col("precio"))), F.lit(0)).alias("gasto_total"),
        F.to_date(F.max("fecha_hora")).alias("ultima_cita"),
    )
    return conform(agg, CLIENT_STATS_COLUMNS)


def client_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-client appointment statistics, published as the estadisticas_clientes table."""
    t = Tables(spark, root)
    stats = compute_client_stats(t.citas.select("usuario_id", "servicio_id", "estado", "fecha_hora"), t.servicios)
    return publish(spark, out, "estadisticas_clientes", {"estadisticas_clientes": stats})["estadisticas_clientes"]


CLIENT_SEGMENTS_COLUMNS = (
    "cliente_id BIGINT, nombre STRING, correo STRING, cedula STRING, telefono STRING, fecha_registro TIMESTAMP_NTZ, "
    "total_citas BIGINT, citas_completadas BIGINT, citas_canceladas BIGINT, gasto_total DECIMAL(12,2), "
    "ultima_cita DATE, porcentaje_completadas DECIMAL(5,2), porcentaje_canceladas DECIMAL(5,2), "
    "gasto_promedio_por_cita DECIMAL(12,2), categoria_cliente STRING, dias_desde_ultima_cita INT"
)


def segment_clients(usuarios: DataFrame, stats: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    users = usuarios.filter(F.col("rol") == "cliente").select(
        F.col("id").alias("cliente_id"), "nombre", "correo", "cedula", "telefono",
        F.col("creado_en").alias("fecha_registro"))
    df = users.join(stats, "cliente_id", "left")
    zero = F.lit(0).cast("bigint")
    df = df.withColumns({
        "total_citas": F.coalesce("total_citas", zero),
        "citas_completadas": F.coalesce("citas_completadas", zero),
        "citas_canceladas": F.coalesce("citas_canceladas", zero),
        "gasto_total": F.coalesce(F.col("gasto_total"), F.lit(0).cast("decimal(12,2)")),
    })
    g = F.col("gasto_total")
    df = df.withColumns({
        "porcentaje_completadas": percent(F.col("citas_completadas"), F.col("total_citas")),
        "porcentaje_canceladas": percent(F.col("citas_canceladas"), F.col("total_citas")),
        "gasto_promedio_por_cita": F.when(F.col("citas_completadas") == 0, F.lit(0))
        .otherwise(half_up(g / F.col("citas_completadas").cast("decimal(20,0)"), 2, 12)),
        "categoria_cliente": F.when(g >= 100000, "Premium").when(g >= 50000, "Frecuente")
        .when(g >= 20000, "Regular").when(g > 0, "Nuevo").otherwise("Sin Compras"),
        "dias_desde_ultima_cita": midnights_between(F.col("ultima_cita"), ts_literal(as_of)),
    })
    return conform(df, CLIENT_SEGMENTS_COLUMNS)


def client_segments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every client user with zero-filled statistics, rates, average spend, tier and recency."""
    t = Tables(spark, root)
    stats = compute_client_stats(t.citas.select("usuario_id", "servicio_id", "estado", "fecha_hora"), t.servicios)
    return segment_clients(t.usuarios, stats, as_of)


INVENTORY_STATUS_COLUMNS = (
    "id BIGINT, nombre STRING, descripcion STRING, precio DECIMAL(10,2), cantidad_disponible INT, imagen STRING, "
    "creado_en TIMESTAMP_NTZ, actualizado_en TIMESTAMP_NTZ, estado_inventario STRING, "
    "valor_total_inventario DECIMAL(21,2), tiene_alerta_activa STRING, total_vendido BIGINT, "
    "ingresos_generados DECIMAL(20,2), precio_formatted STRING"
)


def stock_label(qty) -> "F.Column":
    return (F.when(qty == 0, "Agotado").when(qty < 5, "Stock Bajo").when(qty < 10, "Stock Medio")
            .otherwise("Stock Suficiente"))


def product_status(productos, alertas, detallefactura) -> DataFrame:
    open_alerts = alertas.filter(F.col("estado") == "PENDIENTE").select(F.col("producto_id").alias("id")) \
        .where(F.col("id").isNotNull()).distinct().withColumn("__alerta", F.lit(True))
    sales = detallefactura.filter(F.col("idProducto").isNotNull()).groupBy(F.col("idProducto").alias("id")).agg(
        F.sum("cant").alias("total_vendido"), F.sum("subtotal").alias("ingresos_generados"))
    df = productos.join(open_alerts, "id", "left").join(sales, "id", "left")
    df = df.withColumns({
        "estado_inventario": stock_label(F.col("cantidad_disponible")),
        "valor_total_inventario": F.col("cantidad_disponible").cast("decimal(10,0)") * F.col("precio"),
        "tiene_alerta_activa": F.when(F.col("__alerta"), "Sí").otherwise("No"),
        "total_vendido": F.coalesce(F.col("total_vendido"), F.lit(0)),
        "ingresos_generados": F.coalesce(F.col("ingresos_generados"), F.lit(0)),
        "precio_formatted": colones(F.col("precio")),
    })
    return conform(df, INVENTORY_STATUS_COLUMNS)


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    """Per product: stock label and value, open-alert flag, units sold, revenue, formatted price."""
    t = Tables(spark, root)
    return product_status(t.productos, t.alertas_inventario.select("producto_id", "estado"),
                          t.detallefactura.select("idProducto", "cant", "subtotal"))


OCCUPANCY_COLUMNS = (
    "fecha_hora TIMESTAMP_NTZ, fecha DATE, hora INT, total_citas BIGINT, citas_confirmadas BIGINT, "
    "citas_pendientes BIGINT, citas_finalizadas BIGINT, citas_canceladas BIGINT, dia_semana STRING, "
    "fecha_formatted STRING, nivel_ocupacion STRING, servicios_programados STRING"
)
OCCUPANCY_HOURLY_COLUMNS = OCCUPANCY_COLUMNS.replace("fecha_hora TIMESTAMP_NTZ, ", "")


def occupancy(citas: DataFrame, servicios: DataFrame, grain: str = "slot") -> DataFrame:
    """Live bookings per exact slot (``grain='slot'``) or per date and hour (``grain='hour'``)."""
    svc = servicios.select(F.col("id").alias("servicio_id"), F.col("nombre"))
    live = citas.filter(~F.col("estado").isin("cancelada", "rechazada")).join(svc, "servicio_id", "inner") \
        .withColumns({"fecha": F.to_date("fecha_hora"), "hora": F.hour("fecha_hora")})
    keys = ["fecha_hora"] if grain == "slot" else ["fecha", "hora"]
    agg = live.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_citas"),
        F.count_if(F.col("estado") == "confirmada").alias("citas_confirmadas"),
        F.count_if(F.col("estado") == "pendiente").alias("citas_pendientes"),
        F.count_if(F.col("estado") == "finalizada").alias("citas_finalizadas"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(fold_key("nombre").alias("k"),
                                                                      F.col("nombre").alias("n")))),
                                 lambda x: x["n"]), ", ").alias("servicios_programados"),
    )
    if grain == "slot":
        agg = agg.withColumns({"fecha": F.to_date("fecha_hora"), "hora": F.hour("fecha_hora")})
    n = F.col("total_citas")
    agg = agg.withColumns({
        "citas_canceladas": F.lit(0).cast("bigint"),
        "dia_semana": weekday_name("fecha"),
        "fecha_formatted": date_text("fecha", "dd/MM/yyyy"),
        "nivel_ocupacion": F.when(n >= 3, "Completo").when(n == 2, "Alto").otherwise("Medio"),
    })
    return conform(agg, OCCUPANCY_COLUMNS if grain == "slot" else OCCUPANCY_HOURLY_COLUMNS)


def occupancy_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Booking calendar per exact slot."""
    t = Tables(spark, root)
    return occupancy(t.citas.select("servicio_id", "fecha_hora", "estado"), t.servicios, "slot")


def occupancy_calendar_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Booking calendar per date and hour."""
    t = Tables(spark, root)
    return occupancy(t.citas.select("servicio_id", "fecha_hora", "estado"), t.servicios, "hour")
