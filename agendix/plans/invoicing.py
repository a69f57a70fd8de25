"""Invoicing operations from the request log: invoices for finalised appointments (current and
older billing rules), items added to invoices, and payment-state changes.

"First request wins" decisions are per-key ``min`` aggregates; the older rules' invoice
numbers need a gap-free sequence over accepted requests in seq order, computed as a global
position across range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import tax_13
from agendix.functions.json import get_decimal, get_long, get_string, is_integer, is_string, wrong_type
from agendix.functions.money import try_half_up
from agendix.operators.graph import kept
from agendix.operators.ordering import global_position
from agendix.operators.scan import running_sum
from agendix.operators.shape import conform, max_key, scalar
from agendix.operators.tables import appended, replaced
from agendix.plans.billing import recompute_totals
from agendix.sources.requests import requests_for
from agendix.sources.output import publish
from agendix.sources.tables import Tables


def _invoice_requests(t: Tables, staff_only: bool) -> DataFrame:
    """Invoice requests with the appointment's state and service price, and the first-wins decision."""
    req = requests_for(t.solicitudes, "POST /cita/{id}/factura").withColumn("cita_id", F.col("recurso_id"))
    done = t.citas.filter(F.col("estado") == "finalizada").select(F.col("id").alias("cita_id"), "servicio_id")
    svc = t.servicios.select(F.col("id").alias("servicio_id"), F.col("precio").alias("__precio"),
                                               F.col("nombre").alias("__svc_nombre"))
    billed = t.factura.select(F.col("idCita").alias("cita_id")).where(F.col("cita_id").isNotNull()).distinct() \
        .withColumn("__billed", F.lit(True))
    req = req.join(done, "cita_id", "left").join(svc, "servicio_id", "left").join(billed, "cita_id", "left")
    permiso = ~F.coalesce(F.col("rol").isin("admin", "empleado"), F.lit(False)) if staff_only else F.lit(False)
    pre = F.when(permiso, "permiso").when(F.col("servicio_id").isNull(), "no_finalizada") \
        .when(F.col("__billed").isNotNull(), "ya_facturada")
    too_large = F.lit(False)
    if not staff_only:  # these requests name their own tax, which must fit its column, and so must the total where the price is known
        tax = F.coalesce(get_decimal(F.col("body"), "impuestos"), F.lit(0))
        total = F.col("__precio") + try_half_up(tax)
        too_large = try_half_up(tax).isNull() | (F.col("__precio").isNotNull() & total.try_cast("decimal(10,2)").isNull())
    req = req.withColumns({"__pre": pre, "__large": too_large})
    first = req.filter(F.col("__pre").isNull() & ~F.col("__large")).groupBy("cita_id").agg(F.min("seq").alias("__first"))
    req = req.join(first, "cita_id", "left")
    motivo = F.coalesce(F.col("__pre"), F.when(F.col("seq") > F.col("__first"), "ya_facturada").when(F.col("__large"), "cuerpo"))
    return req.withColumn("motivo", motivo).withColumn("aceptada", F.col("motivo").isNull())


def invoice_finalised_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One invoice per finalised appointment on staff request, with its service line and 13 % tax.

    New invoices and their lines are published with the existing ones as one snapshot set.
    """
    t = Tables(spark, root)
    req = kept(_invoice_requests(t, staff_only=True))
    ok = F.col("aceptada")
    sub = F.col("__precio")
    df = req.select("seq", "cita_id", "aceptada", "motivo", "recibido_en", "servicio_id", "__svc_nombre",
                    F.when(ok, F.to_date("recibido_en")).alias("fecha"), F.when(ok, sub).alias("subtotal"),
                    F.when(ok, tax_13(sub)).alias("impuesto"),
                    F.when(ok, (sub + tax_13(sub)).cast("decimal(10,2)")).alias("total"),
                    get_string(F.col("body"), "observaciones", None).alias("observaciones"))
    result = conform(df, "seq BIGINT, cita_id BIGINT, aceptada BOOLEAN, motivo STRING, fecha DATE, "
                         "subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2)")
    return _publish_invoices(spark, out, t, df.filter(ok), "facturacion", result, numbered=False)


def _publish_invoices(spark: SparkSession, out: str | None, t: Tables, acc: DataFrame, name: str, result: DataFrame, numbered: bool):
    """Append the accepted invoices and their service lines as new rows of both tables (one set)."""
    top_f, top_d = max_key(t.factura, "idFact"), max_key(t.detallefactura, "idDetalle")
    acc = acc.withColumns({"idFact": F.lit(top_f) + F.col("seq"), "idDetalle": F.lit(top_d) + F.col("seq")})
    cols = t.factura.columns
    heads = acc.select(
        "idFact", F.col("cita_id").alias("idCita"), "fecha", "impuesto", "subtotal", "total", "observaciones",
        (F.col("numero_factura") if numbered else F.lit(None).cast("string")).alias("numero_factura"),
        (F.col("recibido_en") if numbered else F.lit(None).cast("timestamp_ntz")).alias("fecha_emision"),
        (F.col("estado") if numbered else F.lit(None).cast("string")).alias("estado"),
        (F.col("metodo_pago") if numbered else F.lit(None).cast("string")).alias("metodo_pago"),
        F.lit(None).cast("timestamp_ntz").alias("actualizado_en"), F.lit(None).cast("bigint").alias("usuario_id"))
    desc = F.col("__svc_nombre") if numbered else F.concat(F.lit("Servicio: "), F.col("__svc_nombre"))
    lines = acc.select("idDetalle", "idFact", F.lit(None).cast("bigint").alias("idProducto"),
                       F.col("servicio_id").alias("idServicio"), F.lit(1).alias("cant"), F.col("subtotal").alias("precio"),
                       "subtotal", F.lit(None).cast("string").alias("detallePersonalizado"), desc.alias("descripcion"))
    published = publish(spark, out, name, {
        "resultado": result, "rechazadas": result.filter(~F.col("aceptada")),
        "factura": appended(t.factura, conform(heads, ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in t.factura.schema.fields)).select(*cols)),
        "detallefactura": appended(t.detallefactura, conform(lines, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                            for f in t.detallefactura.schema.fields))),
    })
    return published["resultado"]


def next_invoice_number(factura: DataFrame) -> DataFrame:
    """One row: 1 + the largest number after the last '-' of any invoice number (1 if none)."""
    n = F.substring_index(F.col("numero_factura"), "-", -1).try_cast("bigint")
    return factura.agg(F.coalesce(F.max(n) + 1, F.lit(1)).alias("__next"))


def number_invoices(spark: SparkSession, root: str, next_seq: int | None = None,
                    out: str | None = None) -> DataFrame:
    """Numbered invoices under the older billing rules: caller-given tax, payment method, pending
    state and 'FAC-yyyyMMdd-NNNNNN' numbers from a sequence that never resets.

    A following run over the published invoices goes on with the next number.
    """
    t = Tables(spark, root)
    req = kept(_invoice_requests(t, staff_only=False))
    b = F.col("body")
    ok = F.col("aceptada")
    tax = try_half_up(F.coalesce(get_decimal(b, "impuestos"), F.lit(0)))
    start = scalar(next_invoice_number(t.factura), 1) if next_seq is None else next_seq
    acc = global_position(req.filter(ok).select("seq"), [F.col("seq")], "__n")
    req = req.join(acc, "seq", "left").withColumn("__next", F.lit(start).cast("bigint"))
    number = F.concat(F.lit("FAC-"), F.date_format("recibido_en", "yyyyMMdd"), F.lit("-"),
                      F.format_string("%06d", F.col("__next") + F.col("__n") - 1))
    sub = F.col("__precio")
    df = req.select("seq", "cita_id", "aceptada", "motivo", "recibido_en", "servicio_id", "__svc_nombre", "__next",
                    F.when(ok, number).alias("numero_factura"), F.when(ok, sub).alias("subtotal"),
                    F.when(ok, tax).alias("impuesto"), F.when(ok, (sub + tax).cast("decimal(10,2)")).alias("total"),
                    F.when(ok, F.lit("pendiente")).alias("estado"),
                    F.when(ok, get_string(b, "metodo_pago", None)).alias("metodo_pago"),
                    F.to_date("recibido_en").alias("fecha"),
                    get_string(b, "observaciones", None).alias("observaciones"), "__n")
    result = conform(df, "seq BIGINT, cita_id BIGINT, aceptada BOOLEAN, motivo STRING, numero_factura STRING, "
                         "subtotal DECIMAL(10,2), impuesto DECIMAL(10,2), total DECIMAL(10,2), estado STRING, "
                         "metodo_pago STRING")
    return _publish_invoices(spark, out, t, df.filter(ok), "facturas_numeradas", result, numbered=True)


ITEM_COLUMNS = ("seq BIGINT, idFact BIGINT, tipo_item STRING, item_id BIGINT, aceptada BOOLEAN, motivo STRING, "
                "cant_resultante INT, precio_linea DECIMAL(10,2)")


def add_invoice_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add products or services to invoices; a repeated item raises the quantity at the line's old price.

    Acceptance does not depend on earlier requests, so each (invoice, item) pair only needs a
    running total of accepted quantities in seq order, over that pair's few requests.
    """
    t = Tables(spark, root)
    req = requests_for(t.solicitudes, "POST /facturas/{id}/items").withColumn("idFact", F.col("recurso_id"))
    b = F.col("body")
    tipo = get_string(b, "tipo_item", None)
    bad = ~F.col("valido") | ~F.coalesce(tipo.isin("producto", "servicio"), F.lit(False)) \
        | wrong_type(b, "item_id", is_integer) | wrong_type(b, "cantidad", is_integer) \
        | (get_long(b, "cantidad").isNotNull() & get_long(b, "cantidad").try_cast("int").isNull())
    req = req.withColumns({"tipo_item": F.when(~bad, tipo), "item_id": F.when(~bad, get_long(b, "item_id")),
                           "__qty": F.coalesce(get_long(b, "cantidad"), F.lit(1)), "__bad": bad})
    # Lines of other invoices stay as they are and are only copied at the end.
    stored = kept(t.detallefactura.join(req.select("idFact").distinct(), "idFact", "left_semi").select(*t.detallefactura.columns))
    inv = t.factura.select("idFact", F.col("estado").alias("__inv_estado"), F.lit(True).alias("__inv"))
    catalog = t.productos.select(F.lit("producto").alias("tipo_item"), F.col("id").alias("item_id"),
                                 F.col("precio").alias("__cat_precio"), F.col("nombre").alias("__cat_nombre")) \
        .unionByName(t.servicios.select(F.lit("servicio").alias("tipo_item"), F.col("id").alias("item_id"),
                                        F.col("precio").alias("__cat_precio"), F.col("nombre").alias("__cat_nombre")))
    req = req.join(inv, "idFact", "left").join(catalog, ["tipo_item", "item_id"], "left")
    motivo = F.when(F.col("__bad"), "cuerpo") \
        .when(F.col("__inv").isNull() | F.coalesce(F.col("__inv_estado") == "anulada", F.lit(False)), "factura") \
        .when(F.col("__cat_precio").isNull(), "item")
    req = req.withColumn("motivo", motivo).withColumn("aceptada", F.col("motivo").isNull())
    lines = stored.select(
        "idDetalle", "idFact", F.when(F.col("idProducto").isNotNull(), "producto").otherwise("servicio").alias("tipo_item"),
        F.coalesce("idProducto", "idServicio").alias("item_id"), "cant", "precio")
    first_line = lines.groupBy("idFact", "tipo_item", "item_id").agg(
        F.min_by(F.struct("cant", "precio"), F.col("idDetalle")).alias("__line"))
    req = req.join(first_line, ["idFact", "tipo_item", "item_id"], "left")
    # Running accepted quantity per (invoice, item) in seq order, with the skew-proof ordered scan.
    req = req.withColumns({
        "__item": F.concat_ws("|", F.col("idFact").cast("string"), F.coalesce(F.col("tipo_item"), F.lit("")),
                              F.coalesce(F.col("item_id").cast("string"), F.lit(""))),
        "__acc_qty": F.when(F.col("aceptada"), F.col("__qty")).otherwise(F.lit(0)),
    })
    req = running_sum(req, "__item", ["seq"], "__acc_qty", "__run")
    ok = F.col("aceptada")
    base_cant = F.coalesce(F.col("__line.cant").cast("bigint"), F.lit(0))
    req = req.withColumns({
        "cant_resultante": F.when(ok, base_cant + F.col("__run")).cast("int"),
        "precio_linea": F.when(ok, F.coalesce(F.col("__line.precio"), F.col("__cat_precio"))),
    })
    result = conform(req, ITEM_COLUMNS)
    added = req.filter(ok).groupBy("idFact", "tipo_item", "item_id").agg(
        F.sum("__qty").alias("__add"), F.min("seq").alias("__seq0"),
        F.first("__cat_precio").alias("__cat_precio"), F.first("__cat_nombre").alias("__cat_nombre"))
    grown = lines.join(added, ["idFact", "tipo_item", "item_id"], "left")
    new_cant = (F.col("cant") + F.coalesce(F.col("__add"), F.lit(0))).cast("int")
    old = stored.join(grown.select("idDetalle", new_cant.alias("__cant")), "idDetalle") \
        .withColumn("cant", F.col("__cant")).withColumn(
            "subtotal", (F.col("cant").cast("decimal(10,0)") * F.col("precio")).cast("decimal(10,2)")).drop("__cant")
    fresh = added.join(first_line, ["idFact", "tipo_item", "item_id"], "left_anti")
    top = max_key(t.detallefactura, "idDetalle")
    fresh = fresh.select(
        (F.lit(top) + F.col("__seq0")).alias("idDetalle"), "idFact",
        F.when(F.col("tipo_item") == "producto", F.col("item_id")).alias("idProducto"),
        F.when(F.col("tipo_item") == "servicio", F.col("item_id")).alias("idServicio"),
        F.col("__add").cast("int").alias("cant"), F.col("__cat_precio").alias("precio"),
        (F.col("__add").cast("decimal(10,0)") * F.col("__cat_precio")).cast("decimal(10,2)").alias("subtotal"),
        F.lit(None).cast("string").alias("detallePersonalizado"), F.col("__cat_nombre").alias("descripcion"))
    new_lines = old.select(*t.detallefactura.columns).unionByName(fresh.select(*t.detallefactura.columns))
    touched = added.select("idFact").distinct()
    grown_lines = old.join(added.select("idFact", "tipo_item", "item_id").join(
        lines.select("idDetalle", "idFact", "tipo_item", "item_id"), ["idFact", "tipo_item", "item_id"])
        .select("idDetalle"), "idDetalle", "left_semi").select(*t.detallefactura.columns) \
        .unionByName(fresh.select(*t.detallefactura.columns))
    totals = recompute_totals(t.factura.join(touched, "idFact", "left_semi").select("idFact", "impuesto"),
                              new_lines.join(touched, "idFact", "left_semi"))
    fact = t.factura.join(touched, "idFact", "left_semi").join(totals.select("idFact", F.col("subtotal").alias("__s"), F.col("impuesto").alias("__i"),
                                        F.col("total").alias("__t")), "idFact", "left")
    hit = F.col("__s").isNotNull()
    fact = fact.withColumns({"subtotal": F.when(hit, F.col("__s")).otherwise(F.col("subtotal")),
                             "impuesto": F.when(hit, F.col("__i")).otherwise(F.col("impuesto")),
                             "total": F.when(hit, F.col("__t")).otherwise(F.col("total"))}).select(*t.factura.columns)
    published = publish(spark, out, "items_factura", {
        "resultado": result, "rechazadas": result.filter(~ok),
        "detallefactura": replaced(t.detallefactura, "idDetalle", grown_lines),
        "factura": replaced(t.factura, "idFact", fact)})
    return published["resultado"]


def set_invoice_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Change invoice payment state and method on request; the highest accepted seq wins."""
    t = Tables(spark, root)
    req = requests_for(t.solicitudes, "PUT /facturas/{id}/estado").withColumn("idFact", F.col("recurso_id"))
    b = F.col("body")
    estado = get_string(b, "estado", None)
    bad = ~F.col("valido") | wrong_type(b, "estado", is_string) | wrong_type(b, "metodo_pago", is_string)
    exists = t.factura.select("idFact", F.lit(True).alias("__exists"))
    req = req.join(exists, "idFact", "left")
    motivo = F.when(bad, "cuerpo").when(~F.coalesce(estado.isin("pendiente", "pagada", "anulada"), F.lit(False)),
                                        "estado").when(F.col("__exists").isNull(), "no_existe")
    req = req.withColumns({"motivo": motivo, "__estado": estado, "__metodo": get_string(b, "metodo_pago", None)}) \
        .withColumn("aceptada", F.col("motivo").isNull())
    acc = req.filter(F.col("aceptada")).groupBy("idFact").agg(
        F.max_by(F.struct(F.col("__estado").alias("e"), F.col("recibido_en").alias("at")), F.col("seq")).alias("w"),
        F.max_by(F.col("__metodo"), F.when(F.col("__metodo").isNotNull(), F.col("seq"))).alias("__m"))
    changed = t.factura.join(acc, "idFact", "inner").withColumns({
        "estado": F.col("w.e"), "metodo_pago": F.coalesce(F.col("__m"), F.col("metodo_pago")),
        "actualizado_en": F.col("w.at")}).select(*t.factura.columns)
    fact = t.factura.join(acc, "idFact", "left")
    hit = F.col("w").isNotNull()
    fact = fact.withColumns({
        "estado": F.when(hit, F.col("w.e")).otherwise(F.col("estado")),
        "metodo_pago": F.coalesce(F.col("__m"), F.col("metodo_pago")),
        "actualizado_en": F.when(hit, F.col("w.at")).otherwise(F.col("actualizado_en")),
    }).select(*t.factura.columns)
    result = conform(fact, "idFact BIGINT, estado STRING, metodo_pago STRING, actualizado_en TIMESTAMP_NTZ")
    rejected = conform(req.filter(~F.col("aceptada")), "seq BIGINT, idFact BIGINT, motivo STRING")
    published = publish(spark, out, "estado_facturas", {
        "factura": replaced(t.factura, "idFact", changed), "rechazadas": rejected})
    return conform(published["factura"], "idFact BIGINT, estado STRING, metodo_pago STRING, actualizado_en TIMESTAMP_NTZ")
