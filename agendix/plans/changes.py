"""Change-driven derivations: merged snapshots, user audit trail, service price history and
change log, low-stock alerts, client statistics refresh, booking funnel, price at booking and
the nightly refresh that publishes them as one set.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import fold_key, half_up, text_or_empty
from agendix.functions.dates import ts_literal
from agendix.operators.changes import change_key, dedupe_feed, last_changes, merge_feed
from agendix.operators.graph import kept
from agendix.operators.ordering import global_position
from agendix.operators.scan import last_value
from agendix.operators.shape import conform, max_key, scalar
from agendix.plans.reports import compute_client_stats
from agendix.schemas import TABLES
from agendix.sources.output import publish
from agendix.sources.tables import Tables

FEEDS = {"usuarios": "cambios_usuarios", "productos": "cambios_productos", "servicios": "cambios_servicios",
         "citas": "cambios_citas"}


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].fields)


def merge_table_changes(spark: SparkSession, root: str, table: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Apply a table's change feed to the table and write the result to the new folder ``out``.

    The highest applied seq is written beside it. A later run that gets that folder as ``previous`` starts from its table and applies
    only changes with a greater seq.
    """
    t = Tables(spark, root)
    feed = dedupe_feed(t[FEEDS[table]])
    base = t[table]
    applied = feed.agg(F.max("seq").alias("seq"))
    if previous:
        base, before = (spark.read.parquet(f"{previous}/{name}.parquet") for name in (table, "aplicado"))
        feed = feed.filter(F.col("seq") > scalar(before, -1))
        applied = applied.unionByName(before).agg(F.max("seq").alias("seq"))
    merged = conform(merge_feed(base, feed), _ddl(table))
    return publish(spark, out, f"merged_{table}", {table: merged, "aplicado": applied})[table]


def merge_user_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current user table: the user change feed applied to the user snapshot."""
    return merge_table_changes(spark, root, "usuarios", out)


def merge_product_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current product table: the product change feed applied to the product snapshot."""
    return merge_table_changes(spark, root, "productos", out)


def merge_service_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current service catalogue: the service change feed applied to the catalogue."""
    return merge_table_changes(spark, root, "servicios", out)


def merge_appointment_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current appointment table: the appointment change feed applied to the snapshot."""
    return merge_table_changes(spark, root, "citas", out)


AUDIT_COLUMNS = (
    "seq BIGINT, campo_modificado STRING, usuario_id BIGINT, accion STRING, valor_anterior STRING, "
    "valor_nuevo STRING, fecha_modificacion TIMESTAMP_NTZ, usuario_modificador STRING"
)
# Tracked user fields, in the order their audit rows are numbered.
AUDITED_FIELDS = ["nombre", "correo", "rol", "telefono"]


def _record_text(img: str):
    def part(label, c):
        return F.concat(F.lit(label), text_or_empty(F.col(f"{img}.{c}")))
    return F.concat(part("Nombre:", "nombre"), part(" Email:", "correo"), part(" Rol:", "rol"),
                    part(" Cedula:", "cedula"))


def derive_audit(feed: DataFrame) -> DataFrame:
    """User audit rows from a de-duplicated user feed, in one pass over the feed."""
    def field_change(c: str):
        before, after = F.col(f"before.{c}"), F.col(f"after.{c}")
        if c == "telefono":
            before, after = F.coalesce(before, F.lit("")), F.coalesce(after, F.lit(""))
        changed = ~fold_key(before).eqNullSafe(fold_key(after))
        return F.when((F.col("op") == "UPDATE") & changed, F.struct(
            F.lit(c).alias("campo"), F.col(f"before.{c}").alias("ant"), F.col(f"after.{c}").alias("nue")))
    whole = F.when(F.col("op") == "INSERT", F.struct(F.lit("registro_completo").alias("campo"),
                                                     F.lit(None).cast("string").alias("ant"),
                                                     _record_text("after").alias("nue"))) \
        .when(F.col("op") == "DELETE", F.struct(F.lit("registro_completo").alias("campo"),
                                                _record_text("before").alias("ant"),
                                                F.lit(None).cast("string").alias("nue")))
    rows = F.filter(F.array(whole, *[field_change(c) for c in AUDITED_FIELDS]), lambda x: x.isNotNull())
    df = feed.select("seq", "op", "ts", "actor", change_key().alias("usuario_id"), F.explode(rows).alias("r"))
    df = df.select("seq", F.col("r.campo").alias("campo_modificado"), "usuario_id", F.col("op").alias("accion"),
                   F.col("r.ant").alias("valor_anterior"), F.col("r.nue").alias("valor_nuevo"),
                   F.col("ts").alias("fecha_modificacion"), F.col("actor").alias("usuario_modificador"))
    return conform(df, AUDIT_COLUMNS)


def _with_log_ids(df: DataFrame, order: list[str]) -> DataFrame:
    """Unique, deterministic ids for appended log rows: (seq, position of the row's kind)."""
    kinds = {"registro_completo": 0, "nombre": 1, "correo": 2, "rol": 3, "telefono": 4, "precio": 0, "alta": 0}
    kind_col = order[1]
    mapping = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("id", F.col("seq") * 8 + F.coalesce(mapping[F.col(kind_col)], F.lit(5)))


def publish_log(spark: SparkSession, out: str | None, previous: str | None, name: str, rows: DataFrame, kind_col: str) -> DataFrame:
    """Write derived log rows under unique ids, after those that the run of folder ``previous`` logged, and return the whole log.

    A row whose seq and kind are logged already is not added again.
    """
    log = _with_log_ids(rows, ["seq", kind_col])
    if previous:
        before = spark.read.parquet(f"{previous}/{name}.parquet")
        log = before.unionByName(log.join(before.select("seq", kind_col), ["seq", kind_col], "left_anti"))
    return publish(spark, out, name, {name: log})[name].select(*rows.columns)


def audit_user_changes(spark: SparkSession, root: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """User audit trail from the user change feed, appended to auditoria_usuarios."""
    t = Tables(spark, root)
    rows = derive_audit(dedupe_feed(t.cambios_usuarios))
    return publish_log(spark, out, previous, "auditoria_usuarios", rows, "campo_modificado")


AUDIT_SUMMARY_COLUMNS = (
    "seq BIGINT, campo_modificado STRING, usuario_id BIGINT, usuario_nombre STRING, usuario_correo STRING, "
    "accion STRING, valor_anterior STRING, valor_nuevo STRING, fecha_modificacion TIMESTAMP_NTZ, "
    "usuario_modificador STRING, fecha_formatted STRING, dias_transcurridos INT, tipo_cambio STRING, "
    "importancia_cambio STRING"
)


def audit_summary(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Audit trail with the current user's name and e-mail, days elapsed, change type and importance."""
    t = Tables(spark, root)
    audit = derive_audit(dedupe_feed(t.cambios_usuarios))
    users = t.usuarios.select(F.col("id").alias("usuario_id"), F.col("nombre").alias("usuario_nombre"),
                              F.col("correo").alias("usuario_correo"))
    df = audit.join(users, "usuario_id", "left")
    campo = F.col("campo_modificado")
    df = df.withColumns({
        "fecha_formatted": F.date_format("fecha_modificacion", "dd/MM/yyyy HH:mm"),
        "dias_transcurridos": F.datediff(F.to_date(ts_literal(as_of)), F.to_date("fecha_modificacion")),
        "tipo_cambio": F.when(F.col("accion") == "INSERT", "Creación").when(F.col("accion") == "UPDATE", "Modificación")
        .when(F.col("accion") == "DELETE", "Eliminación").otherwise("Desconocido"),
        "importancia_cambio": F.when(campo.isin("rol", "correo"), "Alta").when(campo.isin("nombre", "telefono"), "Media")
        .otherwise("Baja"),
    })
    return conform(df, AUDIT_SUMMARY_COLUMNS)


PRICE_HISTORY_COLUMNS = (
    "seq BIGINT, servicio_id BIGINT, servicio_nombre STRING, precio_anterior DECIMAL(10,2), "
    "precio_nuevo DECIMAL(10,2), porcentaje_cambio DECIMAL(18,2), motivo STRING, fecha_cambio TIMESTAMP_NTZ"
)
SERVICE_LOG_COLUMNS = (
    "seq BIGINT, tipo STRING, servicio_id BIGINT, servicio_nombre STRING, precio_anterior DECIMAL(10,2), "
    "precio_nuevo DECIMAL(10,2), porcentaje_cambio DECIMAL(18,2), motivo STRING, fecha_cambio TIMESTAMP_NTZ"
)


def derive_service_log(feed: DataFrame) -> DataFrame:
    """Price changes, renames and new services from a de-duplicated service feed, in one pass."""
    old, new = F.col("before.precio"), F.col("after.precio")
    upd = F.col("op") == "UPDATE"
    pct = F.when(old > 0, half_up((new - old) * 100 / old, 2, 18)).otherwise(F.lit(0).cast("decimal(18,2)"))
    zero = F.lit(0).cast("decimal(18,2)")
    price = F.when(upd & old.isNotNull() & new.isNotNull() & (old != new), F.struct(
        F.lit("precio").alias("tipo"), old.alias("ant"), new.alias("nue"), pct.alias("pct"),
        F.when(new > old, "Aumento de precio").otherwise("Reducción de precio").alias("motivo")))
    rename = F.when(upd & ~fold_key("before.nombre").eqNullSafe(fold_key("after.nombre")), F.struct(
        F.lit("nombre").alias("tipo"), old.alias("ant"), new.alias("nue"), zero.alias("pct"),
        F.concat(F.lit("Cambio de nombre: "), text_or_empty("before.nombre"), F.lit(" -> "),
                 text_or_empty("after.nombre")).alias("motivo")))
    created = F.when(F.col("op") == "INSERT", F.struct(
        F.lit("alta").alias("tipo"), F.lit(0).cast("decimal(10,2)").alias("ant"), new.alias("nue"), zero.alias("pct"),
        F.lit("Nuevo servicio creado").alias("motivo")))
    rows = F.filter(F.array(price, rename, created), lambda x: x.isNotNull())
    df = feed.select("seq", "ts", F.col("after.id").alias("servicio_id"), F.col("after.nombre").alias("servicio_nombre"),
                     F.explode(rows).alias("r"))
    df = df.select("seq", F.col("r.tipo").alias("tipo"), "servicio_id", "servicio_nombre",
                   F.col("r.ant").alias("precio_anterior"), F.col("r.nue").alias("precio_nuevo"),
                   F.col("r.pct").alias("porcentaje_cambio"), F.col("r.motivo").alias("motivo"),
                   F.col("ts").alias("fecha_cambio"))
    return conform(df, SERVICE_LOG_COLUMNS)


def price_history(spark: SparkSession, root: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Every service price change with old and new price, percentage and direction."""
    t = Tables(spark, root)
    rows = derive_service_log(dedupe_feed(t.cambios_servicios)).filter(F.col("tipo") == "precio")
    logged = publish_log(spark, out, previous, "historial_precios_servicios", rows, "tipo")
    return conform(logged.filter(F.col("tipo") == "precio"), PRICE_HISTORY_COLUMNS)


def service_change_log(spark: SparkSession, root: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Full service change log: price changes, renames and new services in one history."""
    t = Tables(spark, root)
    rows = derive_service_log(dedupe_feed(t.cambios_servicios))
    return conform(publish_log(spark, out, previous, "historial_precios_servicios", rows, "tipo"), SERVICE_LOG_COLUMNS)


def user_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The user audit trail, newest first, each row with its position."""
    rows = derive_audit(dedupe_feed(Tables(spark, root).cambios_usuarios))
    newest = [(-F.unix_micros(F.col("fecha_modificacion").cast("timestamp"))).alias("t"), (-F.col("seq")).alias("s"), F.col("campo_modificado")]
    return conform(global_position(rows, newest, "posicion"), "posicion BIGINT, " + AUDIT_COLUMNS)


def service_price_log(spark: SparkSession, root: str) -> DataFrame:
    """The service price changes, newest first, each with its position."""
    rows = derive_service_log(dedupe_feed(Tables(spark, root).cambios_servicios)).filter(F.col("tipo") == "precio")
    newest = [(-F.unix_micros(F.col("fecha_cambio").cast("timestamp"))).alias("t"), (-F.col("seq")).alias("s")]
    return conform(global_position(rows, newest, "posicion"), "posicion BIGINT, " + PRICE_HISTORY_COLUMNS)


ALERT_COLUMNS = (
    "alerta_id BIGINT, producto_id BIGINT, abierta_seq BIGINT, producto_nombre STRING, cantidad_actual INT, "
    "fecha_alerta TIMESTAMP_NTZ, estado STRING"
)
LOW_STOCK = 5  # stock below this opens an alert; at or above it resolves the open ones


def derive_stock_alerts(alertas: DataFrame, feed: DataFrame, low_stock: int = LOW_STOCK) -> DataFrame:
    """Alerts after a de-duplicated product feed, seeded with the existing alerts.

    Per product the stock events form a sequence of low and high marks. An alert opens at a low
    mark when none is open: the previous mark was high, or there was none and no alert was
    pending. It is resolved at the next high mark. Both neighbours come from the ordered scan,
    which stays parallel even when one product dominates the feed.
    """
    qty = F.col("after.cantidad_disponible")
    ev = feed.filter(F.col("op").isin("INSERT", "UPDATE") & F.col("after.id").isNotNull() & qty.isNotNull()) \
        .select("seq", "ts", F.col("after.id").alias("producto_id"), F.col("after.nombre").alias("producto_nombre"),
                qty.alias("cantidad_actual"), (qty < low_stock).alias("low"))
    ev = ev.withColumn("__mark", F.col("low"))
    ev = last_value(ev, "producto_id", ["seq"], "__mark", "__prev_low", skip_nulls=False)
    ev = ev.withColumn("__high_ev", F.when(~F.col("low"), F.struct(F.col("seq").alias("s"), F.col("ts").alias("t"))))
    ev = last_value(ev, "producto_id", [F.col("seq").desc()], "__high_ev", "__next_high", skip_nulls=True)
    pending = alertas.filter(F.col("estado") == "PENDIENTE").select("producto_id").where(
        F.col("producto_id").isNotNull()).distinct().withColumn("__open0", F.lit(True))
    ev = ev.join(pending, "producto_id", "left")
    opens = ev.filter(F.col("low") & (
        (F.col("__prev_low").isNull() & F.col("__open0").isNull()) | (F.col("__prev_low") == F.lit(False))))
    resolved = F.col("__next_high").isNotNull()
    new_alerts = opens.select(
        F.lit(None).cast("bigint").alias("alerta_id"), "producto_id", F.col("seq").alias("abierta_seq"),
        "producto_nombre", "cantidad_actual",
        F.when(resolved, F.col("__next_high.t")).otherwise(F.col("ts")).alias("fecha_alerta"),
        F.when(resolved, "RESUELTO").otherwise("PENDIENTE").alias("estado"))
    first_high = ev.filter(~F.col("low")).groupBy("producto_id").agg(F.min_by("ts", "seq").alias("__first_high"))
    existing = alertas.join(first_high, "producto_id", "left")
    close = (F.col("estado") == "PENDIENTE") & F.col("__first_high").isNotNull()
    existing = existing.select(
        F.col("id").alias("alerta_id"), "producto_id", F.lit(None).cast("bigint").alias("abierta_seq"),
        "producto_nombre", "cantidad_actual",
        F.when(close, F.col("__first_high")).otherwise(F.col("fecha_alerta")).alias("fecha_alerta"),
        F.when(close, "RESUELTO").otherwise(F.col("estado")).alias("estado"))
    return conform(existing.unionByName(new_alerts), ALERT_COLUMNS)


def alerts_snapshot(alerts: DataFrame, alertas: DataFrame) -> DataFrame:
    """The alertas_inventario table from derived alerts; new alerts get ids above the existing ones."""
    top = max_key(alertas, "id")
    return alerts.select(
        F.coalesce(F.col("alerta_id"), F.lit(top) + F.col("abierta_seq")).alias("id"), "producto_id",
        "producto_nombre", "cantidad_actual", "fecha_alerta", "estado")


def stock_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Open and resolve low-stock alerts from the product feed, seeded with the existing alerts."""
    t = Tables(spark, root)
    alerts = derive_stock_alerts(t.alertas_inventario, dedupe_feed(t.cambios_productos))
    published = publish(spark, out, "alertas_inventario", {"derived": alerts,
                                                     "alertas_inventario": alerts_snapshot(alerts, t.alertas_inventario)})
    return published["derived"]


REFRESH_COLUMNS = (
    "cliente_id BIGINT, total_citas BIGINT, citas_completadas BIGINT, citas_canceladas BIGINT, "
    "gasto_total DECIMAL(12,2), ultima_cita DATE, actualizado BOOLEAN"
)


def affected_clients(feed: DataFrame) -> DataFrame:
    """Distinct non-null usuario_id values of the before and after images."""
    return feed.select(F.explode(F.array(F.col("before.usuario_id"), F.col("after.usuario_id"))).alias("cliente_id")) \
        .where(F.col("cliente_id").isNotNull()).distinct()


VISIT_COLUMNS = ["id", "usuario_id", "servicio_id", "estado", "fecha_hora"]


def stat_differences(before: DataFrame, after: DataFrame, servicios: DataFrame) -> DataFrame:
    """Per client, what replacing the appointments ``before`` by those ``after`` adds to each count and sum.

    ``llega`` and ``sale`` are the latest dates among the appointments that came and those that went.
    """
    signed = before.select(*VISIT_COLUMNS, F.lit(-1).alias("sign")).unionByName(after.select(*VISIT_COLUMNS, F.lit(1).alias("sign")))
    priced = signed.filter("usuario_id is not null").join(servicios.select(F.col("id").alias("servicio_id"), "precio"), "servicio_id", "left")
    done, day = F.col("estado") == "finalizada", F.to_date("fecha_hora")
    return priced.groupBy(F.col("usuario_id").alias("cliente_id")).agg(
        F.sum("sign").alias("mas_citas"), F.sum(F.when(done, F.col("sign"))).alias("mas_completadas"),
        F.sum(F.when(F.col("estado") == "cancelada", F.col("sign"))).alias("mas_canceladas"),
        F.sum(F.when(done, F.col("sign") * F.col("precio"))).alias("mas_gasto"),
        F.max(F.when(F.col("sign") > 0, day)).alias("llega"), F.max(F.when(F.col("sign") < 0, day)).alias("sale"))


def refresh_stats(citas: DataFrame, feed: DataFrame, servicios: DataFrame, prior: DataFrame | None = None, applied: int = -1,
                  repriced: DataFrame | None = None) -> DataFrame:
    """Client statistics after a de-duplicated appointment feed: the prior ones plus what the changed appointments add and take away.

    ``prior`` already holds the changes up to seq ``applied``; by default it is computed from ``citas``. Only a few clients are counted anew
    from all their appointments: those who lost their latest one, those with a finalised one of a service in ``repriced``, and those whose
    prior row is not ``exacta``. That column is false where a row differs from the client's appointments: an emptied client counts one
    (kept quirk of the source), and a client whom no change names keeps the row even if an appointment went to somebody else.
    """
    if prior is None:
        prior = compute_client_stats(citas.select(*VISIT_COLUMNS), servicios).withColumn("exacta", F.lit(True))
    new, old = feed.filter(F.col("seq") > applied), feed.filter(F.col("seq") <= applied)
    last = kept(last_changes(new).select(F.col("__key").alias("id"), "__last"))
    ids = last.select("id")
    replaced = merge_feed(citas.select(*VISIT_COLUMNS).join(ids, "id", "left_semi"),
                          old.withColumn("id", change_key()).join(ids, "id", "left_semi").drop("id"))
    differences = kept(stat_differences(replaced, last.filter("__last.op != 'DELETE'").select("__last.after.*"), servicios))
    touched = affected_clients(new)
    now = touched.join(prior, "cliente_id", "left").join(differences, "cliente_id", "left")
    sums = {"total_citas": "mas_citas", "citas_completadas": "mas_completadas", "citas_canceladas": "mas_canceladas", "gasto_total": "mas_gasto"}
    now = now.withColumns({c: F.coalesce(c, F.lit(0)) + F.coalesce(more, F.lit(0)) for c, more in sums.items()})
    lost_latest = (F.col("sale") >= F.col("ultima_cita")) & (F.coalesce(F.col("llega") < F.col("ultima_cita"), F.lit(True)))
    now = kept(now.withColumns({"ultima_cita": F.greatest("ultima_cita", "llega"), "anew": F.coalesce(lost_latest, F.lit(False)) | ~F.coalesce("exacta", F.lit(True))}))
    anew = now.filter("anew").select("cliente_id")
    if repriced is not None:
        theirs = citas.filter("estado = 'finalizada'").select("usuario_id", "servicio_id").unionByName(
            old.filter("after.estado = 'finalizada'").select("after.usuario_id", "after.servicio_id"))
        theirs = theirs.join(repriced.select(F.col("id").alias("servicio_id")), "servicio_id", "left_semi").select(F.col("usuario_id").alias("cliente_id"))
        anew = anew.unionByName(touched.join(theirs, "cliente_id", "left_semi")).distinct()
    anew = kept(anew)
    visits = merge_feed(citas.select(*VISIT_COLUMNS), feed).join(anew.select(F.col("cliente_id").alias("usuario_id")), "usuario_id", "left_semi")
    counted = anew.join(compute_client_stats(visits, servicios), "cliente_id", "left").withColumn("total_citas", F.coalesce("total_citas", F.lit(0)))
    fresh = now.join(anew, "cliente_id", "left_anti").select(*counted.columns).unionByName(counted)
    empty = F.col("total_citas") == 0
    fresh = fresh.select("cliente_id", F.when(empty, 1).otherwise(F.col("total_citas")).alias("total_citas"),
                         *[F.when(empty, 0).otherwise(F.col(c)).alias(c) for c in list(sums)[1:]],
                         F.when(~empty, F.col("ultima_cita")).alias("ultima_cita"), (~empty).alias("exacta"), F.lit(True).alias("actualizado"))
    rest = prior.join(touched, "cliente_id", "left_anti").join(differences.select("cliente_id", F.lit(True).alias("missed")), "cliente_id", "left")
    rest = rest.withColumns({"exacta": F.col("exacta") & F.col("missed").isNull(), "actualizado": F.lit(False)})
    columns = REFRESH_COLUMNS + ", exacta BOOLEAN"
    return conform(rest, columns).unionByName(conform(fresh, columns))


def refresh_client_stats(spark: SparkSession, root: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Client statistics after the appointment feed; publishes estadisticas_clientes with run stamps.

    A run that gets the folder of an earlier one as ``previous`` goes on from its statistics: it reads the changes since then and keeps the
    first registration time of each client.
    """
    t = Tables(spark, root)
    feed, prices = dedupe_feed(t.cambios_citas), t.servicios.select("id", "precio")
    now = F.lit(_dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
    applied = feed.agg(F.max("seq").alias("seq"))
    stamps = ["fecha_actualizacion", "fecha_registro"]
    if previous:
        before, earlier, old_prices = (spark.read.parquet(f"{previous}/{name}.parquet") for name in ("estadisticas_clientes", "aplicado", "precios"))
        changed = prices.join(old_prices.withColumnRenamed("precio", "antes"), "id", "full").filter(~F.col("precio").eqNullSafe(F.col("antes")))
        stats = refresh_stats(t.citas, feed, t.servicios, before.drop("actualizado", *stamps), scalar(earlier, -1), changed)
        stats = stats.join(before.select("cliente_id", *stamps), "cliente_id", "left")
        applied = applied.unionByName(earlier).agg(F.max("seq").alias("seq"))
    else:
        stats = refresh_stats(t.citas, feed, t.servicios).withColumns({c: F.lit(None).cast("timestamp_ntz") for c in stamps})
    table = stats.withColumns({"fecha_actualizacion": F.when(F.col("actualizado"), now).otherwise(F.col("fecha_actualizacion")),
                               "fecha_registro": F.coalesce("fecha_registro", now)})
    published = publish(spark, out, "estadisticas_clientes", {"estadisticas_clientes": table, "aplicado": applied, "precios": prices})
    return conform(published["estadisticas_clientes"], REFRESH_COLUMNS)


FUNNEL_COLUMNS = (
    "cita_id BIGINT, reservado_en TIMESTAMP_NTZ, confirmada_en TIMESTAMP_NTZ, finalizada_en TIMESTAMP_NTZ, "
    "cancelada_en TIMESTAMP_NTZ, rechazada_en TIMESTAMP_NTZ, horas_a_confirmar DOUBLE, estado_final STRING"
)


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Each appointment booked in the feed, followed through its state changes to its final state."""
    t = Tables(spark, root)
    feed = dedupe_feed(t.cambios_citas).withColumn("cita_id", change_key())
    booked = feed.filter(F.col("op") == "INSERT").groupBy(F.col("after.id").alias("cita_id")).agg(
        F.min_by("ts", "seq").alias("reservado_en"), F.min("seq").alias("__bseq"))
    later = feed.join(booked, "cita_id").filter(F.col("seq") >= F.col("__bseq"))
    moved = (F.col("seq") > F.col("__bseq")) & (
        F.col("before.estado").isNull() | (F.col("before.estado") != F.col("after.estado")))

    def first_ts(state: str):
        return F.min_by(F.col("ts"), F.when(moved & (F.col("after.estado") == state), F.col("seq")))
    agg = later.groupBy("cita_id", "reservado_en").agg(
        first_ts("confirmada").alias("confirmada_en"), first_ts("finalizada").alias("finalizada_en"),
        first_ts("cancelada").alias("cancelada_en"), first_ts("rechazada").alias("rechazada_en"),
        F.max_by(F.when(F.col("op") != "DELETE", F.col("after.estado")), F.col("seq")).alias("estado_final"))
    def micros(c):
        return F.unix_micros(F.col(c).cast("timestamp"))
    agg = agg.withColumn("horas_a_confirmar", (micros("confirmada_en") - micros("reservado_en")) / F.lit(3.6e9))
    return conform(agg, FUNNEL_COLUMNS)


def price_at_booking(spark: SparkSession, root: str) -> DataFrame:
    """For each booking in the feed, the service price in force at booking time and today's price.

    An as-of join: price changes and bookings are put in one per-service timeline ordered by
    time, and each booking takes the last price change before it from the ordered scan.
    """
    t = Tables(spark, root)
    svc_feed = dedupe_feed(t.cambios_servicios)
    prices = svc_feed.select(change_key().alias("servicio_id"), "ts", F.lit(0).alias("__kind"), "seq",
                             F.struct((F.col("op") == "DELETE").alias("gone"), F.col("after.precio").alias("p"))
                             .alias("__price"),
                             F.lit(None).cast("bigint").alias("cita_id")).where(F.col("servicio_id").isNotNull())
    bookings = dedupe_feed(t.cambios_citas).filter(F.col("op") == "INSERT").select(
        F.col("after.servicio_id").alias("servicio_id"), "ts", F.lit(1).alias("__kind"), "seq",
        F.lit(None).cast("struct<gone:boolean,p:decimal(10,2)>").alias("__price"),
        F.col("after.id").alias("cita_id"))
    timeline = prices.unionByName(bookings)
    scanned = last_value(timeline, "servicio_id", ["ts", "__kind", "seq"], "__price", "__in_force", skip_nulls=True)
    booked = scanned.filter(F.col("__kind") == 1)
    base = t.servicios.select(F.col("id").alias("servicio_id"), F.col("precio").alias("__base"))
    now = merge_feed(t.servicios, svc_feed).select(
        F.col("id").alias("servicio_id"), F.col("precio").alias("precio_actual"))
    df = booked.join(base, "servicio_id", "left").join(now, "servicio_id", "left")
    vigente = F.when(F.col("__in_force").isNull(), F.col("__base")) \
        .when(F.col("__in_force.gone"), F.lit(None)).otherwise(F.col("__in_force.p"))
    df = df.select("seq", "cita_id", "servicio_id", F.col("ts").alias("reservado_en"), vigente.alias("precio_vigente"),
                   "precio_actual")
    return conform(df, "seq BIGINT, cita_id BIGINT, servicio_id BIGINT, reservado_en TIMESTAMP_NTZ, "
                       "precio_vigente DECIMAL(10,2), precio_actual DECIMAL(10,2)")


def nightly_change_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the four change feeds, derive audit trail, service history, alerts and client statistics,
    and publish everything as one consistent snapshot set; returns the row count of each table."""
    t = Tables(spark, root)
    feeds = {name: dedupe_feed(t[feed]) for name, feed in FEEDS.items()}
    merged = {name: conform(merge_feed(t[name], feeds[name]), _ddl(name)) for name in FEEDS}
    alerts = derive_stock_alerts(t.alertas_inventario, feeds["productos"])
    tables = dict(merged)
    tables.update({
        "auditoria_usuarios": derive_audit(feeds["usuarios"]),
        "historial_precios_servicios": derive_service_log(feeds["servicios"]),
        "alertas_inventario": alerts_snapshot(alerts, t.alertas_inventario),
        "estadisticas_clientes": refresh_stats(t.citas, feeds["citas"], t.servicios),
    })
    tables = publish(spark, out, "nightly", tables)
    counts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
              for name, df in tables.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return conform(result, "tabla STRING, filas BIGINT")
