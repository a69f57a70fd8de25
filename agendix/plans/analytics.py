"""Analytics over the appointment and billing history: cohort retention, approximate distinct
clients and invoice-total quantiles, identity resolution of guests, a cancellation-risk model
and a weekly demand forecast per service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendix.functions import digits_only
from agendix.functions.dates import ts_literal
from agendix.operators.changes import dedupe_feed, merge_feed
from agendix.operators.graph import components, kept
from agendix.operators.ordering import sum_before
from agendix.operators.shape import conform, scalar
from agendix.plans.billing import recompute_totals
from agendix.plans.changes import derive_service_log
from agendix.plans.scheduling import client_key
from agendix.sources.output import new_folder, write_tables
from agendix.sources.tables import Tables


def _month_index(c) -> "F.Column":
    return F.year(c) * 12 + F.month(c) - 1


def client_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of registered clients by cohort of their first live appointment."""
    t = Tables(spark, root)
    live = t.citas.filter(F.col("usuario_id").isNotNull() & ~F.col("estado").isin("cancelada", "rechazada")) \
        .select("usuario_id", _month_index(F.col("fecha_hora")).alias("m"))
    active = live.distinct()
    cohort = active.groupBy("usuario_id").agg(F.min("m").alias("c"))
    size = cohort.groupBy("c").agg(F.count(F.lit(1)).alias("tamano_cohorte"))
    df = active.join(cohort, "usuario_id").groupBy("c", (F.col("m") - F.col("c")).alias("mes_relativo")).agg(
        F.count(F.lit(1)).alias("activos")).join(size, "c")
    label = F.format_string("%04d-%02d", F.floor(F.col("c") / 12), F.col("c") % 12 + 1)
    return conform(df.withColumn("cohorte", label),
                   "cohorte STRING, mes_relativo INT, tamano_cohorte BIGINT, activos BIGINT")


def approx_distinct_clients_per_service(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per service (HyperLogLog++, mergeable partial sketches)."""
    t = Tables(spark, root)
    c = t.citas.select("servicio_id", "usuario_id", "cedula_invitado").withColumn(
        "cliente", client_key()).filter(F.col("cliente").isNotNull())
    df = c.groupBy("servicio_id").agg(F.approx_count_distinct("cliente", rsd).cast("double").alias("clientes_aprox"),
                                      F.count(F.lit(1)).alias("filas"))
    return conform(df, "servicio_id BIGINT, clientes_aprox DOUBLE, filas BIGINT")


def approx_invoice_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recomputed invoice totals per month."""
    t = Tables(spark, root)
    totals = recompute_totals(t.factura.select("idFact", "impuesto"),
                              t.detallefactura.select("idFact", "idProducto", "idServicio", "cant", "precio"))
    df = totals.join(t.factura.select("idFact", F.date_format("fecha", "yyyy-MM").alias("mes")), "idFact")
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("mes").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    out = out.select("mes", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    return conform(out, "mes STRING, n BIGINT, p50 DECIMAL(10,2), p90 DECIMAL(10,2), p99 DECIMAL(10,2)")


GUEST_OFFSET = 1 << 62  # guest rows rank after every user in component labels


def guest_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Link guest bookings and users that are the same person through shared IDs or phones.

    Keys are the digits of the national ID (non-empty) and of the phone (exactly 8 digits,
    not 00000000). People are the connected components; each is named after its smallest user
    id, or its smallest guest booking id when it has no user.
    """
    t = Tables(spark, root)
    users = t.usuarios.select(F.lit("u").alias("tipo"), "id", F.col("cedula").alias("ced"),
                              F.col("telefono").alias("tel"))
    guests = t.citas.filter(F.col("usuario_id").isNull()).select(
        F.lit("c").alias("tipo"), "id", F.col("cedula_invitado").alias("ced"), F.col("telefono_invitado").alias("tel"))
    nodes = users.unionByName(guests).withColumns({
        "node": F.when(F.col("tipo") == "u", F.col("id")).otherwise(F.col("id") + F.lit(GUEST_OFFSET)),
        "ck": digits_only("ced"), "tk": digits_only("tel")})
    ced = F.when(F.length("ck") > 0, F.concat(F.lit("c"), F.col("ck")))
    tel = F.when((F.length("tk") == 8) & (F.col("tk") != "00000000"), F.concat(F.lit("t"), F.col("tk")))
    edges = nodes.select("node", F.explode(F.array(ced, tel)).alias("key")).withColumn("label", F.col("node")) \
        .unionByName(nodes.select("node", F.lit(None).cast("string").alias("key"), F.col("node").alias("label")))
    labels = components(edges, "node", "key", "label")
    sizes = labels.groupBy("lab").agg(F.count(F.lit(1)).alias("tamano"))
    df = nodes.select("tipo", "id", "node").join(labels, "node").join(sizes, "lab")
    persona = F.when(F.col("lab") < GUEST_OFFSET, F.concat(F.lit("u:"), F.col("lab").cast("string"))) \
        .otherwise(F.concat(F.lit("c:"), (F.col("lab") - F.lit(GUEST_OFFSET)).cast("string")))
    return conform(df.withColumn("persona", persona), "tipo STRING, id BIGINT, persona STRING, tamano BIGINT")


RISK_TRAIN_END = "2025-01-01 00:00:00"
RISK_SCORE_END = "2025-07-01 00:00:00"


def booking_features(citas: DataFrame) -> DataFrame:
    """Features known when a booking is made: service, guest or not, employee assigned or not,
    slot hour and weekday, lead time, and how many earlier bookings the client had made.

    A client's earlier bookings are those with an earlier creado_en. They are counted by stretches of time, so very frequent
    clients do not concentrate in one task. Bookings without a creado_en count for nobody and have none before them.
    """
    c = citas.select("id", "usuario_id", "empleado_id", "servicio_id", "fecha_hora", "creado_en", "estado")
    lead = (F.unix_micros(F.col("fecha_hora").cast("timestamp")) - F.unix_micros(F.col("creado_en").cast("timestamp"))) \
        / F.lit(86_400_000_000.0)
    c = c.withColumns({
        "label": F.col("estado").isin("cancelada", "rechazada").cast("double"),
        "guest": F.col("usuario_id").isNull().cast("double"),
        "has_emp": F.col("empleado_id").isNotNull().cast("double"),
        "hour": F.hour("fecha_hora").cast("double"),
        "dow": F.dayofweek("fecha_hora").cast("double"),
        "lead_days": F.coalesce(lead, F.lit(0.0)),
        "__one": F.col("creado_en").isNotNull().cast("int"),
        "__ck": F.coalesce(F.col("usuario_id"), -F.col("id")),
        "__made": F.coalesce(F.unix_micros(F.col("creado_en").cast("timestamp")), F.lit(-1 << 62)),
    })
    c = sum_before(c, "__ck", "__made", "__one", "__n", width=90 * 86_400 * 1_000_000)
    return c.withColumn("prior_bookings", F.log1p(F.col("__n").cast("double"))).drop("__one", "__n", "__ck", "__made")


def cancellation_risk_model(spark: SparkSession, root: str, seed: int = 7, out: str | None = None) -> DataFrame:
    """Learn the chance that a booking ends cancelled or rejected and score the evaluation period.

    Gradient-boosted trees (Spark ML) over booking-time features; trained on appointments before
    2025-01-01 and scoring those in [2025-01-01, 2025-07-01). The fitted pipeline is saved.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    t = Tables(spark, root)
    feats = booking_features(t.citas).withColumn("svc", F.coalesce(F.col("servicio_id"), F.lit(0)).cast("double"))
    train = feats.filter(F.col("fecha_hora") < F.to_timestamp_ntz(F.lit(RISK_TRAIN_END)))
    score = feats.filter((F.col("fecha_hora") >= F.to_timestamp_ntz(F.lit(RISK_TRAIN_END)))
                         & (F.col("fecha_hora") < F.to_timestamp_ntz(F.lit(RISK_SCORE_END))))
    enc = OneHotEncoder(inputCols=["svc"], outputCols=["svc_vec"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=["svc_vec", "guest", "has_emp", "hour", "dow", "lead_days", "prior_bookings"],
                          outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5, seed=seed)
    # The same rows in the same places give the same trees; their number alone decides on how many places there are.
    places = 8 + train.count() // 100_000
    model = Pipeline(stages=[enc, asm, gbt]).fit(train.repartition(places, "id").sortWithinPartitions("id"))
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(score).select("id", vector_to_array("probability")[1].alias("probabilidad"))
    scored = conform(scored, "id BIGINT, probabilidad DOUBLE")
    folder = out or new_folder(spark, "riesgo_cancelacion")
    model.write().save(f"{folder}/modelo")
    return write_tables(spark, folder, {"scores": scored})["scores"]


def service_demand_forecast(spark: SparkSession, root: str, horizon: int = 4, history: int = 8,
                            alpha: float = 0.5, until: str | None = None) -> DataFrame:
    """Forecast weekly bookings per service for the weeks after the history ends.

    Weekly demand is the number of bookings made per service and week (by creation time), from
    the snapshot plus the bookings inserted by the change feed (each appointment once). The
    last, possibly partial, week is left out of the history (with ``until``, the history ends
    before the week of that date, for held-out evaluation). Each service's forecast for the next ``horizon`` weeks blends the mean of its
    last ``history`` weeks with a linear trend over them (damped by ``alpha``), never below 0.
    Per-service series are a few hundred weeks, so the per-service window over weeks is small.
    """
    t = Tables(spark, root)
    merged = merge_feed(t.citas.select(*t.citas.columns), dedupe_feed(t.cambios_citas))
    made = F.coalesce(F.col("creado_en"), F.col("fecha_hora")).cast("timestamp")
    weekly = merged.groupBy("servicio_id", F.date_trunc("week", made).alias("w")) \
        .agg(F.count(F.lit(1)).alias("n"))
    if until is not None:
        weekly = weekly.filter(F.col("w") < F.date_trunc("week", F.to_timestamp(F.lit(until))))
        last = scalar(weekly.agg(F.max("w")))
    else:
        last = scalar(weekly.agg(F.max("w") - F.expr("make_interval(0, 0, 1)")))
    weekly = weekly.filter(F.col("w") <= F.lit(last))
    services = weekly.select("servicio_id").distinct().withColumn("last", F.lit(last))
    recent = services.select("servicio_id", "last", F.explode(F.sequence(F.lit(0), F.lit(history - 1))).alias("k")) \
        .withColumn("w", F.col("last") - F.expr("make_interval(0, 0, 1)") * F.col("k")) \
        .join(weekly, ["servicio_id", "w"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    x = (F.lit(history - 1) - F.col("k")).cast("double")
    fit = recent.groupBy("servicio_id", "last").agg(
        F.avg("n").alias("mean"), F.covar_pop(x, F.col("n").cast("double")).alias("cov"),
        F.var_pop(x).alias("var"))
    fit = fit.withColumn("slope", F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0)))
    ahead = fit.select("servicio_id", "last", "mean", "slope", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
                       .alias("h"))
    center = (history - 1) / 2.0
    pred = F.greatest(F.lit(0.0), F.col("mean") + F.lit(alpha) * F.col("slope") * (F.lit(center) + F.col("h")))
    df = ahead.select("servicio_id", (F.col("last") + F.expr("make_interval(0, 0, 1)") * F.col("h"))
                      .cast("timestamp_ntz").cast("date").alias("semana"),
                      F.col("h").alias("semanas_adelante"), F.round(pred, 2).alias("citas_previstas"))
    return conform(df, "servicio_id BIGINT, semana DATE, semanas_adelante INT, citas_previstas DOUBLE")


def pairs_in_baskets(baskets: DataFrame, basket: str, item: str, block: int = 500) -> DataFrame:
    """Rows (item_a, item_b, juntos) for every two items, item_a the smaller, with the number of baskets that hold both.

    ``baskets`` has distinct (basket, item) rows. Pairs form between blocks of at most about ``block`` items of a basket, so that the many
    pairs of a large basket are shared between tasks.
    """
    sizes = baskets.groupBy(basket).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("items")).filter("items > 1")
    placed = baskets.join(sizes, basket).withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(basket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", item)
    a, b = (placed.select(basket, "low", "high", F.col("own").alias(f"own_{x}"), F.col(item).alias(f"item_{x}")) for x in "ab")
    # Items of one block meet where both blocks are theirs, items of two blocks where these two are.
    met = a.join(b, [basket, "low", "high"]).filter((F.col("item_a") < F.col("item_b")) & ((F.col("own_a") == F.col("own_b")) == (F.col("low") == F.col("high"))))
    return met.groupBy("item_a", "item_b").agg(F.count("*").alias("juntos"))


def sold_together(spark: SparkSession, root: str, block: int = 500) -> DataFrame:
    """For every two items on a common invoice: on how many invoices they meet, and how much more often than chance."""
    t = Tables(spark, root)
    item = F.coalesce(F.concat(F.lit("p:"), F.col("idProducto")), F.concat(F.lit("s:"), F.col("idServicio")))
    baskets = kept(t.detallefactura.select("idFact", item.alias("item")).filter("item is not null").distinct())
    pairs = pairs_in_baskets(baskets, "idFact", "item", block).withColumnRenamed("juntos", "facturas")
    single = baskets.groupBy("item").agg(F.count("*").alias("n"))
    for x in "ab":
        pairs = pairs.join(single.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"facturas_{x}")), f"item_{x}")
    invoices = baskets.select("idFact").distinct().count()
    lift = F.col("facturas") * F.lit(float(invoices)) / (F.col("facturas_a") * F.col("facturas_b"))
    return conform(pairs.withColumn("elevacion", lift), "item_a STRING, item_b STRING, facturas BIGINT, facturas_a BIGINT, facturas_b BIGINT, elevacion DOUBLE")


def service_suggestions(spark: SparkSession, root: str, most: int = 5) -> DataFrame:
    """Up to ``most`` services for each client that they have never had, by what clients with similar visits have had.

    Two services are alike by the share of clients who have had both among those who have had either. A service scores the sum of its likeness
    to all that the client has had, in exact decimals, so that reruns give the same order. Rows per client never exceed the services there are.
    """
    t = Tables(spark, root)
    had = kept(t.citas.filter("usuario_id is not null and estado = 'finalizada'").select("usuario_id", "servicio_id").distinct())
    clients = had.groupBy("servicio_id").agg(F.count("*").alias("n"))
    pairs = pairs_in_baskets(had, "usuario_id", "servicio_id")
    for x in "ab":
        pairs = pairs.join(clients.select(F.col("servicio_id").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")), f"item_{x}")
    either = (F.col("n_a") + F.col("n_b") - F.col("juntos")).cast("decimal(20,0)")
    pairs = pairs.withColumn("likeness", F.col("juntos").cast("decimal(20,0)") / either)
    alike = pairs.select(F.inline(F.array(*[F.struct(F.col(x).alias("servicio_id"), F.col(y).alias("otro"), "likeness")
                                            for x, y in (("item_a", "item_b"), ("item_b", "item_a"))])))
    offered = alike.join(t.servicios.select(F.col("id").alias("otro")), "otro", "left_semi")
    # A service is listed for itself without likeness, which marks it as one that the client has had.
    own = clients.select(F.col("servicio_id").alias("otro"), "servicio_id", F.lit(None).cast("decimal(38,18)").alias("likeness"))
    offered = kept(offered.select("otro", "servicio_id", "likeness").unionByName(own))
    if offered.count() <= 2_000_000:  # then the many sums form where a client's visits lie, and only visits are shuffled
        had, offered = had.repartition(8 + had.count() // 25_000, "usuario_id"), F.broadcast(offered)
    scored = had.join(offered, "servicio_id").groupBy("usuario_id", F.col("otro").alias("servicio_id")).agg(
        F.round(F.sum("likeness"), 6).alias("puntos"), F.count_if(F.col("likeness").isNull()).alias("had"))
    new = scored.filter("puntos > 0 and had = 0")
    place = F.row_number().over(Window.partitionBy("usuario_id").orderBy(F.desc("puntos"), "servicio_id"))
    return conform(new.withColumn("puesto", place).filter(F.col("puesto") <= most), "usuario_id BIGINT, puesto INT, servicio_id BIGINT, puntos DOUBLE")


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per real person: their accounts and guest visits joined, with visits, spend, and first and last appointment.

    Who is the same person is decided by ``guest_identity_resolution``. Appointments of accounts that no longer exist belong to nobody.
    """
    t = Tables(spark, root)
    guest = F.col("usuario_id").isNull()
    visits = t.citas.select("id", "usuario_id", "servicio_id", "estado", "fecha_hora").join(t.servicios.select(F.col("id").alias("servicio_id"), "precio"), "servicio_id", "left")
    done = F.col("estado") == "finalizada"
    per_account = visits.groupBy(F.when(guest, "c").otherwise("u").alias("tipo"), F.coalesce("usuario_id", "id").alias("id")).agg(
        F.count("*").alias("citas"), F.count_if(done).alias("finalizadas"), F.sum(F.when(done, F.col("precio"))).alias("gasto"),
        F.min("fecha_hora").alias("primera"), F.max("fecha_hora").alias("ultima"))
    people = guest_identity_resolution(spark, root).join(per_account, ["tipo", "id"], "left").groupBy("persona").agg(
        F.count_if(F.col("tipo") == "u").alias("cuentas"),
        *[F.coalesce(F.sum(F.when(F.col("tipo") == kind, F.col("citas"))), F.lit(0)).alias(name) for kind, name in (("u", "citas_cuenta"), ("c", "citas_invitado"))],
        F.coalesce(F.sum("finalizadas"), F.lit(0)).alias("finalizadas"), F.coalesce(F.sum("gasto"), F.lit(0)).alias("gasto_total"),
        F.min("primera").alias("primera_cita"), F.max("ultima").alias("ultima_cita"))
    names = t.usuarios.select(F.concat(F.lit("u:"), "id").alias("persona"), "nombre").unionByName(
        t.citas.filter(guest).select(F.concat(F.lit("c:"), "id").alias("persona"), F.col("nombre_invitado").alias("nombre")))
    return conform(people.join(names, "persona", "left"),
                   "persona STRING, nombre STRING, cuentas BIGINT, citas_cuenta BIGINT, citas_invitado BIGINT, finalizadas BIGINT, "
                   "gasto_total DECIMAL(20,2), primera_cita TIMESTAMP_NTZ, ultima_cita TIMESTAMP_NTZ")


def price_change_effect(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """For each service price change, the bookings made in the ``days`` before and after it, of that service and of all.

    Each span is the difference of two running counts, taken at its ends, so no booking is joined with the changes around it.
    """
    t = Tables(spark, root)
    day, micros = 86_400_000_000, lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    feed = dedupe_feed(t.cambios_citas)
    changed = kept(derive_service_log(dedupe_feed(t.cambios_servicios)).filter(F.col("tipo") == "precio")
                   .select("seq", "servicio_id", "fecha_cambio", "precio_anterior", "precio_nuevo").withColumn("at", micros("fecha_cambio")))
    everything = F.lit("todas")
    made = feed.filter("op = 'INSERT'").select(F.explode(F.array(F.col("after.servicio_id").cast("string"), everything)).alias("key"), micros("ts").alias("at")) \
        .filter("key is not null").groupBy("key", "at").agg(F.count("*").alias("n"))
    ends = changed.select("seq", F.explode(F.array(F.col("servicio_id").cast("string"), everything)).alias("key"), "at") \
        .select("seq", "key", F.posexplode(F.array(*[F.col("at") + F.lit(i * days * day) for i in (-1, 0, 1)])).alias("end", "at")).withColumn("n", F.lit(0))
    counts = sum_before(made.unionByName(ends, allowMissingColumns=True), "key", "at", "n", "before", width=day).filter("seq is not null")
    at_end = lambda end, total: F.max(F.when((F.col("end") == end) & ((F.col("key") == everything) == F.lit(total)), F.col("before")))
    spans = counts.groupBy("seq").agg(*[(at_end(i + 1, total) - at_end(i, total)).alias(f"{name}_{side}")
                                        for name, total in (("reservas", False), ("todas", True)) for i, side in enumerate(("antes", "despues"))])
    covered = feed.agg(F.min(micros("ts")).alias("first"), F.max(micros("ts")).alias("last"))
    whole = F.coalesce((F.col("at") - days * day >= F.col("first")) & (F.col("at") + days * day <= F.col("last")), F.lit(False))
    ratio = (F.col("reservas_despues") / F.col("reservas_antes")) / (F.col("todas_despues") / F.col("todas_antes"))
    usable = (F.col("reservas_antes") > 0) & (F.col("todas_antes") > 0) & (F.col("todas_despues") > 0)
    df = changed.join(spans, "seq").join(F.broadcast(covered), how="cross")  # one row
    return conform(df.withColumns({"indice": F.when(usable, ratio), "completo": whole}),
                   "seq BIGINT, servicio_id BIGINT, fecha_cambio TIMESTAMP_NTZ, precio_anterior DECIMAL(10,2), precio_nuevo DECIMAL(10,2), "
                   "reservas_antes BIGINT, reservas_despues BIGINT, todas_antes BIGINT, todas_despues BIGINT, indice DOUBLE, completo BOOLEAN")


def client_return_rhythm(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Each client's median gap between visit days, and how overdue the next visit is.

    Visits are first reduced to distinct days, so even the most frequent client has no more rows than the calendar has days.
    """
    t = Tables(spark, root)
    days = t.citas.filter(F.col("usuario_id").isNotNull() & (F.col("estado") == "finalizada") & (F.col("fecha_hora") < ts_literal(as_of))) \
        .select("usuario_id", F.to_date("fecha_hora").alias("dia")).distinct()
    gap = F.datediff("dia", F.lag("dia").over(Window.partitionBy("usuario_id").orderBy("dia")))
    rows = days.withColumn("gap", gap).groupBy("usuario_id").agg(
        F.count("*").alias("dias_visita"), F.median("gap").alias("intervalo_mediano"), F.max("dia").alias("ultima_visita")).filter("dias_visita > 1")
    away = F.datediff(F.to_date(ts_literal(as_of)), "ultima_visita")
    return conform(rows.withColumn("dias_ausente", away).withColumn("atraso", away - F.col("intervalo_mediano")),
                   "usuario_id BIGINT, dias_visita BIGINT, intervalo_mediano DOUBLE, ultima_visita DATE, dias_ausente INT, atraso DOUBLE")
