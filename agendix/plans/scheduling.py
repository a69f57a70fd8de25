"""Schedule checks and workload: rule violations, salon-wide slot conflicts, repeated
submissions, free slots per employee and monthly workload per employee.

Slot occupancy is counted with an aggregate (map-side partial counts) and joined back to
the rows, so a crowded slot or a very busy employee costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import digits_only
from agendix.functions.dates import ts_literal
from agendix.operators.graph import kept
from agendix.operators.ordering import global_position, sum_before
from agendix.operators.shape import conform
from agendix.sources.output import publish
from agendix.sources.tables import Tables

OPENING_HOUR = 8  # first bookable hour
CLOSING_HOUR = 18  # first hour no longer bookable

VIOLATION_COLUMNS = "id BIGINT, regla STRING, empleado_id BIGINT, fecha_hora TIMESTAMP_NTZ, estado STRING"


def live(estado_col: str = "estado"):
    return ~F.col(estado_col).isin("cancelada", "rechazada")


def employee_conflicts(citas: DataFrame) -> DataFrame:
    """Rows that share a non-null employee and exact slot with another live row (own state aside)."""
    c = citas.filter(F.col("empleado_id").isNotNull())
    slots = c.groupBy("empleado_id", "fecha_hora").agg(F.count_if(live()).alias("__live"))
    busy = slots.filter(F.col("__live") >= 1)
    df = c.join(busy, ["empleado_id", "fecha_hora"])
    others = F.col("__live") - F.when(live(), 1).otherwise(0)
    return df.filter(others >= 1).drop("__live")


def outside_hours(citas: DataFrame, open_hour: int = OPENING_HOUR, close_hour: int = CLOSING_HOUR) -> DataFrame:
    h = F.hour("fecha_hora")
    return citas.filter((h < open_hour) | (h >= close_hour))


def schedule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Appointments breaking the schedule rule: employee double-booked, or outside 08:00-18:00."""
    t = Tables(spark, root)
    c = t.citas.select("id", "empleado_id", "fecha_hora", "estado")
    conflicts = employee_conflicts(c).withColumn("regla", F.lit("conflicto"))
    hours = outside_hours(c).withColumn("regla", F.lit("horario"))
    return conform(conflicts.unionByName(hours), VIOLATION_COLUMNS)


def salon_slot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Earlier salon-wide rule: one pending or confirmed booking per slot, open 08:00-20:00 inclusive."""
    t = Tables(spark, root)
    c = t.citas.select("id", "fecha_hora", "estado")
    pending = F.col("estado").isin("pendiente", "confirmada")
    occ = c.filter(pending).groupBy("fecha_hora").agg(F.count(F.lit(1)).alias("ocupacion")) \
        .filter(F.col("ocupacion") >= 2)
    busy = c.filter(pending).join(occ, "fecha_hora").withColumn("regla", F.lit("ocupado"))
    tod = F.date_format("fecha_hora", "HH:mm:ss.SSSSSS")
    hours = c.filter((tod < "08:00:00.000000") | (tod > "20:00:00.000000")) \
        .withColumn("regla", F.lit("horario")).withColumn("ocupacion", F.lit(None).cast("bigint"))
    return conform(busy.unionByName(hours),
                   "id BIGINT, regla STRING, fecha_hora TIMESTAMP_NTZ, estado STRING, ocupacion BIGINT")


def client_key(usuario_col: str = "usuario_id", cedula_col: str = "cedula_invitado"):
    """'u:<usuario_id>' for a registered client, 'g:<digits of the guest ID>' for a guest (NULL if no digits)."""
    digits = digits_only(cedula_col)
    return F.when(F.col(usuario_col).isNotNull(), F.concat(F.lit("u:"), F.col(usuario_col).cast("string"))) \
        .when(F.length(digits) > 0, F.concat(F.lit("g:"), digits))


def duplicate_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more appointments with the same client, service and slot."""
    t = Tables(spark, root)
    c = t.citas.select("id", "usuario_id", "cedula_invitado", "servicio_id", "fecha_hora") \
        .withColumn("cliente", client_key()).filter(F.col("cliente").isNotNull())
    df = c.groupBy("cliente", "servicio_id", "fecha_hora").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"), F.min("id").alias("primera_id")
    ).filter(F.col("n") >= 2)
    return conform(df, "cliente STRING, servicio_id BIGINT, fecha_hora TIMESTAMP_NTZ, n BIGINT, ids ARRAY<BIGINT>, "
                       "primera_id BIGINT")


def free_slots(spark: SparkSession, root: str, desde: str = "2025-07-01", hasta: str = "2025-07-07") -> DataFrame:
    """Each employee's free half-hour slots, 08:00 to 17:30, over an inclusive range of days.

    Candidate slots are generated per employee row with ``sequence`` (no join is needed),
    and taken slots are removed with an anti join on (employee, slot).
    """
    t = Tables(spark, root)
    staff = t.usuarios.filter(F.col("rol") == "empleado").select(F.col("id").alias("empleado_id"))
    start = F.to_timestamp_ntz(F.lit(f"{desde} 08:00:00"))
    stop = F.to_timestamp_ntz(F.lit(f"{hasta} 17:30:00"))
    slots = staff.select("empleado_id", F.explode(F.sequence(start, stop, F.expr("INTERVAL 30 MINUTES")))
                         .alias("fecha_hora")).filter(F.hour("fecha_hora").between(8, 17))
    taken = t.citas.filter(
        F.col("empleado_id").isNotNull() & live()
        & (F.col("fecha_hora") >= start) & (F.col("fecha_hora") <= stop)
    ).select("empleado_id", "fecha_hora")
    df = slots.join(taken, ["empleado_id", "fecha_hora"], "left_anti")
    return conform(df, "empleado_id BIGINT, fecha_hora TIMESTAMP_NTZ")


def employee_workload(spark: SparkSession, root: str) -> DataFrame:
    """Monthly workload per employee: assigned, finalised and lost, distinct clients, finalised value."""
    t = Tables(spark, root)
    prices = t.servicios.select(F.col("id").alias("servicio_id"), "precio")
    c = t.citas.select("empleado_id", "usuario_id", "servicio_id", "estado", "fecha_hora") \
        .filter(F.col("empleado_id").isNotNull()).join(prices, "servicio_id", "left")
    done = F.col("estado") == "finalizada"
    agg = c.groupBy("empleado_id", F.date_format("fecha_hora", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("asignadas"), F.count_if(done).alias("finalizadas"),
        F.count_if(F.col("estado").isin("cancelada", "rechazada")).alias("perdidas"),
        F.countDistinct("usuario_id").alias("clientes"),
        F.coalesce(F.sum(F.when(done, F.col("precio"))), F.lit(0)).alias("valor_finalizado"))
    names = t.usuarios.select(F.col("id").alias("empleado_id"), F.col("nombre").alias("empleado_nombre"))
    df = agg.join(names, "empleado_id", "left")
    return conform(df, "empleado_id BIGINT, mes STRING, empleado_nombre STRING, asignadas BIGINT, finalizadas BIGINT, "
                       "perdidas BIGINT, clientes BIGINT, valor_finalizado DECIMAL(20,2)")


def stretch(rows: DataFrame, column: str, parts: int = 1000) -> int:
    """Width that cuts the range of a whole-number column into about ``parts`` stretches."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return max(1, ((high or 0) - (low or 0)) // parts)


def match_free_staff(citas: DataFrame, employees: DataFrame, as_of: str) -> DataFrame:
    """Upcoming appointments without an employee, each with a free one while there are any.

    At each time the appointments in the order of their ids get the free employees in the order of their numbers. The k-th free number is
    k plus the busy numbers before it; a busy number with f free ones below it comes before the k-th free one just when f <= k. So all ranks
    are counts of earlier rows, and neither free employees nor pairs are ever listed. The numbers start at another employee for each time,
    which shares the work out.
    """
    hour = F.hour("fecha_hora")
    waiting = kept(citas.filter(F.col("empleado_id").isNull() & F.col("estado").isin("pendiente", "confirmada") & (F.col("fecha_hora") >= ts_literal(as_of)))
                   .select("id", "fecha_hora", (hour.between(OPENING_HOUR, CLOSING_HOUR - 1)).alias("open")))
    staff = kept(global_position(employees.select("empleado_id").distinct(), [F.col("empleado_id")], "number").select("empleado_id", (F.col("number") - 1).alias("number")))
    size = staff.count()
    first = F.xxhash64("fecha_hora")
    turned = lambda number: F.pmod(number, F.lit(max(1, size)))
    ranked = sum_before(waiting.filter("open").withColumn("one", F.lit(1)), "fecha_hora", "id", "one", "rank", stretch(waiting, "id"))
    busy = citas.filter(live() & F.col("empleado_id").isNotNull()).select("fecha_hora", "empleado_id") \
        .join(waiting.filter("open").select("fecha_hora").distinct(), "fecha_hora", "left_semi").distinct().join(staff, "empleado_id") \
        .select("fecha_hora", turned(F.col("number") - turned(first)).alias("number"), F.lit(1).alias("one"))
    busy = sum_before(busy, "fecha_hora", "number", "one", "below", 1 + size // 1000)
    both = busy.select("fecha_hora", (2 * (F.col("number") - F.col("below"))).alias("at"), "one").unionByName(
        ranked.select("fecha_hora", (2 * F.col("rank") + 1).alias("at"), F.lit(0).alias("one"), "id", "rank"), allowMissingColumns=True)
    chosen = sum_before(both, "fecha_hora", "at", "one", "busy", 2 + size // 500).filter("id is not null").withColumn("free", F.col("rank") + F.col("busy"))
    chosen = chosen.filter(F.col("free") < size).select("id", turned(F.col("free") + turned(first)).alias("number"))
    found = chosen.join(staff, "number").select("id", "empleado_id")
    return waiting.join(found, "id", "left").select("id", "fecha_hora", F.col("empleado_id").isNotNull().alias("asignada"), "empleado_id")


def assign_free_staff(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Give upcoming appointments without an employee one who is free then, leaving as few as possible without.

    The appointments with the new employees are written to the new folder ``out`` beside the result.
    """
    t = Tables(spark, root)
    employees = t.usuarios.filter(F.col("rol") == "empleado").select(F.col("id").alias("empleado_id"))
    result = kept(conform(match_free_staff(t.citas, employees, as_of), "id BIGINT, fecha_hora TIMESTAMP_NTZ, asignada BOOLEAN, empleado_id BIGINT"))
    new = result.filter("asignada").select("id", F.col("empleado_id").alias("__new"))
    citas = t.citas.join(new, "id", "left").withColumn("empleado_id", F.coalesce("empleado_id", "__new")).select(*t.citas.columns)
    return publish(spark, out, "staff", {"resultado": result, "citas": citas})["resultado"]
