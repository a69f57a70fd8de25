"""Data quality: the source schema's rules checked over whole tables, and the phone backfill.

Row-level rules (required values, text lengths, labels, product-xor-service) are evaluated in
one pass per table by building an array of failed rules and exploding it. Key rules use
aggregates (duplicates) and anti joins (dangling references).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.functions import fold_key
from agendix.operators.joins import join_small
from agendix.operators.shape import conform
from agendix.sources.output import publish
from agendix.sources.tables import Tables

# Required columns of each table in the source schema.
REQUIRED = {
    "usuarios": ["id", "nombre", "correo", "cedula", "contrasena", "rol"],
    "servicios": ["id", "nombre", "precio"],
    "productos": ["id", "nombre", "precio", "cantidad_disponible"],
    "citas": ["id", "servicio_id", "fecha_hora", "estado"],
    "factura": ["idFact", "idCita", "fecha", "impuesto", "subtotal", "total"],
    "detallefactura": ["idDetalle", "idFact", "cant", "precio", "subtotal"],
}

# Maximum text length, in characters, of the bounded text columns.
MAX_LENGTH = {
    "usuarios": {"nombre": 100, "correo": 100, "cedula": 20, "contrasena": 100, "rol": 20, "telefono": 20},
    "servicios": {"nombre": 100, "descripcion": 255},
    "productos": {"nombre": 100, "descripcion": 255, "imagen": 255},
    "citas": {"estado": 20, "notas": 500, "cancelacion_motivo": 255, "cedula_invitado": 20,
              "nombre_invitado": 100, "telefono_invitado": 20},
    "factura": {"numero_factura": 50, "estado": 20, "metodo_pago": 50},
}

# Foreign keys: (table, column, referenced table, referenced column).
REFERENCES = [
    ("citas", "usuario_id", "usuarios", "id"),
    ("citas", "servicio_id", "servicios", "id"),
    ("factura", "idCita", "citas", "id"),
    ("detallefactura", "idFact", "factura", "idFact"),
    ("detallefactura", "idProducto", "productos", "id"),
    ("detallefactura", "idServicio", "servicios", "id"),
]

DOMAINS = {
    ("usuarios", "rol"): ["admin", "empleado", "cliente"],
    ("citas", "estado"): ["pendiente", "confirmada", "rechazada", "cancelada", "atendida", "finalizada"],
}

KEY = {"usuarios": "id", "servicios": "id", "productos": "id", "citas": "id", "factura": "idFact",
       "detallefactura": "idDetalle"}

VIOLATION_COLUMNS = "tabla STRING, clave STRING, regla STRING, columna STRING"


def _violation(regla: str, columna: str | None, cond) -> "F.Column":
    return F.when(cond, F.struct(F.lit(regla).alias("regla"), F.lit(columna).cast("string").alias("columna")))


def row_rules(table: str, df: DataFrame) -> DataFrame:
    checks = []
    for c in REQUIRED.get(table, []):
        cond = F.col(c).isNull()
        if table == "factura" and c == "idCita":
            cond = cond & F.col("usuario_id").isNull()  # counter sales carry a client instead
        checks.append(_violation("nulo", c, cond))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append(_violation("longitud", c, F.length(c) > n))
    for (tbl, c), values in DOMAINS.items():
        if tbl == table:
            checks.append(_violation("dominio", c, F.col(c).isNotNull() & ~F.col(c).isin(values)))
    if table == "detallefactura":
        both = F.col("idProducto").isNotNull() & F.col("idServicio").isNotNull()
        neither = F.col("idProducto").isNull() & F.col("idServicio").isNull()
        checks.append(_violation("exclusivo", None, both | neither))
    key = KEY[table]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(F.col(key).cast("string").alias("clave"), F.explode(failed).alias("v")) \
        .select(F.lit(table).alias("tabla"), "clave", "v.regla", "v.columna")


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    key = KEY[table]
    dups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) & F.col(key).isNotNull())
    return df.select(key).join(dups.select(key), key, "left_semi").select(
        F.lit(table).alias("tabla"), F.col(key).cast("string").alias("clave"), F.lit("duplicado").alias("regla"),
        F.lit(key).alias("columna"))


def unique_text(usuarios: DataFrame, column: str) -> DataFrame:
    keyed = usuarios.select("id", fold_key(column).alias("__k")).filter(F.col("__k").isNotNull())
    dups = keyed.groupBy("__k").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return keyed.join(dups.select("__k"), "__k", "left_semi").select(
        F.lit("usuarios").alias("tabla"), F.col("id").cast("string").alias("clave"), F.lit("unico").alias("regla"),
        F.lit(column).alias("columna"))


def dangling(t: Tables, table: str, column: str, ref: str, ref_col: str) -> DataFrame:
    key = KEY[table]
    src = t[table].select(key, column).filter(F.col(column).isNotNull())
    target = t[ref].select(F.col(ref_col).alias(column))
    # Only the distinct values meet the other table, so that a value that many rows have costs no more than others.
    missing = src.select(column).distinct().join(target, column, "left_anti")
    return join_small(src, missing, column, spread=key, how="left_semi").select(
        F.lit(table).alias("tabla"), F.col(key).cast("string").alias("clave"), F.lit("clave_ajena").alias("regla"),
        F.lit(column).alias("columna"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation of a source-schema rule across the six base tables."""
    t = Tables(spark, root)
    parts = []
    for table in KEY:
        parts.append(row_rules(table, t[table]))
        parts.append(duplicate_keys(table, t[table]))
    parts += [unique_text(t.usuarios, "correo"), unique_text(t.usuarios, "cedula")]
    parts += [dangling(t, *ref) for ref in REFERENCES]
    return conform(reduce(DataFrame.unionByName, parts), VIOLATION_COLUMNS)


def backfill_phone(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users with a NULL phone given the placeholder '0000-0000'; published as a new usuarios snapshot."""
    t = Tables(spark, root)
    df = t.usuarios.withColumn("telefono", F.coalesce(F.col("telefono"), F.lit("0000-0000")))
    df = conform(df, "id BIGINT, nombre STRING, correo STRING, cedula STRING, contrasena STRING, rol STRING, "
                     "telefono STRING, creado_en TIMESTAMP_NTZ, actualizado_en TIMESTAMP_NTZ")
    return publish(spark, out, "usuarios_backfill", {"usuarios": df})["usuarios"]
