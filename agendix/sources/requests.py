"""The raw API request log: redelivered rows dropped, each request's route template and path
id named, and the JSON body parsed. Field values inside bodies are checked by the jobs that
consume each kind of request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendix.functions.json import is_object, parse_body, trim_ws
from agendix.schemas import ROUTES, ROUTES_WITHOUT_BODY

_ID_SEGMENT = r"(?<=/)[0-9]+(?=/|$)"


def route_template(metodo: Column, ruta: Column) -> Column:
    """'METHOD /path' with one trailing '/' removed and each all-digit segment written {id}."""
    path = F.regexp_replace(ruta, "/$", "")
    return F.concat(metodo, F.lit(" "), F.regexp_replace(path, _ID_SEGMENT, "{id}"))


def path_id(ruta: Column) -> Column:
    """The all-digit path segment as BIGINT (NULL if none, or if it does not fit)."""
    digits = F.regexp_extract(F.regexp_replace(ruta, "/$", ""), f"({_ID_SEGMENT})", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_requests(solicitudes: DataFrame) -> DataFrame:
    """One row per distinct seq with plantilla, recurso_id, body (VARIANT) and the decision.

    motivo is 'ruta' for an unknown route or an id that does not fit a BIGINT, 'cuerpo' for a
    body that is not a JSON object (routes that take no body also accept a NULL or empty one),
    and NULL for a readable request.
    """
    df = solicitudes.dropDuplicates(["seq"])
    plantilla = route_template(F.col("metodo"), F.col("ruta"))
    digits = F.regexp_extract(F.regexp_replace(F.col("ruta"), "/$", ""), f"({_ID_SEGMENT})", 1)
    df = df.withColumns({
        "plantilla": plantilla,
        "recurso_id": path_id(F.col("ruta")),
        "body": parse_body(F.col("cuerpo")),
    })
    empty = F.col("cuerpo").isNull() | (trim_ws(F.col("cuerpo")) == "")
    bad_route = ~F.col("plantilla").isin(ROUTES) | ((digits != "") & F.col("recurso_id").isNull())
    bad_body = ~is_object(F.col("body")) & ~(empty & F.col("plantilla").isin(ROUTES_WITHOUT_BODY))
    df = df.withColumn("motivo", F.when(bad_route, "ruta").when(bad_body, "cuerpo"))
    return df.withColumn("valido", F.col("motivo").isNull())


def requests_for(solicitudes: DataFrame, *templates: str) -> DataFrame:
    """Parsed, de-duplicated requests of the given route templates (route decision applied).

    Redelivered rows are identical, so the other routes are left out before the shuffle that removes copies.
    """
    wanted = route_template(F.col("metodo"), F.col("ruta")).isin(list(templates))
    return parse_requests(solicitudes.filter(wanted))
