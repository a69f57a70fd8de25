"""JSON request bodies, read with Spark's VARIANT type so field types can be checked.

``try_parse_json`` turns a body into a VARIANT (NULL when the text is not JSON), and
``schema_of_variant`` tells a JSON integer (BIGINT) from a string, a fraction (DECIMAL or
DOUBLE) or an explicit null (VOID). A field that is missing or null reads as absent, as a
decoder into typed fields would treat it; a field of the wrong type is an unreadable body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_body(c: Column) -> Column:
    """The body as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(trim_ws(c))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    """Type name of a body field ('BIGINT', 'STRING', 'DECIMAL(p,s)', 'DOUBLE', 'VOID', ...); NULL if missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def present(v: Column, name: str) -> Column:
    """The field is there and not JSON null."""
    t = field_type(v, name)
    return t.isNotNull() & (t != "VOID")


def is_string(v: Column, name: str) -> Column:
    return F.coalesce(field_type(v, name) == "STRING", F.lit(False))


def is_integer(v: Column, name: str) -> Column:
    return F.coalesce(field_type(v, name).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_number(v: Column, name: str) -> Column:
    t = field_type(v, name)
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def wrong_type(v: Column, name: str, check) -> Column:
    """Present with a type other than the expected one."""
    return present(v, name) & ~check(v, name)


def get_string(v: Column, name: str, default: str | None = "") -> Column:
    """A string field; ``default`` when it is missing, null or not a string."""
    val = F.when(is_string(v, name), F.try_variant_get(v, f"$.{name}", "string"))
    return F.coalesce(val, F.lit(default)) if default is not None else val


def get_long(v: Column, name: str) -> Column:
    """An integer field as BIGINT; NULL when missing, null or not an integer."""
    return F.when(is_integer(v, name), F.try_variant_get(v, f"$.{name}", "bigint"))


def get_decimal(v: Column, name: str, typ: str = "decimal(38,10)") -> Column:
    """A numeric field as a decimal; NULL when missing, null or not a number."""
    return F.when(is_number(v, name), F.try_variant_get(v, f"$.{name}", typ))
