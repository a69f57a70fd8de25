"""Money arithmetic on decimals (never floating point) and colón formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = "0.13"  # value-added tax applied to invoices


def half_up(c: Column, scale: int = 2, precision: int = 10) -> Column:
    """Round half up (decimal ``round``, never banker's rounding) and fix the type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def try_half_up(c: Column) -> Column:
    """``half_up`` to cents, or NULL for an amount too large to store."""
    return F.round(c, 2).try_cast("decimal(10,2)")


def tax_13(subtotal: Column) -> Column:
    """13 % tax of a decimal subtotal, rounded half up to cents."""
    return half_up(subtotal * F.lit(TAX_RATE).cast("decimal(3,2)"))


def percent(part: Column, whole: Column, precision: int = 5) -> Column:
    """part / whole × 100 in decimals, rounded half up to 2 places; 0 when whole is 0 or NULL."""
    p = part.cast("decimal(20,2)")
    w = whole.cast("decimal(20,2)")
    return F.when(w.isNull() | (w == 0), F.lit(0).cast(f"decimal({precision},2)")).otherwise(
        half_up(p * 100 / w, 2, precision)
    )


def colones(amount: Column) -> Column:
    """Colón text: '₡' + amount with a plain space between thousands groups and a decimal comma.

    1234567.5 gives '₡1 234 567,50'.
    """
    return F.concat(F.lit("₡"), F.translate(F.format_number(amount, 2), ",.", " ,"))
