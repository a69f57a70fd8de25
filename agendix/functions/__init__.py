"""Column-level helpers. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from agendix.functions.dates import date_text, midnights_between, weekday_name
from agendix.functions.money import colones, half_up, percent, tax_13
from agendix.functions.text import digits_only, fold_key, text_or_empty

__all__ = [
    "colones", "date_text", "digits_only", "fold_key", "half_up", "midnights_between",
    "percent", "tax_13", "text_or_empty", "weekday_name",
]
