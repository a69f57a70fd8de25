"""Plan shape: SQL-only jobs stay JVM-side, never build a cartesian product, and push filters to the scan."""

from __future__ import annotations

import os

import pytest

from agendix.plans import listings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_date_range_reaches_the_scan(spark, data_dir):
    df = listings.appointments_report(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(df)
    assert "PushedFilters" in text and "fecha_hora" in text.split("PushedFilters", 1)[1][:400]
