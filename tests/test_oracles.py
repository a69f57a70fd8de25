"""Each job with reference SQL must return exactly the rows the SQL gives, at sf0.01 and on odd data."""

from __future__ import annotations

import importlib
import os

import pytest

from agendix.plans.oracles import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows

PLAN_MODULES = ["reports", "listings", "billing", "scheduling", "quality", "changes", "requests", "appointments",
                "inventory", "analytics", "invoicing"]


def find_job(name: str):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(f"agendix.plans.{mod}")
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = find_job(name)(spark, root)
    cols, expected = duck_rows(duck(root), ORACLES[name])
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
