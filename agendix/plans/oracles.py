"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<query>.sql`` file is a SELECT over the tables registered as views under their
names; it is written from the job's definition, independently of the Spark plan.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
