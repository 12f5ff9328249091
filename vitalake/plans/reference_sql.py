"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file computes a query's result directly from the
standard tables, registered as views under their names. Tests compare the
Spark queries with them. ``run_erasure_batch_counts`` states the erasure
batch's counts; its durations are measured, so it has no exact reference.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
