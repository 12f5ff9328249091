"""Compare a Spark result with a DuckDB result, independent of row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["vital_lines", "curated_vitals", "warehouse_vitals", "request_feed", "erasure_submissions", "etl_runs"]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6g}") for v in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_rows, duck_rows, columns):
    left = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=key)
    right = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert same_value(x, y), f"row {i} column {c}: spark {x!r} vs reference {y!r}\n{a}\n{b}"
