"""Queries against their reference SQL, on the small tables and on the odd copy."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from vitalake.plans import jobs
from vitalake.plans.reference_sql import reference_sql

SQL = reference_sql()
# Queries whose SQL states only some columns: the columns compared.
PARTIAL = {"run_erasure_batch_counts": ("run_erasure_batch", ["request_id", "status", "partitions_affected", "curated_rows_deleted", "warehouse_rows_deleted"])}
# Jobs that write are slower; they are checked on one folder.
SLOW = {
    "run_erasure_batch_counts", "erase_quarantine_rows", "erase_warehouse_rows", "curate_days", "verify_erasure",
    "erase_raw_lines", "expire_partitions", "archive_partitions", "register_curated_catalog", "load_warehouse_days",
    "load_reconciliation", "submit_requests", "erase_submitted_requests",
}
# Stream queries live with their stream drivers; they are compared in the driver-side tests.
STREAMS = {"stream_request_state", "curate_stream", "stream_validation_counts", "land_reading_stream"}


def cases():
    for name in sorted(set(SQL) - STREAMS):
        for folder in ("sf0.001", "odd"):
            if name in SLOW and folder == "odd":
                continue
            yield pytest.param(name, folder, id=f"{name}-{folder}")


@pytest.mark.parametrize("name,folder", list(cases()))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    query, cols = PARTIAL.get(name, (name, None))
    df = getattr(jobs, query)(spark, root)
    cols = cols or df.columns
    got = df.select(*cols).collect()
    con = duck(root)
    ref = con.execute(SQL[name])
    names = [d[0] for d in ref.description]
    assert [c.lower() for c in names] == [c.lower() for c in cols], f"columns differ: {names} vs {cols}"
    assert_same(got, ref.fetchall(), cols)
