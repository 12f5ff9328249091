"""Session helpers: the shared work folder and redaction of secrets."""

from __future__ import annotations

import pytest

from vitalake.plans import curate as CU
from vitalake.functions.timeparts import instant_literal
from vitalake.session import checkpoint_root, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_jobs_refuse_short_salts(spark, small, scratch):
    with pytest.raises(ValueError):
        CU.curate_days(spark, f"{small}/vital_lines.parquet", CU.Sinks.under(scratch), "too-short", instant_literal("2024-04-01T00:00:00Z"))
