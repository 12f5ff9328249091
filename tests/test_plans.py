"""Physical plans: built-ins only, partition pruning, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from vitalake.operators import erasure as E
from vitalake.plans import jobs
from vitalake.sources import lake as LK
from vitalake.sources import tables as TB


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["flatten_readings", "valid_readings", "quarantine_reasons", "curated_rows", "request_state",
     "affected_partitions", "subject_footprint", "raw_field_inventory", "conform_warehouse_rows"],
)
def test_no_python_evaluation(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_day_filters_prune_partitions(spark, small, scratch):
    root = LK.import_table(jobs.lines(spark, small), f"{scratch}/raw")
    df = TB.landed_lines(spark, root, ["2024-02-28", "2024-02-29"])
    text = plan_text(df)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    assert df.count() == jobs.lines(spark, small, ["2024-02-28", "2024-02-29"]).count()


def test_few_requested_pseudonyms_pushed_to_scan(spark, small, scratch):
    root = LK.import_table(jobs.curated(spark, small), f"{scratch}/lake")
    few = E.requested_hashes(jobs.requests(spark, small)).limit(3)
    text = plan_text(E.footprint(TB.curated_table(spark, root), few))
    pushed = text[text.index("PushedFilters: ["):].split("]")[0]
    assert "In(patient_id_hash" in pushed
    assert "ReadSchema: struct<patient_id_hash:string>" in text


def test_many_requested_pseudonyms_use_a_broadcast_semi_join(spark, small, scratch):
    root = LK.import_table(jobs.curated(spark, small), f"{scratch}/lake")
    many = E.requested_hashes(jobs.requests(spark, small))
    assert many.count() > 10
    text = plan_text(E.footprint(TB.curated_table(spark, root), many))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "ReadSchema: struct<patient_id_hash:string>" in text
