"""From a submitted request to erased stores, and exports of what is held on a person."""

from __future__ import annotations

import datetime as dt
import os

from vitalake import schemas
from vitalake.plans import erase as ER
from vitalake.plans.export import export_readings
from vitalake.sources import tables as TB
from vitalake.sources.lake import import_table

TS = dt.datetime(2024, 1, 1)
# Made up for the tests, like all ids here.
SALT = "a-salt-for-tests-only-0123456789abcdef"


def lake(spark, hashes, day="05"):
    rows = [(f"r{i}", h, TS, "e", 70, 1, 1, 36.6, 98.0, "s", "1", False, TS, "2024", "01", day) for i, h in enumerate(hashes)]
    return spark.createDataFrame(rows, schemas.CURATED)


def test_submissions_are_erased_once(spark, scratch):
    subs = spark.createDataFrame(
        [("q1", "ada", "ada", TS, None), ("q1", "ada", "ada", TS, None), ("q2", "ada ", "bob", TS, None), ("", "cy", "cy", TS, None),
         (None, "dee", "dee", TS, None), ("q5", None, "eve", TS, None)],
        schemas.SUBMISSION,
    )
    from vitalake.operators.feed import submissions_to_requests

    hashes = {r["request_id"]: r["patient_id_hash"] for r in submissions_to_requests(subs, SALT).collect()}
    curated = import_table(lake(spark, [hashes["q1"], hashes["q1"], hashes[""], None]), f"{scratch}/curated")
    stores = ER.Stores(curated=curated, warehouse=f"{scratch}/none", ledger=f"{scratch}/ledger", results=f"{scratch}/results", metrics=f"{scratch}/metrics")

    def run():
        ER.file_submissions(spark, stores.ledger, subs, SALT)
        found = ER.erase_open_requests(spark, stores).collect()
        return {r["request_id"]: (r["status"], r["partitions_affected"], r["curated_rows_deleted"]) for r in found}, len(found)

    expected = {"q1": ("COMPLETED", 1, 2), "q2": ("COMPLETED", 0, 0), "": ("APPROVED", 0, 0), None: ("APPROVED", 0, 0), "q5": ("APPROVED", 0, 0)}
    assert run() == (expected, 5)
    assert run() == (expected, 5)  # the same submissions again change nothing
    left = [r["patient_id_hash"] for r in TB.curated_table(spark, curated).collect()]
    assert sorted(left, key=str) == sorted([hashes[""], None], key=str)
    approved = spark.read.parquet(f"{stores.ledger}/status=APPROVED")
    assert approved.count() == 5 and "patient_id" not in approved.columns


def test_each_request_has_its_own_folder(spark, scratch):
    asked = spark.createDataFrame([("q/1", "a"), ("q2", "a"), ("q3", "x"), ("q4", None)], "request_id string, patient_id_hash string")
    out = export_readings({"one": lake(spark, ["a", "a", "b", None]), "two": lake(spark, ["a", "A"])}, asked, f"{scratch}/export")
    found = sorted((r["request_id"], r["store"], r["record_id"]) for r in out.collect())
    assert found == [(q, s, r) for q in ("q/1", "q2") for s, r in (("one", "r0"), ("one", "r1"), ("two", "r0"))]
    folders = [f for f in os.listdir(f"{scratch}/export".replace("file:", "")) if f.startswith("request=")]
    assert len(folders) == 2
    assert not {"patient_id_hash", "patient_id"} & set(out.columns)


def test_export_without_matches_is_empty(spark, scratch):
    asked = spark.createDataFrame([], "request_id string, patient_id_hash string")
    assert export_readings({"one": lake(spark, ["a"])}, asked, f"{scratch}/export").count() == 0


def test_folders_of_many_requests_are_listed_together(spark, scratch):
    people = [f"p{i}" for i in range(40)]
    asked = spark.createDataFrame([(f"r-{p}", p) for p in people], "request_id string, patient_id_hash string")
    spark.sparkContext.setJobGroup("export-of-many", "export")
    try:
        out = export_readings({"one": lake(spark, people)}, asked, f"{scratch}/many")
        assert {r[0] for r in out.select("request_id").collect()} == {f"r-{p}" for p in people}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("export-of-many") for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < len(people)  # not a task for each folder
