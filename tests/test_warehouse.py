"""Warehouse conformance, rejects, dedupe and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.timeparts import instant_literal
from vitalake.operators import quality as Q
from vitalake.operators import warehouse as W

TS = dt.datetime(2024, 1, 1, 10, 0)


def curated_row(**kw):
    base = dict(
        record_id="r1", patient_id_hash="a" * 64, timestamp=TS, event_type="vital_signs", heart_rate=70,
        blood_pressure_systolic=120, blood_pressure_diastolic=80, temperature_celsius=36.6, oxygen_saturation=98.0,
        source="icu", version="1.0", is_test=False, processed_at=TS, year="2024", month="01", day="01",
    )
    base.update(kw)
    return tuple(base[c] for c in schemas.CURATED_COLUMNS)


def test_reject_reasons_in_column_order(spark):
    rows = [
        curated_row(),
        curated_row(record_id=None, patient_id_hash=None),
        curated_row(patient_id_hash="a" * 65),
        curated_row(timestamp=None, event_type="e" * 51),
        curated_row(event_type="e" * 51),
        curated_row(temperature_celsius=100.0),
        curated_row(temperature_celsius=99.994),
        curated_row(temperature_celsius=99.995),
        curated_row(temperature_celsius=None, oxygen_saturation=1000.0),
        curated_row(source="s" * 101),
        curated_row(version="v" * 21),
        curated_row(month="1"),
        curated_row(month="001"),
        curated_row(source="ü" * 100),
    ]
    df = spark.createDataFrame(rows, schemas.CURATED)
    reasons = [r["reject_reason"] for r in W.with_reject_reason(df).collect()]
    assert reasons == [
        None, "record_id_null", "patient_id_hash_too_long", "timestamp_null", "event_type_too_long",
        "temperature_celsius_out_of_range", None, "temperature_celsius_out_of_range",
        "oxygen_saturation_out_of_range", "source_too_long", "version_too_long", None, "month_too_long", None,
    ]
    ok = W.conform(df, instant_literal("2024-04-01T00:00:00Z"))
    assert ok.count() + W.rejects(df).count() == df.count()
    assert dict(ok.dtypes)["temperature_celsius"] == "decimal(4,2)"
    assert {r["loaded_at"] for r in ok.collect()} == {dt.datetime(2024, 4, 1)}


def test_latest_per_record(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("r1", "h", t1, None, 70, None, None, None, None, None, None, None, None, "2024", "01", "01", t1),
        ("r1", "h", t1, None, 71, None, None, None, None, None, None, None, None, "2024", "01", "01", t2),
        ("r2", "h", t1, None, 72, None, None, None, None, None, None, None, None, "2024", "01", "01", t1),
        ("R1", "h", t1, None, 73, None, None, None, None, None, None, None, None, "2024", "01", "01", t1),
    ]
    df = spark.createDataFrame(rows, schemas.WAREHOUSE)
    got = {r["record_id"]: r["heart_rate"] for r in W.latest_per_record(df).collect()}
    assert got == {"r1": 71, "r2": 72, "R1": 73}


def test_audits_find_planted_defects(spark):
    good = "b" * 64
    rows = [
        curated_row(record_id="r1", patient_id_hash=good, heart_rate=0),
        curated_row(record_id="r1", patient_id_hash=good.upper(), heart_rate=300),
        curated_row(record_id="r2", patient_id_hash="patient-000001", heart_rate=-3),
        curated_row(record_id="r3", patient_id_hash="P-77", heart_rate=301),
        curated_row(record_id="r4", patient_id_hash=" " + good[1:], heart_rate=None),
        curated_row(record_id="r5", patient_id_hash=good[:16], year=None),
    ]
    df = spark.createDataFrame(rows, schemas.CURATED)
    assert tuple(Q.range_violations(df).first()) == (6, 1, 1)
    assert {r[0]: r[1] for r in Q.duplicate_keys(df).collect()} == {"r1": 2}
    assert sorted(r["record_id"] for r in Q.malformed_pseudonyms(df).collect()) == ["r2", "r3", "r4", "r5"]
    assert sorted(r["record_id"] for r in Q.identifier_leaks(df).collect()) == ["r2", "r3"]
    nulls = {r["column_name"]: r["null_count"] for r in Q.null_counts(df, "t").collect()}
    assert nulls == {"record_id": 0, "patient_id_hash": 0, "timestamp": 0, "year": 1, "month": 0, "day": 0}


def test_contract_checks(spark):
    df = spark.createDataFrame([curated_row()], schemas.CURATED).withColumn("patient_id", F.lit("x")).drop("heart_rate")
    got = {r["check_name"]: (r["passed"], r["detail"]) for r in Q.contract_checks(spark, df, "t").collect()}
    assert got == {"required_columns": (False, "heart_rate"), "no_raw_id": (False, ""), "hash_width": (True, "64")}


def test_rows_without_load_time_survive_the_deduplication(spark, odd):
    from vitalake.plans import jobs

    kept = jobs.dedupe_warehouse(spark, odd)
    assert kept.where("record_id is null").count() == 0
    assert kept.count() == jobs.warehouse(spark, odd).select("record_id").distinct().count()
