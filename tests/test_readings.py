"""Landed lines to readings: classification, validation, quarantine, curated rows."""

from __future__ import annotations

import json

from vitalake.functions.timeparts import instant_literal
from vitalake.operators import readings as R
from vitalake.operators import reports as RP
from vitalake.schemas import LANDED_LINE

SALT = "unit-test-salt-0123456789abcdef-0123"


def reading(hr, pid="patient-1", **extra):
    """A made-up reading line for the tests."""
    body = {
        "record_id": extra.pop("record_id", "rec-1"),
        "patient_id": pid,
        "timestamp": extra.pop("timestamp", "2024-01-01T10:00:00Z"),
        "event_type": "vital_signs",
        "data": {"heart_rate": hr, "blood_pressure_systolic": 131, "blood_pressure_diastolic": 77,
                 "temperature_celsius": 37.4, "oxygen_saturation": 95},
        "metadata": {"source": "ward-7", "version": "3.2", "is_test": False},
    }
    body.update(extra)
    return json.dumps(body)


def lines_frame(spark, texts, day=("2024", "01", "02")):
    import datetime as dt

    rows = [("f1", i + 1, dt.datetime(2024, 1, 2, 12, 0), *day, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LANDED_LINE)


def test_kinds_and_reasons(spark):
    texts = [
        reading(72),
        reading(0),
        reading(300),
        reading(-1),
        reading(301),
        reading(300.5),
        reading("72"),
        reading("abc"),
        reading(""),
        reading(None),
        json.dumps({"record_id": "no-data", "patient_id": "p"}),
        "",
        "   \t",
        reading(72) + reading(73),
        reading(72)[:40],
        "[1,2,3]",
    ]
    c = R.with_validation(R.classify_lines(lines_frame(spark, texts))).orderBy("line_no").collect()
    kinds = [r["kind"] for r in c]
    assert kinds == ["reading"] * 11 + ["blank", "blank", "dead_letter", "dead_letter", "dead_letter"]
    reasons = [r["quarantine_reason"] for r in c[:11]]
    assert reasons == [
        None, None, None,
        "heart_rate_below_minimum", "heart_rate_above_maximum", "heart_rate_above_maximum",
        None, "missing_heart_rate", "missing_heart_rate", "missing_heart_rate", "missing_heart_rate",
    ]
    assert [r["is_valid"] for r in c[:11]].count(True) == 4
    assert c[13]["error_type"] == "trailing_content"
    assert c[14]["error_type"] == "malformed_json"
    assert c[15]["error_type"] == "not_an_object"


def test_text_fields_kept_exactly(spark):
    texts = [
        reading(70, pid=" patient-7"),
        reading(70, pid="PATIENT-7"),
        reading(70, pid="pätient-7"),
        reading(70, pid=None),
        reading(70, pid=12345),
        json.dumps({"patient_id": "x", "data": {"heart_rate": 70}, "metadata": "not-an-object"}),
    ]
    r = R.readings(lines_frame(spark, texts)).orderBy("line_no").collect()
    assert [x["patient_id"] for x in r] == [" patient-7", "PATIENT-7", "pätient-7", None, None, "x"]
    assert r[5]["source"] is None and r[5]["heart_rate"] == 70.0


def test_valid_and_quarantine_are_complements(spark, small):
    from vitalake.plans import jobs

    v = jobs.validated(spark, small)
    total = v.count()
    valid = v.where("is_valid").count()
    quarantined = v.where("NOT is_valid").count()
    assert valid + quarantined == total
    assert v.where("is_valid AND quarantine_reason IS NOT NULL").count() == 0


def test_curated_rows_floor_and_no_raw_id(spark):
    df = R.with_validation(R.pseudonymize(R.readings(lines_frame(spark, [reading(72.5), reading("99.9")])), SALT))
    cur = R.curated_rows(df.where("is_valid"), instant_literal("2024-04-01T00:00:00Z"))
    assert "patient_id" not in cur.columns
    assert sorted(r["heart_rate"] for r in cur.collect()) == [72, 99]


def test_event_lag_rounds_toward_zero(spark):
    texts = [reading(70, timestamp="2024-01-02T11:59:58.5Z"), reading(70, timestamp="2024-01-02T12:00:01.5Z"), reading(70, timestamp=None)]
    r = R.with_event_lag(R.readings(lines_frame(spark, texts))).orderBy("line_no").collect()
    assert [x["arrival_lag_seconds"] for x in r] == [1, -1, None]


def test_field_inventory(spark):
    texts = [reading(70), json.dumps({"a": 1, "data": {"heart_rate": "70", "x": None}, "metadata": [1]})]
    inv = R.field_inventory(R.readings(lines_frame(spark, texts), keep_object=True))
    got = {(r["field"], r["json_type"]) for r in inv.collect()}
    assert ("data.heart_rate", "number") in got and ("data.heart_rate", "string") in got
    assert ("data.x", "null") in got and ("metadata", "array") in got
    assert ("metadata.source", "string") in got and ("a", "number") in got
    assert not any(f.startswith("metadata.") and t == "number" for f, t in got)


def test_day_counts_ignore_blank_lines(spark):
    texts = [reading(70), reading(-5), "", "  ", "{broken"]
    c = R.with_validation(R.classify_lines(lines_frame(spark, texts)))
    r = RP.day_counts(c).first()
    assert (r["total_records"], r["valid_records"], r["quarantined_records"], r["dead_letters"]) == (2, 1, 1, 1)


def test_dead_letter_job_matches_day_counts(spark, small):
    from vitalake.plans import jobs

    dead = jobs.dead_letter_lines(spark, small)
    assert dead.columns == ["delivery_file", "line_no", "year", "month", "day", "line", "error_type"]
    assert dead.where("error_type IS NULL").count() == 0
    per_day = RP.day_counts(R.with_validation(R.classify_lines(jobs.lines(spark, small)))).where("dead_letters > 0")
    expected = {(r["year"], r["month"], r["day"]): r["dead_letters"] for r in per_day.collect()}
    got = {}
    for r in dead.collect():
        key = (r["year"], r["month"], r["day"])
        got[key] = got.get(key, 0) + 1
    assert got == expected


def test_lines_are_parsed_once(spark):
    """Parsing dominates the time of a curation, so filters and fields must not repeat it."""
    r = R.readings(lines_frame(spark, [reading(70)])).where("heart_rate > 0").select("record_id", "heart_rate", "source")
    plan = r._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
    assert [tuple(x) for x in r.collect()] == [("rec-1", 70.0, "ward-7")]


def test_members_of_other_types(spark):
    texts = [
        json.dumps({"record_id": 5, "data": [1], "metadata": None}),
        json.dumps({"record_id": "a", "data": {"heart_rate": "7", "temperature_celsius": "x"}, "metadata": {"is_test": 1}}),
        '{"record_id": "a", "record_id": "b", "Data": {"heart_rate": 70}}',
    ]
    r = R.readings(lines_frame(spark, texts)).orderBy("line_no")
    got = [tuple(x) for x in r.select("record_id", "heart_rate", "temperature_celsius", "is_test").collect()]
    assert got == [(None, None, None, None), ("a", 7.0, None, None), ("b", None, None, None)]
