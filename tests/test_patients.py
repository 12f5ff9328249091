"""Patients over time and under keys: episodes, turnover, sealed lines, other spellings, warehouse blocks, alarms, overdue requests."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from vitalake.functions.hashing import pseudonym
from vitalake.functions.timeparts import instant_literal
from vitalake.operators import episodes, monitoring, spellings
from vitalake.plans import erase, ordering, turnover

SALT = "a-salt-made-up-for-this-test-0123456789"
MASTER = bytes(range(32))
AT = dt.datetime(2024, 1, 1)
DAY = ("2024", "01", "01")


def test_episodes_equal_a_plain_scan(spark):
    # Levels made from a rule: runs within a day, over several days, at both limits, and stored twice.
    readings = [(p, AT + dt.timedelta(hours=7 * i), 94.0 if (i * i + len(p)) % 7 < 4 else 95.0) for p in ("a", "bb", "ccc") for i in range(60)]
    odd = [(None, AT, 90.0), ("a", None, 90.0), ("a", AT, None), ("d", AT, 90.0)]
    df = spark.createDataFrame(readings + readings[:50] + odd, "patient_id_hash string, timestamp timestamp, oxygen_saturation double")
    expected = set()
    for patient, rows in groupby(sorted(readings), key=lambda r: r[0]):
        for low, run in groupby(rows, key=lambda r: r[2] < 95):
            run = list(run)
            if low and len(run) > 1:
                expected.add((patient, run[0][1], run[-1][1], len(run), 94.0))
    found = [tuple(r) for r in episodes.low_episodes(df).collect()]
    assert len(found) == len(expected) > 10 and set(found) == expected
    assert episodes.low_episodes(df.limit(0)).count() == 0


def test_turnover_from_summaries_alone(spark, scratch):
    schema = "patient_id_hash string, year string, month string, day string"
    rows = [("a", "2023", "12", "31"), ("b", "2023", "12", "31"), ("b", "2024", "02", "01"), ("c", "2024", "02", "02"), (None, "2024", "02", "02")]
    turnover.summarize_days(spark, spark.createDataFrame(rows, schema), scratch)
    months = lambda: sorted(tuple(r) for r in turnover.monthly_turnover(spark, scratch).collect())
    assert months() == [("2023", "12", 2, 2, 0), ("2024", "01", 0, 0, 2), ("2024", "02", 2, 2, 0)]
    # One day is curated again with another patient, one is left without rows.
    again = spark.createDataFrame([("d", "2024", "02", "02")], schema)
    turnover.summarize_days(spark, again, scratch, [("2024", "02", "01"), ("2024", "02", "02")])
    assert months()[-1] == ("2024", "02", 1, 1, 0)
    span = lambda *days: tuple(dt.date(2024, 2, d) for d in days)
    pair = turnover.turnover(spark, scratch, [(span(1, 2), (dt.date(2023, 12, 1), dt.date(2023, 12, 31)))]).first()
    assert tuple(pair) == (0, 1, 1, 2)


def test_other_spellings_are_filed_once(spark, scratch):
    asked = [("q1", " P-1", "ann", AT), ("q1", " P-1", "ann", AT), ("q2", "p-1", "bob", AT), ("q3", " ", "bob", AT), ("q4", None, "bob", AT), ("q5", "É", "bob", AT)]
    subs = spark.createDataFrame(asked, "request_id string, patient_id string, requester string, submitted_at timestamp")
    readings = spark.createDataFrame([("p-1",), ("p-1",), (" P-1",), ("é",), ("e",), ("",), (None,)], "patient_id string")
    found = spellings.other_spellings(subs, readings, SALT)
    ids = {r["h"]: r["id"] for r in readings.select(pseudonym(F.col("patient_id"), SALT).alias("h"), F.col("patient_id").alias("id")).collect()}
    assert sorted((r[0], ids[r[1]], r[2]) for r in found.collect()) == [("q1", "p-1", 2), ("q2", " P-1", 1), ("q5", "é", 1)]
    for _ in range(2):
        erase.file_for_approval(spark, scratch, spellings.as_requests(found, subs))
        assert [r["status"] for r in spark.read.parquet(scratch).collect()] == ["PENDING"] * 3


def test_blocks_serve_both_filters(spark, scratch):
    # A third of the rows belongs to one patient, and many rows share a time.
    cols = ["cast(id as string) record_id", "timestamp_seconds(id * 7919 % 500) timestamp", "if(id % 3 = 0, 'hot', sha2(cast(id % 211 as string), 256)) patient_id_hash"]
    df = spark.range(3000).selectExpr(*cols)
    stored = ordering.store_in_blocks(df, f"{scratch}/blocks")
    assert sorted(stored.drop("block").collect()) == sorted(df.collect())
    blocks = ordering.block_ranges(stored).collect()
    assert max(b["rows"] for b in blocks) <= 12
    for column, low, high in (("timestamp", "first_timestamp", "last_timestamp"), ("patient_id_hash", "first_hash", "last_hash")):
        counts = df.groupBy(column).count().collect()
        waste = sum(r["count"] * (sum(b["rows"] for b in blocks if b[low] <= r[column] <= b[high]) - r["count"]) for r in counts)
        assert waste / 3000**2 < 0.15
    assert ordering.store_in_blocks(df.limit(0), f"{scratch}/none").count() == 0


def test_alarm_is_told_once_per_incident(spark):
    minute = lambda m: AT + dt.timedelta(minutes=m)
    outcomes = [("FAILED", minute(1), 10.0), ("FAILED", minute(6), 10.0), ("COMPLETED", minute(11), 500.0), ("FAILED", minute(21), None)]
    df = spark.createDataFrame(outcomes, "status string, finished_at timestamp, duration_seconds double")
    found = sorted((r["alarm"], r["changed_at"], r["state"]) for r in monitoring.alarm_changes(df).collect())
    assert found == [
        ("erasure-duration", minute(15), "ALARM"),
        ("erasure-duration", minute(20), "OK"),
        ("erasure-failures", minute(5), "ALARM"),
        ("erasure-failures", minute(15), "OK"),
        ("erasure-failures", minute(25), "ALARM"),
        ("erasure-failures", minute(30), "OK"),
    ]
