"""Streaming alarms emit each firing window once, and agree with the batch alarms."""

from __future__ import annotations

import datetime as dt

from vitalake.operators import monitoring as MON
from vitalake.streaming import alarms

SCHEMA = "request_id string, status string, finished_at timestamp, duration_seconds double"


def outcome_rows():
    """Made-up erasure outcomes across a few five-minute windows."""
    t = dt.datetime(2024, 1, 1, 10, 0)
    m = lambda minutes: t + dt.timedelta(minutes=minutes)
    return [
        ("a", "COMPLETED", m(1), 30.0),
        ("b", "FAILED", m(2), None),
        ("c", "COMPLETED", m(6), 200.0),
        ("d", "COMPLETED", m(7), 120.0),
        ("e", "COMPLETED", m(11), 120.0),
        ("f", "FAILED", m(12), None),
        ("g", "FAILED", m(13), None),
    ]


def test_alarm_streams_match_batch(spark, scratch):
    rows = outcome_rows()
    src = f"{scratch}/outcomes"
    spark.createDataFrame(rows[:4], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[4:], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    # A later outcome moves the watermark past every window above.
    spark.createDataFrame([("z", "COMPLETED", dt.datetime(2024, 1, 1, 12, 0), 1.0)], SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(src)
    for start, reference, name in [
        (alarms.failure_alarm_stream, MON.failure_alarm, "failures"),
        (alarms.duration_alarm_stream, MON.duration_alarm, "durations"),
    ]:
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        q = start(stream, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", trigger={"availableNow": True})
        q.awaitTermination()
        # One more drain lets the last watermark close the remaining windows.
        q = start(spark.readStream.schema(SCHEMA).parquet(src), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint",
                  trigger={"availableNow": True})
        q.awaitTermination()
        got = alarms.emitted_alarms(spark, f"{scratch}/{name}")
        batch = reference(spark.createDataFrame(rows, SCHEMA))
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0, name
        assert got.count() == got.select("window_start").distinct().count()
