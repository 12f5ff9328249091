"""Streams: byte-identical landed lines, restarts without loss or repeats, retried and credited erasures."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.test_erasure import H1, H2, make_lake
from tests.test_feed import event, req
from vitalake.functions.hashing import pseudonym
from vitalake.plans import erase, jobs, swap
from vitalake.plans.curate import Sinks
from vitalake.schemas import CURATED, FEED, LANDED_LINE, WAREHOUSE
from vitalake.sources.tables import landed_text
from vitalake.streaming import curation, erasure, landing


def lines(day, texts, start=0):
    arrived = dt.datetime(2024, 1, int(day), 12, 0)
    return [("f", start + i, arrived, "2024", "01", day, t) for i, t in enumerate(texts)]


def test_landing_stream_is_exact_and_restartable(spark, scratch):
    # Made-up landed lines: readings with odd spacing and unicode, blank lines and junk.
    first = [
        json.dumps({"patient_id": "p-1", "data": {"heart_rate": 70}}),
        '  {"patient_id": "pätient-2", "data": {"heart_rate": "72"}}  ',
        "",
        "\t ",
        '{"a": 1}{"b": 2}',
    ]
    second = [json.dumps({"patient_id": "p-1", "data": {"heart_rate": 70}}), '{"truncated": ']
    src = f"{scratch}/src"
    spark.createDataFrame(lines("05", first), LANDED_LINE).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(LANDED_LINE).option("maxFilesPerTrigger", 1).parquet(src)
        q = landing.land_stream(
            stream, f"{scratch}/landed", f"{scratch}/dead", f"{scratch}/counts", f"{scratch}/ck", trigger={"availableNow": True}
        )
        q.awaitTermination()

    run()
    run()  # a restart with nothing new adds nothing
    spark.createDataFrame(lines("06", second, start=10), LANDED_LINE).coalesce(1).write.mode("append").parquet(src)
    run()

    landed = landed_text(spark, f"{scratch}/landed")
    got = sorted((r["day"], r["line"]) for r in landed.collect())
    assert got == sorted([("05", first[0]), ("05", first[1]), ("06", second[0])])
    counts = {r["day"]: (r["landed_lines"], r["dead_letter_lines"], r["blank_lines"]) for r in landing.landed_counts(spark, f"{scratch}/counts").collect()}
    assert counts == {"05": (2, 1, 2), "06": (1, 1, 0)}
    dead_dirs = {d for d in os.listdir(f"{scratch}/dead".replace("file:", "")) if d.startswith("error_type=")}
    assert dead_dirs == {"error_type=trailing_content", "error_type=malformed_json"}


# A landed reading made up for these tests.
READING = {"timestamp": "2024-01-05T10:00:00Z", "data": {"heart_rate": 70}}


def test_a_batch_replayed_after_an_erasure_adds_nothing_twice(spark, scratch):
    src, sinks = f"{scratch}/src", Sinks.under(f"{scratch}/sinks")

    def land(n, *patients):
        texts = [json.dumps(READING | {"record_id": f"{p}-{n}", "patient_id": p}) for p in patients]
        spark.createDataFrame(lines("05", texts, start=n * 10), LANDED_LINE).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(LANDED_LINE).parquet(src)
        curation.curate_stream(stream, sinks, f"{scratch}/counts", f"{scratch}/ck", jobs.TABLE_SALT, F.current_timestamp(), trigger={"availableNow": True}).awaitTermination()

    land(1, "goes", "stays")
    run()
    land(2, "stays")
    whole = swap._finish

    def stop_in_lake(session, fs, folders, journal):
        if folders.root == sinks.curated:
            raise OSError("made to fail")
        whole(session, fs, folders, journal)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(swap, "_finish", stop_in_lake)
        with pytest.raises(StreamingQueryException):
            run()
    goes = spark.range(1).select(pseudonym(F.lit("goes"), jobs.TABLE_SALT).alias("patient_id_hash"))
    for root, schema in ((sinks.curated, CURATED), (sinks.warehouse, WAREHOUSE)):
        swap.rewrite_without(spark, root, schema, goes)
    land(3, "new")
    run()
    for root in (sinks.curated, sinks.warehouse):
        assert rows(spark.read.parquet(root), "record_id") == [("new-3",), ("stays-1",), ("stays-2",)]
    assert [r["total_records"] for r in curation.stream_day_counts(spark, f"{scratch}/counts").collect()] == [4]


def test_failed_erasures_are_retried_and_credited_to_the_earliest_request(spark, scratch):
    base, src = f"{scratch}/stores", f"{scratch}/feed"
    lake = make_lake(spark, f"{base}/curated")
    stores = erase.Stores(lake, f"{base}/warehouse", f"{base}/ledger", f"{base}/results", f"{base}/metrics")

    def ask(seq, request_id, patient, day):
        text = event(seq, "INSERT", req(request_id, patient, "APPROVED", f"2024-02-{day:02d}T00:00:00Z"))
        spark.createDataFrame([(seq, dt.datetime(2024, 2, 20), text)], FEED).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(FEED).parquet(src)
        erasure.erasure_stream(stream, stores, f"{scratch}/ck", trigger={"availableNow": True}).awaitTermination()
        return rows(erasure.stream_results(spark, stores), "request_id", "status", "curated_rows_deleted")

    ask(1, "late", H1, 9)
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(swap, "rewrite_without", lambda *a, **k: 1 / 0)
        assert run() == [("late", "FAILED", 0)]
    ask(2, "early", H1, 3)
    ask(3, "other", H2, 4)
    assert run() == [("early", "COMPLETED", 3), ("late", "COMPLETED", 0), ("other", "COMPLETED", 3)]
    ask(4, "first", H2, 1)
    assert run() == [("early", "COMPLETED", 3), ("first", "COMPLETED", 3), ("late", "COMPLETED", 0), ("other", "COMPLETED", 0)]
