"""Curation and erasure in turn, retries, hidden patients and the day index, against plain computations and across crashes."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.test_erasure import H1, H2, H3, make_lake, requests
from tests.test_stored_changes import lake
from vitalake import schemas
from vitalake.functions.timeparts import instant_literal
from vitalake.operators import quality
from vitalake.plans import curate, day_index, erase, hide, jobs, rounds, swap
from vitalake.sources.lake import FileSystem

PARTS = ["year", "month", "day"]
CUTS = [dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 3, 1, 12)]


def plain(df):
    """Rows with times in UTC and without a zone."""
    times = [F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema]
    return df.select(*times).collect()


def test_rounds_equal_a_row_by_row_account(spark, odd):
    which = lambda t: sum(t >= c.strftime("%Y-%m-%d %H:%M:%S.%f") for c in CUTS)
    seen = {}
    for r in plain(jobs.feed(spark, odd).select("seq", "received_at")):
        seen[r["seq"]] = min(r["received_at"], seen.get(r["seq"], "9"))
    last = defaultdict(lambda: -1)  # the last round with a request for each pseudonym
    for r in jobs.requests(spark, odd).collect():
        last[r["patient_id_hash"]] = max(last[r["patient_id_hash"]], which(seen[r["seq"]]))
    landed = plain(jobs.lines(spark, odd).select("delivery_file", "line_no", "arrived_at", *PARTS))
    arrived = {(r[0], r[1]): which(r[2]) for r in landed}
    days = {tuple(r[3:]) for r in landed}
    held = []
    for name in ("curated", "warehouse"):
        held += [(name, *r) for r in rows(getattr(jobs, name)(spark, odd), *PARTS, "patient_id_hash") if r[:3] not in days and last[r[3]] < 0]
    lines = jobs.validated(spark, odd)
    accepted = curate.W.with_reject_reason(curate.R.curated_rows(lines.where("is_valid"), instant_literal(jobs.RUN_CLOCK))).where("reject_reason IS NULL")
    fits = Counter(tuple(r) for r in accepted.select(*PARTS, "patient_id_hash", "record_id").collect())
    for r in lines.collect():
        if last[r["patient_id_hash"]] >= arrived[r["delivery_file"], r["line_no"]] and r["patient_id_hash"] is not None:
            continue
        key = tuple(r[c] for c in (*PARTS, "patient_id_hash"))
        held.append(("curated" if r["is_valid"] else "quarantine", *key))
        if r["is_valid"] and fits[(*key, r["record_id"])] > 0:
            fits[(*key, r["record_id"])] -= 1
            held.append(("warehouse", *key))
    want = {k: [0, set()] for k in {h[:4] for h in held}}
    for *key, pseudonym in held:
        want[tuple(key)][0] += 1
        want[tuple(key)][1] |= {pseudonym} - {None}
    got = {tuple(r)[:4]: (r["rows"], r["patients"]) for r in jobs.curate_and_erase_rounds(spark, odd).collect()}
    assert got == {k: (n, len(p)) for k, (n, p) in want.items()}


def test_hidden_rows_are_those_that_go(spark, odd):
    asked = {r["patient_id_hash"] for r in jobs.requests(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0])
    for name in ("curated", "warehouse"):
        for *day, pseudonym in rows(getattr(jobs, name)(spark, odd), *PARTS, "patient_id_hash"):
            want[name, *day][0] += 1
            want[name, *day][1] += pseudonym not in asked
    got = {tuple(r)[:4]: list(r)[4:] for r in jobs.hide_then_erase(spark, odd).collect()}
    assert got == {k: [n, left, left] for k, (n, left) in want.items()}


def test_index_equals_a_count_over_the_lake(spark, odd):
    asked = {r["patient_id_hash"] for r in jobs.requests(spark, odd).collect()}
    new_days = set(rows(jobs.lines(spark, odd), *PARTS))
    held = [r for r in rows(jobs.curated(spark, odd), "patient_id_hash", *PARTS) if r[1:] not in new_days]
    held += rows(jobs.curated_rows(spark, odd), "patient_id_hash", *PARTS)
    want = Counter(r for r in held if r[0] is not None and r[0] not in asked)
    assert {tuple(r)[:4]: r["rows"] for r in jobs.patient_day_index(spark, odd).collect()} == want


def test_open_requests_of_the_feed_end_completed(spark, odd):
    due = [r for r in jobs.state(spark, odd).collect() if not r["removed"] and r["status"] in erase.OPEN and r["request_id"] and len(r["patient_id_hash"] or "") == 64 and set(r["patient_id_hash"]) <= set("0123456789abcdef")]
    firsts = {}
    for r in sorted(due, key=lambda r: (r["requested_at"] is None, r["requested_at"], r["request_id"])):
        firsts.setdefault(r["patient_id_hash"], r["request_id"])
    counts = [Counter(r[0] for r in rows(t, "patient_id_hash")) for t in (jobs.curated(spark, odd), jobs.warehouse(spark, odd))]
    want = [(r["request_id"], r["status"], "COMPLETED", *(c[r["patient_id_hash"]] if firsts[r["patient_id_hash"]] == r["request_id"] else 0 for c in counts)) for r in due]
    assert rows(jobs.finish_open_requests(spark, odd)) == sorted(want)


def small_stores(spark, scratch):
    sinks = curate.Sinks.under(scratch)
    make_lake(spark, sinks.curated)
    return sinks, erase.Stores(curated=sinks.curated, warehouse=sinks.warehouse, ledger=f"{scratch}/ledger", results=f"{scratch}/results", metrics=f"{scratch}/metrics")


def stop_at(patched, module, name):
    """Made-up crash: the named step raises instead of running."""

    def crash(*args, **kwargs):
        raise RuntimeError("stopped")

    patched.setattr(module, name, crash)


# A landed reading made up for these tests.
LINE = '{"record_id": "new", "patient_id": "patient-x", "timestamp": "2024-01-02T10:00:00Z", "data": {"heart_rate": 70}}'


def landed(spark, n):
    t = dt.datetime(2024, 1, 2, 11)
    return spark.createDataFrame([(f"f{n}", 1, t, "2024", "01", "02", LINE)], "delivery_file string, line_no int, arrived_at timestamp, year string, month string, day string, line string").select(*schemas.LANDED_LINE.fieldNames())


def test_curation_after_a_broken_erasure_keeps_its_new_rows(spark, scratch):
    sinks, stores = small_stores(spark, scratch)
    with pytest.MonkeyPatch.context() as patched:
        stop_at(patched, swap, "_swap")
        erase.run_erasure(spark, requests(spark, [("q", H1, None)]), stores, batch="b")
    curate.curate_lines(landed(spark, 1), sinks, jobs.TABLE_SALT, instant_literal(jobs.RUN_CLOCK), [("2024", "01", "02")])
    swap.recover(spark, sinks.curated)
    stored = spark.read.schema(schemas.CURATED).parquet(sinks.curated)
    assert rows(stored, "record_id") == [("c1",), ("c2",), ("new",)]


@pytest.mark.parametrize("step", ["write_batch_files", "run_erasure"])
def test_a_broken_round_is_finished_once(spark, scratch, step):
    sinks, stores = small_stores(spark, scratch)
    stores.quarantine = sinks.quarantine
    none = requests(spark, []).select("request_id", "patient_id_hash", "requested_at")
    run = lambda n, asked: rounds.run_round(spark, f"round-{n}", landed(spark, n), asked, sinks, stores, jobs.TABLE_SALT, instant_literal(jobs.RUN_CLOCK))
    run(1, none)
    with pytest.MonkeyPatch.context() as patched:
        stop_at(patched, rounds, step)
        with pytest.raises(RuntimeError):
            run(2, requests(spark, [("q", H2, None)]))
    for _ in range(2):
        run(2, requests(spark, [("q", H2, None)]))
        stored = spark.read.schema(schemas.CURATED).parquet(sinks.curated)
        assert rows(stored, "record_id") == [("a1",), ("a2",), ("new",), ("new",)]


def test_failed_requests_are_hidden_and_erased_by_the_next_run(spark, scratch):
    _, stores = small_stores(spark, scratch)
    asked = requests(spark, [("q1", H1, None), ("q2", H3, None)])
    for _ in range(2):
        hide.hide(spark, stores, asked)
    left = [("b2",), ("b3",), ("b4",), ("c1",), ("c2",)]
    assert rows(hide.readable(spark, stores, "curated"), "record_id") == left
    with pytest.MonkeyPatch.context() as patched:
        stop_at(patched, swap, "rewrite_without")
        first = rows(erase.erase_open_requests(spark, stores), "request_id", "status", "curated_rows_deleted")
    assert first == [("q1", "FAILED", 0), ("q2", "COMPLETED", 0)]
    assert rows(hide.readable(spark, stores, "curated"), "record_id") == left
    assert rows(erase.erase_open_requests(spark, stores, attempts=1), "request_id", "status")[0] == ("q1", "FAILED")
    for _ in range(2):
        assert rows(erase.erase_open_requests(spark, stores), "request_id", "status", "curated_rows_deleted") == [("q1", "COMPLETED", 3), ("q2", "COMPLETED", 0)]
        assert rows(spark.read.schema(schemas.CURATED).parquet(stores.curated), "record_id") == left


def test_an_interrupted_run_is_resumed_with_its_counts(spark, scratch):
    _, stores = small_stores(spark, scratch)
    hide.hide(spark, stores, requests(spark, [("q1", H1, None)]))
    with pytest.MonkeyPatch.context() as patched:
        stop_at(patched, erase.E, "remaining_per_target")  # after the rewrite, before the results
        with pytest.raises(RuntimeError):
            erase.erase_open_requests(spark, stores)
    assert rows(erase.erase_open_requests(spark, stores), "request_id", "status", "curated_rows_deleted") == [("q1", "COMPLETED", 3)]


def test_index_follows_a_broken_erasure(spark, scratch):
    root, index = make_lake(spark, f"{scratch}/lake"), f"{scratch}/index"
    day_index.refresh(spark, root, index)
    hashes = requests(spark, [("q", H1, None)]).select("patient_id_hash")
    assert sorted(day_index.days_of(spark, index, hashes)) == [("2024", "01", "01"), ("2024", "01", "02")]
    with pytest.MonkeyPatch.context() as patched:
        whole = swap.rewrite_without
        patched.setattr(swap, "rewrite_without", lambda spark, at, *a, **k: whole(spark, at, *a, **k) if at == root else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            day_index.erase(spark, root, index, hashes)
    day_index.erase(spark, root, index, hashes)
    assert rows(day_index.read_index(spark, index)) == [(H1.upper(), "2024", "01", "02", 1), (H2, "2024", "01", "02", 1), (H2, "2024", "01", "03", 2)]
    assert not FileSystem(spark).exists(f"{root}/year=2024/month=01/day=01")


def test_a_pseudonym_with_a_line_feed_is_malformed(spark):
    assert quality.malformed_pseudonyms(lake(spark, [H1 + "\n", H1])).count() == 1
