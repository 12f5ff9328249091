"""A field filled in later: every stored row keeps its place and gets its own line's value."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from tests.conftest import rows
from vitalake import schemas
from vitalake.plans import backfill, erase, jobs, swap
from vitalake.sources import lake as LK
from vitalake.sources import tables as TB

FIELD = "respiratory_rate"


def rate(line: str) -> int | None:
    value = json.loads(line).get("data")
    value = value.get(FIELD) if isinstance(value, dict) else None
    return value if type(value) is int and abs(value) < 2**31 else None


def test_rows_get_their_own_lines_value(spark, odd):
    found = jobs.backfill_respiratory_rate(spark, odd)
    asked = {r["patient_id_hash"] for r in jobs.requests(spark, odd).collect()}
    text = {(r["delivery_file"], r["line_no"]): r["line"] for r in jobs.lines(spark, odd).collect()}
    want = Counter()
    for r in jobs.valid_readings(spark, odd).collect():
        if r["patient_id_hash"] not in asked:
            want[r["record_id"], r["patient_id_hash"], r["year"] + r["month"] + r["day"], int(r["heart_rate"]), rate(text[r["delivery_file"], r["line_no"]])] += 1
    for r in jobs.curated(spark, odd).collect():
        if r["patient_id_hash"] not in asked:
            want[r["record_id"], r["patient_id_hash"], r["year"] + r["month"] + r["day"], r["heart_rate"], None] += 1
    got = Counter((r["record_id"], r["patient_id_hash"], r["year"] + r["month"] + r["day"], r["heart_rate"], r[FIELD]) for r in found.collect())
    assert got == want
    assert any(key[-1] is not None for key in got)


def made_up(spark, rates):
    """Made-up landed lines, equal but for the rate."""
    reading = {"record_id": "r", "patient_id": "p", "data": {"heart_rate": 70, "temperature_celsius": -0.0}}
    texts = [json.dumps(reading | {"data": reading["data"] | ({} if r is None else {FIELD: r})}) for r in rates]
    return spark.createDataFrame([("f", i, None, "2024", "01", "05", t) for i, t in enumerate(texts)], schemas.LANDED_LINE)


def test_repeats_reruns_and_a_broken_run(spark, scratch, monkeypatch):
    rates = [12, 12, 14, None, 15.5, None]
    lines = made_up(spark, rates)
    valid = jobs.R.with_validation(jobs.R.pseudonymize(jobs.R.readings(lines), jobs.TABLE_SALT)).where("is_valid")
    curated = jobs.R.curated_rows(valid, jobs.instant_literal(jobs.RUN_CLOCK))
    # An older row of the same content has no line any more, and another day has no lines at all.
    older = jobs.R.curated_rows(valid.limit(1), jobs.instant_literal("2024-01-06T00:00:00Z"))
    root = LK.import_table(curated.union(older).union(older.replace("05", "06", "day")), f"{scratch}/lake")
    before = rows(TB.curated_table(spark, root))
    fill = lambda: backfill.backfill_field(spark, root, lines, FIELD, f"$.data.{FIELD}", jobs.TABLE_SALT)

    def broken(*args):
        raise OSError("made to fail")

    with monkeypatch.context() as m:
        m.setattr(swap, "_finish", broken)
        try:
            fill()
        except OSError:
            pass
    for _ in range(2):
        fill()
        stored = TB.read_parquet(spark, root, backfill.lake_schema(FIELD))
        assert rows(TB.curated_table(spark, root)) == before
        held = defaultdict(list)
        for r in stored.collect():
            held[r["processed_at"].month].append(r[FIELD])
        assert Counter(held[1]) == Counter({None: 2})
        assert sum((Counter(v) for v in held.values()), Counter()) == Counter({12: 2, 14: 1, None: 5})


def test_an_erasure_keeps_the_added_field(spark, odd, scratch):
    stores = jobs.erasure_stores(spark, odd, scratch)
    schema = backfill.lake_schema(FIELD)
    lake = TB.read_parquet(spark, stores.curated, schema).fillna({FIELD: 16})
    stores.curated, stores.lake_schema = LK.import_table(lake, f"{scratch}/wide"), schema
    erase.run_erasure(spark, jobs.requests(spark, odd), stores)
    left = TB.read_parquet(spark, stores.curated, schema)
    assert left.count() > 0 and left.where(f"{FIELD} IS NULL").count() == 0
