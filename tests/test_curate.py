"""Daily curation: sinks, idempotent reruns, days outside the run, erased patients."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.timeparts import instant_literal
from vitalake.plans import curate as CU
from vitalake.plans import jobs
from vitalake.sources import tables as TB
from vitalake.sources.lake import import_table

CLOCK = "2024-04-01T00:00:00Z"


def snapshot(spark, sinks):
    out = {}
    for name, schema in [
        ("curated", schemas.CURATED), ("quarantine", schemas.QUARANTINE), ("warehouse", schemas.WAREHOUSE),
        ("dead_letters", schemas.DEAD_LETTER),
    ]:
        path = getattr(sinks, name)
        out[name] = spark.read.schema(schema).parquet(path) if os.path.exists(path.replace("file:", "")) else None
    return out


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_changes_nothing_and_other_days_stay(spark, small, scratch):
    sinks = CU.Sinks.under(scratch)
    import_table(jobs.warehouse(spark, small), sinks.warehouse)
    before = TB.warehouse_table(spark, sinks.warehouse).where("NOT (year = '2024' AND month = '01' AND day = '03')")
    before = spark.createDataFrame(before.collect(), schemas.WAREHOUSE)
    days = ["2024-01-03", "2024-01-04", "2024-04-02"]
    lines = jobs.table(small, "vital_lines")
    report1 = CU.curate_days(spark, lines, sinks, jobs.TABLE_SALT, instant_literal(CLOCK), days).collect()
    first = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in snapshot(spark, sinks).items() if v is not None}
    report2 = CU.curate_days(spark, lines, sinks, jobs.TABLE_SALT, instant_literal(CLOCK), days).collect()
    second = snapshot(spark, sinks)
    assert sorted(report1) == sorted(report2)
    for k, v in first.items():
        assert same(v, second[k]), k
    empty = [r for r in report1 if (r["year"], r["month"], r["day"]) == ("2024", "04", "02")][0]
    assert (empty["total_records"], empty["valid_records"], empty["valid_percentage"]) == (0, 0, None)
    wh = TB.warehouse_table(spark, sinks.warehouse)
    untouched = wh.where("NOT ((year = '2024' AND month = '01' AND day IN ('03', '04')))")
    assert same(untouched, before.where("NOT ((year = '2024' AND month = '01' AND day IN ('03', '04')))"))
    r = [x for x in report1 if x["day"] == "03"][0]
    assert r["total_records"] == r["valid_records"] + r["quarantined_records"]


def test_suppressed_patients_stay_erased(spark, small, scratch):
    sinks = CU.Sinks.under(scratch)
    reqs = jobs.requests(spark, small)
    CU.curate_days(spark, jobs.table(small, "vital_lines"), sinks, jobs.TABLE_SALT, instant_literal(CLOCK), requests=reqs)
    cur = TB.curated_table(spark, sinks.curated)
    hashes = reqs.select("patient_id_hash", F.to_date("requested_at").alias("rd"))
    arrival = F.concat_ws("-", "year", "month", "day").cast("date")
    leaked = cur.join(hashes, "patient_id_hash").where(arrival <= F.col("rd"))
    assert leaked.count() == 0
    suppressed = jobs.suppress_erased_readings(spark, small).agg(F.sum("suppressed_records"), F.sum("kept_records")).first()
    assert cur.count() == suppressed[1]


def test_every_line_is_accounted_for(spark, small, scratch):
    from vitalake.functions.text import has_visible_char

    sinks = CU.Sinks.under(scratch)
    reqs = jobs.requests(spark, small)
    report = CU.curate_days(spark, jobs.table(small, "vital_lines"), sinks, jobs.TABLE_SALT, instant_literal(CLOCK), requests=reqs)
    totals = report.agg(*[F.sum(c).alias(c) for c in ("total_records", "valid_records", "quarantined_records", "dead_letters")]).first()
    non_blank = jobs.lines(spark, small).where(has_visible_char(F.col("line"))).count()
    assert totals["total_records"] + totals["dead_letters"] == non_blank
    curated = TB.curated_table(spark, sinks.curated).count()
    quarantined = TB.quarantine_table(spark, sinks.quarantine).count()
    dead = spark.read.schema(schemas.DEAD_LETTER).parquet(sinks.dead_letters).count()
    suppressed = jobs.suppress_erased_readings(spark, small).agg(F.sum("suppressed_records")).first()[0]
    assert curated + suppressed == totals["valid_records"]
    assert quarantined == totals["quarantined_records"] and dead == totals["dead_letters"]
    wh = TB.warehouse_table(spark, sinks.warehouse).count()
    rejects = spark.read.parquet(sinks.warehouse_rejects).count()
    assert wh + rejects == curated


def test_dedupe_mode_keeps_one_row_per_record(spark, small, scratch):
    plain = CU.Sinks.under(f"{scratch}/plain")
    deduped = CU.Sinks.under(f"{scratch}/deduped")
    lines = jobs.table(small, "vital_lines")
    CU.curate_days(spark, lines, plain, jobs.TABLE_SALT, instant_literal(CLOCK))
    CU.curate_days(spark, lines, deduped, jobs.TABLE_SALT, instant_literal(CLOCK), dedupe=True)
    a = TB.warehouse_table(spark, plain.warehouse)
    b = TB.warehouse_table(spark, deduped.warehouse)
    assert b.count() == b.select("record_id").distinct().count()
    assert b.select("record_id").distinct().count() == a.select("record_id").distinct().count()
    assert a.count() > b.count()
    assert TB.curated_table(spark, deduped.curated).count() == TB.curated_table(spark, plain.curated).count()
