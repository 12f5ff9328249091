"""Erasure: partition rewrite invariants, crash recovery, crediting and the batch job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import erasure as E
from vitalake.plans import erase as ER
from vitalake.plans import swap as SW
from vitalake.sources.lake import FileSystem, import_table

H1, H2, H3 = "ab" * 32, "cd" * 32, "ef" * 32
TS = dt.datetime(2024, 1, 1, 10, 0)


def lake_rows():
    def row(rid, h, day):
        return (rid, h, TS, "e", 70, 120, 80, 36.6, 98.0, "s", "1.0", False, TS, "2024", "01", day)

    return [
        row("a1", H1, "01"), row("a2", H1, "01"),
        row("b1", H1, "02"), row("b2", H2, "02"), row("b3", None, "02"), row("b4", H1.upper(), "02"),
        row("c1", H2, "03"), row("c2", H2, "03"),
    ]


def make_lake(spark, root):
    return import_table(spark.createDataFrame(lake_rows(), schemas.CURATED), root)


def requests(spark, items):
    return spark.createDataFrame(items, "request_id string, patient_id_hash string, requested_at timestamp")


def listing(root):
    out = {}
    for dirpath, _, files in os.walk(root.replace("file:", "")):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(dirpath, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_rewrite_invariants(spark, scratch):
    root = make_lake(spark, f"{scratch}/lake")
    day3_before = {p: m for p, m in listing(root).items() if "day=03" in p}
    parts = SW.rewrite_without(spark, root, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    by_day = {p["day"]: p for p in parts}
    assert set(by_day) == {"01", "02"}
    assert by_day["01"]["partition_removed"] and by_day["01"]["rows_removed"] == 2
    assert (by_day["02"]["rows_before"], by_day["02"]["rows_after"], by_day["02"]["rows_removed"]) == (4, 3, 1)
    left = spark.read.schema(schemas.CURATED).parquet(root)
    assert sorted(r["record_id"] for r in left.collect()) == ["b2", "b3", "b4", "c1", "c2"]
    assert not os.path.exists(f"{root}/year=2024/month=01/day=01".replace("file:", ""))
    assert {p: m for p, m in listing(root).items() if "day=03" in p} == day3_before
    assert SW.rewrite_without(spark, root, schemas.CURATED, requests(spark, [("r1", H1, TS)])) == []
    fs = FileSystem(spark)
    assert fs.glob(f"{root}.erasure/staging/*") == [] and fs.glob(f"{root}.erasure/backup/*") == []


def crash(patched, stop):
    """Make the next rewrite end before its journal says what to swap, before the swap, or after half of it."""
    swap, write = SW._swap, FileSystem.replace_text

    def stopped(fs, folders, partitions):
        if stop == "swap":
            swap(fs, folders, partitions[: max(1, len(partitions) // 2)])
        raise KeyboardInterrupt

    def unwritten(self, path, text):
        if '"swapping"' in text:
            raise KeyboardInterrupt
        write(self, path, text)

    if stop == "stage":
        patched.setattr(FileSystem, "replace_text", unwritten)
    else:
        patched.setattr(SW, "_swap", stopped)


@pytest.mark.parametrize("stop", ["stage", "journal", "swap"])
def test_crash_then_rerun_matches_clean_run(spark, scratch, stop, monkeypatch):
    clean = make_lake(spark, f"{scratch}/clean")
    SW.rewrite_without(spark, clean, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    crashed = make_lake(spark, f"{scratch}/crashed")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        crash(patched, stop)
        SW.rewrite_without(spark, crashed, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    SW.rewrite_without(spark, crashed, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    a = spark.read.schema(schemas.CURATED).parquet(clean)
    b = spark.read.schema(schemas.CURATED).parquet(crashed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fs = FileSystem(spark)
    assert fs.glob(f"{crashed}.erasure/journal/*") == []


def test_credit_goes_to_earliest_request(spark):
    reqs = requests(
        spark,
        [("r2", H1, dt.datetime(2024, 1, 2)), ("r1", H1, dt.datetime(2024, 1, 3)), ("r0", H1, None), ("r9", H3, TS)],
    )
    counts = spark.createDataFrame([(H1, 5)], "patient_id_hash string, rows_deleted bigint")
    got = {r["request_id"]: r["rows_deleted"] for r in E.credit(reqs, counts, ["rows_deleted"]).collect()}
    assert got == {"r2": 5, "r1": 0, "r0": 0, "r9": 0}


def test_surviving_rows_keep_null_pseudonyms(spark):
    lake = spark.createDataFrame(lake_rows(), schemas.CURATED)
    hashes = E.requested_hashes(requests(spark, [("r1", H1, TS)]))
    assert sorted(r["record_id"] for r in E.surviving_rows(lake, hashes).collect()) == ["b2", "b3", "b4"]
    assert [tuple(r) for r in E.affected_partitions(lake, hashes).orderBy("day").collect()] == [
        ("2024", "01", "01"), ("2024", "01", "02")
    ]


def test_batch_erasure_end_to_end(spark, scratch):
    lake = make_lake(spark, f"{scratch}/lake")
    wh = spark.createDataFrame(lake_rows(), schemas.CURATED).select(
        *[F.col(c).cast("decimal(4,2)").alias(c) if c == "temperature_celsius" else
          F.col(c).cast("decimal(5,2)").alias(c) if c == "oxygen_saturation" else F.col(c) for c in schemas.CURATED_COLUMNS],
        F.lit(TS).alias("loaded_at"),
    )
    stores = ER.Stores(
        curated=lake, warehouse=import_table(wh, f"{scratch}/wh"), ledger=f"{scratch}/ledger",
        results=f"{scratch}/results", metrics=f"{scratch}/metrics",
    )
    reqs = requests(spark, [("r1", H1, dt.datetime(2024, 1, 1)), ("r2", H1, dt.datetime(2024, 1, 2)), ("r3", H3, TS)])
    out = {r["request_id"]: r for r in ER.run_erasure(spark, reqs, stores).collect()}
    assert {k: v["status"] for k, v in out.items()} == {"r1": "COMPLETED", "r2": "COMPLETED", "r3": "COMPLETED"}
    assert (out["r1"]["partitions_affected"], out["r1"]["curated_rows_deleted"], out["r1"]["warehouse_rows_deleted"]) == (2, 3, 3)
    assert (out["r2"]["partitions_affected"], out["r2"]["curated_rows_deleted"]) == (0, 0)
    state = {r["request_id"]: r for r in ER.ledger_state(spark, stores.ledger).collect()}
    audit = json.loads(state["r1"]["audit_log"])
    assert [s["step"] for s in audit["steps"]] == ["find_partitions", "rewrite_partitions", "warehouse_delete"]
    assert audit["steps"][0]["partitions_found"] == 2 and audit["steps"][2]["rows_deleted"] == 3
    assert [s["step"] for s in json.loads(state["r3"]["audit_log"])["steps"]] == ["find_partitions", "warehouse_delete"]
    remaining = spark.read.schema(schemas.WAREHOUSE).parquet(stores.warehouse)
    assert remaining.where(F.col("patient_id_hash") == H1).count() == 0
    assert remaining.where(F.col("patient_id_hash").isNull()).count() == 1
    metrics = spark.read.parquet(stores.metrics)
    assert metrics.where("metric_name = 'ErasureRequestsProcessed'").count() == 3
    assert metrics.where("metric_name = 'PartitionsRewritten'").count() == 1


def test_raw_lines_erased_and_audited(spark, scratch):
    from vitalake.functions.hashing import pseudonym
    from vitalake.schemas import LANDED_LINE

    salt = "raw-test-salt-0123456789abcdef-012345"
    # Made-up landed lines: two readings of one patient, one of another, a blank line and junk.
    texts = [
        json.dumps({"patient_id": "p-1", "data": {"heart_rate": 70}}),
        json.dumps({"patient_id": "p-1", "data": {"heart_rate": 71}}),
        json.dumps({"patient_id": "p-2", "data": {"heart_rate": 72}}),
        "   ",
        '{"patient_id": "p-1"',
    ]
    rows = [("f", i, TS, "2024", "01", "01" if i < 2 else "02", t) for i, t in enumerate(texts)]
    raw = import_table(spark.createDataFrame(rows, LANDED_LINE), f"{scratch}/raw")
    h1 = spark.createDataFrame([("p-1",)], "p string").select(pseudonym(F.col("p"), salt)).first()[0]
    stores = ER.Stores(curated=f"{scratch}/none", warehouse=f"{scratch}/none-wh", ledger=f"{scratch}/ledger",
                       results=f"{scratch}/res", metrics=f"{scratch}/metrics", raw=raw, raw_salt=salt)
    report = {r["day"]: r for r in ER.erase_raw_lines(spark, requests(spark, [("r1", h1, TS)]), stores).collect()}
    assert (report["01"]["lines_before"], report["01"]["lines_removed"]) == (2, 2)
    assert (report["02"]["lines_before"], report["02"]["lines_removed"], report["02"]["lines_after"]) == (3, 0, 3)
    left = sorted(r["line"] for r in spark.read.schema(LANDED_LINE).parquet(raw).collect())
    assert left == sorted(texts[2:])
    audit = json.loads(ER.ledger_state(spark, stores.ledger).first()["audit_log"])
    assert "raw" in audit["targets"]


def test_failing_store_fails_only_its_requests(spark, scratch, monkeypatch):
    lake = make_lake(spark, f"{scratch}/lake")
    wh_rows = spark.createDataFrame([r for r in lake_rows() if r[1] == H2], schemas.CURATED).select(
        *[F.col(c).cast("decimal(4,2)").alias(c) if c == "temperature_celsius" else
          F.col(c).cast("decimal(5,2)").alias(c) if c == "oxygen_saturation" else F.col(c) for c in schemas.CURATED_COLUMNS],
        F.lit(TS).alias("loaded_at"),
    )
    stores = ER.Stores(
        curated=lake, warehouse=import_table(wh_rows, f"{scratch}/wh"), ledger=f"{scratch}/ledger",
        results=f"{scratch}/results", metrics=f"{scratch}/metrics",
    )
    reqs = requests(spark, [("only-lake", H1, TS), ("also-warehouse", H2, TS)])
    rewrite = SW.rewrite_without

    def broken(spark, root, *args, **kw):
        if root == stores.warehouse:
            raise OSError("the warehouse can't be written")
        return rewrite(spark, root, *args, **kw)

    monkeypatch.setattr(SW, "rewrite_without", broken)
    out = {r["request_id"]: r["status"] for r in ER.run_erasure(spark, reqs, stores).collect()}
    assert out == {"only-lake": "COMPLETED", "also-warehouse": "FAILED"}
    state = {r["request_id"]: r for r in ER.ledger_state(spark, stores.ledger).collect()}
    assert state["also-warehouse"]["status"] == "FAILED" and "warehouse" in state["also-warehouse"]["error_message"]
    assert json.loads(state["also-warehouse"]["audit_log"])["error"]
    assert state["only-lake"]["completed_at"] is not None


def test_failed_move_keeps_the_partition(spark, scratch, monkeypatch):
    lake = make_lake(spark, f"{scratch}/lake")
    rows = spark.read.schema(schemas.CURATED).parquet(lake).count()
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "rename", fails_into(lake))
        SW.rewrite_without(spark, lake, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    SW.recover(spark, lake)
    assert spark.read.schema(schemas.CURATED).parquet(lake).count() == rows - 3


def fails_into(lake):
    """A move that fails, as Hadoop reports it, for every folder that goes into the table."""
    move = FileSystem.rename

    def rename(self, src, dst):
        if dst.startswith(f"{lake}/"):
            raise OSError(f"could not move {src} to {dst}")
        move(self, src, dst)

    return rename


def test_next_run_finishes_an_interrupted_rewrite_first(spark, scratch, monkeypatch):
    lake = make_lake(spark, f"{scratch}/lake")
    stores = ER.Stores(curated=lake, warehouse=f"{scratch}/none", ledger=f"{scratch}/ledger", results=f"{scratch}/results", metrics=f"{scratch}/metrics")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "rename", fails_into(lake))
        SW.rewrite_without(spark, lake, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    before = spark.read.schema(schemas.CURATED).parquet(lake).where(F.col("patient_id_hash") == H2).count()
    done = ER.run_erasure(spark, requests(spark, [("r2", H2, TS)]), stores).first()
    left = spark.read.schema(schemas.CURATED).parquet(lake).where(F.col("patient_id_hash").isin(H1, H2)).count()
    assert done["status"] == "COMPLETED" and left == 0 and done["curated_rows_deleted"] >= before


def test_survivors_go_back_without_a_shuffle(spark, scratch, monkeypatch):
    root = make_lake(spark, f"{scratch}/lake")
    monkeypatch.setattr(SW, "lake_writer", None)  # the writer that deals rows to days
    many = requests(spark, [("r", H1, TS)] + [(f"r{i}", f"{i:064x}", TS) for i in range(20)])
    for asked in (requests(spark, [("r1", H2, TS)]), many):  # a literal list, and a broadcast table
        SW.rewrite_without(spark, root, schemas.CURATED, asked)
    assert sorted(r["record_id"] for r in spark.read.schema(schemas.CURATED).parquet(root).collect()) == ["b3", "b4"]
    assert all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in listing(root))


def test_rewrite_merges_a_day_in_many_files(spark, scratch):
    root = f"{scratch}/lake"
    for _ in range(SW.FILES_PER_DAY + 1):
        spark.createDataFrame(lake_rows(), schemas.CURATED).where("day = '02'").coalesce(1).write.mode("append").partitionBy(*SW.PARTS).parquet(root)
    (part,) = SW.rewrite_without(spark, root, schemas.CURATED, requests(spark, [("r1", H1, TS)]))
    assert (part["files_before"], part["files_after"], part["rows_after"]) == (SW.FILES_PER_DAY + 1, 1, 3 * (SW.FILES_PER_DAY + 1))
