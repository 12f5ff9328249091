"""Salt rotation, pseudonym repair, quarantine release and compaction on small stored tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from vitalake import schemas
from vitalake.plans import rekey, release, swap, upkeep
from vitalake.plans.curate import Sinks
from vitalake.sources.lake import FileSystem, import_table

TS = dt.datetime(2024, 1, 1)
# Salts, ids and readings are made up for the tests.
OLD = "old-salt-for-tests-only-0123456789abcdef"
NEW = "new-salt-for-tests-only-0123456789abcdef"


def hashed(patient: str, salt: str = OLD) -> str:
    return hashlib.sha256((patient + salt).encode()).hexdigest()


def lake(spark, hashes, day="05"):
    data = [(f"r{i}", h, TS, "e", 70, 1, 1, 36.6, 98.0, "s", "1", False, TS, "2024", "01", day) for i, h in enumerate(hashes)]
    return spark.createDataFrame(data, schemas.CURATED)


def ids(spark, *names):
    return rekey.known_ids(spark.createDataFrame([(n,) for n in names], "patient_id string"))


def stored(spark, root):
    return spark.read.schema(schemas.CURATED).parquet(root)


def test_rotation_changes_known_pseudonyms_once(spark, scratch):
    root = import_table(lake(spark, [hashed("ada"), hashed("ada"), hashed("bob").upper(), hashed("eve"), None]), f"{scratch}/lake")
    expected = rows(lake(spark, [hashed("ada", NEW), hashed("ada", NEW), hashed("bob").upper(), hashed("eve"), None]))
    known = ids(spark, "ada", "ada", "bob", "", None)
    for _ in range(2):
        rekey.rotate_salt(spark, {root: schemas.CURATED}, known, OLD, NEW)
        assert rows(stored(spark, root)) == expected
        files = FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=05")
    rekey.rotate_salt(spark, {root: schemas.CURATED}, known, OLD, NEW)
    assert FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=05") == files
    marked = rekey.with_rekeyed(stored(spark, root), known, NEW)
    assert rows(marked, "record_id", "rekeyed") == [("r0", True), ("r1", True), ("r2", False), ("r3", False), ("r4", False)]


DAMAGED = [hashed("ada"), f" {hashed('eve').upper()}\n", "bob", hashed("bob")[:20], hashed("bob")[:15], "zed", None]
REPAIRED = [
    ("r1", "normalised", hashed("eve")), ("r2", "hashed", hashed("bob")), ("r3", "completed", hashed("bob")),
    ("r4", "unresolved", None), ("r5", "unresolved", None), ("r6", "unresolved", None),
]


def repair(spark, root, scratch):
    return rows(rekey.repair_pseudonyms(spark, root, schemas.CURATED, f"{scratch}/unresolved", ids(spark, "ada", "bob"), OLD))


def test_damaged_pseudonyms_are_repaired(spark, scratch):
    root = import_table(lake(spark, DAMAGED), f"{scratch}/lake")
    assert repair(spark, root, scratch) == REPAIRED
    assert rows(stored(spark, root), "record_id", "patient_id_hash") == [
        ("r0", hashed("ada")), ("r1", hashed("eve")), ("r2", hashed("bob")), ("r3", hashed("bob"))
    ]
    assert repair(spark, root, scratch) == []
    assert rows(spark.read.parquet(f"{scratch}/unresolved"), "record_id") == [("r4",), ("r5",), ("r6",)]


def test_broken_repair_stores_unresolved_rows_once(spark, scratch, monkeypatch):
    root = import_table(lake(spark, DAMAGED), f"{scratch}/lake")

    def broken(*args, **kwargs):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(swap, "_swap", broken)
        with pytest.raises(OSError):
            repair(spark, root, scratch)
    assert repair(spark, root, scratch) == []  # the swap that broke off is finished first
    assert stored(spark, root).count() == 4
    assert spark.read.parquet(f"{scratch}/unresolved").count() == 3


def quarantined(spark, rates):
    data = [
        (f"r{i}", "ada", hashed("ada"), TS, "e", rate, 1, 1, 36.6, 98.0, "s", "1", False, "x", TS, "f", i, "2024", "01", "05")
        for i, rate in enumerate(rates)
    ]
    return spark.createDataFrame(data, schemas.QUARANTINE)


@pytest.mark.parametrize("fails", [False, True])
def test_release_moves_each_reading_once(spark, scratch, monkeypatch, fails):
    sinks = Sinks.under(scratch)
    import_table(lake(spark, [hashed("bob")]), sinks.curated)
    empty = spark.createDataFrame([], schemas.WAREHOUSE)
    import_table(empty, sinks.warehouse)
    import_table(quarantined(spark, [None, 350.0, 350.5, 320.7, -1.0, float("nan")]), sinks.quarantine)
    run = lambda: release.release_quarantine(spark, sinks, F.lit(TS), 0, 350)
    if fails:

        def broken(*args, **kwargs):
            raise OSError("lost")

        with monkeypatch.context() as m:
            m.setattr(swap, "replace_days", broken)
            with pytest.raises(OSError):
                run()
    assert rows(run(), "record_id", "heart_rate") == [("r1", 350), ("r3", 320)]
    assert run().count() == 0
    assert rows(stored(spark, sinks.curated), "record_id", "heart_rate") == [("r0", 70), ("r1", 350), ("r3", 320)]
    assert rows(spark.read.schema(schemas.WAREHOUSE).parquet(sinks.warehouse), "record_id") == [("r1",), ("r3",)]
    assert rows(spark.read.schema(schemas.QUARANTINE).parquet(sinks.quarantine), "record_id") == [("r0",), ("r2",), ("r4",), ("r5",)]


def test_compaction_keeps_rows_and_settled_files(spark, scratch):
    root = f"{scratch}/lake"
    many = lake(spark, ["a", "a", None, "b"] * 5).union(lake(spark, ["a"] * 4)).repartition(4)
    many.write.partitionBy("year", "month", "day").parquet(root)
    lake(spark, ["c"], "06").coalesce(1).write.mode("append").partitionBy("year", "month", "day").parquet(root)
    before, settled = rows(stored(spark, root)), FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=06")
    found = upkeep.compact_partitions(spark, root)
    assert rows(found) == [("2024", "01", "05", 24, 4, 1), ("2024", "01", "06", 1, 1, 1)]
    assert rows(stored(spark, root)) == before
    assert FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=06") == settled
    merged = FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=05")
    assert rows(upkeep.compact_partitions(spark, root), "files_before", "files_after") == [(1, 1), (1, 1)]
    assert FileSystem(spark).list_files(f"{root}/year=2024/month=01/day=05") == merged


def test_large_partitions_end_in_several_files(spark, scratch):
    root = f"{scratch}/lake"
    wide = lake(spark, [hashed(str(i)) for i in range(400)]).repartition(8)
    wide.write.partitionBy("year", "month", "day").parquet(root)
    size = sum(r["bytes"] for r in upkeep.file_sizes(stored(spark, root)).collect())
    found = upkeep.compact_partitions(spark, root, file_bytes=size // 3 + 1)
    assert found.first()["files_after"] == 3
    assert rows(stored(spark, root)) == rows(wide)


def test_known_ids_are_not_broadcast(spark, capsys):
    """Their number grows with the patients, and a broadcast passes through the driver."""
    table = spark.createDataFrame([("r0", "x")], f"record_id string, {rekey.HASH} string")
    rekey.with_rekeyed(table, ids(spark, "ada", "bob"), NEW).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_small_files_hold_small_filters(spark, tmp_path):
    rows = spark.range(10).selectExpr("sha2(string(id), 256) AS patient_id_hash", "'2024' AS year", "'01' AS month", "'02' AS day")
    import_table(rows, f"{tmp_path}/table")
    files = list(tmp_path.glob("table/*/*/*/part-*"))
    assert files and all(f.stat().st_size < 200_000 for f in files)
