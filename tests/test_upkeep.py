"""Retention, archiving (and erasure of the archive), catalog, clustering and encryption."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import reports
from vitalake.plans import erase as ER
from vitalake.plans import jobs
from vitalake.plans import upkeep as UP
from vitalake.sources import tables as TB
from vitalake.sources.lake import FileSystem, import_table

TS = dt.datetime(2024, 1, 1)


def lake(spark, days):
    rows = [(f"r{i}", "ab" * 32, TS, "e", 70, 1, 1, 36.6, 98.0, "s", "1", False, TS, y, m, d) for i, (y, m, d) in enumerate(days)]
    return spark.createDataFrame(rows, schemas.CURATED)


def test_expiry_boundary_day_expires(spark, scratch):
    root = import_table(lake(spark, [("2024", "01", "16"), ("2024", "01", "17")]), f"{scratch}/q")
    out = UP.expire_partitions(spark, {"quarantine": (root, schemas.CURATED, 90, [])}, "2024-04-15").collect()
    assert [(r["day"], r["rows"]) for r in out] == [("16", 1)]
    assert [r["day"] for r in TB.curated_table(spark, root).collect()] == ["17"]


def test_archive_keeps_rows_and_erasure_reaches_cold_copy(spark, scratch):
    df = lake(spark, [("2024", "01", "15"), ("2024", "01", "16"), ("2024", "01", "17"), ("2024", "01", "17")])
    hot = import_table(df, f"{scratch}/hot")
    cold = f"{scratch}/cold"
    moved = {(r["day"], r["rows"]) for r in UP.archive_partitions(spark, hot, cold, "2024-04-15", 90).collect()}
    assert moved == {("15", 1), ("16", 1)}
    both = TB.curated_table(spark, hot).unionByName(TB.curated_table(spark, cold))
    assert both.exceptAll(df).count() == 0 and df.exceptAll(both).count() == 0
    wh = f"{scratch}/wh"
    stores = ER.Stores(curated=hot, warehouse=wh, ledger=f"{scratch}/ledger", results=f"{scratch}/res",
                       metrics=f"{scratch}/metrics", extra_lake=[cold])
    reqs = spark.createDataFrame([("q1", "ab" * 32, TS)], "request_id string, patient_id_hash string, requested_at timestamp")
    out = ER.run_erasure(spark, reqs, stores).first()
    assert (out["status"], out["curated_rows_deleted"], out["partitions_affected"]) == ("COMPLETED", 4, 3)
    assert TB.curated_table(spark, hot).count() == 0 and TB.curated_table(spark, cold).count() == 0


def test_tiers_read_as_one_table(spark, scratch):
    df = lake(spark, [("2024", "01", "15"), ("2024", "01", "16"), ("2024", "01", "17")])
    hot, cold = import_table(df, f"{scratch}/hot"), f"{scratch}/cold"
    tiers = lambda: sorted((r["day"], r["tier"]) for r in UP.read_tiers(spark, hot, cold).collect())
    assert tiers() == [("15", "hot"), ("16", "hot"), ("17", "hot")]  # no archive yet
    import_table(df.where("day = '17'"), cold)  # a copy that was not yet followed by the removal
    assert tiers() == [("15", "hot"), ("16", "hot"), ("17", "hot")]
    UP.archive_partitions(spark, hot, cold, "2024-04-15", 90)
    assert tiers() == [("15", "archived"), ("16", "archived"), ("17", "hot")]
    assert {r["tier"] for r in UP.read_tiers(spark, f"{scratch}/none", cold).collect()} == {"archived"}


def test_catalog_table_has_text_partitions(spark, small):
    df = jobs.register_curated_catalog(spark, small)
    assert dict(df.dtypes)["month"] == "string"
    assert df.agg(F.sum("rows")).first()[0] == jobs.curated(spark, small).count()
    assert all(len(r["month"]) == 2 for r in df.collect())


def test_clustered_warehouse_buckets(spark, small):
    df = jobs.cluster_warehouse(spark, small)
    assert df.count() == jobs.warehouse(spark, small).count()
    per_hash = df.groupBy("patient_id_hash").agg(F.count_distinct("bucket").alias("n"), F.min("bucket"), F.max("bucket"))
    assert per_hash.where("n > 1").count() == 0
    r = df.agg(F.min("bucket"), F.max("bucket")).first()
    assert 0 <= r[0] and r[1] <= 15


def test_encryption_round_trip(spark, small):
    df = jobs.encrypt_identifiers(spark, small)
    original = jobs.quarantine_readings(spark, small).select("delivery_file", "line_no", "patient_id")
    joined = df.join(original, ["delivery_file", "line_no"])
    assert joined.count() == original.count()
    assert joined.where(~F.col("patient_id").eqNullSafe(F.col("patient_id_decrypted"))).count() == 0
    leaked = joined.where(F.col("patient_id").isNotNull() & F.col("patient_id_encrypted").cast("string").contains(F.col("patient_id")))
    assert leaked.count() == 0
    assert joined.where(F.col("patient_id").isNull() & F.col("patient_id_encrypted").isNotNull()).count() == 0


def test_file_sizes_show_small_files(spark, small, scratch):
    lake = jobs.curated(spark, small)
    lake.repartition(8).write.partitionBy("year", "month", "day").parquet(f"{scratch}/lake")
    folders = {"/".join(p.rsplit("/", 4)[1:4]): 0 for p in FileSystem(spark).glob(f"{scratch}/lake/*/*/*/part-*")}
    for path in FileSystem(spark).glob(f"{scratch}/lake/*/*/*/part-*"):
        folders["/".join(path.rsplit("/", 4)[1:4])] += 1
    found = reports.file_sizes(TB.read_parquet(spark, f"{scratch}/lake", schemas.CURATED)).collect()
    assert {f"year={r['year']}/month={r['month']}/day={r['day']}": r["files"] for r in found} == folders
    assert max(folders.values()) > 1 and min(r["bytes"] for r in found) > 0
    assert sum(r["rows"] for r in found) == lake.count()
