"""Table upkeep: retention, archiving, catalog registration, clustering, encryption."""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.timeparts import partition_date
from vitalake.functions.hashing import secret
from vitalake.operators.erasure import in_days
from vitalake.operators.reports import file_sizes
from vitalake.plans import swap
from vitalake.sources.lake import FileSystem, in_parallel, lake_writer, partition_dir, table_writer
from vitalake.sources.tables import curated_table

PARTS = ["year", "month", "day"]


def aged_partitions(table: DataFrame, as_of, days: int) -> DataFrame:
    """Rows per date partition whose age at ``as_of`` is at least ``days`` (the boundary day counts)."""
    as_of = dt.date.fromisoformat(str(as_of))
    age = F.datediff(F.lit(as_of), partition_date(F.col("year"), F.col("month"), F.col("day")))
    return (
        table.where(age >= days)
        .groupBy(*PARTS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def expire_partitions(spark: SparkSession, datasets: dict, as_of) -> DataFrame:
    """Find and delete expired date partitions of each data set.

    ``datasets`` maps a name to (root, schema, retention days, extra partition
    columns above the date). Returns dataset, year, month, day, rows for every
    partition deleted. The expired list is bounded by the number of days.
    """
    fs = FileSystem(spark)
    out = []
    for name, (root, schema, days, extra) in datasets.items():
        if not fs.exists(root):
            continue
        swap.recover(spark, root)
        table = spark.read.schema(schema).parquet(root)
        expired = aged_partitions(table, as_of, days).collect()
        for r in expired:
            pattern = "/".join([root] + [f"{c}=*" for c in extra]) if extra else root
            for path in fs.glob(partition_dir(pattern, (r["year"], r["month"], r["day"]))):
                fs.delete(path)
            out.append((name, r["year"], r["month"], r["day"], int(r["rows"])))
    return spark.createDataFrame(out, "dataset string, year string, month string, day string, rows bigint")


def archive_partitions(spark: SparkSession, hot_root: str, cold_root: str, as_of, days: int = 90) -> DataFrame:
    """Move partitions at least ``days`` old from the hot to the cold root, same layout.

    The copy is written and counted first; hot partitions are removed only when
    the cold copy holds the same number of rows.
    """
    fs = FileSystem(spark)
    for root in (hot_root, cold_root):
        swap.recover(spark, root)
    hot = spark.read.schema(schemas.CURATED).parquet(hot_root)
    old = aged_partitions(hot, as_of, days).collect()
    if not old:
        return spark.createDataFrame([], "year string, month string, day string, rows bigint")
    pred = in_days([(r["year"], r["month"], r["day"]) for r in old])
    moving = hot.where(pred)
    lake_writer(moving, PARTS).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(cold_root)
    cold = spark.read.schema(schemas.CURATED).parquet(cold_root).where(pred)
    copied = {tuple(r[:3]): r[3] for r in cold.groupBy(*PARTS).agg(F.count(F.lit(1))).collect()}
    for r in old:
        key = (r["year"], r["month"], r["day"])
        if copied.get(key) != r["rows"]:
            raise RuntimeError(f"cold copy of {key} is incomplete; hot partition kept")
    for r in old:
        fs.delete(partition_dir(hot_root, (r["year"], r["month"], r["day"])))
    spark.catalog.refreshByPath(hot_root)
    return spark.createDataFrame(
        [(r["year"], r["month"], r["day"], int(r["rows"])) for r in old], "year string, month string, day string, rows bigint"
    )


def read_tiers(spark: SparkSession, hot_root: str, cold_root: str) -> DataFrame:
    """The lake and its archive as one table; ``tier`` tells where a row lies.

    A partition found in both places counts once, from the hot lake: archiving
    removes it there only after the copy is complete. Either root may be missing.
    """
    fs = FileSystem(spark)
    hot_days = [tuple(p.split("=", 1)[1] for p in path.split("/")[-3:]) for path in fs.glob(f"{hot_root}/year=*/month=*/day=*")]

    def tier(root: str, name: str) -> DataFrame:
        rows = curated_table(spark, root) if fs.exists(root) else spark.createDataFrame([], schemas.CURATED)
        return rows.select(*schemas.CURATED_COLUMNS, F.lit(name).alias("tier"))

    return tier(hot_root, "hot").unionByName(tier(cold_root, "archived").where(~in_days(hot_days)))


def register_table(spark: SparkSession, name: str, root: str, schema=schemas.CURATED) -> DataFrame:
    """Register a partitioned Parquet folder as a catalog table with string partition columns.

    Schemas of the files are merged, and all partitions are recovered so none reads as empty.
    """
    known = {f.name for f in schema.fields}
    merged = spark.read.option("mergeSchema", "true").parquet(root).schema
    fields = [*schema.fields, *(f for f in merged.fields if f.name not in known)]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (year, month, day) "
        f"LOCATION '{root}' OPTIONS (mergeSchema 'true')"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def cluster_by_pseudonym(spark: SparkSession, df: DataFrame, name: str, path: str, buckets: int = 16) -> DataFrame:
    """Store a table bucketed by pseudonym, each file sorted by (timestamp, pseudonym).

    All rows of a pseudonym land in files of one bucket, so an erasure or a
    patient lookup reads one bucket. Rows are dealt out as the buckets are, so
    each bucket is one file in that order.
    Returns the stored rows with their bucket, read from the file names.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        df.repartition(buckets, "patient_id_hash")
        .write.option("path", path)
        .bucketBy(buckets, "patient_id_hash")
        .sortBy("timestamp", "patient_id_hash")
        .format("parquet")
        .saveAsTable(name)
    )
    bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.", 1).cast("int")
    return spark.table(name).select("*", bucket.alias("bucket"))


def compact_partitions(spark: SparkSession, root: str, schema=schemas.CURATED, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of each day partition; rows and files before and after, for every partition.

    A partition of at most ``file_bytes`` ends as one file, a larger one in files of
    about that size. Partitions that are so already keep their files. Merged days are
    swapped in whole, so a crash neither loses nor doubles a row.
    """
    swap.recover(spark, root)
    table = spark.read.schema(schema).parquet(root)
    # One row per day reaches the driver.
    stats = {tuple(r[c] for c in PARTS): r for r in file_sizes(table).collect()}
    pieces = {
        day: -(-r["bytes"] // file_bytes)
        for day, r in stats.items()
        if r["files"] > 1 and (r["bytes"] <= file_bytes or r["bytes"] < r["files"] * file_bytes / 2)
    }
    if pieces:
        # Every piece of a day has a task of its own, which writes one file.
        starts = accumulate(pieces.values(), initial=0)
        wanted = spark.createDataFrame(
            [(*day, n, start) for (day, n), start in zip(pieces.items(), starts)], "year string, month string, day string, pieces int, start int"
        )
        rows = table.where(in_days(list(pieces))).join(F.broadcast(wanted), PARTS)
        task = F.col("start") + F.pmod(F.xxhash64("record_id", "timestamp"), "pieces").cast("int")
        dealt = rows.repartitionById(sum(pieces.values()), task).sortWithinPartitions(*PARTS, "patient_id_hash")
        swap.replace_days(spark, root, schema, dealt, {day: stats[day]["rows"] for day in pieces}, table_writer)
    days = list(stats)
    after = in_parallel(lambda day: len(FileSystem(spark).list_files(partition_dir(root, day))), days)
    found = [(*day, stats[day]["rows"], stats[day]["files"], n) for day, n in zip(days, after)]
    return spark.createDataFrame(found, "year string, month string, day string, rows bigint, files_before int, files_after int")


def encrypt_column(df: DataFrame, column: str, key: bytes, out: str) -> DataFrame:
    """AES-GCM encryption of a text column with a 16, 24 or 32-byte key (null stays null)."""
    return df.withColumn(out, F.aes_encrypt(F.col(column), F.unhex(secret(key.hex())), F.lit("GCM")))


def decrypt_column(df: DataFrame, column: str, key: bytes, out: str) -> DataFrame:
    """Inverse of ``encrypt_column``: the original text back."""
    return df.withColumn(out, F.aes_decrypt(F.col(column), F.unhex(secret(key.hex())), F.lit("GCM")).cast("string"))


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
