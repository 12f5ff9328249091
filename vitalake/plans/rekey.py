"""Pseudonyms in stored tables: rotation to a new salt, and repair of damaged ones.

Both jobs start from the raw ids that the landed readings hold. The ids are only
kept in Spark's cache while a job runs, so no table links an id, an old and a new
pseudonym. Stored days are replaced by recoverable swaps; a rerun after a crash
goes on with what is left.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.hashing import is_pseudonym, pseudonym, require_salt
from vitalake.operators.erasure import HASH, in_days
from vitalake.plans import swap
from vitalake.sources.lake import FileSystem

PARTS = swap.PARTS
REPAIR_REPORT = f"record_id string, repair string, {HASH} string"


def known_ids(readings: DataFrame) -> DataFrame:
    """The distinct ids of readings, exactly as found."""
    return readings.where("patient_id IS NOT NULL").select("patient_id").distinct()


def rotate_salt(spark: SparkSession, stores: dict[str, T.StructType], ids: DataFrame, old: str, new: str) -> None:
    """Give every known id its pseudonym under the new salt in all stores (folder: schema).

    Hashes that belong to no known id stay as they are. Only days that hold a known
    pseudonym are rewritten, so running it again changes nothing.
    """
    ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
    renamed = ids.select(
        pseudonym(F.col("patient_id"), require_salt(old)).alias(HASH), pseudonym(F.col("patient_id"), require_salt(new)).alias("_new")
    ).hint("merge")  # Spark judges by the short ids and would send all their hashes through the driver.
    try:
        for root, schema in stores.items():
            swap.recover(spark, root)
            table = spark.read.schema(schema).parquet(root)
            counts = table.join(renamed, HASH, "left").groupBy(*PARTS).agg(F.count(F.lit(1)).alias("n"), F.count("_new").alias("hits"))
            expected = {tuple(r[c] for c in PARTS): r["n"] for r in counts.where("hits > 0").collect()}
            rows = table.where(in_days(list(expected))).join(renamed, HASH, "left").withColumn(HASH, F.coalesce("_new", HASH))
            swap.replace_days(spark, root, schema, rows, expected)
    finally:
        ids.unpersist()


def with_rekeyed(rows: DataFrame, ids: DataFrame, salt: str) -> DataFrame:
    """Add ``rekeyed``: whether a row's hash is a known id's pseudonym under ``salt``."""
    current = ids.select(pseudonym(F.col("patient_id"), salt).alias(HASH), F.lit(True).alias("_known"))
    return rows.join(current.hint("merge"), HASH, "left").withColumn("rekeyed", F.coalesce("_known", F.lit(False))).drop("_known")


def repairs(values: DataFrame, ids: DataFrame, salt: str) -> DataFrame:
    """For each distinct damaged hash, the ``repair`` that applies and the ``fixed`` pseudonym.

    In this order: the text is a pseudonym but for case and white space around it
    (``normalised``); it is a known raw id (``hashed``); it is the beginning, of at
    least 16 characters, of exactly one known pseudonym (``completed``). Otherwise
    it is ``unresolved`` and ``fixed`` is null.
    """
    known = ids.select("patient_id", pseudonym(F.col("patient_id"), salt).alias("full"))
    tidy = values.withColumn("tidy", F.lower(F.regexp_replace(HASH, r"(?U)^\s+|\s+\z", "")))
    hashed = known.select(F.col("patient_id").alias(HASH), F.col("full").alias("hashed"))
    cut = tidy.where(F.col("tidy").rlike(r"^[0-9a-f]{16,63}\z")).select("tidy").distinct()
    # Joined on the shortest beginning allowed, so equal keys meet and the rest is a filter.
    begins = (F.substring("tidy", 1, 16) == F.substring("full", 1, 16)) & F.col("full").startswith(F.col("tidy"))
    completed = cut.join(known.select("full"), begins).groupBy("tidy").agg(F.count(F.lit(1)).alias("n"), F.min("full").alias("completed"))
    found = tidy.join(hashed, HASH, "left").join(completed.where("n = 1").drop("n"), "tidy", "left")
    whole = is_pseudonym(F.col("tidy"))
    kind = F.when(whole, "normalised").when(F.col("hashed").isNotNull(), "hashed").when(F.col("completed").isNotNull(), "completed")
    fixed = F.when(whole, F.col("tidy")).otherwise(F.coalesce("hashed", "completed"))
    return found.select(HASH, F.coalesce(kind, F.lit("unresolved")).alias("repair"), fixed.alias("fixed"))


def repair_pseudonyms(spark: SparkSession, root: str, schema: T.StructType, unresolved_root: str, ids: DataFrame, salt: str) -> DataFrame:
    """Repair the damaged pseudonyms of a stored table; one row per damaged row with its repair.

    Rows that can't be repaired move to ``unresolved_root``, one folder per run. They
    are stored there before they leave the table. A run that broke off in between is
    taken up under its name, which replaces what it had stored.
    """
    require_salt(salt)
    swap.recover(spark, root)
    fs = FileSystem(spark)
    marker = f"{root.rstrip('/')}.repair/open"
    table = spark.read.schema(schema).parquet(root)
    damaged = ~is_pseudonym(F.col(HASH))
    counts = table.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("n"), F.count_if(damaged).alias("hits")).where("hits > 0").collect()
    if not counts:
        if fs.exists(marker):
            fs.delete(marker)
        return spark.createDataFrame([], REPAIR_REPORT)
    if not fs.exists(marker):
        fs.replace_text(marker, uuid.uuid4().hex[:12])
    run = fs.read_text(marker)
    ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
    fixes = repairs(table.where(damaged).select(HASH).distinct(), ids, salt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [tuple(r[c] for c in PARTS) for r in counts]
        rows = table.where(in_days(days)).join(fixes, HASH, "left")
        # A null hash meets no repair in the join.
        rows = rows.withColumn("repair", F.when(damaged, F.coalesce("repair", F.lit("unresolved"))))
        lost = rows.where("repair = 'unresolved'")
        lost.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{unresolved_root}/repair={run}")
        report = f"{root.rstrip('/')}.repair/reports/{run}"
        rows.where("repair IS NOT NULL").select("record_id", "repair", F.col("fixed").alias(HASH)).write.mode("overwrite").parquet(report)
        gone = {tuple(r[c] for c in PARTS): r["n"] for r in lost.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("n")).collect()}
        expected = {day: r["n"] - gone.get(day, 0) for day, r in zip(days, counts)}
        kept = rows.where("repair IS NULL OR repair != 'unresolved'").withColumn(HASH, F.coalesce("fixed", HASH))
        swap.replace_days(spark, root, schema, kept, expected)
    finally:
        fixes.unpersist()
        ids.unpersist()
    fs.delete(marker)
    return spark.read.schema(REPAIR_REPORT).parquet(report)
