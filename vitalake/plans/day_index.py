"""An index from pseudonym to lake days, so that an erasure finds a patient's days without scanning the lake.

The index holds a row for each pseudonym and day, partitioned by day like the lake and
sorted by pseudonym. Curation and erasure replace only the entries of days they change.
Each changes the lake first, so running an interrupted step again brings both into agreement.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.operators import erasure as E
from vitalake.plans import swap
from vitalake.sources.lake import FileSystem

PARTS = swap.PARTS
INDEX = T.StructType([T.StructField(E.HASH, T.StringType()), T.StructField("rows", T.LongType()), *(T.StructField(c, T.StringType()) for c in PARTS)])


def read_index(spark: SparkSession, index_root: str) -> DataFrame:
    """``patient_id_hash``, ``year``, ``month``, ``day`` and ``rows``."""
    return spark.read.schema(INDEX).parquet(index_root).select(E.HASH, *PARTS, "rows")


def refresh(spark: SparkSession, lake_root: str, index_root: str, days: list[tuple] | None = None) -> None:
    """Bring the index up to date for the lake days that were written, or build all of it."""
    for root in (lake_root, index_root):
        swap.recover(spark, root)
    lake = spark.read.schema(schemas.CURATED).parquet(lake_root).select(E.HASH, *PARTS)
    if days is None:
        days = [tuple(r) for r in lake.select(*PARTS).distinct().collect()]
        if FileSystem(spark).exists(index_root):  # days that the lake no longer has
            days += [tuple(r) for r in read_index(spark, index_root).select(*PARTS).distinct().collect()]
    entries = lake.where(E.in_days(days) & F.col(E.HASH).isNotNull()).groupBy(E.HASH, *PARTS).agg(F.count("*").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {tuple(r[c] for c in PARTS): r["n"] for r in entries.groupBy(*PARTS).agg(F.count("*").alias("n")).collect()}
        swap.replace_days(spark, index_root, INDEX, entries, {day: found.get(day, 0) for day in days})
    finally:
        entries.unpersist()


def days_of(spark: SparkSession, index_root: str, hashes: DataFrame | E.RequestedKeys) -> list[tuple]:
    """The lake days that hold any of the pseudonyms, from the index alone."""
    return [tuple(r) for r in E.select_requested(read_index(spark, index_root), hashes).select(*PARTS).distinct().collect()]


def erase(spark: SparkSession, lake_root: str, index_root: str, hashes: DataFrame) -> list[dict]:
    """Remove pseudonyms from lake and index, reading only the days the index names; the rewritten lake days."""
    swap.recover(spark, index_root)
    keys = E.RequestedKeys(hashes)
    days = days_of(spark, index_root, keys)
    rewritten = swap.rewrite_without(spark, lake_root, schemas.CURATED, keys, affected=days)
    swap.rewrite_without(spark, index_root, INDEX, keys, affected=days)
    return rewritten
