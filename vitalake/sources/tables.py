"""Readers with explicit schemas, so nothing is inferred and partition text stays text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas

Day = tuple[str, str, str]

# Tasks per core that list the folders of a table with very many of them.
LISTINGS_PER_CORE = 4


def day_tuple(day) -> Day:
    """Normalise a date, 'YYYY-MM-DD' text or (y, m, d) tuple to zero-padded text parts."""
    if isinstance(day, tuple):
        y, m, d = day
        return f"{int(y):04d}", f"{int(m):02d}", f"{int(d):02d}"
    text = day.isoformat() if hasattr(day, "isoformat") else str(day)
    y, m, d = text[:10].split("-")
    return y, m, d


def days_predicate(days: Iterable, year: str = "year", month: str = "month", day: str = "day") -> Column:
    """OR of equalities on the partition columns; Spark pushes it to the scan."""
    terms = [
        (F.col(year) == y) & (F.col(month) == m) & (F.col(day) == d) for y, m, d in map(day_tuple, days)
    ]
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, terms)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, whole or partitioned, with an optional fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_many_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table of very many small partitions, such as one for each request.

    Spark lists partitions in tasks of their own, up to 10,000 of them, and starting such a task
    takes longer than listing a folder. Here each task lists many.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return read_parquet(spark, path, schema)
    finally:
        spark.conf.set(setting, before)


def landed_lines(spark: SparkSession, path: str, days: Iterable | None = None) -> DataFrame:
    """Landed reading lines, optionally only of the given arrival days.

    A day with nothing landed contributes no rows and raises no error.
    """
    df = read_parquet(spark, path, schemas.LANDED_LINE)
    if days is not None:
        df = df.where(days_predicate(list(days)))
    return df


def landed_text(spark: SparkSession, root: str, days: Iterable | None = None) -> DataFrame:
    """Landed JSON-lines text in day folders, with the columns of ``landed_lines``.

    Only a line feed ends a line. The day comes from the folder and stays
    zero-padded text; line number and arrival time aren't stored and are null.
    """
    schema = "value string, year string, month string, day string"
    text = spark.read.schema(schema).option("lineSep", "\n").text(root)
    if days is not None:
        text = text.where(days_predicate(list(days)))
    known = {"delivery_file": F.col("_metadata.file_name"), "line": F.col("value"), **{c: F.col(c) for c in ("year", "month", "day")}}
    return text.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LANDED_LINE.fields])


def curated_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.CURATED).select(*schemas.CURATED_COLUMNS)


def warehouse_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.WAREHOUSE).select(*schemas.WAREHOUSE_COLUMNS)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.QUARANTINE).select(*schemas.QUARANTINE_COLUMNS)


def feed_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.FEED)


def submissions_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.SUBMISSION)


def etl_runs_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.ETL_RUN)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy work (JSON parsing) at least one partition per core.

    A large lake yields far more splits than cores, and nothing changes; a
    small input that Parquet cannot split (few row groups) is spread evenly
    with a round-robin repartition so every core parses.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
