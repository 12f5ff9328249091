"""Patients seen, gained and lost between date ranges, from one small sketch per arrival day.

A theta sketch stands for a set of pseudonyms in at most 8 x 2^k bytes and supports
union and difference, so any pair of ranges is answered without the lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.timeparts import partition_date
from vitalake.operators.erasure import HASH
from vitalake.plans import swap
from vitalake.sources.lake import FileSystem

PARTS = swap.PARTS
SUMMARY = T.StructType([T.StructField("patients", T.BinaryType()), *(T.StructField(c, T.StringType()) for c in PARTS)])
# Base-2 logarithm of the hashes a sketch keeps: counts are off by about 0.6 % (one standard error), a day takes up to 256 KB.
SKETCH_SIZE = 15

Range = tuple[dt.date, dt.date]


def summarize_days(spark: SparkSession, rows: DataFrame, summaries: str, days: list[tuple] | None = None) -> None:
    """Store a summary for each arrival day of ``rows``, in place of the one it had; other days stay.

    ``days`` names the days that were curated again, so that one left without rows loses its summary.
    """
    swap.recover(spark, summaries)
    found = rows.groupBy(*PARTS).agg(F.theta_sketch_agg(HASH, SKETCH_SIZE).alias("patients")).persist()
    try:
        stored = {tuple(r): 1 for r in found.select(*PARTS).collect()}
        swap.replace_days(spark, summaries, SUMMARY, found, {**dict.fromkeys(days or [], 0), **stored})
    finally:
        found.unpersist()


def turnover(spark: SparkSession, summaries: str, pairs: list[tuple[Range, Range]]) -> DataFrame:
    """For each pair (range, earlier range), first and last day included: patients of the range, new and lost ones.

    One row per pair, numbered ``pair`` from 0; a range without rows counts as empty.
    """
    spans = [(i, now, *days) for i, pair in enumerate(pairs) for now, days in zip((True, False), pair)]
    wanted = spark.createDataFrame(spans, "pair int, now boolean, first date, last date").where("first <= last")
    dates = wanted.select("pair", "now", F.explode(F.sequence("first", "last")).alias("date"))
    kept = spark.read.schema(SUMMARY).parquet(summaries).select("patients", partition_date(*(F.col(c) for c in PARTS)).alias("date"))
    none = spark.createDataFrame([(None,)], HASH + " string").agg(F.theta_sketch_agg(HASH, SKETCH_SIZE)).scalar()
    side = lambda now: F.coalesce(F.theta_union_agg(F.when(F.col("now") == now, F.col("patients")), SKETCH_SIZE), none)
    sets = dates.join(kept, "date", "left").groupBy("pair").agg(side(True).alias("a"), side(False).alias("b"))
    size = F.theta_sketch_estimate
    return sets.select("pair", size("a").alias("patients"), size(F.theta_difference("a", "b")).alias("new_patients"), size(F.theta_difference("b", "a")).alias("lost_patients"))


def monthly_turnover(spark: SparkSession, summaries: str) -> DataFrame:
    """``turnover`` of every calendar month from the first stored day to the last, against the month before."""
    if not FileSystem(spark).exists(summaries):
        return spark.createDataFrame([], "year string, month string, patients bigint, new_patients bigint, lost_patients bigint")
    date = partition_date(*(F.col(c) for c in PARTS))
    first, last = spark.read.schema(SUMMARY).parquet(summaries).agg(F.min(date), F.max(date)).first()
    starts = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 2, last.year * 12 + last.month + 1)]
    months = [(start, after - dt.timedelta(days=1)) for start, after in zip(starts, starts[1:])]
    names = spark.createDataFrame([(i, f"{m[0].year:04d}", f"{m[0].month:02d}") for i, m in enumerate(months[1:])], "pair int, year string, month string")
    # The month before the first one holds no summary, so it counts as empty.
    return turnover(spark, summaries, list(zip(months[1:], months))).join(F.broadcast(names), "pair").select("year", "month", "patients", "new_patients", "lost_patients")
