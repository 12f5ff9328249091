"""Episodes: runs of low values that follow each other in a patient's readings.

Runs are first found within each patient and day. Only a day's first and last run
can go on in another day, so at most two rows for each patient and day meet in the
second step, however many readings one patient has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.erasure import HASH


def low_episodes(readings: DataFrame, column: str = "oxygen_saturation", limit: float = 95.0, least: int = 2) -> DataFrame:
    """Longest runs of at least ``least`` levels below ``limit``, with their start, end, length and minimum.

    A patient's level at a time is the lowest value stored for it, so rows stored
    twice count once. Rows without pseudonym, time or value are left out.
    """
    day = F.to_date("timestamp").alias("day")
    known = readings.select(HASH, "timestamp", F.col(column).cast("double").alias("value"), day).dropna()
    # One shuffle serves the levels, the order within a day and its runs.
    levels = known.repartition(HASH, "day").groupBy(HASH, "day", "timestamp").agg(F.min("value").alias("value"))
    in_day = Window.partitionBy(HASH, "day").orderBy("timestamp")
    low = F.col("value") < limit
    marked = levels.select("*", low.alias("low"), (~low.eqNullSafe(F.lag(low).over(in_day))).cast("int").alias("turn"), F.lead("timestamp").over(in_day).isNull().alias("last"))
    runs = (
        marked.withColumn("run", F.sum("turn").over(in_day))
        .groupBy(HASH, "day", "run", "low")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("levels"),
            F.min("value").alias("lowest"),
            F.max("last").alias("last"),
        )
    )
    at_edge = (F.col("run") == 1) | F.col("last")
    over_days = Window.partitionBy(HASH).orderBy("started_at")
    # Two runs of one day are never neighbours of the same kind: the day holds another level between them.
    goes_on = F.lag("low").over(over_days) & (F.lag("day").over(over_days) != F.col("day"))
    joined = (
        runs.where(at_edge)
        .withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("episode", F.sum("fresh").over(over_days))
        .where("low")
        .groupBy(HASH, "episode")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("levels").alias("levels"), F.min("lowest").alias("lowest"))
    )
    parts = [df.select(HASH, "started_at", "ended_at", "levels", F.col("lowest").alias(f"lowest_{column.split('_')[-1]}")) for df in (runs.where(F.col("low") & ~at_edge), joined)]
    return reduce(DataFrame.unionByName, parts).where(F.col("levels") >= least)
