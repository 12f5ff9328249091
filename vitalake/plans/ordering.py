"""A table stored so that searches by either of two columns read few of its files.

Rows are cut into slices of equal size by the first column, and each slice into
blocks by the second. With k slices of k blocks, a search by either column reads
about one block in k. Each block is a file, whose statistics let readers skip it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.sources.lake import FileSystem

TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def store_in_blocks(df: DataFrame, path: str, first: str = "timestamp", second: str = "patient_id_hash", tie: str = "record_id", file_rows: int = 4_000_000) -> DataFrame:
    """Store ``df`` in blocks by ``first`` and ``second``; the stored rows with their ``block``.

    A value that many rows share is split over blocks in the order of ``first`` and
    ``tie``. There are at least 16 slices, more once a block would pass ``file_rows``
    rows. No block holds more than its equal share, rounded up. Nulls come first.
    """
    spark, scratch = df.sparkSession, f"{path.rstrip('/')}.ordering"
    total = df.count()
    slices = max(16, math.ceil(math.sqrt(total / file_rows)))
    block_rows = max(1, math.ceil(total / slices**2))
    # A few values reach the driver, as text: those of the first column between slices.
    between = F.percentile_approx(first, [i / slices for i in range(1, slices)], 100 * slices)
    marks = df.select(between.cast("array<string>")).first()[0] or []
    bounds = F.array(*map(F.lit, marks)).cast(f"array<{df.schema[first].dataType.simpleString()}>")
    below = F.size(F.filter(bounds, lambda mark: mark <= F.col(first)))
    sliced = df.withColumn("_slice", F.when(F.col(first).isNull(), 0).otherwise(below))
    order = ["_slice", second, first, tie]
    write = spark.conf.get(TIMESTAMP_TYPE)
    # Spark's default type for stored timestamps has no statistics to skip by.
    spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")
    try:
        sliced.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(scratch)
        ordered = spark.read.parquet(scratch).withColumn("_part", F.shiftright("_at", 33))
        # A row's place in its slice: rows of the slice in earlier parts, then its place within the part.
        parts = ordered.groupBy("_slice", "_part").agg(F.count("*").alias("n"), F.min("_at").alias("_from"))
        earlier = Window.partitionBy("_slice").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        cuts = parts.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        blocks = cuts.groupBy("_slice").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
        starts = blocks.withColumn("_start", F.coalesce(F.sum("blocks").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        # One row for each slice and part of the sorted table: as many as tasks and slices together.
        places = cuts.join(starts, "_slice").select("_slice", "_part", "_from", "_before", "_start")
        place = F.col("_start") + F.floor((F.col("_at") - F.col("_from") + F.col("_before")) / block_rows)
        dealt = ordered.join(F.broadcast(places), ["_slice", "_part"]).select(*df.columns, place.cast("bigint").alias("block"))
        count = dealt.agg(F.max("block")).first()[0]
        dealt.repartitionById((count or 0) + 1, F.col("block").cast("int")).sortWithinPartitions(second, first).write.parquet(path)
    finally:
        spark.conf.set(TIMESTAMP_TYPE, write)
    FileSystem(spark).delete(scratch)
    return spark.read.parquet(path)


def block_ranges(stored: DataFrame, first: str = "timestamp", second: str = "patient_id_hash") -> DataFrame:
    """Rows of each block and the range of both columns, as a reader's file statistics have them."""
    return stored.groupBy("block").agg(
        F.count("*").alias("rows"),
        F.min(first).alias(f"first_{first}"),
        F.max(first).alias(f"last_{first}"),
        F.min(second).alias("first_hash"),
        F.max(second).alias("last_hash"),
    )
