"""Streaming landing: store reading lines as JSON-lines text by arrival day.

Lines that are exactly one JSON object are landed byte for byte, one record
per line; other non-blank lines go to dead letters by error type and day;
blank lines are only counted. Per-batch counts are kept so the final tally
counts each input line once, across stops and restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators import readings as R
from vitalake.sources.lake import FileSystem, in_parallel, write_batch_files
from vitalake.sources.tables import spread
from vitalake.streaming.common import with_trigger

PARTS = ["year", "month", "day"]


def land_stream(
    lines: DataFrame,
    landed_root: str,
    dead_root: str,
    counts_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start landing a stream of (line, year, month, day, ...) rows."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify_lines(spread(batch)).select("line", "kind", "error_type", *PARTS)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = classified.groupBy(*PARTS).agg(
                F.count_if(F.col("kind") == R.READING).alias("landed_lines"),
                F.count_if(F.col("kind") == R.DEAD_LETTER).alias("dead_letter_lines"),
                F.count_if(F.col("kind") == R.BLANK).alias("blank_lines"),
            )
            writes = [
                lambda: write_batch_files(
                    classified.where(F.col("kind") == R.READING).select("line", *PARTS), landed_root, batch_id, PARTS, "text"
                ),
                lambda: write_batch_files(
                    classified.where(F.col("kind") == R.DEAD_LETTER).select("line", "error_type", *PARTS),
                    dead_root,
                    batch_id,
                    ["error_type", *PARTS],
                    "text",
                ),
                lambda: counts.write.mode("overwrite").parquet(f"{counts_root}/batch_id={batch_id}"),
            ]
            in_parallel(lambda write: write(), writes)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def landed_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Per arrival day: landed, dead-letter and blank lines over all completed batches."""
    if not FileSystem(spark).exists(counts_root):
        return spark.createDataFrame(
            [], "year string, month string, day string, landed_lines bigint, dead_letter_lines bigint, blank_lines bigint"
        )
    return (
        spark.read.parquet(counts_root)
        .groupBy(*PARTS)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("landed_lines", "dead_letter_lines", "blank_lines")])
    )
