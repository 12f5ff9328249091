"""Live hourly validation counts from the landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators import readings as R
from vitalake.streaming.common import latest_per_key, with_trigger, write_changelog


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Readings, valid and quarantined per one-hour window of arrival (batch or stream)."""
    valid = R.with_validation(R.readings(lines))
    return valid.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("quarantined_records"),
    ).select(F.col("w.start").alias("window_start"), "readings", "valid_records", "quarantined_records")


def hourly_counts_stream(lines: DataFrame, changelog_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping hourly counts current; windows are updated as their lines arrive."""
    writer = (
        hourly_counts(lines)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_changelog(df, changelog_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def current_hourly_counts(spark: SparkSession, changelog_root: str) -> DataFrame:
    latest = latest_per_key(spark, changelog_root, ["window_start"])
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, readings bigint, valid_records bigint, quarantined_records bigint")
    return latest.select("window_start", "readings", "valid_records", "quarantined_records")
