"""Streaming alarms over erasure outcomes.

Outcomes (request_id, status, finished_at, duration_seconds) arrive as each
erasure finishes. A watermark on finished_at lets Spark close a five-minute
window once no outcome can still fall into it; append mode then emits each
firing window exactly once. ``lateness`` is how long a late outcome is waited
for: raise it rather than drop outcomes of a slow pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators import monitoring as MON
from vitalake.streaming.common import with_trigger


def _emit(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def failure_alarm_stream(
    outcomes: DataFrame, alarms_root: str, checkpoint: str, lateness: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Start emitting windows with at least one failed erasure, each once, when final."""
    alarms = MON.failure_alarm(outcomes.withWatermark("finished_at", lateness))
    writer = (
        alarms.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _emit(df, alarms_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def duration_alarm_stream(
    outcomes: DataFrame, alarms_root: str, checkpoint: str, lateness: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Start emitting windows whose mean erasure duration is above 120 s, each once, when final."""
    alarms = MON.duration_alarm(outcomes.withWatermark("finished_at", lateness))
    writer = (
        alarms.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _emit(df, alarms_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def emitted_alarms(spark: SparkSession, alarms_root: str) -> DataFrame:
    return spark.read.parquet(alarms_root).drop("batch_id")
