"""Streaming request ledger: keep the latest state of every request from the change feed.

The fold is a streaming aggregation keyed by request id, so Spark keeps the
per-request state in its state store and checkpoints it. Repeated deliveries
need no state of their own: of equal seqs the fold keeps the first received. No
watermark is used, so a late event is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators import feed as FD
from vitalake.streaming.common import latest_per_key, with_trigger, write_changelog


def request_state_stream(feed: DataFrame, changelog_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start folding a stream of feed rows (seq, received_at, payload) into request state."""
    events = FD.decode_events(feed, first_only=False)
    state = FD.request_state(events)
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_changelog(df, changelog_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def current_state(spark: SparkSession, changelog_root: str) -> DataFrame:
    """The latest state of every request seen by the stream."""
    latest = latest_per_key(spark, changelog_root, ["request_id"])
    if latest is None:
        return spark.createDataFrame([], "request_id string").select("request_id")
    return latest.select(*FD.STATE_COLUMNS)
