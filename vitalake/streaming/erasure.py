"""Streaming erasure: consume the request change feed and erase each actionable request.

Each micro-batch runs the batch erasure job on the requests that became
actionable in it and on those that failed before. Other requests of earlier
batches are skipped, so a repeated insert of a request does nothing, and a
replayed batch reuses the counts it recorded before its rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators import erasure as E
from vitalake.operators import feed as FD
from vitalake.plans import erase as ER
from vitalake.sources.lake import FileSystem
from vitalake.streaming.common import with_trigger


def erasure_stream(
    feed: DataFrame,
    stores: ER.Stores,
    checkpoint: str,
    on_update: bool = False,
    environment: str = "test",
    trigger: dict | None = None,
    attempts: int | None = None,
) -> StreamingQuery:
    """Start erasing requests from a stream of feed rows (seq, received_at, payload).

    A failed request is tried again with each batch that follows, until it has failed ``attempts`` times
    (default: no limit).
    """
    seen_root = f"{stores.results}/_seen"

    def erase_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"stream-{batch_id:010d}"
        new = batch
        if FileSystem(spark).exists(seen_root):
            seen = spark.read.schema("seq bigint, batch string").parquet(seen_root).where(F.col("batch") != tag)
            new = batch.join(seen.select("seq"), "seq", "left_anti")
        reqs = FD.actionable_requests(FD.decode_events(new), on_update=on_update)
        if FileSystem(spark).exists(stores.results):
            done = (
                spark.read.schema(ER.RESULT_SCHEMA + ", batch string")
                .parquet(stores.results)
                .where(F.col("batch") != tag)
                .select("request_id")
            )
            reqs = reqs.join(done, "request_id", "left_anti").select("request_id", ER.HASH, "requested_at")
            # A batch that broke off left its requests in processing.
            again = ER.open_requests(spark, stores, attempts, (FD.FAILED, FD.PROCESSING)).join(reqs, "request_id", "left_anti")
            reqs = reqs.unionByName(again.select(*reqs.columns))
        ER.run_erasure(spark, reqs, stores, batch=tag, environment=environment)
        batch.select("seq").distinct().write.mode("overwrite").parquet(f"{seen_root}/batch={tag}")

    writer = feed.writeStream.foreachBatch(erase_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def stream_results(spark: SparkSession, stores: ER.Stores) -> DataFrame:
    """One result row per request handled by the stream.

    Requests for one patient can come in different batches. As in a batch run, the earliest
    made of them gets the counts, whichever came first.
    """
    stored = spark.read.schema(ER.RESULT_SCHEMA + ", batch string").parquet(stores.results)
    last = stored.groupBy("request_id").agg(F.max_by("duration_seconds", "batch").alias("duration_seconds"))
    asked = ER.ledger_state(spark, stores.ledger).select("request_id", ER.HASH, "requested_at", "status").join(last, "request_id")
    counts = ["partitions_affected", "curated_rows_deleted", "warehouse_rows_deleted"]
    found = stored.join(asked.select("request_id", ER.HASH), "request_id").groupBy(ER.HASH)
    per_patient = found.agg(F.max(counts[0]).alias(counts[0]), *[F.sum(c).alias(c) for c in counts[1:]])
    credited = E.credit(asked, per_patient, counts)
    return asked.join(credited, "request_id").select("request_id", "status", *counts, "duration_seconds")
