"""Incremental curation: each micro-batch of landed lines goes through the same
row-by-row curation as the daily job and is added to the touched days of all
sinks. Each sink takes a batch once and as a whole, so the sinks end exactly as
one batch run over all days would leave them, also if a batch broke off half-way
and an erasure rewrote its days before the replay.

The stream notes, beside the warehouse, which days it has taken over from
earlier bulk loads; they are cleared only then."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake import schemas
from vitalake.functions.hashing import require_salt
from vitalake.functions.numeric import percentage
from vitalake.operators import reports as RP
from vitalake.plans import swap
from vitalake.plans.curate import Sinks, classify, sink_frames
from vitalake.sources.lake import FileSystem, drop_foreign_files, in_parallel, write_batch_files
from vitalake.sources.tables import spread
from vitalake.streaming.common import with_trigger

PARTS = ["year", "month", "day"]
COUNT_COLUMNS = ["total_records", "valid_records", "quarantined_records", "dead_letters"]


def curate_stream(
    lines: DataFrame,
    sinks: Sinks,
    counts_root: str,
    checkpoint: str,
    salt: str,
    clock: Column,
    requests: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start curating a stream of landed lines into the lake, quarantine and warehouse sinks."""
    require_salt(salt)

    notes = f"{sinks.warehouse.rstrip('/')}.stream"

    def curate_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs = FileSystem(spark)
        # Batch numbers start again with a new checkpoint, so the stream's own id goes with them.
        stream = json.loads(fs.read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]
        run_id = f"batch-{stream}-{batch_id:010d}"
        classified = classify(spread(batch), salt).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            swap.recover(spark, sinks.warehouse)
            f = sink_frames(classified, clock, requests)
            # The stream owns every day it touches: rows an earlier bulk load put there go.
            touched = [tuple(r) for r in batch.select(*PARTS).distinct().collect()]
            new_days = [d for d in touched if not fs.exists(f"{notes}/days/{'-'.join(d)}")]
            drop_foreign_files(spark, sinks.warehouse, new_days)
            for day in new_days:
                fs.write_text(f"{notes}/days/{'-'.join(day)}", "")
            writes = [
                lambda: swap.add_rows(spark, sinks.curated, schemas.CURATED, f.curated, run_id),
                lambda: swap.add_rows(spark, sinks.quarantine, schemas.QUARANTINE, f.quarantine, run_id),
                lambda: swap.add_rows(spark, sinks.warehouse, schemas.WAREHOUSE, f.accepted, run_id),
                lambda: write_batch_files(f.rejected, sinks.warehouse_rejects, batch_id, PARTS),
                lambda: write_batch_files(f.dead, sinks.dead_letters, batch_id, ["error_type", *PARTS]),
                lambda: RP.day_counts(classified).write.mode("overwrite").parquet(f"{counts_root}/batch_id={batch_id}"),
            ]
            # Independent sinks: their jobs and file moves run side by side.
            in_parallel(lambda write: write(), writes)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(curate_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def stream_day_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Per arrival day over all completed batches, with the valid percentage."""
    if not FileSystem(spark).exists(counts_root):
        return spark.createDataFrame(
            [],
            "year string, month string, day string, total_records bigint, valid_records bigint, "
            "quarantined_records bigint, dead_letters bigint, valid_percentage double",
        )
    summed = spark.read.parquet(counts_root).groupBy(*PARTS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return summed.withColumn("valid_percentage", percentage(F.col("valid_records"), F.col("total_records")))
