"""Release of quarantined readings after the heart-rate limits were corrected."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import readings as R
from vitalake.operators import warehouse as W
from vitalake.operators.erasure import in_days
from vitalake.plans import swap
from vitalake.plans.curate import Sinks
from vitalake.sources.lake import FileSystem, write_batch_files

PARTS = swap.PARTS


def release_quarantine(spark: SparkSession, sinks: Sinks, clock: Column, minimum: float, maximum: float) -> DataFrame:
    """Move quarantined readings within the new limits (both included) to lake and warehouse; the released rows.

    The released readings are stored first and then added under file names of this
    release, so a run that broke off is finished by the next one, which replaces its
    files. The warehouse takes those that fit its rules. They leave the quarantine
    last. Finish a broken run before other jobs write to these stores.
    """
    for root in (sinks.curated, sinks.warehouse, sinks.quarantine):
        swap.recover(spark, root)
    fs = FileSystem(spark)
    base = f"{sinks.quarantine.rstrip('/')}.release"
    held = spark.read.schema(schemas.QUARANTINE).parquet(sinks.quarantine)
    passes = F.coalesce(F.col("heart_rate").between(minimum, maximum), F.lit(False))
    if not fs.exists(f"{base}/open"):
        name = f"release-{uuid.uuid4().hex[:12]}"
        held.where(passes).write.mode("overwrite").parquet(f"{base}/{name}")
        fs.replace_text(f"{base}/open", name)
    name = fs.read_text(f"{base}/open")
    released = R.curated_rows(spark.read.schema(schemas.QUARANTINE).parquet(f"{base}/{name}"), clock)
    write_batch_files(released, sinks.curated, name, PARTS)
    write_batch_files(W.conform(released, clock), sinks.warehouse, name, PARTS)
    counts = held.groupBy(*PARTS).agg(F.count_if(~passes).alias("left"), F.count_if(passes).alias("gone")).where("gone > 0").collect()
    expected = {tuple(r[c] for c in PARTS): r["left"] for r in counts}
    swap.replace_days(spark, sinks.quarantine, schemas.QUARANTINE, held.where(in_days(list(expected)) & ~passes), expected)
    fs.delete(f"{base}/open")
    for root in (sinks.curated, sinks.warehouse):
        spark.catalog.refreshByPath(root)
    return released
