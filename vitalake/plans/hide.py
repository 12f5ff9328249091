"""Erasure that takes effect at once: patients are hidden from readers first and removed from storage later.

Registering a request writes one ledger row, however long the patient's history is.
Readers leave out every patient with an open request. A deferred run
(``erase.erase_open_requests``) rewrites the affected days and completes the requests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators import erasure as E
from vitalake.operators import feed as FD
from vitalake.plans import erase
from vitalake.sources.lake import FileSystem


def hide(spark: SparkSession, stores: erase.Stores, requests: DataFrame) -> None:
    """Register requests (request_id, patient_id_hash, requested_at); known request ids are left out."""
    new = requests.select("request_id", E.HASH, "requested_at", F.lit(FD.APPROVED).alias("status"), F.current_timestamp().alias("updated_at"))
    if FileSystem(spark).exists(stores.ledger):
        new = new.join(erase.ledger_state(spark, stores.ledger).select("request_id"), "request_id", "left_anti")
    erase.append_ledger(spark, stores.ledger, new, FD.APPROVED, f"hidden-{uuid.uuid4().hex[:12]}")


def readable(spark: SparkSession, stores: erase.Stores, name: str) -> DataFrame:
    """The rows of the store ``name`` (curated, warehouse or quarantine) that may be read: all but those of hidden patients."""
    schema = {"curated": schemas.CURATED, "warehouse": schemas.WAREHOUSE, "quarantine": schemas.QUARANTINE}[name]
    rows = spark.read.schema(schema).parquet(getattr(stores, name))
    if not FileSystem(spark).exists(stores.ledger):
        return rows
    hidden = erase.ledger_state(spark, stores.ledger).where(F.col("status").isin(*erase.OPEN))
    return rows.join(E.bounded_broadcast(E.requested_hashes(hidden)), E.HASH, "left_anti").select(*schema.fieldNames())
