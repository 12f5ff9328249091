"""Copies of everything held on a person, for those who ask for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.sources.tables import read_many_folders

HASH = "patient_id_hash"
READING_TYPES = {f.name: f.dataType for f in schemas.CURATED.fields} | {"heart_rate": "double"}
COLUMNS = [c for c in schemas.CURATED_COLUMNS if c not in (HASH, "processed_at")]


def export_readings(stores: dict[str, DataFrame], requests: DataFrame, root: str) -> DataFrame:
    """Write each request's readings to a folder of its own under ``root``, and return them all.

    stores: tables by name, with pseudonym and reading columns.
    requests: ``request_id`` and ``patient_id_hash``.

    A reading belongs to a request if the pseudonyms are equal; a null one equals
    none. It comes once for every time a store holds it. Requests without
    readings get no folder. The folder is named after the request, and its files
    hold nobody else's readings and no pseudonym.
    """
    held = None
    for name, table in stores.items():
        rows = table.select(HASH, F.lit(name).alias("store"), *[F.col(c).cast(READING_TYPES[c]) for c in COLUMNS])
        held = rows if held is None else held.unionByName(rows)
    found = held.join(requests.select("request_id", HASH), HASH).select("request_id", "store", *COLUMNS)
    # All rows of a request go to one task, unless they are too many for it.
    dealt = found.withColumn("request", F.col("request_id")).hint("rebalance", "request")
    dealt.write.mode("errorifexists").partitionBy("request").parquet(root)
    return read_many_folders(found.sparkSession, root, found.schema).select(*found.columns)
