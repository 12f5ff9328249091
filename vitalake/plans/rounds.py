"""Curation and erasure in turn over the same stores, as in daily operation.

A round adds newly landed lines to the day partitions they arrived on and then erases
the patients who asked for it. A day can be curated in several rounds: the rows that
earlier rounds left there stay. Rows that were stored before the first round on a day,
by a bulk load, are replaced by it.

Every store notes a round in the same step that puts its rows in place, so a round that
broke off adds nothing twice when it is run again, also if rows were erased meanwhile.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.functions.hashing import require_salt
from vitalake.operators.erasure import in_days
from vitalake.plans import swap
from vitalake.plans.curate import Sinks, classify, sink_frames
from vitalake.plans.erase import Stores, run_erasure
from vitalake.sources.lake import FileSystem, in_parallel, write_batch_files
from vitalake.sources.tables import spread

PARTS = swap.PARTS


def _rows_per_day(rows: DataFrame) -> dict[tuple, int]:
    """One number for each day reaches the driver."""
    return {tuple(r[c] for c in PARTS): r["n"] for r in rows.groupBy(*PARTS).agg(F.count("*").alias("n")).collect()}


def _add(spark: SparkSession, root: str, schema, rows: DataFrame, days: list[tuple], kept: list[tuple], name: str) -> None:
    """Put ``rows`` into the day partitions ``days``; of the rows stored there, those of the days ``kept`` stay."""
    swap.recover(spark, root)
    if swap.is_done(spark, root, name):
        return
    rows = rows.select(*schema.fieldNames())
    expected = _rows_per_day(rows)
    if kept and FileSystem(spark).exists(root):
        stored = spark.read.schema(schema).parquet(root).where(in_days(kept)).select(*schema.fieldNames())
        for day, n in _rows_per_day(stored).items():
            expected[day] = expected.get(day, 0) + n
        rows = rows.unionByName(stored)
    swap.replace_days(spark, root, schema, rows, {day: expected.get(day, 0) for day in days}, run_id=name)


def add_lines(spark: SparkSession, name: str, lines: DataFrame, sinks: Sinks, salt: str, clock: Column) -> None:
    """Curate ``lines`` into the days they arrived on; ``name`` marks the round and makes a repetition harmless."""
    require_salt(salt)
    fs, notes = FileSystem(spark), f"{sinks.curated.rstrip('/')}.rounds"
    classified = classify(spread(lines), salt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = sorted(tuple(r) for r in classified.select(*PARTS).distinct().collect())
        fs.replace_text(f"{notes}/{name}.json", json.dumps(days))
        others = [path for path in fs.glob(f"{notes}/*.json") if not path.endswith(f"/{name}.json")]
        known = {tuple(day) for path in others for day in json.loads(fs.read_text(path))}
        kept = [day for day in days if day in known]
        f = sink_frames(classified, clock)
        stores = [(sinks.curated, schemas.CURATED, f.curated), (sinks.quarantine, schemas.QUARANTINE, f.quarantine), (sinks.warehouse, schemas.WAREHOUSE, f.accepted)]
        writes = [lambda root=root, schema=schema, rows=rows: _add(spark, root, schema, rows, days, kept, name) for root, schema, rows in stores]
        writes += [
            lambda: write_batch_files(f.rejected, sinks.warehouse_rejects, name, PARTS),
            lambda: write_batch_files(f.dead, sinks.dead_letters, name, ["error_type", *PARTS]),
        ]
        in_parallel(lambda write: write(), writes)
    finally:
        classified.unpersist()


def run_round(spark: SparkSession, name: str, lines: DataFrame, requests: DataFrame, sinks: Sinks, stores: Stores, salt: str, clock: Column) -> None:
    """Curate the round's new lines, then erase its requests from the same stores.

    Rounds run one after another. One that broke off is finished by running it again under
    its name, before the next; one that is complete does nothing.
    """
    fs, done = FileSystem(spark), f"{sinks.curated.rstrip('/')}.rounds/{name}.done"
    if fs.exists(done):
        return
    add_lines(spark, name, lines, sinks, salt, clock)
    run_erasure(spark, requests, stores, batch=name)
    fs.write_text(done, "")
