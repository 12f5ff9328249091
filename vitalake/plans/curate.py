"""Daily curation: landed lines of some arrival days into lake, quarantine,
warehouse and dead-letter sinks, each replaced day by day so a rerun changes
nothing and days outside the run are untouched."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions.hashing import require_salt
from vitalake.functions.numeric import percentage
from vitalake.operators import erasure as E
from vitalake.operators import readings as R
from vitalake.operators import reports as RP
from vitalake.operators import warehouse as W
from vitalake.plans import swap
from vitalake.sources.lake import in_parallel, replace_days
from vitalake.sources.tables import day_tuple, landed_lines, landed_text, spread

REPORT_COLUMNS = [
    "year",
    "month",
    "day",
    "total_records",
    "valid_records",
    "quarantined_records",
    "dead_letters",
    "valid_percentage",
]


@dataclass
class Sinks:
    """Where one curation run writes. All are Parquet partitioned by arrival day."""

    curated: str
    quarantine: str
    warehouse: str
    warehouse_rejects: str
    dead_letters: str

    @classmethod
    def under(cls, base: str) -> "Sinks":
        base = base.rstrip("/")
        return cls(
            curated=f"{base}/curated",
            quarantine=f"{base}/quarantine",
            warehouse=f"{base}/warehouse",
            warehouse_rejects=f"{base}/warehouse_rejects",
            dead_letters=f"{base}/dead_letters",
        )


def classify(lines: DataFrame, salt: str) -> DataFrame:
    """Every landed line with its kind, reading fields, pseudonym and validity."""
    return R.with_validation(R.pseudonymize(R.classify_lines(lines), salt))


@dataclass
class SinkFrames:
    curated: DataFrame
    quarantine: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    dead: DataFrame
    checked: DataFrame


def sink_frames(
    classified: DataFrame, clock: Column, requests: DataFrame | None = None, dedupe: bool = False
) -> SinkFrames:
    """The rows each sink receives from a classified frame.

    Curation is row by row, so the same frames serve a whole-day batch run and
    a streaming micro-batch alike. With ``dedupe`` the warehouse receives one
    row per record id of the load (repeated deliveries collapse); the lake
    keeps every reading.
    """
    is_reading = F.col("kind") == R.READING
    valid = classified.where(is_reading & F.col("is_valid"))
    if requests is not None:
        valid = E.mark_suppressed(valid, requests).where(~F.col("suppressed")).drop("suppressed")
    curated = R.curated_rows(valid, clock)
    quarantine = R.quarantine_rows(classified.where(is_reading & ~F.col("is_valid")), clock)
    checked = W.with_reject_reason(curated)
    accepted = checked.where(F.col("reject_reason").isNull()).select(*W.to_warehouse_columns(clock))
    if dedupe:
        accepted = W.latest_per_record(accepted)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    dead = classified.where(F.col("kind") == R.DEAD_LETTER).select(*schemas.DEAD_LETTER_COLUMNS)
    return SinkFrames(curated, quarantine, accepted, rejected, dead, checked)


def day_report(classified: DataFrame, days: list) -> DataFrame:
    """Per requested day: readings, valid, quarantined, dead letters (zeros for empty days)."""
    counts = RP.day_counts(classified)
    wanted = RP.days_frame(classified.sparkSession, days)
    return wanted.join(counts, ["year", "month", "day"], "left").select(
        "year",
        "month",
        "day",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("total_records", "valid_records", "quarantined_records", "dead_letters")
        ],
    ).withColumn("valid_percentage", percentage(F.col("valid_records"), F.col("total_records")))


def curate_frame(
    classified: DataFrame,
    sinks: Sinks,
    days: list,
    clock: Column,
    requests: DataFrame | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Write all sinks for ``days`` from an already classified frame; return counts per day."""
    spark = classified.sparkSession
    f = sink_frames(classified, clock, requests, dedupe)
    # An unfinished rewrite of an earlier erasure must not put its old rows over the new ones later.
    for root in (sinks.curated, sinks.quarantine, sinks.warehouse):
        swap.recover(spark, root)
    # One aggregate tells how many rows each sink gets for each day, so the writers need no extra pass.
    reject = F.col("reject_reason").isNotNull()
    per_day = f.checked.groupBy("year", "month", "day").agg(F.count("*").alias("all"), F.count_if(~reject).alias("accepted"), F.count_if(reject).alias("rejected"))
    checked = {tuple(r)[:3]: r for r in per_day.collect()}

    def counted(rows: DataFrame) -> dict[tuple, int]:
        return {tuple(r)[:3]: r[3] for r in rows.groupBy("year", "month", "day").count().collect()}

    def put(rows: DataFrame, root: str, schema: T.StructType, found: dict[tuple, int]) -> None:
        """Replace all days of the run in one step."""
        swap.replace_days(spark, root, schema, rows, {tuple(day): found.get(tuple(day), 0) for day in days})

    writes = [
        lambda: put(f.curated, sinks.curated, schemas.CURATED, {day: r["all"] for day, r in checked.items()}),
        # Deduplication drops rows, so they are counted afterwards.
        lambda: put(f.accepted, sinks.warehouse, schemas.WAREHOUSE, counted(f.accepted) if dedupe else {day: r["accepted"] for day, r in checked.items()}),
        lambda: put(f.quarantine, sinks.quarantine, schemas.QUARANTINE, counted(f.quarantine)),
        lambda: replace_days(f.rejected, sinks.warehouse_rejects, days, present={day for day, r in checked.items() if r["rejected"]}),
        lambda: replace_days(f.dead, sinks.dead_letters, days, partition_by=["error_type", "year", "month", "day"]),
    ]
    # The sinks are independent: their Spark jobs and folder commits run side by side.
    in_parallel(lambda write: write(), writes)
    return spark.createDataFrame(day_report(classified, days).collect(), report_schema())


def report_schema() -> str:
    return (
        "year string, month string, day string, total_records bigint, valid_records bigint, "
        "quarantined_records bigint, dead_letters bigint, valid_percentage double"
    )


def curate_days(
    spark: SparkSession,
    lines_path: str,
    sinks: Sinks,
    salt: str,
    clock: Column,
    days: list | None = None,
    requests: DataFrame | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Curate the landed lines of ``days`` (default: every day present).

    Reads only the requested days (partition filters reach the scan), parses
    each line once into a persisted classified frame, writes the four sinks and
    returns per-day counts. With ``requests``, readings of patients with an
    erasure request dated on or after their arrival day are left out of the
    curated and warehouse sinks, so a rerun does not restore erased data. With
    ``dedupe`` the warehouse load keeps one row per record id.
    """
    return curate_lines(landed_lines(spark, lines_path, days), sinks, salt, clock, days, requests, dedupe)


def curate_text_days(
    spark: SparkSession,
    landed_root: str,
    sinks: Sinks,
    salt: str,
    clock: Column,
    days: list | None = None,
    requests: DataFrame | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """As ``curate_days``, from JSON-lines text in day folders as the landing stream stores it.

    Dead letters name the text file they come from; line numbers and arrival times aren't known.
    """
    lines = landed_text(spark, landed_root, days)
    return curate_lines(lines, sinks, salt, clock, days, requests, dedupe)


def curate_lines(
    lines: DataFrame,
    sinks: Sinks,
    salt: str,
    clock: Column,
    days: list | None = None,
    requests: DataFrame | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Curate landed lines, all of the arrival days ``days``, from wherever they were read."""
    require_salt(salt)
    if days is None:
        days = [tuple(r) for r in lines.select("year", "month", "day").distinct().collect()]
    days = sorted({day_tuple(d) for d in days})
    classified = classify(spread(lines), salt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return curate_frame(classified, sinks, days, clock, requests, dedupe)
    finally:
        classified.unpersist()
