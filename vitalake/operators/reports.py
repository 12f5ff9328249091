"""Counts and summaries over readings, the lake and the landed lines.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
patient or day that holds a large share of the rows is combined per task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.numeric import percentage
from vitalake.functions.text import has_visible_char
from vitalake.functions.timeparts import date_parts, partition_date, utc_date
from vitalake.operators.readings import DEAD_LETTER, READING


def _validation_counts():
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("quarantined_records"),
    ]


def _with_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn("valid_percentage", percentage(F.col("valid_records"), F.col("total_records")))


def validation_summary(validated: DataFrame) -> DataFrame:
    """One row: total, valid and quarantined readings and the valid percentage."""
    return _with_percentage(validated.agg(*_validation_counts()))


def validation_by(validated: DataFrame, *keys: str) -> DataFrame:
    """Validation counts per key (null keys form their own group)."""
    return _with_percentage(validated.groupBy(*keys).agg(*_validation_counts()))


def quarantine_reason_counts(validated: DataFrame) -> DataFrame:
    """Quarantined readings per arrival day and reason."""
    return (
        validated.where(~F.col("is_valid"))
        .groupBy("year", "month", "day", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("quarantined_records"))
    )


def day_counts(classified_validated: DataFrame) -> DataFrame:
    """Per arrival day: readings, valid, quarantined and dead letters (blank lines count nowhere)."""
    kind = F.col("kind")
    return classified_validated.groupBy("year", "month", "day").agg(
        F.count_if(kind == READING).alias("total_records"),
        F.count_if((kind == READING) & F.col("is_valid")).alias("valid_records"),
        F.count_if((kind == READING) & ~F.col("is_valid")).alias("quarantined_records"),
        F.count_if(kind == DEAD_LETTER).alias("dead_letters"),
    )


def calendar_days(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day of [start, end] with zero-padded year, month, day."""
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d"))
        .select(*date_parts(F.col("d")))
    )


def days_frame(spark: SparkSession, days) -> DataFrame:
    """A small frame of the given days as zero-padded text parts."""
    from vitalake.sources.tables import day_tuple

    rows = sorted({day_tuple(d) for d in days})
    return spark.createDataFrame(rows, "year string, month string, day string")


def non_blank_line_counts(lines: DataFrame, start, end) -> DataFrame:
    """Non-blank landed lines per calendar day of [start, end], days without lines at 0."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    in_range = partition_date(F.col("year"), F.col("month"), F.col("day")).between(F.lit(s), F.lit(e))
    counts = (
        lines.where(in_range)
        .groupBy("year", "month", "day")
        .agg(F.count_if(has_visible_char(F.col("line"))).alias("non_blank_lines"))
    )
    return (
        calendar_days(lines.sparkSession, s, e)
        .join(counts, ["year", "month", "day"], "left")
        .select("year", "month", "day", F.coalesce("non_blank_lines", F.lit(0)).cast("bigint").alias("non_blank_lines"))
    )


def late_arrival_histogram(readings: DataFrame) -> DataFrame:
    """Readings filed under an arrival date later than their UTC event date, by days late."""
    days_late = F.datediff(partition_date(F.col("year"), F.col("month"), F.col("day")), utc_date(F.col("timestamp")))
    return (
        readings.where(F.col("timestamp").isNotNull())
        .select("year", "month", "day", days_late.alias("days_late"))
        .where(F.col("days_late") >= 1)
        .groupBy("year", "month", "day", "days_late")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Record ids seen in more than one reading; identical when every line text matches."""
    return (
        readings.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("line") == F.max("line")).alias("identical"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("copies") > 1)
    )


def daily_distinct_patients(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct pseudonyms per arrival day (HyperLogLog++)."""
    return (
        valid.where(F.col("patient_id_hash").isNotNull())
        .groupBy("year", "month", "day")
        .agg(F.approx_count_distinct("patient_id_hash", rsd=relative_error).alias("patients"))
    )


def heart_rate_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of heart rate per source, exact counts."""
    return valid.groupBy("source").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("heart_rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("heart_rate", 0.95, accuracy).alias("p95"),
    )


def patient_day_vitals(curated: DataFrame) -> DataFrame:
    """Per pseudonym and UTC event date: count and heart-rate / blood-pressure summaries."""
    return (
        curated.where(F.col("patient_id_hash").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("patient_id_hash", utc_date(F.col("timestamp")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("heart_rate").alias("mean_heart_rate"),
            F.min("heart_rate").alias("min_heart_rate"),
            F.max("heart_rate").alias("max_heart_rate"),
            F.avg("blood_pressure_systolic").alias("mean_systolic"),
            F.avg("blood_pressure_diastolic").alias("mean_diastolic"),
        )
    )


def subject_manifest(curated: DataFrame) -> DataFrame:
    """Per pseudonym: first and last arrival date, partitions and rows."""
    d = partition_date(F.col("year"), F.col("month"), F.col("day"))
    return (
        curated.where(F.col("patient_id_hash").isNotNull())
        .select("patient_id_hash", d.alias("d"))
        .groupBy("patient_id_hash")
        .agg(
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            F.count_distinct("d").alias("partition_count"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def manifest_totals(curated: DataFrame) -> DataFrame:
    """Overall lake totals: patients, rows, partitions and date span."""
    d = partition_date(F.col("year"), F.col("month"), F.col("day"))
    return curated.select("patient_id_hash", d.alias("d")).agg(
        F.count_distinct("patient_id_hash").alias("patients"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("d").alias("partitions"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


# Above this a body temperature is taken to be in Fahrenheit (no living patient reaches it in Celsius).
FAHRENHEIT_ABOVE = 45.0


def reading_value_ranges(curated: DataFrame) -> DataFrame:
    """Per device source and arrival day: ranges of each vital and readings whose
    temperature looks like Fahrenheit, to catch unit or calibration drift."""
    return curated.groupBy("source", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("heart_rate").alias("min_heart_rate"),
        F.max("heart_rate").alias("max_heart_rate"),
        F.min("blood_pressure_systolic").alias("min_systolic"),
        F.max("blood_pressure_systolic").alias("max_systolic"),
        F.min("blood_pressure_diastolic").alias("min_diastolic"),
        F.max("blood_pressure_diastolic").alias("max_diastolic"),
        F.min("temperature_celsius").alias("min_temperature"),
        F.max("temperature_celsius").alias("max_temperature"),
        F.min("oxygen_saturation").alias("min_oxygen"),
        F.max("oxygen_saturation").alias("max_oxygen"),
        F.count_if(F.col("temperature_celsius") > FAHRENHEIT_ABOVE).alias("fahrenheit_suspects"),
    )


def file_sizes(stored: DataFrame) -> DataFrame:
    """Files, bytes and rows per date partition of a stored table, from Spark's file metadata.

    Rows are grouped per file first (partial aggregation), so only one row per
    file reaches the second aggregate.
    """
    per_file = stored.select(
        "year", "month", "day", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy("year", "month", "day", "file").agg(F.max("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def rows_per_partition(df: DataFrame) -> DataFrame:
    return df.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "calendar_days",
    "day_counts",
    "days_frame",
    "daily_distinct_patients",
    "duplicate_deliveries",
    "heart_rate_quantiles",
    "late_arrival_histogram",
    "manifest_totals",
    "non_blank_line_counts",
    "patient_day_vitals",
    "quarantine_reason_counts",
    "reading_value_ranges",
    "file_sizes",
    "rows_per_partition",
    "subject_manifest",
    "validation_by",
    "validation_summary",
]
