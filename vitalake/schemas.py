"""Table layouts. Partition columns are zero-padded text, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION_COLUMNS = ["year", "month", "day"]

LANDED_LINE = T.StructType(
    [
        T.StructField("delivery_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

READING_FIELDS = [
    "record_id",
    "patient_id",
    "timestamp",
    "event_type",
    "heart_rate",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "temperature_celsius",
    "oxygen_saturation",
    "source",
    "version",
    "is_test",
]

CURATED = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("patient_id_hash", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("blood_pressure_systolic", T.IntegerType()),
        T.StructField("blood_pressure_diastolic", T.IntegerType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("oxygen_saturation", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED.fields]

WAREHOUSE = T.StructType(
    [
        f
        if f.name not in ("temperature_celsius", "oxygen_saturation")
        else T.StructField(
            f.name, T.DecimalType(4, 2) if f.name == "temperature_celsius" else T.DecimalType(5, 2)
        )
        for f in CURATED.fields
    ]
    + [T.StructField("loaded_at", T.TimestampType())]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE.fields]

QUARANTINE = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("patient_id_hash", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("heart_rate", T.DoubleType()),
        T.StructField("blood_pressure_systolic", T.IntegerType()),
        T.StructField("blood_pressure_diastolic", T.IntegerType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("oxygen_saturation", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("quarantine_reason", T.StringType()),
        T.StructField("quarantined_at", T.TimestampType()),
        T.StructField("delivery_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]

DEAD_LETTER = T.StructType(
    [
        T.StructField("delivery_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER.fields]

FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

SUBMISSION = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("requester", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

ETL_RUN = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_on", T.TimestampType()),
        T.StructField("completed_on", T.TimestampType()),
        T.StructField("execution_time_seconds", T.IntegerType()),
        T.StructField("allocated_capacity", T.IntegerType()),
        T.StructField("capacity_seconds", T.DoubleType()),
        T.StructField("records_read", T.LongType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# Request ledger: one row per status change of a request, append-only.
LEDGER = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("patient_id_hash", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("requester", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("audit_log", T.StringType()),
    ]
)
