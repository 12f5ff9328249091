"""From landed lines to readings: parse, pseudonymize, validate, split.

A landed line is blank, a reading (exactly one JSON object) or a dead letter
(anything else). ``classify_lines`` parses each line once. The parsed line comes
from a generator (``explode``), which Catalyst does not push filters through,
so a later ``where(kind == 'reading')`` does not parse the line a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import jsonvalue as J
from vitalake.functions.hashing import pseudonym
from vitalake.functions.text import strip_ws
from vitalake.functions.timeparts import iso_instant, whole_seconds_between

LINE_COLUMNS = ["delivery_file", "line_no", "arrived_at", "year", "month", "day", "line"]

BLANK, READING, DEAD_LETTER = "blank", "reading", "dead_letter"

# The members of a reading that are used, each as the JSON value it holds.
FIELDS = (
    "struct<record_id variant, patient_id variant, timestamp variant, event_type variant, "
    "data struct<heart_rate variant, blood_pressure_systolic variant, blood_pressure_diastolic variant, "
    "temperature_celsius variant, oxygen_saturation variant>, "
    "metadata struct<source variant, version variant, is_test variant>>"
)

MISSING_HEART_RATE = "missing_heart_rate"
BELOW_MINIMUM = "heart_rate_below_minimum"
ABOVE_MAXIMUM = "heart_rate_above_maximum"


def classify_lines(lines: DataFrame, keep_object: bool = False) -> DataFrame:
    """One row per landed line with its kind and, for readings, the typed fields.

    kind is 'blank' (empty or white space), 'reading' or 'dead_letter';
    error_type labels dead letters. Text fields keep JSON strings exactly;
    heart_rate accepts a number or a decimal number written as a string. An
    object that names a key twice is a reading with the last value, as JSON
    readers commonly take it; Spark needs a setting for that.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = list(lines.columns)
    line = F.col("line")
    # Most lines are an object without white space around it, and need no search for any.
    text = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(strip_ws(line))
    stripped = lines.select(*base, text.alias("_text"))
    # The parsed text leaves through a generator, and so do its fields, so that no field or filter
    # above parses the text or searches the object again.
    parsed = stripped.select("*", F.explode(F.array(J.parse_whole(F.col("_text")))).alias("_json"))
    found = J.object_of(F.col("_json"), F.col("_text"), FIELDS)
    parsed = parsed.select("*", F.explode(F.array(found)).alias("_obj"))
    o = F.col("_obj")
    kind = F.when(F.length("_text") == 0, F.lit(BLANK)).when(o.isNotNull(), F.lit(READING)).otherwise(
        F.lit(DEAD_LETTER)
    )
    timestamp_text = J.json_text(o["timestamp"])
    data, metadata = o["data"], o["metadata"]
    fields = [
        kind.alias("kind"),
        F.when(kind == DEAD_LETTER, J.json_error(F.col("_text"))).alias("error_type"),
        J.json_text(o["record_id"]).alias("record_id"),
        J.json_text(o["patient_id"]).alias("patient_id"),
        timestamp_text.alias("timestamp_text"),
        iso_instant(timestamp_text).alias("timestamp"),
        J.json_text(o["event_type"]).alias("event_type"),
        J.json_lenient_number(data["heart_rate"]).alias("heart_rate"),
        J.json_integer(data["blood_pressure_systolic"]).alias("blood_pressure_systolic"),
        J.json_integer(data["blood_pressure_diastolic"]).alias("blood_pressure_diastolic"),
        J.json_number(data["temperature_celsius"]).alias("temperature_celsius"),
        J.json_number(data["oxygen_saturation"]).alias("oxygen_saturation"),
        J.json_text(metadata["source"]).alias("source"),
        J.json_text(metadata["version"]).alias("version"),
        J.json_boolean(metadata["is_test"]).alias("is_test"),
    ]
    if keep_object:
        fields.append(J.object_of(F.col("_json"), F.col("_text")).alias("json"))
    return parsed.select(*base, *fields)


def readings(lines: DataFrame, keep_object: bool = False) -> DataFrame:
    """Lines that are exactly one JSON object, as typed reading rows."""
    return classify_lines(lines, keep_object).where(F.col("kind") == READING).drop("kind", "error_type")


def dead_letters(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with an error label."""
    cols = ["delivery_file", "line_no", "year", "month", "day", "line", "error_type"]
    if "arrived_at" in lines.columns:
        cols.insert(5, "arrived_at")
    return classify_lines(lines).where(F.col("kind") == DEAD_LETTER).select(*cols)


def with_event_lag(df: DataFrame) -> DataFrame:
    """Add arrival_lag_seconds = arrived_at - timestamp, whole seconds toward zero."""
    return df.withColumn("arrival_lag_seconds", whole_seconds_between(F.col("arrived_at"), F.col("timestamp")))


def pseudonymize(df: DataFrame, salt: str, id_col: str = "patient_id", out: str = "patient_id_hash") -> DataFrame:
    """Add the salted SHA-256 pseudonym of ``id_col``."""
    return df.withColumn(out, pseudonym(F.col(id_col), salt))


def is_valid(heart_rate: Column, minimum: float = 0, maximum: float = 300) -> Column:
    """Heart rate present and within [minimum, maximum]; never null."""
    return F.coalesce(heart_rate.between(minimum, maximum), F.lit(False))


def quarantine_reason(heart_rate: Column, minimum: float = 0, maximum: float = 300) -> Column:
    """First failing rule, or null for a valid reading."""
    return (
        F.when(heart_rate.isNull(), F.lit(MISSING_HEART_RATE))
        .when(heart_rate < minimum, F.lit(BELOW_MINIMUM))
        .when(heart_rate > maximum, F.lit(ABOVE_MAXIMUM))
    )


def with_validation(df: DataFrame, minimum: float = 0, maximum: float = 300) -> DataFrame:
    """Add ``is_valid`` and ``quarantine_reason`` (null for valid rows)."""
    hr = F.col("heart_rate")
    return df.withColumn("is_valid", is_valid(hr, minimum, maximum)).withColumn(
        "quarantine_reason", quarantine_reason(hr, minimum, maximum)
    )


def valid_readings(df: DataFrame) -> DataFrame:
    return with_validation(df).where("is_valid")


def quarantined_readings(df: DataFrame) -> DataFrame:
    return with_validation(df).where(~F.col("is_valid"))


def curated_rows(valid: DataFrame, processed_at: Column, *more: Column) -> DataFrame:
    """Curated lake rows: no raw id, integer heart rate, processing time stamped; ``more`` columns follow."""
    return valid.select(
        "record_id",
        "patient_id_hash",
        "timestamp",
        "event_type",
        F.floor("heart_rate").cast("int").alias("heart_rate"),
        "blood_pressure_systolic",
        "blood_pressure_diastolic",
        "temperature_celsius",
        "oxygen_saturation",
        "source",
        "version",
        "is_test",
        processed_at.alias("processed_at"),
        "year",
        "month",
        "day",
        *more,
    )


def quarantine_rows(quarantined: DataFrame, quarantined_at: Column) -> DataFrame:
    """Quarantine rows keep the raw id next to the pseudonym, with the reason."""
    return quarantined.select(
        "record_id",
        "patient_id",
        "patient_id_hash",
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
        "quarantine_reason",
        quarantined_at.alias("quarantined_at"),
        "delivery_file",
        "line_no",
        "year",
        "month",
        "day",
    )


def field_inventory(readings_with_json: DataFrame, nested: Sequence[str] = ("data", "metadata")) -> DataFrame:
    """One row per reading and JSON field path with the JSON type of its value.

    Paths are the top-level keys, plus '<key>.<inner>' for the keys inside the
    ``nested`` objects when they are objects. One explode per reading keeps it
    a single pass over the parsed lines.
    """
    top = readings_with_json.select(
        "year",
        "month",
        "day",
        F.explode(F.col("json").try_cast("map<string,variant>")).alias("key", "value"),
    )
    own = F.array(F.struct(F.col("key").alias("field"), J.json_type(F.col("value")).alias("json_type")))
    inner_entries = F.map_entries(F.col("value").try_cast("map<string,variant>"))
    inner = F.transform(
        inner_entries,
        lambda e: F.struct(
            F.concat(F.col("key"), F.lit("."), e["key"]).alias("field"), J.json_type(e["value"]).alias("json_type")
        ),
    )
    empty = F.array().cast("array<struct<field:string,json_type:string>>")
    paths = F.concat(own, F.coalesce(F.when(F.col("key").isin(*nested), inner), empty))
    return top.select("year", "month", "day", F.inline(paths))
