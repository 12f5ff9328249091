"""Data-quality audits. Each scans the whole table and returns the violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_COLUMNS = [
    "record_id",
    "patient_id_hash",
    "timestamp",
    "heart_rate",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "temperature_celsius",
    "oxygen_saturation",
    "year",
    "month",
    "day",
]
IDENTIFYING_COLUMNS = ["record_id", "patient_id_hash", "timestamp", "year", "month", "day"]
# Text that starts a raw patient id rather than a pseudonym.
RAW_ID_PREFIXES = ["patient", "P-"]


def range_violations(df: DataFrame, column: str = "heart_rate", minimum=0, maximum=300) -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c < minimum).alias("below_minimum"),
        F.count_if(c > maximum).alias("above_maximum"),
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] = IDENTIFYING_COLUMNS) -> DataFrame:
    """One aggregate pass, then unpivoted to (table_name, column_name, null_count)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def duplicate_keys(df: DataFrame, key: str = "record_id") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def malformed_pseudonyms(df: DataFrame, column: str = "patient_id_hash") -> DataFrame:
    c = F.col(column)
    ok = F.coalesce(F.lower(c).rlike(r"^[0-9a-f]{64}\z"), F.lit(False))
    return df.where(~ok).select("record_id", column, F.char_length(c).alias("hash_length"))


def identifier_leaks(df: DataFrame, column: str = "patient_id_hash", prefixes: Sequence[str] = RAW_ID_PREFIXES) -> DataFrame:
    c = F.col(column)
    leak = F.lit(False)
    for p in prefixes:
        leak = leak | F.coalesce(c.startswith(p), F.lit(False))
    return df.where(leak).select("record_id", column, "year", "month", "day")


def contract_checks(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    hash_column: str = "patient_id_hash",
    raw_id_column: str = "patient_id",
    max_width: int = 64,
) -> DataFrame:
    """Three checks per table: required columns, no raw id column, pseudonym width.

    The schema checks read only metadata; the width check is one aggregate.
    """
    names = df.columns
    missing = [c for c in required if c not in names]
    schema_rows = spark.createDataFrame(
        [
            (table_name, "required_columns", not missing, ",".join(missing)),
            (table_name, "no_raw_id", raw_id_column not in names, ""),
        ],
        "table_name string, check_name string, passed boolean, detail string",
    )
    is_text = hash_column in names and isinstance(df.schema[hash_column].dataType, T.StringType)
    if is_text:
        width = df.agg(F.coalesce(F.max(F.char_length(hash_column)), F.lit(0)).alias("w"))
        width_row = width.select(
            F.lit(table_name).alias("table_name"),
            F.lit("hash_width").alias("check_name"),
            (F.col("w") <= max_width).alias("passed"),
            F.col("w").cast("string").alias("detail"),
        )
    else:
        width_row = spark.createDataFrame(
            [(table_name, "hash_width", False, "")], "table_name string, check_name string, passed boolean, detail string"
        )
    return schema_rows.unionByName(width_row)


def preview(df: DataFrame, n: int = 10, order: Sequence[str] = ("record_id", "loaded_at")) -> DataFrame:
    """A repeatable first page: top-n by the order columns (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
