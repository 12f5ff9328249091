"""Warehouse rules: types, widths, required columns; dedupe; co-location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.numeric import fits_decimal
from vitalake.schemas import WAREHOUSE_COLUMNS

# Warehouse column rules in table order: (column, required, max characters, decimal (p, s)).
WAREHOUSE_RULES = [
    ("record_id", True, 64, None),
    ("patient_id_hash", True, 64, None),
    ("timestamp", True, None, None),
    ("event_type", False, 50, None),
    ("heart_rate", False, None, None),
    ("blood_pressure_systolic", False, None, None),
    ("blood_pressure_diastolic", False, None, None),
    ("temperature_celsius", False, None, (4, 2)),
    ("oxygen_saturation", False, None, (5, 2)),
    ("source", False, 100, None),
    ("version", False, 20, None),
    ("is_test", False, None, None),
    ("processed_at", False, None, None),
    ("year", True, 4, None),
    ("month", True, 2, None),
    ("day", True, 2, None),
]


def reject_reason(rules=WAREHOUSE_RULES) -> Column:
    """First failing rule in column order: '<col>_null', '<col>_too_long' or '<col>_out_of_range'."""
    expr = None
    for name, required, width, decimal in rules:
        c = F.col(name)
        checks = []
        if required:
            checks.append((c.isNull(), f"{name}_null"))
        if width is not None:
            checks.append((F.char_length(c) > width, f"{name}_too_long"))
        if decimal is not None:
            checks.append((c.isNotNull() & ~fits_decimal(c, *decimal), f"{name}_out_of_range"))
        for cond, label in checks:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_reject_reason(curated: DataFrame) -> DataFrame:
    return curated.withColumn("reject_reason", reject_reason())


def conform(curated: DataFrame, loaded_at: Column) -> DataFrame:
    """Rows that fit the warehouse table, typed as it stores them, with loaded_at."""
    return (
        with_reject_reason(curated)
        .where(F.col("reject_reason").isNull())
        .select(*to_warehouse_columns(loaded_at))
    )


def to_warehouse_columns(loaded_at: Column) -> list[Column]:
    out = []
    for name in WAREHOUSE_COLUMNS:
        if name == "temperature_celsius":
            out.append(F.round(F.col(name), 2).cast("decimal(4,2)").alias(name))
        elif name == "oxygen_saturation":
            out.append(F.round(F.col(name), 2).cast("decimal(5,2)").alias(name))
        elif name == "loaded_at":
            out.append(loaded_at.alias(name))
        else:
            out.append(F.col(name))
    return out


def rejects(curated: DataFrame) -> DataFrame:
    """Curated rows the warehouse would refuse, each with its first reason."""
    return (
        with_reject_reason(curated)
        .where(F.col("reject_reason").isNotNull())
        .select("record_id", "patient_id_hash", "year", "month", "day", "reject_reason")
    )


def latest_per_record(warehouse: DataFrame) -> DataFrame:
    """One row per record_id: the most recently loaded.

    ``max_by`` is a partial aggregate, so repeated ids are reduced per task
    before the shuffle; no window sorts whole groups. A row without a load time
    counts as the oldest.
    """
    row = F.struct(*[F.col(c) for c in WAREHOUSE_COLUMNS])
    return (
        warehouse.groupBy("record_id")
        .agg(F.max_by(row, F.struct("loaded_at")).alias("r"))
        .select(*[F.col("r")[c].alias(c) for c in WAREHOUSE_COLUMNS])
    )


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket number of a key, the same hash Spark's bucketed tables use."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")
