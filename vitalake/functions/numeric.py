"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """round(100 * part / whole, scale), half away from zero; null when whole is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), whole), scale)


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when the value rounded half up to ``scale`` places fits decimal(p, s)."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})").isNotNull()
