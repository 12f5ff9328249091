"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time, optional 1-6 digit fraction, then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# Ledger times: the same layout where the zone may be left out, meaning UTC.
ISO_ZONE_OPTIONAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with an explicit zone; anything else is null.

    Impossible dates and times (month 13, hour 24) also give null, never an error.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_time_text(text: Column) -> Column:
    """Parse ledger time text written with or without a zone; no zone means UTC."""
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_ZONE_OPTIONAL), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / F.lit(MICROS_PER_SECOND))).otherwise(
        F.ceil(micros / F.lit(MICROS_PER_SECOND))
    ).cast("bigint")


def partition_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by zero-padded year, month and day partition text."""
    return F.concat_ws("-", year, month, day).try_cast("date")


def date_parts(date: Column) -> list[Column]:
    """Zero-padded year, month and day text of a date column."""
    return [
        F.lpad(F.year(date).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(date).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0").alias("day"),
    ]


def instant_literal(iso: str) -> Column:
    """A timestamp literal from UTC ISO text such as '2024-04-01T00:00:00Z'."""
    return F.lit(iso).try_cast("timestamp")
