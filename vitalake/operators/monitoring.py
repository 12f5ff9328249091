"""Monitoring of erasures and curation runs: windows, alarms, SLA and costs.

Windows are tumbling and aligned to the epoch, so batch and streaming runs
assign every outcome to the same window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.feed import COMPLETED, FAILED

WINDOW = "300 seconds"

# Prices of the managed services the costs are estimated with.
CAPACITY_HOUR_PRICE = 0.44          # per capacity (worker) hour of a curation run
WRITE_PRICE_PER_1000_ROWS = 0.005    # per 1,000 rows written by a curation run
SCAN_PRICE_PER_TB = 5.00             # per TB scanned by an erasure
PARTITION_SCAN_GB = 0.01            # 10 MB read per partition, in GB (1,024 GB to a TB)
SCAN_PASSES = 2                      # each partition is read twice (find, rewrite)
FUNCTION_GB = 0.5                    # memory of the erasure function
PRICE_PER_GB_SECOND = 0.0000166667
PRICE_PER_INVOCATION = 0.20 / 1_000_000
WRITES_PER_PARTITION = 5
PRICE_PER_1000_WRITES = 0.005
LEDGER_WRITES = 2
PRICE_PER_MILLION_LEDGER_WRITES = 1.25
PROJECTION_ROWS_PER_DAY_MILLIONS = 10
PROJECTION_DAYS = 30


def _windowed(outcomes: DataFrame, duration: str = WINDOW):
    return outcomes.groupBy(F.window("finished_at", duration).alias("w"))


def window_stats(outcomes: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Invocations, errors, mean and max duration per tumbling window."""
    return _windowed(outcomes, duration).agg(
        F.count(F.lit(1)).alias("invocations"),
        F.count_if(F.col("status") == FAILED).alias("errors"),
        F.avg("duration_seconds").alias("mean_duration"),
        F.max("duration_seconds").cast("double").alias("max_duration"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "invocations", "errors", "mean_duration", "max_duration")


def failure_alarm(outcomes: DataFrame, duration: str = WINDOW, threshold: int = 1) -> DataFrame:
    """Windows in which at least ``threshold`` erasures failed.

    Every outcome is aggregated and the failures counted inside the window, so
    on a stream the watermark follows all outcomes, not only failed ones.
    """
    return (
        _windowed(outcomes, duration)
        .agg(F.count_if(F.col("status") == FAILED).alias("failures"))
        .where(F.col("failures") >= threshold)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
    )


def duration_alarm(outcomes: DataFrame, duration: str = WINDOW, limit_seconds: float = 120.0) -> DataFrame:
    """Windows whose mean erasure duration (of outcomes that have one) is strictly above the limit."""
    return (
        _windowed(outcomes, duration)
        .agg(F.avg("duration_seconds").alias("mean_duration"))
        .where(F.col("mean_duration") > limit_seconds)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "mean_duration")
    )


def alarm_changes(outcomes: DataFrame, duration: str = WINDOW) -> DataFrame:
    """When each erasure alarm starts and clears: alarm, its new state and the end of the window that brought it.

    A firing window raises its alarm at its end and clears it one window later. Where the next
    window fires too, both fall on the same time and cancel out, so an incident has two rows.
    """
    ends = [
        firing(outcomes, duration).select(F.lit(name).alias("alarm"), F.col("window_end").alias("end"))
        for name, firing in (("erasure-failures", failure_alarm), ("erasure-duration", duration_alarm))
    ]
    cleared = F.col("end") + F.expr(f"interval {duration}")
    turns = F.explode(F.array(F.struct(F.lit("ALARM").alias("state"), F.col("end").alias("at")), F.struct(F.lit("OK").alias("state"), cleared.alias("at"))))
    changes = ends[0].unionByName(ends[1]).select("alarm", turns.alias("c")).groupBy("alarm", F.col("c.at").alias("changed_at"))
    return changes.agg(F.count("*").alias("n"), F.min("c.state").alias("state")).where("n = 1").select("alarm", "state", "changed_at")


def sla_report(outcomes: DataFrame, limit_seconds: float = 120.0) -> DataFrame:
    """Completed erasures within the time limit (the limit itself passes), as a share."""
    done = outcomes.where((F.col("status") == COMPLETED) & F.col("duration_seconds").isNotNull())
    return done.agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(F.col("duration_seconds") <= limit_seconds).alias("within_sla"),
    ).withColumn("share_pct", F.round(F.try_divide(F.col("within_sla") * 100.0, F.col("completed")), 2))


def etl_run_costs(runs: DataFrame) -> DataFrame:
    """Throughput and cost of each successful curation run, with a monthly projection."""
    ok = runs.where(F.col("status") == "SUCCEEDED")
    cost = F.col("capacity_seconds") / 3600.0 * CAPACITY_HOUR_PRICE + F.col("records_loaded") / 1000.0 * WRITE_PRICE_PER_1000_ROWS
    per_million = F.try_divide(F.col("cost"), F.col("records_loaded").cast("double")) * 1_000_000
    return (
        ok.select(
            "run_id",
            "run_date",
            F.try_divide(F.col("records_loaded").cast("double"), F.col("execution_time_seconds").cast("double")).alias("records_per_second"),
            cost.alias("cost"),
            "records_loaded",
        )
        .withColumn("cost_per_million", F.when(F.col("records_loaded") != 0, per_million))
        .withColumn("monthly_projection", F.col("cost_per_million") * PROJECTION_ROWS_PER_DAY_MILLIONS * PROJECTION_DAYS)
        .drop("records_loaded")
    )


def erasure_costs(outcomes: DataFrame) -> DataFrame:
    """Estimated cost of each completed erasure: scan, compute, writes and ledger writes."""
    p = F.coalesce(F.col("partitions_affected"), F.lit(0)).cast("double")
    d = F.coalesce(F.col("duration_seconds"), F.lit(0)).cast("double")
    return (
        outcomes.where(F.col("status") == COMPLETED)
        .select(
            "request_id",
            (p * PARTITION_SCAN_GB / 1024 * SCAN_PRICE_PER_TB * SCAN_PASSES).alias("scan_cost"),
            (F.lit(FUNCTION_GB) * d * PRICE_PER_GB_SECOND + PRICE_PER_INVOCATION).alias("compute_cost"),
            (p * WRITES_PER_PARTITION / 1000.0 * PRICE_PER_1000_WRITES).alias("write_cost"),
            F.lit(LEDGER_WRITES / 1_000_000 * PRICE_PER_MILLION_LEDGER_WRITES).alias("ledger_cost"),
        )
        .withColumn("total_cost", F.col("scan_cost") + F.col("compute_cost") + F.col("write_cost") + F.col("ledger_cost"))
    )
