"""Named queries over a folder of the standard tables.

Each function takes ``(spark, root)``, where ``root`` holds ``vital_lines``,
``curated_vitals``, ``warehouse_vitals``, ``request_feed``,
``erasure_submissions`` and ``etl_runs`` as Parquet, and returns a DataFrame.
Jobs that change tables first copy the tables they change into a fresh work
folder under the session's checkpoint folder, so the inputs stay untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions.hashing import is_pseudonym, require_salt
from vitalake.functions.timeparts import date_parts, instant_literal, utc_date
from vitalake.operators import episodes as EP
from vitalake.operators import erasure as E
from vitalake.operators import feed as FD
from vitalake.operators import monitoring as MON
from vitalake.operators import quality as Q
from vitalake.operators import readings as R
from vitalake.operators import reports as RP
from vitalake.operators import spellings as SP
from vitalake.operators import warehouse as W
from vitalake.plans import backfill as BF
from vitalake.plans import curate as CU
from vitalake.plans import day_index as DI
from vitalake.plans import erase as ER
from vitalake.plans import export as EX
from vitalake.plans import hide as HD
from vitalake.plans import keys as KY
from vitalake.plans import ordering as OR
from vitalake.plans import rekey as RK
from vitalake.plans import release as RL
from vitalake.plans import rounds as RD
from vitalake.plans import swap as SW
from vitalake.plans import turnover as TO
from vitalake.plans import upkeep as UP
from vitalake.session import work_dir
from vitalake.sources import lake as LK
from vitalake.sources import tables as TB

# Salt the standard tables were pseudonymized with.
TABLE_SALT = "fixture-salt-0123456789abcdef-0123456789"
# Salt that replaces it in a rotation.
NEXT_SALT = "rotated-salt-0123456789abcdef-0123456789"
# Run clock of the curation jobs over the standard tables.
RUN_CLOCK = "2024-04-01T00:00:00Z"
# Reference date of the retention and archive sweeps.
AS_OF = "2024-04-15"


def table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, root: str, days=None) -> DataFrame:
    return TB.landed_lines(spark, table(root, "vital_lines"), days)


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines spread over all cores, ready for JSON parsing."""
    return TB.spread(lines(spark, root))


def curated(spark: SparkSession, root: str) -> DataFrame:
    return TB.curated_table(spark, table(root, "curated_vitals"))


def warehouse(spark: SparkSession, root: str) -> DataFrame:
    return TB.warehouse_table(spark, table(root, "warehouse_vitals"))


def feed(spark: SparkSession, root: str) -> DataFrame:
    return TB.feed_table(spark, table(root, "request_feed"))


def validated(spark: SparkSession, root: str, salt: str = TABLE_SALT, keep_object: bool = False) -> DataFrame:
    """Readings with pseudonym, validity and quarantine reason."""
    require_salt(salt)
    return R.with_validation(R.pseudonymize(R.readings(parsed_lines(spark, root), keep_object), require_salt(salt)))


def state(spark: SparkSession, root: str) -> DataFrame:
    return FD.request_state(FD.decode_events(feed(spark, root)))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return FD.actionable_requests(FD.decode_events(feed(spark, root)))


# --- readings -------------------------------------------------------------------------


def flatten_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each landed line that is exactly one JSON object as a flat row of twelve typed fields."""
    return R.readings(parsed_lines(spark, root)).select(
        "delivery_file", "line_no", "year", "month", "day", *schemas.READING_FIELDS
    )


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time of each reading as a UTC instant, and how many seconds later it arrived."""
    return R.with_event_lag(R.readings(parsed_lines(spark, root))).select(
        "delivery_file", "line_no", "timestamp_text", F.col("timestamp").alias("event_time"), "arrival_lag_seconds"
    )


def pseudonymize_readings(spark: SparkSession, root: str, salt: str = TABLE_SALT) -> DataFrame:
    """Each reading's patient id next to its salted SHA-256 pseudonym."""
    return R.pseudonymize(R.readings(parsed_lines(spark, root)), require_salt(salt)).select(
        "delivery_file", "line_no", "patient_id", "patient_id_hash"
    )


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose heart rate is present and within 0 to 300."""
    return validated(spark, root).where("is_valid").select(
        "delivery_file", "line_no", "year", "month", "day", "record_id", "patient_id_hash", "heart_rate"
    )


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings failing the heart-rate rule, with raw id, pseudonym and first reason."""
    return validated(spark, root).where(~F.col("is_valid")).select(
        "delivery_file",
        "line_no",
        "year",
        "month",
        "day",
        "record_id",
        "patient_id",
        "patient_id_hash",
        "heart_rate",
        "quarantine_reason",
    )


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined readings per arrival day and reason."""
    return RP.quarantine_reason_counts(validated(spark, root))


def curated_rows(spark: SparkSession, root: str, salt: str = TABLE_SALT, clock: str = RUN_CLOCK) -> DataFrame:
    """Curated lake rows built from the valid readings (no raw id)."""
    return R.curated_rows(validated(spark, root, salt).where("is_valid"), instant_literal(clock))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and quarantined readings over all landed lines."""
    return RP.validation_summary(validated(spark, root))


def validation_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts per device source."""
    return RP.validation_by(validated(spark, root), "source")


def read_raw_days(spark: SparkSession, root: str, days=("2024-02-28", "2024-02-29", "2024-04-01")) -> DataFrame:
    """Landed lines of chosen arrival days; a day with nothing landed is empty."""
    return lines(spark, root, days).select(
        "delivery_file", "line_no", "arrived_at", "year", "month", "day", "line"
    )


def raw_line_counts(spark: SparkSession, root: str, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Non-blank landed lines per calendar day of an inclusive range."""
    return RP.non_blank_line_counts(lines(spark, root), start, end)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readings filed under a later arrival date than their event date, by days late."""
    return RP.late_arrival_histogram(R.readings(parsed_lines(spark, root)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Record ids landed more than once, telling identical redeliveries from conflicts."""
    return RP.duplicate_deliveries(R.readings(parsed_lines(spark, root)))


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """JSON field paths and value types seen per arrival day."""
    return (
        R.field_inventory(R.readings(parsed_lines(spark, root), keep_object=True))
        .groupBy("year", "month", "day", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def approx_daily_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients with valid readings per arrival day."""
    return RP.daily_distinct_patients(validated(spark, root).where("is_valid"))


def approx_vital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile heart rate per source among valid readings."""
    return RP.heart_rate_quantiles(validated(spark, root).where("is_valid"))


def conform_warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows typed and checked for the warehouse table, with load time."""
    return W.conform(curated_rows(spark, root), instant_literal(RUN_CLOCK))


def warehouse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows the warehouse would refuse, with the first reason."""
    return W.rejects(curated_rows(spark, root))


# --- lake and warehouse audits -------------------------------------------------------


def patient_day_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Per pseudonym and event day: reading count and vital summaries."""
    return RP.patient_day_vitals(curated(spark, root))


def reading_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per source and arrival day: vital ranges and likely Fahrenheit temperatures in the lake."""
    return RP.reading_value_ranges(curated(spark, root))


def subject_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per pseudonym in the lake: first and last arrival date, partitions and rows."""
    return RP.subject_manifest(curated(spark, root))


def manifest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Overall lake totals: patients, rows, partitions and date span."""
    return RP.manifest_totals(curated(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse heart rates outside 0 to 300."""
    return Q.range_violations(warehouse(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in identifying and partition columns of lake and warehouse."""
    return Q.null_counts(curated(spark, root), "curated_vitals").unionByName(
        Q.null_counts(warehouse(spark, root), "warehouse_vitals")
    )


def duplicate_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse record ids occurring more than once."""
    return Q.duplicate_keys(warehouse(spark, root), "record_id")


def malformed_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose pseudonym is not 64 hexadecimal characters."""
    return Q.malformed_pseudonyms(warehouse(spark, root))


def identifier_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose pseudonym column holds a raw-looking patient id."""
    return Q.identifier_leaks(warehouse(spark, root))


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Data-contract checks of lake and warehouse tables."""
    return Q.contract_checks(spark, curated(spark, root), "curated_vitals").unionByName(
        Q.contract_checks(spark, warehouse(spark, root), "warehouse_vitals")
    )


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable first page of ten warehouse rows."""
    return Q.preview(warehouse(spark, root), 10)


def dedupe_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """One warehouse row per record id, the most recently loaded."""
    return W.latest_per_record(warehouse(spark, root))


# --- request feed and ledger ---------------------------------------------------------


def decode_request_feed(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per change event of the request feed."""
    return FD.decode_feed(feed(spark, root))


def actionable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Feed events that trigger an erasure, one per request id."""
    return requests(spark, root)


def skipped_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed events that trigger no erasure, with the reason."""
    return FD.skipped_events(FD.decode_events(feed(spark, root)))


def request_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every erasure request."""
    return state(spark, root)


def request_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status change of every request, in feed order."""
    return FD.request_history(FD.decode_events(feed(spark, root)))


def requests_by_status(
    spark: SparkSession, root: str, status="COMPLETED", since="2024-02-01T00:00:00Z", until="2024-03-01T00:00:00Z"
) -> DataFrame:
    """Requests of one status made within a time range, in request order."""
    return FD.requests_by_status(state(spark, root), status, since, until)


def stale_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open requests not finished, with their age in days."""
    return FD.stale_requests(state(spark, root), instant_literal(RUN_CLOCK))


def erasure_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One result row per finished erasure request."""
    return FD.erasure_outcomes(state(spark, root))


def audit_steps(spark: SparkSession, root: str) -> DataFrame:
    """Stored audit logs as one row per step with count and duration."""
    return FD.audit_steps(state(spark, root))


# --- monitoring --------------------------------------------------------------------------


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return FD.erasure_outcomes(state(spark, root))


def erasure_metrics(spark: SparkSession, root: str, environment: str = "test") -> DataFrame:
    """Daily erasure metrics in long form per environment."""
    return ER.daily_metrics(ER.metric_samples(outcomes(spark, root), environment))


def erasure_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Erasure invocations, errors and durations per five-minute window."""
    return MON.window_stats(outcomes(spark, root))


def alarm_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each erasure alarm starts and when it clears, one row per change."""
    return MON.alarm_changes(outcomes(spark, root))


def sla_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of completed erasures within 120 seconds."""
    return MON.sla_report(outcomes(spark, root))


def failure_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with at least one failed erasure."""
    return MON.failure_alarm(outcomes(spark, root))


def duration_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows whose mean erasure duration is above 120 seconds."""
    return MON.duration_alarm(outcomes(spark, root))


def etl_run_costs(spark: SparkSession, root: str) -> DataFrame:
    """Throughput and cost of each successful curation run."""
    return MON.etl_run_costs(TB.etl_runs_table(spark, table(root, "etl_runs")))


def erasure_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated cost of each completed erasure."""
    return MON.erasure_costs(outcomes(spark, root))


# --- erasure, read-only ---------------------------------------------------------------------


def affected_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Lake partitions holding rows of any actionable request's patient."""
    return E.affected_partitions(curated(spark, root), E.requested_hashes(requests(spark, root)))


def affected_partitions_per_request(spark: SparkSession, root: str) -> DataFrame:
    """Per actionable request, the lake partitions holding its patient and the rows there."""
    return E.partitions_per_request(curated(spark, root), requests(spark, root))


def surviving_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the affected lake partitions left after removing every requested patient."""
    return E.surviving_rows(curated(spark, root), E.requested_hashes(requests(spark, root)))


def subject_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per actionable request: rows of its patient in raw lines, quarantine, lake and warehouse."""
    reqs = requests(spark, root)
    hashes = E.requested_hashes(reqs)
    raw = validated(spark, root)
    raw_counts = (
        E.matching_rows(raw.select(E.HASH, "is_valid"), hashes)
        .groupBy(E.HASH)
        .agg(F.count(F.lit(1)).alias("raw_readings"), F.count_if(~F.col("is_valid")).alias("quarantine_rows"))
    )
    lake_counts = E.per_hash_counts(curated(spark, root), hashes, "curated_rows")
    wh_counts = E.per_hash_counts(warehouse(spark, root), hashes, "warehouse_rows")
    cols = ["raw_readings", "quarantine_rows", "curated_rows", "warehouse_rows"]
    return (
        reqs.select("request_id", E.HASH)
        .join(raw_counts, E.HASH, "left")
        .join(lake_counts, E.HASH, "left")
        .join(wh_counts, E.HASH, "left")
        .select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


def suppress_erased_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: valid readings a rerun of curation leaves out because of an erasure, and the rest.

    The rerun writes its lake and warehouse without them, next to the counts.
    """
    sinks = CU.Sinks.under(work_dir(spark, "suppress"))
    CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK), requests=requests(spark, root))
    all_days = lines(spark, root).select("year", "month", "day").distinct()
    marked = E.mark_suppressed(validated(spark, root).where("is_valid"), requests(spark, root))
    counts = marked.groupBy("year", "month", "day").agg(
        F.count_if("suppressed").alias("suppressed_records"), F.count_if(~F.col("suppressed")).alias("kept_records")
    )
    return all_days.join(counts, ["year", "month", "day"], "left").select(
        "year",
        "month",
        "day",
        F.coalesce("suppressed_records", F.lit(0)).cast("bigint").alias("suppressed_records"),
        F.coalesce("kept_records", F.lit(0)).cast("bigint").alias("kept_records"),
    )


# --- jobs that write ------------------------------------------------------------------------


def erasure_stores(spark: SparkSession, root: str, base: str, with_quarantine: bool = False) -> ER.Stores:
    """Stores for an erasure run: the lake and warehouse copied into ``base`` as
    partitioned tables, and optionally a quarantine store curated from the lines."""
    LK.import_table(curated(spark, root), f"{base}/curated")
    LK.import_table(warehouse(spark, root), f"{base}/warehouse")
    stores = ER.Stores(
        curated=f"{base}/curated",
        warehouse=f"{base}/warehouse",
        ledger=f"{base}/ledger",
        results=f"{base}/results",
        metrics=f"{base}/metrics",
    )
    if with_quarantine:
        sinks = CU.Sinks.under(f"{base}/curation")
        CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK))
        stores.quarantine = sinks.quarantine
    return stores


def dead_letter_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are not exactly one JSON object, stored by error type and arrival day."""
    base = work_dir(spark, "dead_letters")
    dead = R.dead_letters(parsed_lines(spark, root))
    LK.clustered(dead, ["error_type", "year", "month", "day"]).write.mode("errorifexists").partitionBy(
        "error_type", "year", "month", "day"
    ).parquet(base)
    return TB.read_parquet(spark, base, schemas.DEAD_LETTER).select(
        "delivery_file", "line_no", "year", "month", "day", "line", "error_type"
    )


def curate_days(spark: SparkSession, root: str, days=None, salt: str = TABLE_SALT, clock: str = RUN_CLOCK) -> DataFrame:
    """Daily curation of every landed day into lake, quarantine, warehouse and dead-letter sinks.

    The defaults of ``salt`` and ``clock`` belong to the standard tables; give your own for real ids.
    """
    base = work_dir(spark, "curate_days")
    LK.import_table(warehouse(spark, root), f"{base}/warehouse")
    return CU.curate_days(spark, table(root, "vital_lines"), CU.Sinks.under(base), salt, instant_literal(clock), days)


def load_warehouse_days(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The warehouse table after replacing the landed days with conformed curated rows."""
    base = work_dir(spark, "load_warehouse")
    sinks = CU.Sinks.under(base)
    LK.import_table(warehouse(spark, root), sinks.warehouse)
    CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK), days)
    return TB.warehouse_table(spark, sinks.warehouse)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: raw lines against warehouse rows before and after a load."""
    before = RP.rows_per_partition(warehouse(spark, root)).withColumnRenamed("rows", "rows_before")
    after_rows = RP.rows_per_partition(load_warehouse_days(spark, root)).withColumnRenamed("rows", "rows_after")
    after = spark.createDataFrame(after_rows.collect(), "year string, month string, day string, rows_after bigint")
    raw = raw_line_counts(spark, root).withColumnRenamed("non_blank_lines", "raw_lines")
    keys = ["year", "month", "day"]
    joined = raw.join(before, keys, "full").join(after, keys, "full")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return joined.select(*keys, z("raw_lines").alias("raw_lines"), z("rows_before").alias("rows_before"),
                         z("rows_after").alias("rows_after"), (z("rows_after") - z("rows_before")).alias("rows_added"))


def rewrite_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite each affected lake partition without the requested patients; rows and files before and after."""
    base = work_dir(spark, "rewrite_partitions")
    lake_root = LK.import_table(curated(spark, root), f"{base}/curated")
    parts = SW.rewrite_without(spark, lake_root, schemas.CURATED, E.requested_hashes(requests(spark, root)))
    return SW.report_frame(spark, parts)


def erase_warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delete the requested patients from the warehouse table; rows deleted per request."""
    base = work_dir(spark, "erase_warehouse")
    wh_root = LK.import_table(warehouse(spark, root), f"{base}/warehouse")
    return ER.erase_from_table(spark, wh_root, schemas.WAREHOUSE, requests(spark, root)).select(
        "request_id", "rows_deleted"
    )


def erase_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Erase the requested patients from the quarantine store too."""
    base = work_dir(spark, "erase_quarantine")
    sinks = CU.Sinks.under(base)
    CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK))
    return ER.erase_from_table(
        spark, sinks.quarantine, schemas.QUARANTINE, requests(spark, root), "rows_deleted", "partitions_affected"
    ).select("request_id", "rows_deleted", "partitions_affected")


def erase_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Erase the requested patients from the raw landed lines too, hashing raw ids on the fly."""
    base = work_dir(spark, "erase_raw")
    stores = erasure_stores(spark, root, base)
    stores.raw = LK.import_table(lines(spark, root), f"{base}/raw")
    stores.raw_salt = TABLE_SALT
    return ER.erase_raw_lines(spark, requests(spark, root), stores).select(
        "year", "month", "day", "lines_before", "lines_removed", "lines_after"
    )


def run_erasure_batch(spark: SparkSession, root: str) -> DataFrame:
    """Carry out all actionable requests against lake and warehouse; one result per request."""
    stores = erasure_stores(spark, root, work_dir(spark, "erasure_batch"))
    return ER.run_erasure(spark, requests(spark, root), stores)


def erasure_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Each erasure's ordered audit steps with their counts, as stored on the request."""
    stores = erasure_stores(spark, root, work_dir(spark, "erasure_audit"))
    ER.run_erasure(spark, requests(spark, root), stores)
    ledger = ER.ledger_state(spark, stores.ledger)
    audit = FD.parsed_audit(F.col("audit_log"))
    steps = F.transform(
        audit["steps"],
        lambda s: F.struct(
            s["step"].alias("step"),
            F.coalesce(s["partitions_found"], s["partitions_rewritten"], s["rows_deleted"]).alias("count"),
        ),
    )
    return ledger.select("request_id", steps.alias("steps"), F.col("audit_log").alias("audit_json"))


def verify_erasure(spark: SparkSession, root: str) -> DataFrame:
    """After erasing lake, warehouse and quarantine: rows left per request and store (all 0)."""
    stores = erasure_stores(spark, root, work_dir(spark, "verify_erasure"), with_quarantine=True)
    reqs = requests(spark, root)
    ER.run_erasure(spark, reqs, stores)
    targets = {
        "curated": TB.curated_table(spark, stores.curated),
        "warehouse": TB.warehouse_table(spark, stores.warehouse),
        "quarantine": TB.quarantine_table(spark, stores.quarantine),
    }
    return E.remaining_per_target(targets, reqs)


def submit_requests(spark: SparkSession, root: str) -> DataFrame:
    """New erasure submissions turned into pseudonymous ledger requests, appended to the ledger."""
    base = work_dir(spark, "submit_requests")
    subs = TB.submissions_table(spark, table(root, "erasure_submissions"))
    require_salt(TABLE_SALT)
    reqs = FD.submissions_to_requests(subs, TABLE_SALT)
    ER.append_ledger(spark, f"{base}/ledger", reqs, FD.APPROVED, "submissions")
    return TB.read_parquet(spark, f"{base}/ledger/status=APPROVED/batch=submissions").select(
        "request_id", "patient_id_hash", "status", "requested_at", "updated_at", "requester"
    )


def erase_submitted_requests(spark: SparkSession, root: str) -> DataFrame:
    """New submissions from raw patient id to finished erasure; status and erased rows per request."""
    stores = erasure_stores(spark, root, work_dir(spark, "erase_submitted"))
    ER.file_submissions(spark, stores.ledger, TB.submissions_table(spark, table(root, "erasure_submissions")), TABLE_SALT)
    return ER.erase_open_requests(spark, stores)


def finish_open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Erase every request that was approved but failed, got stuck or never started; status before and after, and erased rows."""
    stores = erasure_stores(spark, root, work_dir(spark, "finish_open"))
    usable = (F.length("request_id") > 0) & is_pseudonym(F.col(E.HASH)) & F.col("status").isin(*ER.OPEN)
    due = state(spark, root).where(~F.col("removed") & usable)
    for status in ER.OPEN:
        ER.append_ledger(spark, stores.ledger, due.where(F.col("status") == status), status, "feed")
    before = due.select("request_id", F.col("status").alias("status_before"))
    done = ER.erase_open_requests(spark, stores)
    return before.join(done, "request_id").select("request_id", "status_before", "status", "curated_rows_deleted", "warehouse_rows_deleted")


def hide_then_erase(spark: SparkSession, root: str) -> DataFrame:
    """Hide all requested patients from readers, then remove them; rows stored, readable and left per store and day."""
    stores = erasure_stores(spark, root, work_dir(spark, "hide_then_erase"))
    held = {"curated": schemas.CURATED, "warehouse": schemas.WAREHOUSE}

    def per_day(read) -> dict[tuple, int]:
        """Rows by store and day: a few numbers for each day."""
        return {(name, *r[:3]): r[3] for name in held for r in RP.rows_per_partition(read(name)).collect()}

    stored = lambda name: TB.read_parquet(spark, getattr(stores, name), held[name])
    HD.hide(spark, stores, requests(spark, root))
    before, readable = per_day(stored), per_day(lambda name: HD.readable(spark, stores, name))
    ER.erase_open_requests(spark, stores)
    after = per_day(stored)
    found = [(*key, n, readable.get(key, 0), after.get(key, 0)) for key, n in before.items()]
    return spark.createDataFrame(found, "store string, year string, month string, day string, stored_rows bigint, readable_rows bigint, remaining_rows bigint")


def patient_day_index(spark: SparkSession, root: str) -> DataFrame:
    """The index from pseudonym to lake days after a bulk load, a curation run and an erasure."""
    base = work_dir(spark, "day_index")
    sinks, index = CU.Sinks.under(base), f"{base}/day_index"
    LK.import_table(curated(spark, root), sinks.curated)
    DI.refresh(spark, sinks.curated, index)
    report = CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK))
    DI.refresh(spark, sinks.curated, index, [tuple(r) for r in report.select("year", "month", "day").collect()])
    DI.erase(spark, sinks.curated, index, E.requested_hashes(requests(spark, root)))
    return DI.read_index(spark, index)


def curate_and_erase_rounds(spark: SparkSession, root: str, cuts=("2024-02-01T12:00:00Z", "2024-03-01T12:00:00Z")) -> DataFrame:
    """Curation of new lines and erasure in turn over the same stores; rows and patients per store and day at the end.

    ``cuts`` divides lines by arrival and requests by the time they were received; a cut belongs to the later round.
    """
    base = work_dir(spark, "rounds")
    sinks, stores = CU.Sinks.under(base), erasure_stores(spark, root, base)
    stores.quarantine = sinks.quarantine
    received = feed(spark, root).groupBy("seq").agg(F.min("received_at").alias("received_at"))
    asked = requests(spark, root).join(received, "seq")
    edges = [instant_literal(cut) for cut in cuts]
    for i, (start, end) in enumerate(zip([None, *edges], [*edges, None])):
        inside = lambda c: (F.lit(True) if start is None else c >= start) & (F.lit(True) if end is None else c < end)
        new, due = lines(spark, root).where(inside(F.col("arrived_at"))), asked.where(inside(F.col("received_at")))
        RD.run_round(spark, f"round-{i:06d}", new, due, sinks, stores, TABLE_SALT, instant_literal(RUN_CLOCK))
    out = None
    for name, schema in {"curated": schemas.CURATED, "warehouse": schemas.WAREHOUSE, "quarantine": schemas.QUARANTINE}.items():
        held = TB.read_parquet(spark, getattr(sinks, name), schema).groupBy(F.lit(name).alias("store"), "year", "month", "day")
        rows = held.agg(F.count("*").alias("rows"), F.count_distinct(E.HASH).alias("patients"))
        out = rows if out is None else out.unionByName(rows)
    return out


def export_subject_data(spark: SparkSession, root: str) -> DataFrame:
    """Every reading held on each person who asked for erasure, stored in one folder per request."""
    raw = R.pseudonymize(R.readings(parsed_lines(spark, root)), require_salt(TABLE_SALT))
    held = {"raw": raw, "curated": curated(spark, root), "warehouse": warehouse(spark, root)}
    return EX.export_readings(held, requests(spark, root), work_dir(spark, "subject_export"))


def rotate_salt(spark: SparkSession, root: str, old: str = TABLE_SALT, new: str = NEXT_SALT) -> DataFrame:
    """New pseudonyms for every known patient in lake, warehouse and request ledger; each stored row's hash afterwards."""
    base = work_dir(spark, "rotate_salt")
    # Requests are stored by day too; those without a time go to the first day of the calendar.
    asked = F.coalesce("requested_at", F.timestamp_seconds(F.lit(0)))
    tables = {
        "curated": (curated(spark, root), "record_id"),
        "warehouse": (warehouse(spark, root), "record_id"),
        "requests": (state(spark, root).select("*", *date_parts(utc_date(asked))), "request_id"),
    }
    ids = RK.known_ids(R.readings(parsed_lines(spark, root)))
    stores = {LK.import_table(df, f"{base}/{name}"): df.schema for name, (df, _) in tables.items()}
    RK.rotate_salt(spark, stores, ids, old, new)
    out = None
    for (name, (_, key)), (path, schema) in zip(tables.items(), stores.items()):
        rows = TB.read_parquet(spark, path, schema).select(F.lit(name).alias("store"), F.col(key).alias("row_id"), E.HASH)
        out = rows if out is None else out.unionByName(rows)
    return RK.with_rekeyed(out, ids, new).select("store", "row_id", E.HASH, "rekeyed")


def repair_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows with a damaged pseudonym or a raw id in its place, each with its repair."""
    base = work_dir(spark, "repair_pseudonyms")
    stored = LK.import_table(warehouse(spark, root), f"{base}/warehouse")
    ids = RK.known_ids(R.readings(parsed_lines(spark, root)))
    return RK.repair_pseudonyms(spark, stored, schemas.WAREHOUSE, f"{base}/unresolved", ids, TABLE_SALT)


def release_quarantine(spark: SparkSession, root: str, minimum: float = 0, maximum: float = 350) -> DataFrame:
    """Quarantined readings that pass corrected heart-rate limits, moved to lake and warehouse."""
    sinks = CU.Sinks.under(work_dir(spark, "release_quarantine"))
    clock = instant_literal(RUN_CLOCK)
    CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, clock)
    return RL.release_quarantine(spark, sinks, clock, minimum, maximum)


def backfill_respiratory_rate(spark: SparkSession, root: str) -> DataFrame:
    """The lake with the respiratory rate that some devices send, filled in from the raw lines; erased patients stay erased."""
    field = "respiratory_rate"
    lake = curated(spark, root).unionByName(curated_rows(spark, root))
    kept = lake.join(E.requested_hashes(requests(spark, root)), E.HASH, "left_anti")
    stored = LK.import_table(kept.select(*schemas.CURATED_COLUMNS), f"{work_dir(spark, 'backfill')}/curated")
    BF.backfill_field(spark, stored, parsed_lines(spark, root), field, f"$.data.{field}", TABLE_SALT)
    return TB.read_parquet(spark, stored, BF.lake_schema(field)).select(*schemas.CURATED_COLUMNS, field)


def find_other_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonyms of other spellings of submitted patient ids, filed in the request ledger for approval."""
    subs = TB.submissions_table(spark, table(root, "erasure_submissions"))
    found = SP.other_spellings(subs, R.readings(parsed_lines(spark, root)), TABLE_SALT)
    stored = f"{work_dir(spark, 'other_spellings')}/found"
    found.write.parquet(stored)
    found = TB.read_parquet(spark, stored)
    ER.file_for_approval(spark, f"{work_dir(spark, 'spellings_ledger')}/ledger", SP.as_requests(found, subs))
    return found


def shred_patient_keys(spark: SparkSession, root: str, master: bytes | None = None) -> DataFrame:
    """Raw lines under a key per patient, and what can still be read of them once requested patients' keys are deleted."""
    base, master = work_dir(spark, "patient_keys"), master or os.urandom(32)
    sealed, keys = f"{base}/lines", f"{base}/keys"
    raw = R.readings(parsed_lines(spark, root))
    KY.seal_lines(spark, raw, sealed, keys, master, TABLE_SALT)
    KY.shred(spark, requests(spark, root), keys)
    return KY.open_lines(spark, sealed, keys, master)


# --- patients ------------------------------------------------------------------------------


def low_oxygen_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a patient's oxygen saturation stayed below 95 over at least two readings."""
    return EP.low_episodes(curated(spark, root))


def patient_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Patients seen, gained and lost in each month of the lake, from stored summaries of its days."""
    summaries = f"{work_dir(spark, 'turnover')}/summaries"
    lake = [df.select(E.HASH, *TO.PARTS) for df in (curated(spark, root), curated_rows(spark, root))]
    TO.summarize_days(spark, lake[0].unionByName(lake[1]), summaries)
    return TO.monthly_turnover(spark, summaries)


# --- upkeep ---------------------------------------------------------------------------------


FEED_BY_DAY = T.StructType(schemas.FEED.fields + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")])

# Retention in days of each data set swept by expire_partitions.
RETENTION_DAYS = {"quarantine": 90, "erasure_log": 365, "delivery_log": 30}


def expire_partitions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Retention sweep over quarantine (90 days), the request log (365) and dead letters (30)."""
    base = work_dir(spark, "expire")
    sinks = CU.Sinks.under(f"{base}/curation")
    CU.curate_days(spark, table(root, "vital_lines"), sinks, TABLE_SALT, instant_literal(RUN_CLOCK))
    log_root = f"{base}/request_log"
    LK.import_table(feed(spark, root).select("*", *date_parts(utc_date(F.col("received_at")))), log_root)
    datasets = {
        "quarantine": (sinks.quarantine, schemas.QUARANTINE, RETENTION_DAYS["quarantine"], []),
        "erasure_log": (log_root, FEED_BY_DAY, RETENTION_DAYS["erasure_log"], []),
        "delivery_log": (sinks.dead_letters, schemas.DEAD_LETTER, RETENTION_DAYS["delivery_log"], ["error_type"]),
    }
    return UP.expire_partitions(spark, datasets, as_of)


def archive_partitions(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Move lake partitions at least 90 days old to a cold root, keeping them readable and erasable."""
    base = work_dir(spark, "archive")
    hot = LK.import_table(curated(spark, root), f"{base}/hot")
    return UP.archive_partitions(spark, hot, f"{base}/cold", as_of, days)


def read_hot_and_archived(spark: SparkSession, root: str, as_of: str = "2024-02-15", days: int = 90) -> DataFrame:
    """The whole lake as one table after its old partitions were archived, with the tier of each row."""
    base = work_dir(spark, "tiers")
    hot = LK.import_table(curated(spark, root), f"{base}/hot")
    UP.archive_partitions(spark, hot, f"{base}/cold", as_of, days)
    return UP.read_tiers(spark, hot, f"{base}/cold")


def register_curated_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register the lake as a partitioned catalog table and count rows per partition through it."""
    base = work_dir(spark, "catalog")
    lake_root = LK.import_table(curated(spark, root), f"{base}/curated")
    registered = UP.register_table(spark, UP.unique_table_name("curated_vitals"), lake_root)
    return RP.rows_per_partition(registered)


def cluster_warehouse(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Store the warehouse bucketed by pseudonym and sorted by time; rows with their bucket."""
    base = work_dir(spark, "cluster")
    name = UP.unique_table_name("warehouse_clustered")
    stored = UP.cluster_by_pseudonym(spark, warehouse(spark, root), name, f"{base}/{name}", buckets)
    return stored.select("record_id", "patient_id_hash", "timestamp", "bucket")


def order_warehouse_for_two_filters(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse in blocks by time and pseudonym; rows and ranges of each block."""
    return OR.block_ranges(OR.store_in_blocks(warehouse(spark, root), f"{work_dir(spark, 'two_filters')}/warehouse"))


def encrypt_identifiers(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Quarantined readings' raw ids encrypted with a 32-byte key, and decrypted back."""
    key = key or os.urandom(32)
    q = validated(spark, root).where(~F.col("is_valid")).select("delivery_file", "line_no", "patient_id")
    enc = UP.encrypt_column(q, "patient_id", key, "patient_id_encrypted")
    return UP.decrypt_column(enc, "patient_id_encrypted", key, "patient_id_decrypted").select(
        "delivery_file", "line_no", "patient_id_encrypted", "patient_id_decrypted"
    )
