"""The erasure-request change feed and the request ledger.

The feed is a log of change events of the request store. Each event carries
the new and old images of a request with attributes wrapped as ``{"S": text}``.
Everything here is a per-request fold with partial aggregates (``max_by``,
``min_by``), so no window sorts a whole group and replays of an event are
harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.hashing import is_pseudonym, pseudonym
from vitalake.functions.timeparts import seconds_between, utc_time_text

INSERT, MODIFY, REMOVE = "INSERT", "MODIFY", "REMOVE"
PENDING, APPROVED, PROCESSING, COMPLETED, FAILED = "PENDING", "APPROVED", "PROCESSING", "COMPLETED", "FAILED"
OPEN_STATUSES = [PENDING, APPROVED, PROCESSING]

_IMAGE = T.MapType(T.StringType(), T.StructType([T.StructField("S", T.StringType())]))
PAYLOAD = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventName", T.StringType()),
                        T.StructField(
                            "dynamodb",
                            T.StructType(
                                [
                                    T.StructField("ApproximateCreationDateTime", T.DecimalType(20, 6)),
                                    T.StructField("SequenceNumber", T.StringType()),
                                    T.StructField("NewImage", _IMAGE),
                                    T.StructField("OldImage", _IMAGE),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

AUDIT = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("completed_at", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "steps",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("step", T.StringType()),
                        T.StructField("partitions_found", T.LongType()),
                        T.StructField("partitions_rewritten", T.LongType()),
                        T.StructField("rows_deleted", T.LongType()),
                        T.StructField("completed_at", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per seq: its first delivery (earliest received_at)."""
    first = F.min(F.struct("received_at", "payload")).alias("f")
    return feed.groupBy("seq").agg(first).select("seq", "f.received_at", "f.payload")


def _attr(image: str, name: str) -> Column:
    return F.col(image).getItem(name).getField("S")


def decode_events(feed: DataFrame, first_only: bool = True) -> DataFrame:
    """One typed row per change event, with all image attributes.

    Repeated deliveries of a seq are reduced to the first, by received_at, unless
    ``first_only`` is off; ``request_state`` also takes the first of them.
    """
    deduped = first_deliveries(feed) if first_only else feed
    records = deduped.select(
        "seq", "received_at", F.explode(F.from_json("payload", PAYLOAD)["Records"]).alias("r")
    )
    flat = records.select(
        "seq",
        "received_at",
        F.col("r.eventName").alias("event_name"),
        F.timestamp_seconds(F.col("r.dynamodb.ApproximateCreationDateTime")).alias("created_at"),
        F.col("r.dynamodb.NewImage").alias("new"),
        F.col("r.dynamodb.OldImage").alias("old"),
    )
    return flat.select(
        "seq",
        "received_at",
        "event_name",
        "created_at",
        F.coalesce(_attr("new", "request_id"), _attr("old", "request_id")).alias("request_id"),
        _attr("new", "patient_id_hash").alias("patient_id_hash"),
        _attr("new", "status").alias("status"),
        _attr("old", "status").alias("old_status"),
        utc_time_text(_attr("new", "requested_at")).alias("requested_at"),
        F.col("new").isNotNull().alias("has_new_image"),
        _attr("new", "updated_at").alias("updated_at_text"),
        _attr("new", "requested_at").alias("requested_at_text"),
        _attr("new", "requester").alias("requester"),
        _attr("new", "completed_at").alias("completed_at_text"),
        _attr("new", "error_message").alias("error_message"),
        _attr("new", "audit_log").alias("audit_log"),
    )


DECODED_COLUMNS = [
    "seq",
    "event_name",
    "created_at",
    "request_id",
    "patient_id_hash",
    "status",
    "old_status",
    "requested_at",
]


def decode_feed(feed: DataFrame) -> DataFrame:
    return decode_events(feed).select(*DECODED_COLUMNS)


def triggers_erasure(on_update: bool = False) -> Column:
    """Event predicate: an approved insert (or, with on_update, a change to approved)
    with a usable request id and a well-formed pseudonym."""
    name, status = F.col("event_name"), F.col("status")
    event_ok = (name == INSERT) & (status == APPROVED)
    if on_update:
        event_ok = event_ok | (
            (name == MODIFY) & (status == APPROVED) & ~F.coalesce(F.col("old_status") == APPROVED, F.lit(False))
        )
    usable_id = F.coalesce(F.length("request_id") > 0, F.lit(False))
    return F.coalesce(event_ok, F.lit(False)) & usable_id & is_pseudonym(F.col("patient_id_hash"))


def actionable_requests(decoded: DataFrame, on_update: bool = False) -> DataFrame:
    """One row per request id among triggering events, taken from its smallest seq."""
    first = F.min_by(F.struct("patient_id_hash", "requested_at", "seq"), F.col("seq")).alias("f")
    return (
        decoded.where(triggers_erasure(on_update))
        .groupBy("request_id")
        .agg(first)
        .select("request_id", "f.patient_id_hash", "f.requested_at", "f.seq")
    )


def skipped_events(decoded: DataFrame) -> DataFrame:
    """Every event that triggers no erasure, with the first reason that applies."""
    acted = actionable_requests(decoded).select("seq", F.lit(True).alias("_used"))
    name, status, rid, h = F.col("event_name"), F.col("status"), F.col("request_id"), F.col("patient_id_hash")
    reason = (
        F.when(~F.coalesce(name == INSERT, F.lit(False)), F.lit("not_insert"))
        .when(~F.coalesce(status == APPROVED, F.lit(False)), F.lit("not_approved"))
        .when(F.coalesce(F.length(rid) == 0, F.lit(True)), F.lit("missing_request_id"))
        .when(F.coalesce(F.length(h) == 0, F.lit(True)), F.lit("missing_hash"))
        .when(~is_pseudonym(h), F.lit("malformed_hash"))
        .otherwise(F.lit("repeat_request"))
    )
    return (
        decoded.join(acted, "seq", "left")
        .where(F.col("_used").isNull())
        .select("seq", "request_id", reason.alias("skip_reason"))
    )


def request_state(events: DataFrame) -> DataFrame:
    """Latest state of each request, as the request store holds it.

    Values come from the last event with a new image; completed_at, error and
    audit are the last non-null values; removed when the last event is REMOVE.
    Events are ordered by seq, and of repeated deliveries the first counts.
    """
    image = "struct(patient_id_hash, status, requested_at_text, updated_at_text, requester)"
    order = "struct(seq, -unix_micros(received_at))"
    folded = (
        events.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.expr(f"max_by({image}, {order}) FILTER (WHERE has_new_image)").alias("img"),
            F.expr(f"max_by(completed_at_text, {order}) FILTER (WHERE completed_at_text IS NOT NULL)").alias("completed_at_text"),
            F.expr(f"max_by(error_message, {order}) FILTER (WHERE error_message IS NOT NULL)").alias("error_message"),
            F.expr(f"max_by(audit_log, {order}) FILTER (WHERE audit_log IS NOT NULL)").alias("audit_log"),
            F.max_by("event_name", F.expr(order)).alias("last_event"),
        )
    )
    return folded.select(
        "request_id",
        F.col("img.patient_id_hash").alias("patient_id_hash"),
        F.col("img.status").alias("status"),
        utc_time_text(F.col("img.requested_at_text")).alias("requested_at"),
        utc_time_text(F.col("img.updated_at_text")).alias("updated_at"),
        utc_time_text(F.col("completed_at_text")).alias("completed_at"),
        "error_message",
        "audit_log",
        F.coalesce(F.col("last_event") == REMOVE, F.lit(False)).alias("removed"),
    )


STATE_COLUMNS = [
    "request_id",
    "patient_id_hash",
    "status",
    "requested_at",
    "updated_at",
    "completed_at",
    "error_message",
    "audit_log",
    "removed",
]


def requests_by_status(state: DataFrame, status: str, since, until) -> DataFrame:
    """Live requests of one status made in [since, until), in request order."""
    return (
        state.where(~F.col("removed") & (F.col("status") == status))
        .where((F.col("requested_at") >= F.lit(since).try_cast("timestamp")) & (F.col("requested_at") < F.lit(until).try_cast("timestamp")))
        .select("request_id", "patient_id_hash", "requested_at", "updated_at")
        .orderBy("requested_at", "request_id")
    )


def stale_requests(state: DataFrame, clock: Column) -> DataFrame:
    """Open requests with their age in whole days at ``clock``."""
    age = F.floor(seconds_between(clock, F.col("requested_at")) / F.lit(86400.0)).cast("int")
    return state.where(
        ~F.col("removed") & F.col("status").isin(*OPEN_STATUSES) & F.col("requested_at").isNotNull()
    ).select("request_id", "status", "requested_at", age.alias("age_days"))


def submissions_to_requests(submissions: DataFrame, salt: str) -> DataFrame:
    """Ledger requests from raw submissions: pseudonym only, approved, one per request id."""
    return submissions.dropDuplicates(["request_id"]).select(
        "request_id",
        pseudonym(F.col("patient_id"), salt).alias("patient_id_hash"),
        F.lit(APPROVED).alias("status"),
        F.col("submitted_at").alias("requested_at"),
        F.col("submitted_at").alias("updated_at"),
        "requester",
    )


def parsed_audit(audit_log: Column) -> Column:
    return F.from_json(audit_log, AUDIT)


def _step(audit: Column, name: str) -> Column:
    return F.try_element_at(F.filter(audit["steps"], lambda s: s["step"] == name), F.lit(1))


def erasure_outcomes(state: DataFrame) -> DataFrame:
    """One result row per finished request, from the ledger state and its audit."""
    audit = parsed_audit(F.col("audit_log"))
    return state.where(~F.col("removed") & F.col("status").isin(COMPLETED, FAILED)).select(
        "request_id",
        "status",
        F.col("updated_at").alias("finished_at"),
        F.when(F.col("status") == COMPLETED, audit["duration_seconds"]).alias("duration_seconds"),
        _step(audit, "find_partitions")["partitions_found"].cast("int").alias("partitions_affected"),
        _step(audit, "warehouse_delete")["rows_deleted"].alias("rows_deleted"),
        "error_message",
    )


def audit_steps(state: DataFrame) -> DataFrame:
    """One row per step of each stored audit log, with its count and duration.

    Step durations come from the previous element of the same array, so no
    window or shuffle is needed.
    """
    audit = parsed_audit(F.col("audit_log"))
    with_audit = state.where(F.col("audit_log").isNotNull()).select("request_id", audit.alias("a"))
    steps = F.transform(
        F.col("a.steps"),
        lambda s, i: F.struct(
            (i + 1).alias("position"),
            s["step"].alias("step"),
            F.coalesce(s["partitions_found"], s["partitions_rewritten"], s["rows_deleted"]).alias("count"),
            utc_time_text(s["completed_at"]).alias("completed_at"),
            F.when(i == 0, utc_time_text(F.col("a.started_at")))
            .otherwise(utc_time_text(F.try_element_at(F.col("a.steps"), i)["completed_at"]))
            .alias("previous_at"),
        ),
    )
    return with_audit.select("request_id", F.inline(steps)).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "step",
        "count",
        "completed_at",
        seconds_between(F.col("completed_at"), F.col("previous_at")).alias("step_seconds"),
    )


def request_history(events: DataFrame) -> DataFrame:
    """Every change of every request, in feed order: what the request store went through."""
    return events.where(F.col("request_id").isNotNull()).select(
        "request_id",
        "seq",
        "event_name",
        "created_at",
        F.col("old_status").alias("from_status"),
        F.col("status").alias("to_status"),
        utc_time_text(F.col("updated_at_text")).alias("updated_at"),
    )
