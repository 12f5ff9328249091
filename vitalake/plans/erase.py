"""Erasure jobs: carry out a batch of requests against every store that holds the patient.

A batch is handled by a fixed number of Spark jobs whatever its size: one
count per store, one rewrite per store (all affected partitions at once), one
verification scan, and appends to the request ledger. Results are credited per
pseudonym to the earliest request, as one-at-a-time handling would.
"""

from __future__ import annotations

import logging
import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions.hashing import pseudonym, require_salt
from vitalake.operators import erasure as E
from vitalake.operators import feed as FD
from vitalake.operators import readings as R
from vitalake.plans import swap
from vitalake.sources.lake import FileSystem

HASH = E.HASH
#: Requests in these states still have to be carried out.
OPEN = (FD.APPROVED, FD.PROCESSING, FD.FAILED)
RESULT_SCHEMA = (
    "request_id string, status string, partitions_affected int, curated_rows_deleted bigint, "
    "warehouse_rows_deleted bigint, duration_seconds double"
)


@dataclass
class Stores:
    """Folders an erasure batch works on. ``extra_lake`` holds further copies laid out
    like the lake (an archive, for one) that must be erased too. ``lake_schema`` names all
    columns of the lake, also those added later, so that a rewrite keeps them."""

    curated: str
    warehouse: str
    ledger: str
    results: str
    metrics: str
    quarantine: str | None = None
    extra_lake: list[str] = field(default_factory=list)
    raw: str | None = None
    raw_salt: str | None = None
    lake_schema: T.StructType = field(default_factory=lambda: schemas.CURATED)


def raw_keyed(salt: str):
    """Landed lines with the pseudonym of their reading's raw id (null for other lines)."""

    def keyed(df: DataFrame) -> DataFrame:
        return R.classify_lines(df).select(*df.columns, pseudonym(F.col("patient_id"), salt).alias(HASH))

    return keyed


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def append_ledger(spark: SparkSession, ledger_root: str, rows: DataFrame, status: str, batch: str) -> None:
    """Append status events keyed by (status, batch); writing the same batch again replaces it."""
    out = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LEDGER.fields])
    out.write.mode("overwrite").parquet(f"{ledger_root}/status={status}/batch={batch}")


def ledger_state(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Latest ledger row per request (by updated_at, then status order)."""
    order = F.when(F.col("status") == FD.COMPLETED, 3).when(F.col("status") == FD.FAILED, 3).when(
        F.col("status") == FD.PROCESSING, 2
    ).otherwise(1)
    stored = T.StructType(schemas.LEDGER.fields + [T.StructField("batch", T.StringType())])
    led = spark.read.schema(stored).parquet(ledger_root)
    key = F.struct(F.col("updated_at"), order)
    return led.groupBy("request_id").agg(F.max_by(F.struct(*schemas.LEDGER.fieldNames()), key).alias("r")).select("r.*")


def _audit_json(started: str, finished: str, duration: float, steps_done: dict, covered: list[str]) -> F.Column:
    """Audit log of each request as JSON text, built column-wise for the whole batch.

    Steps share one struct layout; ``to_json`` leaves null fields out, so each
    step carries only its own count. A step that never ran is left out.
    """
    found = F.coalesce(F.col("partitions_affected"), F.lit(0)).cast("bigint")
    parts_type = "array<struct<year:string,month:string,day:string>>"

    def step(name, found_=None, parts=None, rewritten=None, deleted=None):
        return F.struct(
            F.lit(name).alias("step"),
            (found_ if found_ is not None else F.lit(None).cast("bigint")).alias("partitions_found"),
            (parts if parts is not None else F.lit(None).cast(parts_type)).alias("partitions"),
            (rewritten if rewritten is not None else F.lit(None).cast("bigint")).alias("partitions_rewritten"),
            (deleted if deleted is not None else F.lit(None).cast("bigint")).alias("rows_deleted"),
            F.lit(steps_done.get(name)).cast("string").alias("completed_at"),
        )

    steps = F.array_compact(
        F.array(
            step("find_partitions", found, F.coalesce(F.col("partitions"), F.array().cast(parts_type))),
            F.when((found > 0) & F.lit("rewrite_partitions" in steps_done), step("rewrite_partitions", rewritten=found)),
            F.when(
                F.lit("warehouse_delete" in steps_done),
                step("warehouse_delete", deleted=F.coalesce(F.col("warehouse_rows_deleted"), F.lit(0)).cast("bigint")),
            ),
        )
    )
    return F.to_json(
        F.struct(
            F.col("request_id"),
            F.lit(started).alias("started_at"),
            steps.alias("steps"),
            F.lit(finished).alias("completed_at"),
            F.lit(round(duration, 2)).alias("duration_seconds"),
            F.array(*[F.lit(c) for c in covered]).alias("targets"),
            F.col("error"),
        )
    )


def run_erasure(
    spark: SparkSession,
    requests: DataFrame,
    stores: Stores,
    batch: str | None = None,
    environment: str = "test",
) -> DataFrame:
    """Erase every request of ``requests`` (request_id, patient_id_hash, requested_at).

    Marks the requests PROCESSING, counts each pseudonym's rows, rewrites the
    affected lake and warehouse partitions, verifies nothing remains, then marks
    them COMPLETED (or FAILED with the partial audit) and records metrics.
    A store whose rewrite fails, or a request whose rows remain after the
    rewrite, marks only the requests concerned FAILED, with the reason.
    Returns one result row per request, read back from the results table.
    """
    batch = batch or f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    started_at = _now()
    run_dir = f"{stores.results}/_runs/batch={batch}"
    reqs_path = f"{run_dir}/requests"
    recorded = f"{run_dir}/footprint_recorded"
    fs = FileSystem(spark)
    # A replayed batch reuses what it recorded before rewriting: recounting after
    # a partial rewrite would credit the requests with too few rows.
    replay = fs.exists(f"{recorded}/_SUCCESS")
    if not replay:
        requests.select("request_id", HASH, "requested_at").write.mode("overwrite").parquet(reqs_path)
    reqs = spark.read.parquet(reqs_path)
    # The requested pseudonyms, prepared once for every scan of this batch.
    hashes = E.RequestedKeys(E.requested_hashes(reqs))
    append_ledger(
        spark,
        stores.ledger,
        reqs.select("request_id", HASH, "requested_at", F.lit(FD.PROCESSING).alias("status"), F.lit(started_at).alias("updated_at")),
        FD.PROCESSING,
        batch,
    )

    # One discovery scan per store, materialized before any rewrite: it gives the
    # per-request counts and the partitions to rewrite, and a replayed batch reuses it.
    stores_in_use = {f"lake{i}": (r, stores.lake_schema, None) for i, r in enumerate([stores.curated, *stores.extra_lake])}
    stores_in_use["warehouse"] = (stores.warehouse, schemas.WAREHOUSE, None)
    if stores.quarantine:
        stores_in_use["quarantine"] = (stores.quarantine, schemas.QUARANTINE, None)
    if stores.raw:
        stores_in_use["raw"] = (stores.raw, schemas.LANDED_LINE, raw_keyed(stores.raw_salt))
    # A partition in the middle of an earlier rewrite can't be seen by a scan, so those are finished first.
    for root, _, _ in stores_in_use.values():
        swap.recover(spark, root)
    stores_in_use = {k: v for k, v in stores_in_use.items() if fs.exists(v[0])}

    def read(name: str) -> DataFrame:
        root, schema, key_of = stores_in_use[name]
        table = spark.read.schema(schema).parquet(root)
        return key_of(table) if key_of else table

    footprint_path = f"{run_dir}/footprint"
    if not replay:
        parts = [E.footprint(read(name), hashes).withColumn("store", F.lit(name)) for name in stores_in_use]
        empty = spark.createDataFrame([], f"{HASH} string, year string, month string, day string, rows bigint, store string")
        fp_all = empty
        for p in parts:
            fp_all = fp_all.unionByName(p)
        fp_all.write.mode("overwrite").parquet(footprint_path)
        spark.createDataFrame([(batch,)], "batch string").write.mode("overwrite").parquet(recorded)
    fp = spark.read.schema(f"{HASH} string, year string, month string, day string, rows bigint, store string").parquet(footprint_path)
    in_lake = F.col("store").startswith("lake")
    # Affected days per store: bounded by the number of days.
    affected: dict[str, list] = {}
    for r in fp.select("store", "year", "month", "day").distinct().collect():
        affected.setdefault(r["store"], []).append((r["year"], r["month"], r["day"]))
    steps_done = {"find_partitions": _iso(_now())}

    # A store whose rewrite fails fails only the requests with rows in it.
    failed: dict[str, str] = {}

    def rewrite(name: str) -> None:
        root, schema, key_of = stores_in_use[name]
        try:
            swap.rewrite_without(spark, root, schema, hashes, key_of=key_of, affected=affected.get(name, []))
        except Exception as exc:
            failed[name] = f"{name}: {exc}"

    for name in stores_in_use:
        if name != "warehouse":
            rewrite(name)
    steps_done["rewrite_partitions"] = _iso(_now())
    if "warehouse" in stores_in_use:
        rewrite("warehouse")
    steps_done["warehouse_delete"] = _iso(_now())
    # Rows of a store that couldn't be rewritten are still there, and counted by the run that removes them.
    counts = fp.where(~F.col("store").isin(*failed)).groupBy(HASH).agg(
        F.sum(F.when(in_lake, F.col("rows"))).alias("curated_rows_deleted"),
        F.count_distinct(F.when(in_lake, F.struct("year", "month", "day"))).cast("int").alias("partitions_affected"),
        F.sort_array(F.collect_set(F.when(in_lake, F.struct("year", "month", "day")))).alias("partitions"),
        F.sum(F.when(F.col("store") == "warehouse", F.col("rows"))).alias("warehouse_rows_deleted"),
    )
    # Verification reads only the partitions that held the pseudonyms.
    targets = {name: read(name).where(E.in_days(affected[name])) for name in stores_in_use if affected.get(name)}
    failures = spark.createDataFrame([], "request_id string, error string")
    if targets:
        left = (
            E.remaining_per_target(targets, reqs, hashes)
            .where("remaining_rows > 0")
            .groupBy("request_id")
            .agg(F.concat_ws("; ", F.collect_list(F.format_string("%d rows left in %s", "remaining_rows", "target"))).alias("error"))
        )
        failures = failures.unionByName(left)
    if failed:
        hit = fp.where(F.col("store").isin(*failed)).groupBy(HASH).agg(F.collect_set("store").alias("stores"))
        messages = F.create_map(*[x for k, v in failed.items() for x in (F.lit(k), F.lit(v))])
        store_errors = reqs.join(hit, HASH).select(
            "request_id", F.array_join(F.transform("stores", lambda st: messages[st]), "; ").alias("error")
        )
        failures = failures.unionByName(store_errors)
    failures = failures.groupBy("request_id").agg(F.concat_ws("; ", F.collect_list("error")).alias("error"))
    failures_path = f"{run_dir}/failures"
    failures.write.mode("overwrite").parquet(failures_path)
    failures = spark.read.parquet(failures_path)

    finished_at = _now()
    duration = (finished_at - started_at).total_seconds()
    covered = (
        ["curated", "warehouse"]
        + (["quarantine"] if stores.quarantine else [])
        + (["raw"] if stores.raw else [])
        + [f"lake_copy_{i}" for i, _ in enumerate(stores.extra_lake)]
    )
    credited = E.credit(
        reqs,
        counts.select(HASH, "partitions_affected", "curated_rows_deleted", "warehouse_rows_deleted"),
        ["partitions_affected", "curated_rows_deleted", "warehouse_rows_deleted"],
    )
    partitions = E.credit(
        reqs, counts.select(HASH, F.col("partitions_affected").alias("_n")), ["_n"]
    ).join(reqs.select("request_id", HASH), "request_id").join(counts.select(HASH, "partitions"), HASH, "left")
    partitions = partitions.select("request_id", F.when(F.col("_n") > 0, F.col("partitions")).alias("partitions"))
    credited = credited.join(failures, "request_id", "left")
    status = F.when(F.col("error").isNotNull(), F.lit(FD.FAILED)).otherwise(F.lit(FD.COMPLETED))
    results = credited.select(
        "request_id",
        status.alias("status"),
        "partitions_affected",
        "curated_rows_deleted",
        "warehouse_rows_deleted",
        F.lit(round(duration, 2)).alias("duration_seconds"),
    )
    results.write.mode("overwrite").parquet(f"{stores.results}/batch={batch}")
    out = spark.read.schema(RESULT_SCHEMA).parquet(f"{stores.results}/batch={batch}")

    audit = _audit_json(_iso(started_at), _iso(finished_at), duration, steps_done, covered)
    final = (
        out.join(partitions, "request_id", "left")
        .join(reqs, "request_id")
        .join(failures, "request_id", "left")
        .select(
            "request_id",
            HASH,
            "requested_at",
            F.col("status"),
            F.lit(finished_at).alias("updated_at"),
            F.when(F.col("status") == FD.COMPLETED, F.lit(finished_at)).alias("completed_at"),
            F.col("error").alias("error_message"),
            audit.alias("audit_log"),
        )
    )
    # Ledger rows are keyed by status and batch, so a replayed batch replaces its own rows.
    for status_name in (FD.COMPLETED, FD.FAILED):
        append_ledger(spark, stores.ledger, final.where(F.col("status") == status_name), status_name, batch)
    record_metrics(spark, out.withColumn("finished_at", F.lit(finished_at)), stores.metrics, batch, environment)
    return out


def file_submissions(spark: SparkSession, ledger_root: str, submissions: DataFrame, salt: str) -> None:
    """Add submissions to the request ledger as approved, by pseudonym only; known request ids are left out."""
    new = FD.submissions_to_requests(submissions, require_salt(salt))
    if FileSystem(spark).exists(ledger_root):
        known = ledger_state(spark, ledger_root).select(F.col("request_id").alias("_known"))
        new = new.join(known, F.col("request_id").eqNullSafe(F.col("_known")), "left_anti")
    append_ledger(spark, ledger_root, new, FD.APPROVED, f"submissions-{uuid.uuid4().hex[:12]}")


def file_for_approval(spark: SparkSession, ledger_root: str, requests: DataFrame) -> None:
    """Add requests to the ledger as pending; known request ids are left out, whatever became of them."""
    if FileSystem(spark).exists(ledger_root):
        requests = requests.join(ledger_state(spark, ledger_root).select("request_id"), "request_id", "left_anti")
    append_ledger(spark, ledger_root, requests, FD.PENDING, f"for-approval-{uuid.uuid4().hex[:12]}")


def open_requests(spark: SparkSession, stores: Stores, attempts: int | None = None, statuses: tuple = OPEN) -> DataFrame:
    """Requests of the ledger in one of ``statuses`` that can be carried out and failed fewer than ``attempts`` times."""
    usable = (F.length("request_id") > 0) & F.col(HASH).isNotNull()
    found = ledger_state(spark, stores.ledger).where(usable & F.col("status").isin(*statuses))
    if attempts is None:
        return found
    events = spark.read.schema("request_id string, status string, batch string").parquet(stores.ledger)
    failures = events.where(F.col("status") == FD.FAILED).groupBy("request_id").agg(F.count("*").alias("n"))
    return found.join(failures.where(F.col("n") >= attempts), "request_id", "left_anti")


def erase_open_requests(spark: SparkSession, stores: Stores, attempts: int | None = None) -> DataFrame:
    """Erase every open request of the ledger and report all requests with their results so far.

    Open are approved requests, those that an interrupted run left in processing, and those that
    failed, as long as they failed fewer than ``attempts`` times (default: no limit). An interrupted
    run is resumed with the counts it had taken before it changed a store. A request needs an id and
    a pseudonym to be carried out; others stay as they are, with zeros.
    """
    fs, note = FileSystem(spark), f"{stores.results.rstrip('/')}.open"
    due = lambda: open_requests(spark, stores, attempts)

    def run(batch: str) -> None:
        run_erasure(spark, due(), stores, batch=batch)
        fs.delete(note)

    if fs.exists(note):
        run(fs.read_text(note))
    elif not due().isEmpty():
        batch = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        fs.replace_text(note, batch)
        run(batch)
    counts = ["partitions_affected", "curated_rows_deleted", "warehouse_rows_deleted"]
    state = ledger_state(spark, stores.ledger).select("request_id", "status")
    if not FileSystem(spark).exists(stores.results):
        return state.select("*", F.lit(0).alias(counts[0]), *[F.lit(0).cast("bigint").alias(c) for c in counts[1:]])
    stored = spark.read.schema(RESULT_SCHEMA).parquet(stores.results)
    done = stored.groupBy("request_id").agg(F.max(counts[0]).alias(counts[0]), *[F.sum(c).alias(c) for c in counts[1:]])
    return state.join(done, "request_id", "left").select("request_id", "status", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def record_metrics(spark: SparkSession, outcomes: DataFrame, metrics_root: str, batch: str, environment: str) -> None:
    """Append the batch's metric samples; a metrics failure never fails the erasure."""
    try:
        samples = metric_samples(outcomes, environment)
        samples.write.mode("overwrite").parquet(f"{metrics_root}/batch={batch}")
    except Exception:
        logging.getLogger(__name__).exception("metrics of batch %s were not recorded", batch)


def metric_samples(outcomes: DataFrame, environment: str) -> DataFrame:
    """Metric samples of erasure outcomes in long form (name, value, unit, time, environment)."""
    completed = F.col("status") == FD.COMPLETED

    def sample(name, value, unit):
        return F.struct(F.lit(name).alias("metric_name"), value.cast("double").alias("value"), F.lit(unit).alias("unit"))

    samples = F.array(
        F.when(completed, sample("ErasureRequestsProcessed", F.lit(1), "Count")),
        F.when(completed & F.col("duration_seconds").isNotNull(), sample("ErasureDuration", F.col("duration_seconds"), "Seconds")),
        F.when(
            completed & (F.coalesce(F.col("partitions_affected"), F.lit(0)) > 0),
            sample("PartitionsRewritten", F.col("partitions_affected"), "Count"),
        ),
        F.when(F.col("status") == FD.FAILED, sample("ErasureFailures", F.lit(1), "Count")),
    )
    return outcomes.select(
        "finished_at", F.lit(environment).alias("environment"), F.explode(F.array_compact(samples)).alias("s")
    ).select("finished_at", "environment", "s.metric_name", "s.value", "s.unit")


def daily_metrics(samples: DataFrame) -> DataFrame:
    """Per metric, UTC day and environment: unit, sample count, sum and maximum."""
    from vitalake.functions.timeparts import utc_date

    return samples.groupBy("metric_name", utc_date(F.col("finished_at")).alias("date"), "environment").agg(
        F.first("unit").alias("unit"),
        F.count(F.lit(1)).alias("sample_count"),
        F.sum("value").alias("value_sum"),
        F.max("value").alias("value_max"),
    )


def erase_from_table(
    spark: SparkSession, root: str, schema, requests: DataFrame, rows_name: str = "rows_deleted",
    partitions_name: str | None = None,
) -> DataFrame:
    """Erase requested pseudonyms from one partitioned table; credited counts per request."""
    hashes = E.RequestedKeys(E.requested_hashes(requests))
    table = spark.read.schema(schema).parquet(root)
    counts = E.per_hash_counts(table, hashes, rows_name, partitions_name)
    cols = [rows_name] + ([partitions_name] if partitions_name else [])
    credited = E.credit(requests, counts, cols)
    # Materialize before the swap: lazy frames would read the new files.
    path = f"{root.rstrip('/')}.erasure/reports/{uuid.uuid4().hex[:12]}"
    credited.write.mode("overwrite").parquet(path)
    swap.rewrite_without(spark, root, schema, hashes)
    return spark.read.parquet(path)


def footprint_of(spark: SparkSession, stores: Stores, batch: str, store: str) -> DataFrame:
    """Rows per pseudonym and day that a batch found in one store before rewriting it."""
    path = f"{stores.results}/_runs/batch={batch}/footprint"
    schema = f"{HASH} string, year string, month string, day string, rows bigint, store string"
    return spark.read.schema(schema).parquet(path).where(F.col("store") == store)


def erase_raw_lines(spark: SparkSession, requests: DataFrame, stores: Stores) -> DataFrame:
    """Erase requested patients from the raw landed lines as part of an erasure batch.

    Pseudonyms are computed on the fly from the raw ids; blank lines, dead
    letters and readings with a null id always stay, and only days holding a
    removed line are rewritten. The audit of each request lists 'raw' among the
    covered stores. Returns per arrival day the lines before, removed and after:
    lines before are a plain count per day (no parsing), removed lines come from
    the batch's own discovery scan of the raw store.
    """
    before = (
        spark.read.schema(schemas.LANDED_LINE)
        .parquet(stores.raw)
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("lines_before"))
    )
    before_path = f"{stores.results}/_raw_reports/{uuid.uuid4().hex[:12]}"
    before.write.mode("overwrite").parquet(before_path)
    batch = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    run_erasure(spark, requests, stores, batch=batch)
    removed = footprint_of(spark, stores, batch, "raw").groupBy("year", "month", "day").agg(
        F.sum("rows").alias("lines_removed")
    )
    return (
        spark.read.parquet(before_path)
        .join(removed, ["year", "month", "day"], "left")
        .select(
            "year",
            "month",
            "day",
            "lines_before",
            F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
            (F.col("lines_before") - F.coalesce("lines_removed", F.lit(0))).cast("bigint").alias("lines_after"),
        )
    )
