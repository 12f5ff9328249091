"""Recoverable partition rewrite for plain Parquet tables.

Plain Parquet has no DELETE, and a dynamic overwrite leaves a partition with no
surviving rows untouched. A rewrite therefore works on whole partition folders:

1. write the survivors of every affected partition, in one Spark job, to a
   staging folder outside the table;
2. check, per partition, that survivors plus removed rows equal the original
   count, and record the partition list in a journal;
3. per partition, rename the live folder to a backup, then rename the staged
   folder in (a partition with no survivors is simply left out);
4. delete backups and staging, refresh Spark's file listing, mark the journal done.

Rows can also be added to partitions without rewriting them: their files are
staged and noted in the journal, then moved in.

A crash anywhere leaves the journal behind. The next run on the same table
first rolls every journal in state ``swapping`` or ``adding`` forward and
discards staging of journals that never reached it. This assumes one writer per table and
atomic folder renames (HDFS, local disk); object stores need a table format.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.erasure import RequestedKeys, in_days
from vitalake.sources.lake import FileSystem, in_parallel, lake_writer, stored_order_writer

PARTS = ["year", "month", "day"]

# A day in more files than this is dealt anew when it is rewritten, which merges them.
FILES_PER_DAY = 4


@dataclass
class SwapFolders:
    root: str
    run_id: str

    @property
    def base(self) -> str:
        return f"{self.root.rstrip('/')}.erasure"

    @property
    def journal(self) -> str:
        return f"{self.base}/journal/{self.run_id}.json"

    @property
    def history(self) -> str:
        return f"{self.base}/history/{self.run_id}.json"

    @property
    def staging(self) -> str:
        return f"{self.base}/staging/{self.run_id}"

    @property
    def backup(self) -> str:
        return f"{self.base}/backup/{self.run_id}"


def _part_path(base: str, key: tuple) -> str:
    return base.rstrip("/") + "/" + "/".join(f"{c}={v}" for c, v in zip(PARTS, key))


def _backup_path(base: str, key: tuple) -> str:
    """Backups sit side by side in one folder, so moving a partition there needs no new folders."""
    return base.rstrip("/") + "/" + "-".join(f"{c}={v}" for c, v in zip(PARTS, key))


def recover(spark: SparkSession, root: str) -> list[str]:
    """Finish or discard the unfinished rewrites of a table; returns the run ids handled."""
    fs = FileSystem(spark)
    handled = []
    for path in fs.glob(f"{root.rstrip('/')}.erasure/journal/*.json"):
        journal = json.loads(fs.read_text(path))
        folders = SwapFolders(root, journal["run_id"])
        if journal["state"] == "swapping":
            _swap(fs, folders, journal["partitions"])
            _finish(spark, fs, folders, journal)
        elif journal["state"] == "adding":
            _move_in(fs, folders)
            _finish(spark, fs, folders, journal)
        elif journal["state"] == "staging":
            fs.delete(folders.staging)
            fs.delete(folders.journal)
        handled.append(journal["run_id"])
    return handled


def is_done(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether a rewrite of this id has been completed; call ``recover`` first."""
    return FileSystem(spark).exists(SwapFolders(root, run_id).history)


def _swap(fs: FileSystem, folders: SwapFolders, partitions: list[dict]) -> None:
    """Idempotent per-partition swap: every step checks what is already done.

    Partitions are independent, so their renames are issued side by side.
    """
    in_parallel(lambda p: _swap_one(fs, folders, p), partitions)


def _swap_one(fs: FileSystem, folders: SwapFolders, p: dict) -> None:
    key = tuple(p[c] for c in PARTS)
    live = _part_path(folders.root, key)
    staged = _part_path(folders.staging, key)
    backup = _backup_path(folders.backup, key)
    if p["rows_after"] > 0:
        if fs.exists(staged):
            if fs.exists(live) and not fs.exists(backup):
                fs.rename(live, backup)
            fs.rename(staged, live)
    elif fs.exists(live) and not fs.exists(backup):
        fs.rename(live, backup)


def _finish(spark: SparkSession, fs: FileSystem, folders: SwapFolders, journal: dict) -> None:
    missing = [p for p in journal["partitions"] if p["rows_after"] > 0 and not fs.exists(_part_path(folders.root, tuple(p[c] for c in PARTS)))]
    if missing:
        raise RuntimeError(f"partitions not in place after the rewrite, backups kept: {missing}")
    fs.delete(folders.backup)
    fs.delete(folders.staging)
    journal["state"] = "done"
    fs.write_text(folders.history, json.dumps(journal))
    fs.delete(folders.journal)
    spark.catalog.refreshByPath(folders.root)


def _move_in(fs: FileSystem, folders: SwapFolders) -> None:
    """Move the staged files that are left into their partitions, under names that tell the run."""

    def move(path: str) -> None:
        *_, year, month, day, name = path.split("/")
        fs.rename(path, f"{folders.root.rstrip('/')}/{year}/{month}/{day}/{folders.run_id}-{name}")

    in_parallel(move, fs.glob(f"{folders.staging}/*/*/*/part-*"))


def add_rows(spark: SparkSession, root: str, schema, rows: DataFrame, run_id: str) -> None:
    """Add ``rows`` to the day partitions they belong to, all or none of them, and only once for each ``run_id``.

    Whatever broke off is completed by ``recover``, which every job calls before it changes the
    table. So files of a half-added run are never rewritten by another job and then added again.
    """
    recover(spark, root)
    if is_done(spark, root, run_id):
        return
    fs, folders = FileSystem(spark), SwapFolders(root, run_id)
    fs.mkdirs(root)
    journal = {"run_id": run_id, "state": "staging", "partitions": []}
    fs.replace_text(folders.journal, json.dumps(journal))
    lake_writer(rows.select(*schema.fieldNames()), PARTS).mode("overwrite").save(folders.staging)
    journal["state"] = "adding"
    fs.replace_text(folders.journal, json.dumps(journal))
    _move_in(fs, folders)
    _finish(spark, fs, folders, journal)


def rewrite_without(
    spark: SparkSession,
    root: str,
    schema,
    hashes,
    hash_col: str = "patient_id_hash",
    key_of=None,
    affected: list[tuple] | None = None,
) -> list[dict]:
    """Rewrite the partitions of ``root`` holding any of ``hashes`` without those rows.

    ``hashes`` is a one-column DataFrame of pseudonyms or prepared ``RequestedKeys``.

    Returns one dict per affected partition: year, month, day, rows_before,
    rows_after, rows_removed, partition_removed, files_before, files_after.
    ``key_of`` maps the table to the same rows with a ``hash_col`` column when
    the table does not store the pseudonym (raw lines hash their ids on the
    fly). ``affected`` lists the (year, month, day) partitions already known to
    hold the pseudonyms, from an earlier scan; without it one discovery scan of
    the pseudonym and partition columns finds them.
    """
    recover(spark, root)
    fs = FileSystem(spark)
    if not fs.exists(root):
        return []
    folders = SwapFolders(root, f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")
    table = spark.read.schema(schema).parquet(root)
    keyed = key_of(table) if key_of else table
    keys = hashes if isinstance(hashes, RequestedKeys) else RequestedKeys(hashes.select(hash_col))
    if affected is None:
        # Discovery reads only the pseudonym and the partition values; the list of
        # affected days is small (bounded by the number of days) and reaches the driver.
        affected = [
            tuple(r) for r in keys.select(keyed.select(hash_col, *PARTS), hash_col).select(*PARTS).distinct().collect()
        ]
    affected = sorted({tuple(d) for d in affected})
    if not affected:
        return []
    # Only the affected partitions are read from here on (partition pruning).
    scoped = table.where(in_days(affected)).select("*", F.col("_metadata.file_path").alias("_file"))
    flagged = keys.flag(key_of(scoped).select(*scoped.columns, hash_col) if key_of else scoped, hash_col)
    stats = [
        r
        for r in flagged.groupBy(*PARTS)
        .agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if("_hit").alias("rows_removed"),
            F.count_distinct("_file").alias("files_before"),
        )
        .collect()
        if r["rows_removed"] > 0
    ]
    if not stats:
        return []
    hit_days = [tuple(r[c] for c in PARTS) for r in stats]
    fs.replace_text(folders.journal, json.dumps({"run_id": folders.run_id, "state": "staging", "partitions": []}))
    survivors = flagged.where(in_days(hit_days) & ~F.col("_hit")).select(*schema.fieldNames())
    # Rows read from their day's files need no shuffle to be written by day again, unless the day
    # is in so many files that they are better merged.
    tidy = all(r["files_before"] <= FILES_PER_DAY for r in stats)
    writer = stored_order_writer if tidy and keys.in_place and not key_of else lake_writer
    writer(survivors, PARTS).mode("overwrite").save(folders.staging)
    staged_counts = {}
    if fs.exists(folders.staging):
        staged = spark.read.schema(schema).parquet(folders.staging)
        staged_counts = {
            tuple(r[c] for c in PARTS): r["n"] for r in staged.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("n")).collect()
        }
    partitions = []
    for r in stats:
        key = tuple(r[c] for c in PARTS)
        after = int(staged_counts.get(key, 0))
        if after + r["rows_removed"] != r["rows_before"]:
            fs.delete(folders.staging)
            fs.delete(folders.journal)
            raise RuntimeError(f"staged rows do not add up for partition {key}; nothing was changed")
        partitions.append(
            {
                "year": key[0],
                "month": key[1],
                "day": key[2],
                "rows_before": int(r["rows_before"]),
                "rows_after": after,
                "rows_removed": int(r["rows_removed"]),
                "files_before": int(r["files_before"]),
            }
        )
    journal = {"run_id": folders.run_id, "state": "swapping", "partitions": partitions}
    fs.replace_text(folders.journal, json.dumps(journal))
    _swap(fs, folders, partitions)
    _finish(spark, fs, folders, journal)
    after = in_parallel(lambda p: len(fs.list_files(_part_path(root, (p["year"], p["month"], p["day"])))), partitions)
    for p, n in zip(partitions, after):
        p["files_after"] = n
        p["partition_removed"] = p["rows_after"] == 0
    return partitions


def replace_days(spark: SparkSession, root: str, schema, rows: DataFrame, expected: dict[tuple, int], writer=lake_writer, run_id: str | None = None) -> None:
    """Put ``rows`` in place of whole day partitions; a crash leaves all of them old or, after ``recover``, all new.

    ``expected`` maps each day to replace to the rows it must have afterwards (0
    removes it). If the staged rows differ, nothing changes. Call ``recover``
    before reading the table that ``rows`` come from. A ``run_id`` is noted in the
    same step, and a run of that id that is done already changes nothing.
    """
    if not expected or (run_id and is_done(spark, root, run_id)):
        return
    fs = FileSystem(spark)
    folders = SwapFolders(root, run_id or f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")
    fs.replace_text(folders.journal, json.dumps({"run_id": folders.run_id, "state": "staging", "partitions": []}))
    writer(rows.select(*schema.fieldNames()), PARTS).mode("overwrite").save(folders.staging)
    staged = spark.read.schema(schema).parquet(folders.staging).groupBy(*PARTS).agg(F.count(F.lit(1)).alias("n"))
    found = {tuple(r[c] for c in PARTS): r["n"] for r in staged.collect()}
    if found != {day: n for day, n in expected.items() if n}:
        fs.delete(folders.staging)
        fs.delete(folders.journal)
        raise RuntimeError(f"staged rows of {root} do not add up; nothing was changed")
    partitions = [{**dict(zip(PARTS, day)), "rows_after": n} for day, n in expected.items()]
    journal = {"run_id": folders.run_id, "state": "swapping", "partitions": partitions}
    fs.replace_text(folders.journal, json.dumps(journal))
    _swap(fs, folders, partitions)
    _finish(spark, fs, folders, journal)


REPORT_SCHEMA = (
    "year string, month string, day string, rows_before bigint, rows_after bigint, rows_removed bigint, "
    "partition_removed boolean, files_before int, files_after int"
)


def report_frame(spark: SparkSession, partitions: list[dict]) -> DataFrame:
    """The per-partition rewrite report (bounded by the number of affected days)."""
    rows = [
        (
            p["year"],
            p["month"],
            p["day"],
            p["rows_before"],
            p["rows_after"],
            p["rows_removed"],
            p["partition_removed"],
            p["files_before"],
            p["files_after"],
        )
        for p in partitions
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
