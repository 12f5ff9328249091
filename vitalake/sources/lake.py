"""Partitioned lake folders: writing days in place and file-level upkeep.

File operations go through the Hadoop FileSystem of the session, so the same
code works on HDFS, object stores with a Hadoop connector and local disk. Only
partition lists (bounded by the number of days) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vitalake.sources.tables import Day, day_tuple


class FileSystem:
    """Thin access to the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder; Hadoop reports a failed move by its result, which raises here."""
        parent = self._path(dst).getParent()
        fs = self._fs(src)
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> bool:
        """Remove a path this library created (recursively)."""
        return bool(self._fs(path).delete(self._path(path), True))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs(pattern).globStatus(self._path(pattern))
        if statuses is None:
            return []
        return [str(s.getPath().toString()) for s in statuses]

    def list_files(self, path: str) -> list[str]:
        """Data files directly inside a folder (hidden and marker files left out)."""
        if not self.exists(path):
            return []
        out = []
        for s in self._fs(path).listStatus(self._path(path)):
            name = s.getPath().getName()
            if s.isFile() and not name.startswith(("_", ".")):
                out.append(str(s.getPath().toString()))
        return out

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Write a small file whole or not at all: under another name first, then moved."""
        self.write_text(f"{path}.new", text)
        if self.exists(path):
            self.delete(path)
        self.rename(f"{path}.new", path)

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


# Folder operations issued at once from the driver. Each is a metadata call to
# the file system, so running them side by side hides their latency.
PARALLEL_FILE_OPS = 16


def in_parallel(fn: Callable, items: Iterable, workers: int = PARALLEL_FILE_OPS) -> list:
    """Apply ``fn`` to each item from a small thread pool; results in item order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


PSEUDONYM = "patient_id_hash"


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every day it holds rows for. The
    REBALANCE hint shuffles by the partition columns, and adaptive execution
    both merges small days into one task and splits a day too large for one.
    Tables keyed by a pseudonym are also sorted by it inside each file, so the
    Parquet min/max statistics of a row group cover a narrow range of
    pseudonyms and an erasure's pushed-down IN list skips most row groups.
    """
    return by_pseudonym(df.hint("rebalance", *partition_by), partition_by)


def by_pseudonym(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Sort each task's rows by output partition and pseudonym, if the table has one."""
    return df.sortWithinPartitions(*partition_by, PSEUDONYM) if PSEUDONYM in df.columns else df


def lake_writer(df: DataFrame, partition_by: list[str], fmt: str = "parquet"):
    """Writer for a partitioned lake table, clustered by partition."""
    return table_writer(clustered(df, partition_by), partition_by, fmt)


def stored_order_writer(df: DataFrame, partition_by: list[str], fmt: str = "parquet"):
    """Writer for rows just read from a table of the same partitions: they go back without a shuffle."""
    return table_writer(by_pseudonym(df, partition_by), partition_by, fmt)


def table_writer(df: DataFrame, partition_by: list[str], fmt: str = "parquet"):
    """Writer that keeps the rows as they are dealt, with a Parquet bloom filter
    on the pseudonym when the table has one. The filter is as large as a file's
    pseudonyms need; else each small file would hold one of a megabyte. Pseudonyms
    and record ids are hexadecimal text, which zstd halves and Spark's default
    compression leaves as it is."""
    writer = df.write.partitionBy(*partition_by).format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if fmt == "parquet" and PSEUDONYM in df.columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{PSEUDONYM}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    return writer


def partition_dir(root: str, day: Day, prefix: str = "") -> str:
    y, m, d = day_tuple(day)
    return f"{root}/{prefix}year={y}/month={m}/day={d}"


def replace_days(
    df: DataFrame,
    root: str,
    days: Iterable,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    present: set | None = None,
) -> None:
    """Replace the given arrival days of a partitioned table with ``df``'s rows.

    Days present in ``df`` are swapped in by dynamic partition overwrite; days of
    ``days`` with no rows in ``df`` are removed, so an emptied day does not keep
    its old rows. Days outside ``days`` are not touched. Running it twice with
    the same input leaves the same table.
    """
    partition_by = partition_by or ["year", "month", "day"]
    wanted = {day_tuple(d) for d in days}
    # Partition keys written by this run: bounded by the days times the extra keys.
    if present is None:
        present = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    written = present
    lake_writer(df, partition_by, fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root)
    fs = FileSystem(df.sparkSession)
    # One listing of the table's day folders, then removal of the requested
    # days this run wrote nothing to.
    pattern = "/".join([root] + [f"{c}=*" for c in partition_by])
    stale = []
    for path in fs.glob(pattern):
        key = tuple(part.split("=", 1)[1] for part in path.split("/")[-len(partition_by):])
        if key[-3:] in wanted and key not in written:
            stale.append(path)
    in_parallel(fs.delete, stale)


def import_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Store a DataFrame as a new partitioned Parquet table at ``root`` and return it.

    Refuses to write over an existing folder.
    """
    partition_by = partition_by or ["year", "month", "day"]
    lake_writer(df, partition_by).mode("errorifexists").save(root)
    return root


def write_batch_files(
    df: DataFrame,
    root: str,
    batch_id: int | str,
    partition_by: list[str],
    fmt: str = "parquet",
    replace_foreign: bool = False,
) -> int:
    """Add one micro-batch's rows to a partitioned folder, safe to replay.

    The batch is written to a staging folder, then each file is moved into its
    partition under a name made from the batch id. Replaying the same batch
    first removes files of that batch, so a line is stored exactly once. With
    ``replace_foreign``, files in a touched partition that no batch wrote (an
    earlier bulk load) are removed too, so the stream rewrites the days it
    touches. A job outside the streams gives a name of its own as ``batch_id``.
    Returns the number of files moved.
    """
    fs = FileSystem(df.sparkSession)
    tag = f"{batch_id}-" if isinstance(batch_id, str) else f"batch-{batch_id:010d}-"
    staging = f"{root.rstrip('/')}/_staging/batch={batch_id}"
    lake_writer(df, partition_by, fmt).mode("overwrite").save(staging)
    depth = "/".join("*" for _ in partition_by)
    touched = {}
    for path in fs.glob(f"{staging}/{depth}/part-*"):
        rel = "/".join(path.split("/")[-len(partition_by) - 1 : -1])
        touched.setdefault(rel, []).append(path)
    def place(item) -> int:
        rel, files = item
        target = f"{root.rstrip('/')}/{rel}"
        for old in fs.glob(f"{target}/*"):
            name = old.rsplit("/", 1)[1]
            if name.startswith(tag) or (replace_foreign and not name.startswith("batch-")):
                fs.delete(old)
        for i, path in enumerate(sorted(files)):
            ext = path.rsplit("/", 1)[1].split(".", 1)[1] if "." in path.rsplit("/", 1)[1] else fmt
            fs.rename(path, f"{target}/{tag}{i:05d}.{ext}")
        return len(files)

    moved = sum(in_parallel(place, touched.items()))
    fs.delete(staging)
    return moved


def drop_foreign_files(spark: SparkSession, root: str, days: Iterable) -> None:
    """Remove files of the given day partitions that no streaming batch wrote."""
    fs = FileSystem(spark)

    def clear(day) -> None:
        for old in fs.glob(f"{partition_dir(root, day)}/*"):
            if not old.rsplit("/", 1)[1].startswith("batch-"):
                fs.delete(old)

    in_parallel(clear, days)
