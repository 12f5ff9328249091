"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import vitalake
from vitalake.session import work_dir

#: Whether Spark deletes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_kept: dict[tuple, object] = {}


@cache
def _archive() -> str:
    root = Path(vitalake.__file__).resolve().parent
    return shutil.make_archive(str(Path(tempfile.mkdtemp()).resolve() / "vitalake"), "zip", root.parent, root.name)


def share_package(spark: SparkSession) -> None:
    """Send this package to Python workers, for clusters where it isn't installed."""
    spark.sparkContext.addPyFile(_archive())


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor makes Spark read the files again instead
    of repeating the work before them. The shuffle files of that work are deleted
    at once; else they fill the disks until the driver collects its garbage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def kept(kind: type, *args: object) -> object:
    """An object that a Python worker keeps between its tasks, with all it remembers.

    Spark reuses workers for later stages. So only the latest such object is kept, the one
    before goes first, and stages that need much memory themselves call ``forget``.
    """
    key = (kind, *args)
    if key not in _kept:
        forget()
        _kept[key] = kind(*args)
    return _kept[key]


def forget() -> None:
    """Drop the object that this Python worker keeps, and give back memory that Arrow no longer uses."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
