"""Session helpers: a sensible default session and a shared work folder.

Jobs that write (sinks, staging folders, stream checkpoints) place their files
under the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``
(or the SparkContext checkpoint dir). A machine-local temporary folder is only
used when the session runs in local mode and no checkpoint folder is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "vitalake", **conf: str) -> SparkSession:
    """Return a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch space.

    Uses ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint
    dir. In local mode with neither set, a fresh temporary folder is taken and
    registered as the checkpoint dir; on a cluster that is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="vitalake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/vitalake/{name}-{uuid.uuid4().hex[:12]}"
