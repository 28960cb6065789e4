"""Where jobs keep their outputs and checkpoints.

Jobs write under the folder the session names in ``spark.checkpoint.dir``, which
on a cluster is shared storage every executor and the driver can reach. Only
when a session has no such folder (a local session) does this module make one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one when the session names none."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, unique per call."""
    return f"{checkpoint_root(spark)}/skyledger/{job}/{uuid.uuid4().hex}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write job into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    fs, path = _filesystem(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(path))


def last_committed(spark: SparkSession, parent: str) -> str | None:
    """The last folder by name under ``parent`` whose Spark write job finished; None if there is none."""
    fs, path = _filesystem(spark, parent)
    names = sorted((status.getPath().getName() for status in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
    return next((f"{parent}/{name}" for name in names if is_committed(spark, f"{parent}/{name}")), None)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process wrote itself earlier in the same run."""
    fs, path = _filesystem(spark, folder)
    fs.delete(path, True)
