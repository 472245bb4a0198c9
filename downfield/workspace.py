"""Where jobs keep the tables, models and stream checkpoints they write.

Jobs write below the folder named by the session's `spark.checkpoint.dir`,
which on a cluster points at shared storage. Each run takes a fresh
subfolder, so runs never overwrite each other. Only a local session may
leave the setting out: a private temporary folder is then created and used
for the rest of the application. On a cluster such a folder would be a
different one on every machine, so there a missing setting is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session, or a private local one if the setting is absent.

    `spark.checkpoint.dir` cannot be changed on a running session, so the
    private folder is remembered per application instead of being set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of {master} share")
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = _LOCAL_ROOTS.setdefault(app, tempfile.mkdtemp(prefix="downfield-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of `job`."""
    return os.path.join(work_root(spark), "downfield", f"{job}-{uuid.uuid4().hex[:12]}")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the work root, for results that later jobs reuse."""
    return os.path.join(work_root(spark), "downfield", *parts)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Where tasks read and write files of their own, and the path there."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def with_known_size(table: DataFrame, job: str) -> DataFrame:
    """Write a table that is probably small and read it back.

    Spark then knows its size before it plans a join with it: a small table is
    sent to the rows it is joined with, and those are not shuffled. A large one
    is joined like any other.
    """
    path = new_run_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
