"""Session settings the operators rely on, and the shared work folder.

* Session time zone UTC: windows are epoch aligned in any zone, but daily
  partitions and ISO-8601 text are defined in UTC.
* ``spark.sql.variant.allowDuplicateKeys``: message decoding lets a key given
  twice take its last value instead of failing the parse.
* ``spark.sql.mapKeyDedupPolicy=LAST_WIN``: the same rule when a JSON object
  is read as a map (activity ingestion keeps the body's field order).
* ``spark.sql.maxConcurrentOutputFileWriters``: a table split by a column of a
  few values (result kind, window closed) is written with one open file per
  value, where Spark would else sort all of a task's wide rows first.  A task
  with more values than this sorts only the rest.

Outputs, quarantines and streaming state are written below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that decoding and date logic depend on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "learnpulse") -> SparkSession:
    """A session with adaptive execution on and the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  A local-mode session with neither gets a fresh
    temporary folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "learnpulse writes its outputs and streaming state there"
        )
    root = tempfile.mkdtemp(prefix="learnpulse-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's outputs below the shared checkpoint root.

    With ``fresh`` every call names a new folder, so a run never overwrites
    or has to clear the output of an earlier one.
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/learnpulse/{job}"
    if fresh:
        path = f"{path}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
