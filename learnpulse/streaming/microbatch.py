"""Micro-batch processing with versioned state tables.

A streaming job reads its topic with Structured Streaming and hands every
micro-batch to ``foreachBatch``.  The processor keeps its state (open
window partials, each key's last metric) as Parquet tables, one version per
batch, below the job folder:

    <root>/_checkpoint/                                Spark's offset and commit log
    <root>/state/<name>/batch=<id>/attempt=<a>/        state after batch <id>
    <root>/out/<name>/batch=<id>/attempt=<a>/          rows emitted by batch <id>
    <root>/_commits/batch=<id>/                        written last: names the attempt

Every attempt at a batch writes to folders of its own, so nothing is ever
overwritten.  A run removes the state that it wrote itself once two later
batches are committed, so a long run keeps a constant number of versions.  The commit record, written last, names the one
attempt that counts (and the event-time clock after it); readers only see
committed attempts, and a batch that is already committed is skipped when
Spark replays it after a restart.  So every row is emitted exactly once and
a restart from the checkpoint continues where the last run stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "id bigint, attempt string, clock_us bigint"


class VersionedStore:
    """Batch-versioned state and outputs of one streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = None
        self.closing: tuple[int, str] | None = None
        self._states: list[tuple[int, str]] = []

    # ------------------------------------------------------------ commits

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{COMMIT}, batch bigint").parquet(f"{self.root}/_commits")
        except Exception as err:  # no batch committed yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def last_complete(self, before: int | None = None) -> int | None:
        """Greatest committed batch id (below ``before`` when given)."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch") < F.lit(before))
        return commits.agg(F.max("batch")).first()[0]

    def _commit_row(self, batch_id: int | None):
        if batch_id is None:
            return None
        commits = self._commits()
        if commits is None:
            return None
        return commits.filter(F.col("batch") == F.lit(int(batch_id))).first()

    def is_committed(self, batch_id: int) -> bool:
        return self._commit_row(batch_id) is not None

    def begin(self, batch_id: int) -> bool:
        """Start an attempt at ``batch_id``; False when the batch is already committed."""
        if self.is_committed(batch_id):
            return False
        self.attempt = uuid.uuid4().hex
        return True

    def commit(self, batch_id: int, clock_us: int | None = None) -> None:
        """Mark the current attempt of ``batch_id`` as the one that counts."""
        self.spark.createDataFrame([(int(batch_id), self.attempt, clock_us)], COMMIT).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/_commits/batch={int(batch_id)}")
        for batch, path in self._states:
            if batch < batch_id - 1:
                files, old = self._files(path)
                files.delete(old, True)
        self._states = [state for state in self._states if state[0] >= batch_id - 1]

    def _files(self, path: str):
        """The file system of a path, and the path as that file system takes it."""
        context = self.spark.sparkContext
        found = context._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(context._jsc.hadoopConfiguration()), found

    def publish(self, name: str, batch_id: int, table: str) -> None:
        """Move the current attempt's output into ``table`` in one step, as that batch's folder.

        Any reader of the table sees all of a batch or nothing.  A batch that
        was published before its commit failed is there already and stays.
        """
        files, new = self._files(f"{table}/batch={int(batch_id)}")
        if not files.exists(new):
            files.mkdirs(new.getParent())
            if not files.rename(self._files(self.out_path(name, batch_id))[1], new):
                raise OSError(f"could not publish batch {batch_id} in {table}")

    def show_uncommitted(self, batch_id: int) -> None:
        """Let this reader also see the current attempt's output, without committing it.

        The batch id stays free for the next micro-batch, and later runs do not
        see what this attempt wrote.
        """
        self.closing = (int(batch_id), self.attempt)

    def clock_after(self, batch_id: int | None) -> int | None:
        """The clock recorded by a committed batch (None before the first)."""
        row = self._commit_row(batch_id)
        return row.clock_us if row else None

    # ------------------------------------------------------------ state

    def _path(self, kind: str, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{kind}/{name}/batch={int(batch_id)}/attempt={attempt}"

    def state_path(self, name: str, batch_id: int) -> str:
        """Path of a committed batch's state (or of the current attempt's)."""
        row = self._commit_row(batch_id)
        attempt = row.attempt if row else self.attempt
        return self._path("state", name, batch_id, attempt)

    def read_state(self, name: str, version: int | None, schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.state_path(name, version))

    def write_state(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self._path("state", name, batch_id, self.attempt)
        self._states.append((int(batch_id), path))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ------------------------------------------------------------ outputs

    def out_path(self, name: str, batch_id: int) -> str:
        return self._path("out", name, batch_id, self.attempt)

    def write_out(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.out_path(name, batch_id))

    def read_out(self, name: str, schema: str) -> DataFrame:
        """All rows emitted by committed attempts (``schema`` excludes batch and attempt)."""
        commits = self._commits()
        counted = self.spark.createDataFrame([self.closing] if self.closing else [], "batch bigint, attempt string")
        if commits is None and not self.closing:
            return self.spark.createDataFrame([], schema)
        if commits is not None:
            counted = counted.union(commits.select("batch", "attempt"))
        full = self.spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(f"{self.root}/out/{name}")
        # One row per batch: sent to the rows, which a shuffle would gather by batch in a single task.
        return full.join(F.broadcast(counted), ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def read_committed_out(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """The rows one committed batch emitted."""
        row = self._commit_row(batch_id)
        return self.spark.read.schema(schema).parquet(self._path("out", name, batch_id, row.attempt))


def run_stream(
    stream: DataFrame,
    process,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> None:
    """Run ``process(batch_df, batch_id)`` on every micro-batch until the stream ends or is stopped.

    By default that is when everything available is read; ``availableNow``
    honours the source's per-trigger limits, so a replay is still cut into
    several micro-batches.  With ``{"processingTime": "10 seconds"}`` the
    stream goes on until it is stopped.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
