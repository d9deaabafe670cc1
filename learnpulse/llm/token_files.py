"""Token files: a corpus as compressed token ids, in order of doc_id.

A folder of token files holds two Parquet tables.  ``ids`` has one row for a run of
whole documents (see ``idcoder`` for the payload), and ``index`` says how many ids
come before each run.  Runs belong to ranges of doc_id, so a reader that wants
some documents opens the files of their range only.

    shard        the first doc_id of the range
    part         number of the run in its range, from 0
    doc_ids      the run's documents, ascending
    sizes        their numbers of ids
    payload      the ids of all of them
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from learnpulse.llm.idcoder import decode_ids, encode_ids
from learnpulse.llm.tokens import BATCH_BYTES, WordEncoder, column_tokens
from learnpulse.llm.wordhash import small_batches

#: A run ends with the document that brings it to this many ids.
RUN_IDS = 4 << 20
#: Bytes of ids that a reading task hands on at a time.
READ_BYTES = 8 << 20

_IDS = "shard long, part int, doc_ids array<long>, sizes array<long>, payload binary"
_INDEX = "shard long, part int, start long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every document (doc_id, text), end it with ``end_id`` and write the files at ``path``.

    A null or empty text is a document of the end id alone.  Repeated rows are
    written as often as they occur, and rows without a doc_id come first.  An
    empty table gives tables without rows.  ``path`` must not exist yet.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer)
        shard, part, count = None, 0, 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def run() -> pa.RecordBatch:
            ids, sizes, names = zip(*held)
            columns = [[shard], [part], [[name for some in names for name in some]], [np.concatenate(sizes)], [encode_ids(np.concatenate(ids))]]
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["shard", "part", "doc_ids", "sizes", "payload"])

        for batch in small_batches(batches, "text", 2 * BATCH_BYTES):
            ids, begins = column_tokens(encoder, batch.column("text"))
            names = batch.column("doc_id").to_pylist()
            if not part and not held:
                shard = names[0]
            held.append((np.insert(ids, begins[1:], end_id), np.diff(begins) + 1, names))
            count += len(ids) + len(names)
            if count >= RUN_IDS:
                yield run()
                part, count = part + 1, 0
                held.clear()
        if held:
            yield run()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(runs, _IDS).write.option("compression", "none").parquet(f"{path}/ids")

    sizes = docs.sparkSession.read.schema(_IDS).parquet(f"{path}/ids")
    sizes = sizes.select("shard", "part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_ids"))
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range of documents meets the others here, never one for each document.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(F.col("shard").alias("_shard"), earlier(Window.orderBy("shard")).alias("_before"))
    inside = sizes.withColumn("_inside", earlier(Window.partitionBy("shard").orderBy("part")))
    index = inside.join(shards, F.col("shard").eqNullSafe(F.col("_shard")))
    index.select("shard", "part", (F.col("_before") + F.col("_inside")).alias("start"), "n_ids").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    32-bit integers.  A damaged block fails the read by its checksum.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names, sizes, start, payload = (batch.column(c)[row] for c in ("doc_ids", "sizes", "start", "payload"))
                ids = decode_ids(payload.as_py()).astype("<u4")
                names, sizes = names.values, sizes.values.to_numpy()
                ends = np.append(0, np.cumsum(sizes))
                at = 0
                while at < len(sizes):
                    to = max(int(np.searchsorted(ends, ends[at] + READ_BYTES // 4, side="right")) - 1, at + 1)
                    bytes_at = (4 * (ends[at : to + 1] - ends[at])).astype(np.int32)
                    held = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(bytes_at), pa.py_buffer(ids[ends[at] : ends[to]])])
                    begins = pa.array(start.as_py() + ends[at:to])
                    yield pa.record_batch([names.slice(at, to - at), begins, pa.array(sizes[at:to]), held], names=["doc_id", "start", "n_tokens", "ids"])
                    at = to

    runs = spark.read.schema(_IDS).parquet(f"{path}/ids")
    index = spark.read.schema(_INDEX).parquet(f"{path}/index").select(F.col("shard").alias("_shard"), F.col("part").alias("_part"), "start")
    placed = runs.join(index, F.col("shard").eqNullSafe(F.col("_shard")) & (F.col("part") == F.col("_part")))
    return placed.select("doc_ids", "sizes", "start", "payload").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
