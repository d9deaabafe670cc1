"""Sharding by extendible hashing: only oversized shards split.

A document's place is the bit string of its key's hash.  A shard is a prefix of
such strings; the directory starts with the empty prefix, and a prefix whose
documents exceed the limit splits on one more bit.  Hot spots therefore split
deeper while the rest of the directory stays short.

The directory is found from sums over prefixes, a few bits at a time, so the
documents are only ever grouped, never moved per split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from learnpulse.llm.staging import Workspace

SHARD_BYTES = 64 << 20
_BITS = 128


def _prefix(depth: int | F.Column) -> F.Column:
    return F.substring("bits", 1, depth) if isinstance(depth, int) else F.substring(F.col("bits"), F.lit(1), depth)


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, bytes, shard, depth, shard_bytes) for every row of ``docs``.

    ``bytes`` is the UTF-8 length of the text, 0 where it is null.  Shards are
    named by their hash prefix; the empty prefix is the only shard of a small
    table.  No shard exceeds ``limit`` unless it is a single larger document.
    Rows that repeat a doc_id share a hash; past its 64 bits they are told
    apart by a row number, so even a key with most of the rows splits.
    """
    workspace = Workspace(docs.sparkSession, "sharding")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = workspace.save(docs.select("doc_id", size.alias("bytes"), F.monotonically_increasing_id().alias("row")), "sizes")
    bits = [F.lpad(F.bin(F.xxhash64(name, F.lit(i))), 64, "0") for i, name in enumerate(("doc_id", "row"))]
    rows = rows.select("doc_id", "bytes", F.concat(*bits).alias("bits"))

    directory, rest, depth = None, rows, 0
    largest = rows.agg(F.sum("bytes")).first()[0] or 0
    while True:
        deeper = min(_BITS, depth + max(0, math.ceil(math.log2(max(largest, 1) / limit))) + 3)
        cells = rest.groupBy(_prefix(deeper).alias("bits")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        at = F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("depth")
        nodes = cells.select("bits", "bytes", "n", at).groupBy(_prefix(F.col("depth")).alias("shard"), "depth")
        nodes = workspace.save(nodes.agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n")), "prefixes")
        fits = (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == _BITS)
        whole = nodes.where(fits)
        parents = whole.select(F.col("shard").alias("_parent"))
        leaves = whole.join(parents, F.expr(f"depth > {depth} and substring(shard, 1, depth - 1) = _parent"), "left_anti")
        directory = leaves if directory is None else directory.union(leaves)
        over = nodes.where(~fits & (F.col("depth") == deeper)).select(F.col("shard").alias("_over"), "shard_bytes")
        largest = over.agg(F.max("shard_bytes")).first()[0]
        if largest is None:
            break
        rest = workspace.save(rest.join(over, _prefix(deeper) == F.col("_over"), "left_semi"), "oversized")
        depth = deeper
    directory = workspace.save(directory.select("shard", "depth", "shard_bytes"), "directory")
    depths = [row["depth"] for row in directory.select("depth").distinct().collect()]
    reached = rows.withColumn("_depth", F.explode(F.array(*[F.lit(d) for d in sorted(depths)] or [F.lit(0)])))
    found = reached.withColumn("_prefix", _prefix(F.col("_depth"))).join(
        directory, (F.col("_prefix") == F.col("shard")) & (F.col("_depth") == F.col("depth"))
    )
    return found.select("doc_id", "bytes", "shard", "depth", "shard_bytes")
