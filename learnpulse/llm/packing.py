"""Packing of documents into training sequences of a fixed length.

Every document is tokenized and ended by a separator.  Longer ones are cut
into full sequences and a rest, and the rests share sequences, packed by
minimum bin slack: for each new sequence, subset sums over the lengths that
are left, kept as the bits of one number, give the fullest combination.

Lengths are few however many documents there are, so the packing is planned on
the count of each length.  A combination is used as often as the counts allow,
which uses up a length each time and bounds the plan by the sequence length.
Documents then find their place by their rank among those of equal length;
ranks are taken in salted groups, so a length that a third of all documents
share is no hot spot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from learnpulse.llm.staging import Workspace
from learnpulse.llm.tokens import BATCH_BYTES, WordEncoder, column_tokens
from learnpulse.llm.wordhash import small_batches

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
SALTS = 256

def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token sequences, each ended by SEPARATOR, cut into pieces.

    (doc_id, piece, start, length, ids_crc32, ids).  Only the first piece of a
    document may be shorter than ``size``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.load(tokenizer)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids, begins = column_tokens(encoder, batch.column("text"))
            ids = np.insert(ids, begins[1:], SEPARATOR).astype("<u4")
            totals = np.diff(begins) + 1
            # A document's pieces end at whole multiples of ``size`` before its own end.
            pieces = -(-totals // size)
            row = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = totals[row] - (pieces[row] - 1 - number) * size
            start = np.maximum(stop - size, 0)
            before = (np.cumsum(totals) - totals)[row]
            ends = 4 * np.append(before + start, len(ids)).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((before + start).tolist(), (before + stop).tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()), start, stop - start, pa.array(sums, pa.int64()), held]
            yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(rows, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length together fill ``room`` best."""
    steps: list[tuple[int, int, int]] = []
    reached, goal = 1, 1 << room
    mask = (goal << 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached & goal:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached & goal:
            break
    total, used = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences use each: (times, {length: pieces})."""
    counts = {length: n for length, n in counts.items() if n}
    combinations = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fullest({length: n for length, n in counts.items() if n}, size - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        combinations.append((times, used))
    return combinations


def _places(combinations: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where the pieces of each length go, by rank: rows of (length, first rank, sequence, times, offset)."""
    rows, taken, sequence = [], {}, 0
    for times, used in combinations:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, taken.get(length, 0), sequence, times, offset))
            taken[length] = taken.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id of each and its offset there.

    Needs doc_id, piece and length.  Sequences have no gaps and at most ``size`` tokens.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    groups = Workspace(pieces.sparkSession, "packing").save(groups, "groups")
    counts = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan(counts, size))
    keys = (places[:, 0] << 48) + places[:, 1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            _, first, sequence, times, offset = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            batch["sequence_id"] = sequence + (rank - first) % np.maximum(times, 1)
            batch["offset"] = offset + (rank - first) // np.maximum(times, 1) * length
            yield batch

    place = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    ranked = salted.withColumn("_place", place).join(groups.drop("_n"), ["length", "_salt"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_place") - 1).alias("_rank"))
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInPandas(assign, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place: token_pieces' columns, sequence_id and offset.

    A null or empty text is a document of the separator alone.  Repeated rows
    are packed as often as they occur.  ``with_ids`` keeps the token ids
    (little-endian 32-bit); without them only their checksums travel.
    """
    pieces = token_pieces(docs, tokenizer, size)
    pieces = pieces if with_ids else pieces.drop("ids")
    return pack(Workspace(docs.sparkSession, "packing").save(pieces, "pieces"), size)
