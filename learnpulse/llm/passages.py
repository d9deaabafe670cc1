"""Removal of passages that repeat within or across documents.

A passage is a run of 20 words.  Of every passage that occurs more than once
the first occurrence stays (the least doc_id, then the earliest start), and
every word of the later ones goes.

The passages are the edges of a De Bruijn graph over the corpus's words.
Only repeated edges matter, and they are found in two steps so that not every
edge of the corpus is shuffled:

* From each run of 20 words, one short run inside it is picked by its content
  alone, so equal passages pick equal seeds.  About one word in seven starts a
  seed.  Seeds that occur once cannot lie in a repeated passage.
* Edges around repeated seeds are then counted exactly, each with its first
  source.  Joined back, successive edges of a document whose sources also
  follow each other form one unbranched path, and a path becomes one span
  (document, start, length, source, source start).

A second hash of each edge is compared with the one at its source, so that a
chance collision removes nothing.  Documents equal to an earlier one are
removed whole before all this, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from learnpulse.llm.near_duplicates import text_keys
from learnpulse.llm.staging import Workspace
from learnpulse.llm.wordhash import column_words, mix, small_batches, window_hashes

PASSAGE_WORDS = 20
SEED_WORDS = 8
_SEEDS = PASSAGE_WORDS - SEED_WORDS + 1


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``size`` successive values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def window_seeds(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each passage, its seed, hashes of all picked seeds with repeats, their places).

    The seed of a passage is the least hash among its runs of SEED_WORDS.
    """
    n = len(words) - SEED_WORDS + 1
    if n < _SEEDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.zeros(n, dtype=np.uint64)
    for j in range(SEED_WORDS):
        short = short * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
    short = mix(short) | np.uint64(1)
    least = _sliding(short, _SEEDS, np.minimum)
    _, inside = window_hashes(words, begins, PASSAGE_WORDS)
    valid = np.zeros(len(least), dtype=np.uint64)
    valid[inside] = least[inside]
    # A run is picked if it is the least of some passage that holds it.
    padded = np.concatenate([np.zeros(_SEEDS - 1, np.uint64), valid, np.zeros(_SEEDS - 1, np.uint64)])
    picked = np.flatnonzero(_sliding(padded, _SEEDS, np.maximum)[:n] == short)
    return inside, least[inside], picked, short[picked]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def seeds(docs: DataFrame) -> DataFrame:
    """(doc_id, key1, key2, seeds) of every document of at least one passage."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, begins = column_words(batch.column("text"))
            long = np.flatnonzero(np.diff(begins) >= PASSAGE_WORDS)
            if not len(long):
                continue
            keys = [pa.array(key[long].view(np.int64)) for key in text_keys(words, begins)]
            _, _, place, found = window_seeds(words, begins)
            ends = np.append(0, np.searchsorted(place, begins[1:])[long])
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(long)), *keys, _lists(found, ends)],
                names=["doc_id", "key1", "key2", "seeds"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, key1 long, key2 long, seeds array<long>")


def edges(texts: DataFrame) -> DataFrame:
    """The passages that hold one of their document's repeated seeds: (edge, proof, doc_id, start)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, begins = column_words(batch.column("text"))
            first, seed, _, _ = window_seeds(words, begins)
            hashes, _ = window_hashes(words, begins, PASSAGE_WORDS)
            proofs, _ = window_hashes(mix(words + np.uint64(1)), begins, PASSAGE_WORDS)
            row = np.searchsorted(begins, first, side="right") - 1
            repeated = batch.column("repeated")
            known = repeated.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            kept = np.flatnonzero(np.isin(seed, known))
            columns = [
                pa.array(hashes[kept].view(np.int64)),
                pa.array((proofs[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                batch.column("doc_id").take(pa.array(row[kept])),
                pa.array((first - begins[row])[kept].astype(np.int32)),
            ]
            yield pa.record_batch(columns, names=["edge", "proof", "doc_id", "start"])

    return texts.mapInArrow(rows, "edge long, proof int, doc_id long, start int")


def repeated_spans(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Spans of later occurrences: (doc_id, start, length, source_id, source_start), in words.

    Successive spans of a document may overlap.  Reads doc_id and text.
    """
    found = workspace.save(seeds(docs), "seeds")
    key = ["key1", "key2"]
    firsts = workspace.save(found.groupBy(*key).agg(F.min("doc_id").alias("source_id")), "firsts")
    known = found.select("doc_id", *key).join(firsts, key)
    copies = known.where("doc_id <> source_id").select(
        "doc_id", F.lit(0).alias("start"), F.lit(None).cast("int").alias("length"), "source_id", F.lit(0).alias("source_start")
    )
    copies = workspace.save(copies.distinct(), "copies")

    own = found.join(firsts.select("source_id"), found.doc_id == firsts.source_id, "left_semi").select("doc_id", "seeds")
    own = workspace.save(own.dropDuplicates(["doc_id"]).select("doc_id", F.explode("seeds").alias("seed")), "own-seeds")
    repeated = workspace.save(own.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "repeated-seeds")
    held = own.join(repeated, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("repeated"))
    held = workspace.save(held, "held")
    workspace.drop(found, firsts, own, repeated)

    texts = docs.select("doc_id", "text").join(held, "doc_id").dropDuplicates(["doc_id"])
    passages = workspace.save(edges(texts), "edges")
    first = F.min(F.struct("doc_id", "start", "proof")).alias("first")
    sources = passages.groupBy("edge").agg(F.count("*").alias("n"), first).where("n > 1")
    sources = workspace.save(
        sources.select("edge", F.col("first.doc_id").alias("source_id"), F.col("first.start").alias("source_start"), F.col("first.proof").alias("proof")),
        "sources",
    )
    later = passages.join(sources, ["edge", "proof"]).where("doc_id <> source_id or start <> source_start")

    # A path goes on while the document and its source both move on by one word.
    along = Window.partitionBy("doc_id").orderBy("start")
    step = F.struct(F.col("start") - 1, "source_id", F.col("source_start") - 1)
    goes_on = F.lag(F.struct("start", "source_id", "source_start")).over(along) == step
    paths = later.withColumn("path", F.when(goes_on, None).otherwise(F.col("start")))
    paths = paths.withColumn("path", F.last("path", ignorenulls=True).over(along))
    spans = paths.groupBy("doc_id", "path").agg(
        (F.count("*") + PASSAGE_WORDS - 1).cast("int").alias("length"),
        F.min(F.struct("start", "source_id", "source_start")).alias("head"),
    )
    spans = spans.select("doc_id", F.col("path").alias("start"), "length", "head.source_id", "head.source_start")
    return workspace.save(spans.union(copies), "spans")


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with its text cut, and n_words and n_removed added.

    The kept words are joined by single spaces where anything was removed;
    other texts stay as they are.  A null text has no words and stays null.
    Rows that repeat a doc_id count as one document and get equal results.
    """
    workspace = Workspace(docs.sparkSession, "passages")
    spans = repeated_spans(docs, workspace)
    by_doc = workspace.save(
        spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_spans")), "spans-by-document"
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            gone = np.zeros(len(words), dtype=bool)
            for span in found if found is not None else ():
                length = span["length"]
                gone[span["start"] : len(words) if length is None or length != length else span["start"] + int(length)] = True
            removed = int(gone.sum())
            if removed:
                text = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode("utf-8", "surrogatepass")
            rows.append((text, len(words), removed))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = docs.join(by_doc, "doc_id", "left").withColumn("_cut", cut("text", "_spans"))
    kept = [F.col("_cut.text").alias("text") if name == "text" else F.col(name) for name in docs.columns if name not in ("n_words", "n_removed")]
    return joined.select(*kept, "_cut.n_words", "_cut.n_removed")


def kept_digest(text: str | None) -> str:
    """SHA-256 of a text's words joined by single spaces."""
    return hashlib.sha256(b" ".join((text or "").encode("utf-8", "surrogatepass").split())).hexdigest()
