"""Groups of near-duplicate documents by weighted Jaccard similarity.

A text is a weighted set of its runs of five words.  A run's weight is how
often it occurs in the text, times a mild factor for how rare it is in the
corpus.  Two texts are linked where the shared weight is at least 0.8 of the
joint weight, and a group is a set of documents joined by links.

Improved consistent weighted sampling draws one run of words from each text
so that two texts draw the same one with a probability equal to their
similarity.  Texts that agree on all the draws of some band become candidates,
and every candidate is verified on the whole texts.

* Exact copies are folded into one text first, however many there are.
* A bucket's members are first compared with its best connected member, not
  with each other.  Members that are then still in different groups are
  compared directly where their rarest runs of words allow a link at all, so
  no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from learnpulse.llm.components import connected_components
from learnpulse.llm.staging import Workspace
from learnpulse.llm.wordhash import column_words, mix, small_batches, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: At similarity 0.8 a pair agrees on some band of three draws with probability 0.998.
BANDS = 9
BAND_DRAWS = 3
#: Text drawn from at a time, so that the temporary arrays stay in a core's cache.
DRAW_BYTES = 1 << 18

#: Slots of the table of document frequencies, and how much rarity can add to a weight.
FREQUENCY_SLOTS = 1 << 16
RARITY_WEIGHT = 0.25

#: Places of the table that tells which documents' texts are worth reading again.
MARK_PLACES = 1 << 25

#: Texts whose total weights differ by less than this factor are compared together.
WEIGHT_CLASS = 1.03
#: Allows for rounding where sums of weights are compared.
_LEAST = 1 - 1e-6

_ODD = np.uint64(0xD6E8FEB86659FD93)


def text_keys(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit key of each row's word sequence, as two columns."""
    rows = len(begins) - 1
    sizes = np.diff(begins)
    place = (np.arange(len(words)) - np.repeat(begins[:-1], sizes)).astype(np.uint64)
    keys = []
    for seed in (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)):
        total = np.zeros(rows, dtype=np.uint64)
        full = np.flatnonzero(sizes)
        if len(full):
            total[full] = np.add.reduceat(mix(words ^ mix(place + seed)), begins[:-1][full])
        keys.append(mix(total + sizes.astype(np.uint64)))
    return keys[0], keys[1]


def shingles(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, occurrences), sorted by row and shingle.

    A text of one to four words has one shingle, all of it.
    """
    found, first = window_hashes(words, begins, SHINGLE_WORDS)
    row = np.searchsorted(begins, first, side="right") - 1
    sizes = np.diff(begins)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        found = np.concatenate([found, text_keys(words, begins)[0][short]])
        row = np.concatenate([row, short])
    # Row and hash share one number (48 bits of hash), which sorts faster than two columns.
    both = np.sort((row.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
    at = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    times = np.diff(np.append(at, len(both)))
    return (both[at] >> np.uint64(48)).astype(np.int64), both[at] << np.uint64(16), times


def _slot(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(40)).astype(np.int64) % FREQUENCY_SLOTS


def rarity(docs: DataFrame) -> np.ndarray:
    """A factor from 1 to 1 + RARITY_WEIGHT for each slot of shingles, from all documents.

    Shingles share the slots of a table of fixed size, so the counts fit any
    corpus; widespread passages stand out from the rest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FREQUENCY_SLOTS, dtype=np.int64), 0
        for batch in small_batches(batches, "text", 1 << 20):
            row, found, _ = shingles(*column_words(batch.column("text")))
            seen += np.bincount(_slot(found), minlength=FREQUENCY_SLOTS)
            texts += len(np.unique(row))
        slots = np.flatnonzero(seen)
        yield pa.record_batch([np.append(slots, -1), np.append(seen[slots], texts)], names=["slot", "n"])

    counts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "slot long, n long")
    rows = counts.groupBy("slot").agg(F.sum("n").alias("n")).toPandas().set_index("slot")["n"]
    texts = int(rows.get(-1, 0))
    seen = rows.drop(-1, errors="ignore")
    table = np.zeros(FREQUENCY_SLOTS)
    table[seen.index.to_numpy(dtype=np.int64)] = seen.to_numpy()
    return 1 + RARITY_WEIGHT * np.log1p(texts / np.maximum(table, 1)) / np.log1p(max(texts, 1))


def _uniforms(low: np.ndarray, high: np.ndarray, draw: int) -> Iterator[np.ndarray]:
    """Independent numbers between 0 and 1 for each shingle, in 32-bit steps that the processor takes side by side."""
    odd = np.random.default_rng(draw).integers(0, 1 << 32, 16, dtype=np.uint32) | np.uint32(1)
    x = low * odd[0] + high * odd[1] + odd[2]
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    for k in range(3, 16, 2):
        y = x * odd[k]
        y ^= y >> np.uint32(15)
        y *= odd[k + 1] if k + 1 < 16 else np.uint32(0x9E3779B1)
        y >>= np.uint32(8)
        yield (y.view(np.int32).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def draw(row: np.ndarray, found: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band hashes of every row that has shingles: (rows, rows x BANDS)."""
    if not len(row):
        return row, np.zeros((0, BANDS), dtype=np.uint64)
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    sizes = np.diff(np.append(starts, len(row)))
    log_weight = np.log(weight).astype(np.float32)
    low, high = (found >> np.uint64(16)).astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i in range(BANDS * BAND_DRAWS):
        uniform = _uniforms(low, high, i)
        r = -np.log(next(uniform) * next(uniform))
        log_c = np.log(-np.log(next(uniform) * next(uniform)))
        beta = next(uniform)
        t = np.floor(log_weight / r + beta)
        log_a = log_c - r * (t - beta + 1)
        least = np.flatnonzero(log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes))
        pick = least[np.searchsorted(least, starts)]
        drawn = mix(found[pick] ^ mix(t[pick].astype(np.int64).astype(np.uint64) + np.uint64(i)))
        bands[:, i // BAND_DRAWS] = mix(bands[:, i // BAND_DRAWS] * _ODD + drawn + np.uint64(i))
    return row[starts], bands


def sketch(docs: DataFrame, factors: np.ndarray) -> DataFrame:
    """(doc_id, key1, key2, bands) of every document that has a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", DRAW_BYTES):
            words, begins = column_words(batch.column("text"))
            key1, key2 = text_keys(words, begins)
            row, found, times = shingles(words, begins)
            kept, bands = draw(row, found, times * factors[_slot(found)])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(kept) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))
            )
            ids = batch.column("doc_id").take(pa.array(kept))
            keys = [pa.array(key[kept].view(np.int64)) for key in (key1, key2)]
            yield pa.record_batch([ids, *keys, lists], names=["doc_id", "key1", "key2", "bands"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, key1 long, key2 long, bands array<long>")


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARK_PLACES)).alias("place")


def marks(ids: DataFrame) -> np.ndarray:
    """A table of fixed size, one bit a place, in which the places of all ``ids`` (doc_id) are marked."""
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = ids.select(_place()).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(MARK_PLACES // 64, dtype="<i8")
    table[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def shingle_sets(docs: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(doc_id, set): each whole text's shingles as 32-bit hashes, repeated as often as they occur.

    With ``ids`` (doc_id), only of the documents named there, each once.  Texts are
    then read where they lie: those without a mark are passed over at once, and of
    the others only the sets are moved to meet ``ids``.
    """
    marked = marks(ids) if ids is not None else None

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if marked is None:
            yield from batches
            return
        for batch in batches:
            place = batch.column("place").to_numpy()
            yield batch.filter(pa.array((marked[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(wanted(batches), "text", 1 << 20):
            row, found, times = shingles(*column_words(batch.column("text")))
            hashes = np.repeat((found >> np.uint64(32)).astype("<u4"), times).tobytes()
            ends = 4 * np.append(0, np.cumsum(np.bincount(row, times, len(batch)))).astype(np.int32)
            sets = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
            yield pa.record_batch([batch.column("doc_id"), sets], names=["doc_id", "set"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _place())
    sets = texts.mapInArrow(rows, "doc_id long, set binary")
    return sets if ids is None else sets.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _weights(sets: pa.Array, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and shingle as one sorted number, and the shingle's weight there."""
    ends = np.frombuffer(sets.buffers()[1], np.int32)[sets.offset : sets.offset + len(sets) + 1].astype(np.int64) // 4
    hashes = np.frombuffer(sets.buffers()[2], "<u4")[ends[0] : ends[-1]] if sets.buffers()[2] else np.zeros(0, "<u4")
    both = (np.repeat(np.arange(len(sets), dtype=np.uint64), np.diff(ends)) << np.uint64(32)) | hashes
    at = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    times = np.diff(np.append(at, len(both)))
    return both[at], times * factors[_slot(both[at] << np.uint64(32))]


def similarity(left: pa.Array, right: pa.Array, factors: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle sets in each row."""
    (one, weight_one), (two, weight_two) = _weights(left, factors), _weights(right, factors)
    _, in_one, in_two = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    rows = lambda keys: (keys >> np.uint64(32)).astype(np.int64)
    shared = np.bincount(rows(one[in_one]), np.minimum(weight_one[in_one], weight_two[in_two]), len(left))
    total = np.bincount(rows(one), weight_one, len(left)) + np.bincount(rows(two), weight_two, len(left))
    return shared / np.maximum(total - shared, 1e-9)


def verify(pairs: DataFrame, sets: DataFrame, factors: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "set_a", 1 << 20), "set_b", 1 << 20):
            near = similarity(batch.column("set_a"), batch.column("set_b"), factors) >= SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(near))

    # Only sets that some pair needs are moved.
    a, b = (
        sets.select(F.col("doc_id").alias(side), F.col("set").alias(f"set_{side}")).join(pairs.select(side), side, "left_semi")
        for side in ("a", "b")
    )
    return pairs.join(a, "a").join(b, "b").mapInArrow(rows, "a long, b long")


def possible_pairs(split: DataFrame, sets: DataFrame, factors: np.ndarray, workspace: Workspace) -> DataFrame:
    """The pairs (a, b) of different components, one of them ``apart``, that can be similar enough.

    ``split`` has doc, component and apart.  With a text's shingles in order of
    rarity, two texts share no more weight than either has from their first
    common shingle on.  So similar texts have a common shingle early in both,
    and the many texts that share only what all of a large group has never meet.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "set", 1 << 20):
            both, weight = _weights(batch.column("set"), factors)
            row = (both >> np.uint64(32)).astype(np.int64)
            total = np.bincount(row, weight, len(batch))[row]
            share = (weight / total).astype(np.float32)
            docs = batch.column("doc_id").take(pa.array(row))
            shingle = (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.record_batch([docs, shingle, share, total], names=["doc", "shingle", "share", "total"])

    wanted = sets.join(split.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
    found = workspace.save(wanted.mapInArrow(weigh, "doc long, shingle long, share float, total double"), "shingles")
    # A shingle of one text links nothing.  All such come after the shared ones, so these alone are ordered.
    shared = workspace.save(found.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-shingles")
    from_here = Window.partitionBy("doc").orderBy(F.desc("texts"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    early = found.drop("total").join(shared, "shingle").withColumn("left", F.sum("share").over(from_here))
    # A text's total is looked up for the few rows kept, so that the many others are moved without it.
    totals = found.groupBy("doc").agg(F.max("total").alias("total"))
    early = early.where(F.col("left") >= _LEAST * SIMILARITY).join(totals, "doc").join(split, "doc")
    early = early.withColumn("left", F.col("left") * F.col("total"))
    early = workspace.save(early.select("doc", "component", "apart", "shingle", "left", "total"), "early-shingles")
    workspace.drop(found, shared)

    # Texts meet by shingle and by class of total weight, which tells how early the shingle must be.
    share, step = _LEAST * SIMILARITY / (1 + SIMILARITY), np.log(WEIGHT_CLASS)
    weight_class = lambda total: F.floor(F.log(total) / step)
    x = early.where("apart").select(
        "shingle", *[F.col(c).alias(f"x_{c}") for c in ("doc", "component", "left", "total")],
        F.explode(F.sequence(weight_class(F.col("total") * SIMILARITY * _LEAST), weight_class(F.col("total") / SIMILARITY / _LEAST))).alias("class"),
    )
    x = x.where(F.col("x_left") >= share * (F.col("x_total") + _LEAST * F.exp(F.col("class") * step)))
    y = early.withColumn("class", weight_class(F.col("total")))
    needed = share * (F.col("x_total") + F.col("total"))
    met = x.join(y, ["shingle", "class"]).where((F.col("x_component") != F.col("component")) & (F.least("x_left", "left") >= needed))
    return met.select(F.least("x_doc", "doc").alias("a"), F.greatest("x_doc", "doc").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) for every row of ``docs``; group_id is the group's least doc_id.

    Reads doc_id and text only.  A text without a word, or null, is like no
    other and forms a group of its own.  Repeated rows are copies and share a
    group.  An empty table gives an empty result.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    factors = rarity(docs)
    sketches = workspace.save(sketch(docs, factors), "sketches")

    # One row for each different text: its least document stands for all copies.
    key = ["key1", "key2"]
    texts = workspace.save(sketches.groupBy(*key).agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "texts")
    members = texts.select("doc", F.posexplode("bands").alias("band", "bucket"))
    sizes = workspace.save(members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    found = workspace.save(members.join(sizes, ["band", "bucket"]), "members")

    # The best connected member of a bucket is compared with all others.
    reach = found.groupBy("doc").agg(F.sum("n").alias("reach"))
    members = workspace.save(found.drop("n").join(reach, "doc"), "reach")
    workspace.drop(sizes, found)
    hub = F.max(F.struct("reach", (-F.col("doc")).alias("doc"))).alias("hub")
    hubs = workspace.save(members.groupBy("band", "bucket").agg(hub).select("band", "bucket", (-F.col("hub.doc")).alias("hub")), "hubs")
    tried = members.join(hubs, ["band", "bucket"]).where("doc <> hub")
    tried = workspace.save(tried.select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct(), "pairs")
    workspace.drop(hubs)
    wanted = workspace.save(tried.select("a").union(tried.select("b")).distinct().withColumnRenamed("a", "doc_id"), "wanted")
    candidates = workspace.save(shingle_sets(docs, wanted), "candidates")
    links = workspace.save(verify(tried, candidates, factors), "links")
    groups = workspace.save(connected_components(links, workspace), "groups")

    # Members that are still apart from their bucket's largest group may be linked to others of a bucket.
    place = members.join(groups, members.doc == groups.node, "left").select(
        "band", "bucket", "doc", F.coalesce("component", "doc").alias("component")
    )
    place = workspace.save(place, "placed")
    workspace.drop(members)
    parts = place.groupBy("band", "bucket", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("band", "bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")
    )
    split = place.join(main.where("parts > 1"), ["band", "bucket"])
    split = split.groupBy("doc", "component").agg(F.max(F.expr("component <> main")).alias("apart"))
    split = workspace.save(split, "split-buckets")
    workspace.drop(place)
    rest = possible_pairs(split, candidates, factors, workspace)
    rest = rest.join(tried, ["a", "b"], "left_anti")
    more = workspace.save(verify(workspace.save(rest, "other-pairs"), candidates, factors), "other-links")
    workspace.drop(candidates)
    if more.take(1):
        groups = workspace.save(connected_components(links.union(more), workspace), "final-groups")

    named = texts.join(groups, texts.doc == groups.node, "left").select(*key, F.coalesce("component", "doc").alias("group_id"))
    found = sketches.select("doc_id", *key).join(workspace.save(named, "named"), key).select("doc_id", "group_id").distinct()
    found = workspace.save(found, "found")
    workspace.drop(sketches, texts)
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
