"""The prefix trie of conversations: what could be computed once instead of again for each of them.

Conversations that begin with the same turns share the nodes of those turns.  A node
is a sequence of first turns, and stands for the conversations that begin with it.
Training or serving them together can process a shared turn once.

Subtree totals come from an Euler tour.  Every node has an arc that enters it and one
that leaves it, and each arc knows the next.  The tour is one linked list over all
machines; ranking it gives, for every arc, the sums over the rest of the tour, and
a subtree's total is what lies between its two arcs.  The list is ranked in three
steps that never hold more than a batch of it in one place:

1. Arcs are dealt out by their node's first conversation, so that most arcs lie with
   the next one.  Each batch walks its own part of the tour.
2. What is left is a short list of the arcs where the tour comes into a batch.
   Repeated self-joins double the distance that each of them covers, to the end.
3. Each arc adds the sums of the arc where its own walk left the batch.

Siblings have successive numbers, so a node with any number of children is never
gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from learnpulse.functions.ordering import rank_globally, rank_within_groups
from learnpulse.llm.staging import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one conversation, or children of one node, that a task looks at together.
BLOCK = 1 << 14

_KEY = ["depth", "key1", "key2"]


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, words, key1, key2, above1, above2): every turn with its node's key and its parent's.

    A key is the exclusive or of 64-bit hashes of (depth, role, text) over all turns
    so far.  Running values are taken in blocks, so one endless conversation is
    spread over many tasks.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("hash1"), F.xxhash64(F.lit(2), text, role).alias("hash2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("turn", "hash1", "hash2")]
    placed = rank_within_groups(hashed, ["conv_id"], order, "depth").withColumn("block", F.floor(F.col("depth") / BLOCK).cast("int"))
    own = {i: F.xxhash64(F.lit(i), "depth", f"hash{i}") for i in (1, 2)}
    placed = placed.select("conv_id", "depth", "block", "words", own[1].alias("own1"), own[2].alias("own2"))

    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.select("*", *[F.bit_xor(f"own{i}").over(so_far).alias(f"in{i}") for i in (1, 2)])
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("own1").alias("own1"), F.bit_xor("own2").alias("own2"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.bit_xor(f"own{i}").over(earlier).alias(f"before{i}") for i in (1, 2)]).where("block > 0")
    joined = inside.join(blocks, ["conv_id", "block"], "left")
    key = {i: F.col(f"in{i}").bitwiseXOR(F.coalesce(f"before{i}", F.lit(0))) for i in (1, 2)}
    above = {i: F.when(F.col("depth") == 1, F.lit(0)).otherwise(key[i].bitwiseXOR(F.col(f"own{i}"))) for i in (1, 2)}
    return joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "words", *[key[i].alias(f"key{i}") for i in (1, 2)], *[above[i].alias(f"above{i}") for i in (1, 2)]
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the tour inside each batch of nodes.

    For both arcs of a node: the sums of leaves and savings from there to where the
    tour leaves the batch, and the arc that it goes to (null at its end).
    """
    for batch in batches:
        node, enter, leave, leaves, saved = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
        n = len(node)
        # Arcs 2k and 2k + 1 enter and leave node k; positions in the batch, sorted by node.
        order = np.argsort(node)
        arcs = np.stack([2 * node[order], 2 * node[order] + 1], axis=1).reshape(-1)
        after = np.stack([enter[order], leave[order]], axis=1).reshape(-1)
        sums = np.zeros((2 * n, 2), dtype=np.int64)
        sums[0::2, 0], sums[0::2, 1] = leaves[order], saved[order]
        at = np.minimum(np.searchsorted(arcs, after), 2 * n - 1)
        inside = arcs[at] == after
        at = np.where(inside, at, np.arange(2 * n))
        last = sums.copy()
        sums[~inside] = 0
        while True:
            further = at[at]
            if (further == at).all():
                break
            sums += sums[at]
            at = further
        # The pointers rest on the last arc inside, whose own sums are still missing.
        sums = sums + last[at]
        out = pa.array(after[at], mask=after[at] < 0)
        columns = [pa.array(node[order]), *[out.take(pa.array(np.arange(k, 2 * n, 2))) for k in (0, 1)]]
        columns += [pa.array(np.ascontiguousarray(sums[k::2, c])) for k in (0, 1) for c in (0, 1)]
        yield pa.record_batch(columns, names=["node", "enter_to", "leave_to", "enter_leaves", "enter_saved", "leave_leaves", "leave_saved"])


def _rank_tour(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, n_leaves, saved_tokens): what lies between the two arcs of each node.

    ``nodes`` has node, enter_to, leave_to, leaves and saved; conv_id and depth deal them out.
    """
    dealt = nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    sums = "enter_leaves long, enter_saved long, leave_leaves long, leave_saved long"
    walked = dealt.select("node", "enter_to", "leave_to", "leaves", "saved").mapInArrow(_walk, f"node long, enter_to long, leave_to long, {sums}")
    walked = workspace.save(walked, "walked")

    come_in = walked.select(F.explode(F.array("enter_to", "leave_to")).alias("arc")).where("arc is not null").distinct()
    arcs = F.explode(F.array(*[
        F.struct((2 * F.col("node") + k).alias("arc"), F.col(f"{kind}_to").alias("to"), F.col(f"{kind}_leaves").alias("leaves"), F.col(f"{kind}_saved").alias("saved"))
        for k, kind in enumerate(["enter", "leave"])
    ]))
    rest = workspace.save(walked.select(arcs.alias("a")).select("a.*").join(come_in, "arc"), "between-batches")
    reach, length = 1, rest.count()
    while reach < length:
        further = rest.select(F.col("arc").alias("to"), F.col("to").alias("_to"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        add = lambda name: (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
        joined = rest.join(further, "to", "left").select("arc", F.col("_to").alias("to"), add("leaves"), add("saved"))
        reach *= 2
        done = rest
        rest = workspace.save(joined, f"reach-{reach}")
        workspace.drop(done)

    after = {kind: rest.select(F.col("arc").alias(f"{kind}_to"), F.col("leaves").alias(f"{kind}_more"), F.col("saved").alias(f"{kind}_kept")) for kind in ("enter", "leave")}
    whole = walked.join(after["enter"], "enter_to", "left").join(after["leave"], "leave_to", "left")
    between = lambda own, far: F.col(f"enter_{own}") + F.coalesce(f"enter_{far}", F.lit(0)) - F.col(f"leave_{own}") - F.coalesce(f"leave_{far}", F.lit(0))
    return whole.select("node", between("leaves", "more").alias("n_leaves"), between("saved", "kept").alias("saved_tokens"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node, joined by commas as far as they lie in one batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([column.to_numpy() for column in batch.columns[:3]])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ids = batch.column(3).to_pylist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        rows = batch.take(pa.array(starts))
        yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=[*_KEY, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, taken piece by piece."""
    now, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[column.to_pylist() for column in (*batch.columns[:3], batch.column(4))]):
            if key != now:
                if now is not None:
                    done.append([*now, digest.hexdigest()])
                now, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=[*_KEY, "ends_sha256"])
    if now is not None:
        yield pa.record_batch([pa.array([v]) for v in (*now, digest.hexdigest())], names=[*_KEY, "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node, given their last node's key."""
    order = [*_KEY, "conv_id"]
    key = "depth long, key1 long, key2 long"
    pieces = last.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, f"{key}, first long, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_digests, f"{key}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, null
    first, and equal numbers by a hash of the turn; a null role or text is an empty
    one, and repeated rows are turns of their own.  ``conversations`` (conv_id) may
    name more conversations, without turns.  Neither may have a null conv_id.  No
    conversation at all gives no rows.

    conv_id         the least of the conversations that begin so
    depth           number of turns
    parent_conv_id  conv_id of the sequence without its last turn; null at depth 0
    n_convs         conversations that begin so
    n_children      different next turns
    n_leaves        sequences below that no conversation goes on from, itself included
    saved_tokens    words of shared turns in the subtree that need not be repeated
    ends_sha256     SHA-256 of the ids of conversations that end here, ascending, joined by commas
    """
    workspace = Workspace(turns.sparkSession, "prefix-trie")
    prefixes = workspace.save(_prefix_keys(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end"))
    if conversations is not None:
        last = last.join(conversations.select("conv_id").distinct(), "conv_id", "full")
    last = workspace.save(last.select("conv_id", *[F.coalesce(F.col("end")[c], F.lit(0)).cast("long").alias(c) for c in _KEY]), "last")

    shared = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = prefixes.groupBy(*_KEY).agg(*shared, *[F.min(c).alias(c) for c in ("words", "above1", "above2")])
    zero = F.lit(0).cast("long")
    root = last.agg(*shared).where("n_convs > 0").select(*[zero.alias(c) for c in _KEY], "conv_id", "n_convs", *[zero.alias(c) for c in ("words", "above1", "above2")])
    order = [F.col(c).asc() for c in ("depth", "above1", "above2", "conv_id")]
    ranked = rank_globally(nodes.unionByName(root), order, "rank", rank_type="bigint").withColumn("node", F.col("rank") - 1)

    # The children of a node have successive numbers.
    above = [(F.col("depth") - 1).alias("depth"), F.col("above1").alias("key1"), F.col("above2").alias("key2")]
    spans = ranked.where("depth > 0").groupBy(*above).agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
    family = workspace.save(ranked.join(spans, _KEY, "left"), "family")
    parents = family.where("first is not null")
    up = parents.select(F.col("last").alias("node"), F.col("node").alias("parent"))
    tour = family.join(up, "node", "left").select(
        "node", "conv_id", "depth",
        F.coalesce(2 * F.col("first"), 2 * F.col("node") + 1).alias("enter_to"),
        F.when(F.col("node") == 0, -1).otherwise(F.coalesce(2 * F.col("parent") + 1, 2 * F.col("node") + 2)).alias("leave_to"),
        F.col("first").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    totals = _rank_tour(tour, workspace)

    # Children meet their parent in blocks of their numbers, however many they are.
    block = lambda node: F.floor(F.col(node) / BLOCK)
    named = parents.select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("above1"), F.col("key2").alias("above2"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(block("first"), block("last"))).alias("block"),
    )
    found = family.withColumn("block", block("node")).join(named, ["depth", "above1", "above2", "block"], "left")
    found = found.join(totals, "node").join(_ends(last), _KEY, "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
