"""A Merkle manifest of a dataset, with a proof for every row.

Rows become leaves by hashing their fields.  The leaves of each partition of the
data (here: each language) form a tree, in order of their key, whose nodes hash
up to eight children.  The roots of these trees are the leaves of one more tree,
and its root stands for the whole dataset.

A proof is the list of siblings on the way from a leaf to the root.  Proofs are
found by pointer jumping: every node starts with its own siblings and a pointer
to its parent; a self-join then appends what the node at the pointer has, so the
distance covered doubles each time, and a few joins reach the root however many
rows there are.  Ancestors get fewer at the rate at which pointers to them get
more, so no key of these joins is hot: a node at distance d has at most 8**d
descendants, and few are left far up.  The rows themselves only meet the finished
path of their parent, eight at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from learnpulse.functions.ordering import rank_globally
from learnpulse.llm.staging import Workspace

FAN_OUT = 8

_SEGMENTS = "array<struct<left: string, right: string>>"


def field_bytes(value: Column) -> Column:
    """A field as it enters a leaf: ``-`` if null, else its UTF-8 length, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row's fields, in lower-case hex."""
    return F.sha2(F.concat(*map(field_bytes, fields)), 256)


def _runs(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Nodes (tree, place, size, hash, payload) gathered under their parents.

    One row for each parent: tree, place and size on the next level, ``members``
    in order, and the parent's hash.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "hash", *payload))).alias("members")
    up = F.floor(F.col("place") / FAN_OUT).cast("long")
    runs = nodes.groupBy("tree", up.alias("place"), F.ceil(F.col("size") / FAN_OUT).cast("long").alias("size")).agg(members)
    return runs.withColumn("hash", F.sha2(F.concat_ws("", "members.hash"), 256))


def _siblings(member: Column) -> Column:
    """The hashes before and after a member of a run, joined."""
    before = F.filter("members", lambda other: other["place"] < member["place"])
    after = F.filter("members", lambda other: other["place"] > member["place"])
    return F.struct(F.concat_ws("", before["hash"]).alias("left"), F.concat_ws("", after["hash"]).alias("right"))


def _climb(nodes: DataFrame, level: int, workspace: Workspace) -> tuple[DataFrame | None, DataFrame, int]:
    """Hash trees level by level until one node of each is left.

    Returns the links of all nodes but the last ones (tree, level, place, to_level,
    to_place, path), those last nodes (tree, hash) and the top level.
    """
    links, tops = None, nodes.where("size = 1").select("tree", "hash")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = workspace.save(_runs(nodes.where("size > 1"), []), f"level-{level + 1}")
        found = runs.select("tree", "place", "members", F.explode("members").alias("member")).select(
            "tree", F.lit(level).alias("level"), F.col("member.place").alias("place"), F.lit(level + 1).alias("to_level"),
            F.col("place").alias("to_place"), F.array(_siblings(F.col("member"))).alias("path"),
        )
        links = found if links is None else links.union(found)
        nodes, level, largest = runs.drop("members"), level + 1, -(-largest // FAN_OUT)
        tops = tops.union(nodes.where("size = 1").select("tree", "hash"))
    return links, tops, level


def _paths(links: DataFrame | None, lowest: int, top: int, workspace: Workspace) -> DataFrame:
    """(tree, place, path): the whole way up for the nodes of the lowest level.

    Each join doubles the distance that a node's path covers.
    """
    if links is None:
        return workspace.spark.createDataFrame([], f"tree long, place long, path {_SEGMENTS}")
    links, reach = workspace.save(links, "links"), 1
    while reach < top - lowest:
        far = links.where(F.col("level") >= lowest + reach).select(
            "tree", F.col("level").alias("to_level"), F.col("place").alias("to_place"),
            F.col("to_level").alias("_level"), F.col("to_place").alias("_place"), F.col("path").alias("_path"),
        )
        joined = links.join(far, ["tree", "to_level", "to_place"], "left").select(
            "tree", "level", "place", F.coalesce("_level", "to_level").alias("to_level"), F.coalesce("_place", "to_place").alias("to_place"),
            F.concat("path", F.coalesce("_path", _no_segments())).alias("path"),
        )
        reach *= 2
        links = workspace.save(joined, f"reach-{reach}")
    return links.where(F.col("level") == lowest).select("tree", "place", "path")


def _no_segments() -> Column:
    return F.array().cast(_SEGMENTS)


def prove(rows: DataFrame, tree: str, order: list[str], leaf: str) -> tuple[DataFrame, str | None]:
    """``rows`` with ``subroot`` and ``path`` added, and the root of them all.

    ``tree`` names the column whose values have a tree each (in bytewise order,
    null first), ``order`` the columns that order a tree's leaves (nulls first) and
    ``leaf`` the column of their hashes, which breaks ties; so repeated rows are
    leaves of their own, and reruns agree.  ``path`` lists the siblings (left,
    right) of each ancestor on the way to the root.  Columns of ``rows`` with
    these two names are replaced.  An empty table has no root.
    """
    spark = rows.sparkSession
    workspace = Workspace(spark, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "path")]
    keys = [F.col(c).alias(f"order{i}") for i, c in enumerate(order)]
    keyed = rows.select(F.struct(*kept).alias("row"), F.col(tree).alias("key"), *keys, F.col(leaf).alias("hash"))
    sorting = [F.col(c).asc_nulls_first() for c in keyed.columns[1:]]
    ranked = rank_globally(keyed, sorting, "rank", rank_type="bigint")
    trees = ranked.groupBy(F.col("key").alias("of")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    trees = workspace.save(rank_globally(trees, [F.col("first").asc()], "tree", rank_type="bigint"), "trees")
    leaves = ranked.join(trees, F.col("key").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "size", "hash", "row"
    )

    # The lowest run of a tree keeps its rows, which take their path from their parent.
    runs = workspace.save(_runs(leaves, ["row"]).withColumn("alone", (F.size("members") == 1) & (F.col("size") == 1)), "runs")
    parent = F.when(F.col("alone"), F.col("members")[0]["hash"]).otherwise(F.col("hash"))
    links, tops, top = _climb(runs.select("tree", "place", "size", parent.alias("hash")), 1, workspace)
    tops = workspace.save(tops.withColumnRenamed("hash", "subroot"), "subroots")
    above = tops.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(tops.count()).cast("long").alias("size"), F.col("subroot").alias("hash")
    )
    upper_links, last, upper_top = _climb(above, 0, workspace)
    root = next((row["hash"] for row in last.collect()), None)

    upper = _paths(upper_links, 0, upper_top, workspace).select((F.col("place") + 1).alias("tree"), F.col("path").alias("upper"))
    tops = workspace.save(tops.join(upper, "tree", "left"), "upper-paths")
    placed = runs.join(_paths(links, 1, top, workspace), ["tree", "place"], "left").join(tops, "tree")
    upwards = F.concat(F.coalesce("path", _no_segments()), F.coalesce("upper", _no_segments()))
    member = placed.select("members", "alone", "subroot", upwards.alias("path"), F.explode("members").alias("member"))
    own = F.when(F.col("alone"), _no_segments()).otherwise(F.array(_siblings(F.col("member"))))
    return member.select(*[F.col("member.row")[c].alias(c) for c in kept], "subroot", F.concat(own, "path").alias("path")), root


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda below, at: F.sha2(F.concat(at["left"], below, at["right"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of a proof's siblings, level by level, left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda at: F.concat(at["left"], at["right"]))), 256)
