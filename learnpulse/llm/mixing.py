"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, up to a limit on how often
its documents may repeat.  A document's expected copies are its source's target
over the source's size.  The whole part is certain; the rest is an inclusion
probability, and documents enter in the order of their random odds over their
inclusion odds until the target is reached.  A document too long for what is
still missing is passed over, and later ones that fit enter.  If the source is
still far from its target then, the shortest document left out enters after all,
and the last ones in leave again as long as they fit the surplus.  The random
numbers are hashes of doc_id, so reruns agree.

Only one row per source decides for all its documents, so the documents
themselves are joined with a table of sources and never sorted.  Up to the first
document that does not fit, that row needs one rank.  What is missing only
shrinks from there, so of the documents of one size those that enter come before
those that do not, and one rank for each size says which.  Ranks are summed in
narrow bands first; single documents are only ordered in the band where a source
first meets a document that does not fit, and where later ones may still enter.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from learnpulse.functions.ordering import rank_globally
from learnpulse.llm.staging import Workspace

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all documents, and the most copies of one document.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: A source further than this share from its words in the draw changes documents for a long one.
TOLERANCE = 0.01
#: Bands of ranks for each factor e of the odds.
BANDS = 64


def size_in_words(text: Column) -> Column:
    """Words of a text; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, workspace: Workspace, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt out by weight.

    Sources take the weights in turn, in code point order, null last.  What a
    source's limit leaves over goes to the others by weight, again and again.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_globally(sources, [F.col("source").asc_nulls_last()], "place", rank_type="bigint")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = workspace.save(ranked.select("source", "source_size", turn.alias("weight")), "sources")
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        row = ranked.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("spent"),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(at_limit).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full = row["full"]
        level = (share * row["size"] - row["spent"]) / row["open"]
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def log_odds(seed: int, part: Column) -> Column:
    """The logarithm of a document's random odds over the odds of its inclusion probability."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.ln(uniform) - F.ln(1 - uniform) - F.ln(part) + F.ln(1 - part)


def last_that_fit(ranked: pa.Table) -> pa.Table:
    """Fill a source's gap in rank order: the last document of each size that enters, and all words that do."""
    ranked = ranked.take(pc.sort_indices(ranked, [("odds", "ascending"), ("doc_id", "ascending")], null_placement="at_start"))
    gap, filled = ranked["gap"][0].as_py(), 0
    last: dict[int, int] = {}
    for at, size in enumerate(ranked["size"].to_pylist()):
        if filled + size <= gap:
            filled += size
            last[size] = at
    ends = ranked.take(pa.array(last.values(), pa.int64())).select(["source", "size", "odds", "doc_id"])
    return ends.append_column("filled", pa.array([filled] * len(last), pa.int64()))


def fill_gaps(left: DataFrame) -> DataFrame:
    """(source, ends, filled): which documents of ``left`` enter behind the first one that did not fit.

    ``ends`` maps a size to the last rank that enters.  Of one size no more can
    enter than fill the gap alone, so only the first bands of each size are ordered.
    """
    fitting = left.where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
    counts = fitting.groupBy("source", "size", "gap", "band").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source", "size").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    reach = counts.where((F.col("earlier") + 1) * F.col("size") <= F.col("gap")).groupBy("source", "size").agg(F.max("band").alias("reach"))
    reach = reach.withColumnsRenamed({"source": "_from", "size": "_size"})
    near = fitting.join(reach, fitting.source.eqNullSafe(F.col("_from")) & (F.col("size") == F.col("_size")) & (F.col("band") <= F.col("reach")))
    near = near.select("source", "size", "odds", "doc_id", "gap")
    kind = left.schema["doc_id"].dataType.simpleString()
    ends = near.groupBy("source").applyInArrow(last_that_fit, f"source string, size long, odds double, doc_id {kind}, filled long")
    entries = F.collect_list(F.struct("size", F.struct("odds", "doc_id")))
    return ends.groupBy("source").agg(F.map_from_entries(entries).alias("ends"), F.max("filled").alias("filled"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target and mix_copies added.

    mix_size is the document's words, mix_target its source's share of the mix
    in words, and mix_copies how often the mix takes the document (0 or more).
    A null text has no words and takes no space.  Rows that repeat a doc_id are
    taken or left together, so a source that has such rows may pass its target.
    Columns of ``docs`` with the names of the four added ones are replaced, and an
    empty table gives an empty result.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    workspace = Workspace(docs.sparkSession, "mixing")
    sizes = workspace.save(docs.select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, workspace, weights, share, most_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate + F.lit(1e-12)).cast("int"))
    targets = targets.withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    targets = workspace.save(targets.withColumn("need", F.col("part") * F.col("source_size")), "targets")

    open_sources = targets.where("part > 0").select(F.col("source").alias("_source"), "part", "need")
    drawn = sizes.join(open_sources, sizes.source.eqNullSafe(F.col("_source"))).withColumn("odds", log_odds(seed, F.col("part")))
    drawn = workspace.save(drawn.select("doc_id", "source", "size", "need", "odds", F.floor(F.col("odds") * BANDS).alias("band")), "drawn")
    bands = drawn.groupBy("source", "need", "band").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("band"))
    last = bands.withColumn("so_far", so_far).where("so_far > need").groupBy("source").agg(
        F.min("band").alias("last_band"), F.min_by(F.col("so_far") - F.col("size"), "band").alias("before")
    )
    last = workspace.save(last.withColumnRenamed("source", "_source"), "last-bands")
    near = drawn.join(last, drawn.source.eqNullSafe(F.col("_source")) & (F.col("band") == F.col("last_band")))
    order = Window.partitionBy("source").orderBy("odds", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    near = near.withColumn("so_far", F.col("before") + F.sum("size").over(order)).where("so_far <= need")
    ends = near.groupBy("source").agg(F.max(F.struct("odds", "doc_id")).alias("end"), F.max("so_far").alias("so_far"))
    ends = ends.withColumnRenamed("source", "_near")
    cut = last.join(ends, F.col("_source").eqNullSafe(F.col("_near")), "left").select(
        "_source", "last_band", "end", F.coalesce("so_far", "before").alias("so_far")
    )
    cut = workspace.save(cut, "cuts")

    entered = (F.col("band") < F.col("last_band")) | (
        (F.col("band") == F.col("last_band")) & F.coalesce(F.struct("odds", "doc_id") <= F.col("end"), F.lit(False))
    )
    left = drawn.join(cut, drawn.source.eqNullSafe(F.col("_source"))).where(~entered)
    left = left.select("doc_id", "source", "size", "odds", "band", "need", (F.col("need") - F.col("so_far")).alias("gap"))
    filled = workspace.save(fill_gaps(left).withColumnRenamed("source", "_filled"), "filled")

    # The shortest document left out may come nearer to the target.  All that are left out are longer than the gap.
    gap = F.col("gap") - F.coalesce("filled", F.lit(0))
    filler = F.coalesce(F.struct("odds", "doc_id") <= F.try_element_at("ends", F.col("size")), F.lit(False))
    top = left.join(filled, left.source.eqNullSafe(F.col("_filled")), "left").where(~filler).withColumn("gap", gap)
    top = top.where((F.col("gap") > 0) & (F.col("size") > F.col("gap"))).groupBy("source", "need", "gap").agg(
        F.min(F.struct("size", "odds", "doc_id")).alias("top")
    )
    surplus = (F.col("top.size") - F.col("gap")).alias("surplus")
    top = workspace.save(top.select(F.col("source").alias("_top"), "need", "gap", F.col("top.doc_id").alias("top_up"), surplus), "tops")

    # Where neither is near, the documents that entered last make room for it: the same filling, in reverse order.
    far = top.where(F.least("gap", "surplus") > F.col("need") * TOLERANCE).select("_top", "surplus")
    inside = drawn.join(far, drawn.source.eqNullSafe(F.col("_top"))).join(cut, drawn.source.eqNullSafe(F.col("_source")))
    inside = inside.join(filled, drawn.source.eqNullSafe(F.col("_filled")), "left").where(entered | filler)
    back = -F.col("odds")
    inside = inside.select("doc_id", "source", "size", back.alias("odds"), F.floor(back * BANDS).alias("band"), F.col("surplus").alias("gap"))
    leaving = fill_gaps(inside).select(F.col("source").alias("_leaving"), F.col("ends").alias("leaving"), F.col("filled").alias("left_again"))
    top = top.join(leaving, F.col("_top").eqNullSafe(F.col("_leaving")), "left")
    top = top.where(F.col("surplus") - F.coalesce("left_again", F.lit(0)) < F.col("gap")).select("_top", "top_up", "leaving")
    rules = targets.join(cut, targets.source.eqNullSafe(F.col("_source")), "left").join(
        filled, targets.source.eqNullSafe(F.col("_filled")), "left"
    ).join(top, targets.source.eqNullSafe(F.col("_top")), "left")
    rules = workspace.save(
        rules.select(F.struct("source", "source_size", "target", "whole", "part", "last_band", "end", "ends", "top_up", "leaving").alias("_mix")), "rules"
    )

    sized = docs.select("*", size_in_words(F.col("text")).alias("_mix_size"))
    joined = sized.join(rules, docs.source.eqNullSafe(F.col("_mix.source")))
    part = F.col("_mix.part")
    uniform_odds = F.when(part > 0, log_odds(seed, part))
    band = F.floor(uniform_odds * BANDS)
    rank = F.struct(uniform_odds.alias("odds"), "doc_id")
    enters = (
        F.col("_mix.last_band").isNull()
        | (band < F.col("_mix.last_band"))
        | ((band == F.col("_mix.last_band")) & F.coalesce(rank <= F.col("_mix.end"), F.lit(False)))
        | F.coalesce(rank <= F.try_element_at("_mix.ends", F.col("_mix_size")), F.lit(False))
    )
    back = F.struct((-uniform_odds).alias("odds"), "doc_id")
    leaves = F.coalesce(back <= F.try_element_at("_mix.leaving", F.col("_mix_size")), F.lit(False))
    enters = (enters & ~leaves) | F.coalesce(F.col("doc_id") == F.col("_mix.top_up"), F.lit(False))
    copies = F.col("_mix.whole") + F.when((part > 0) & enters, 1).otherwise(0)
    return joined.select(
        *[docs[name] for name in docs.columns],
        F.col("_mix_size").alias("mix_size"),
        F.col("_mix.source_size").alias("mix_source_size"),
        F.col("_mix.target").alias("mix_target"),
        copies.alias("mix_copies"),
    )
