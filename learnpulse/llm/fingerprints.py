"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

A paragraph hashes to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each lane modulo a power of two.  The order of paragraphs
does not matter, and a paragraph can be added to or taken from a fingerprint
without reading the rest.

The first lanes hold independent hashes of whole paragraphs and tell texts
apart.  The others count, for each pair of neighbouring words in a paragraph,
the ones in its hash: texts with common wording have vectors that point the
same way, and the angle gives their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from learnpulse.llm.staging import Workspace

PARAGRAPH_LANES = 8
#: Two 32-bit counters share each of these sums.
WORD_SUMS = 32
_LANE = (1 << 32) - 1
_PAIR_OF_ONES = (1 << 32) + 1

_SUMS = [f"s{i}" for i in range(WORD_SUMS)]


def paragraph_lanes(text: Column) -> Column:
    """The sum of the paragraphs' hashes modulo 2^32 in each lane, as hexadecimal digits."""
    # Two lanes are the halves of one hash of the whole paragraph; each hash has a start of its own.
    hashes = F.transform(F.split(text, "\n"), lambda p: F.array(*[F.xxhash64(F.lit(i), p) for i in range(PARAGRAPH_LANES // 2)]))

    def lane(i: int) -> Column:
        add = lambda total, h: (total + F.shiftrightunsigned(h[i // 2], 32 * (i % 2)).bitwiseAND(_LANE)).bitwiseAND(_LANE)
        return F.aggregate(hashes, F.lit(0).cast("long"), add)

    return F.concat(*[F.lpad(F.hex(lane(i)), 8, "0") for i in range(PARAGRAPH_LANES)])


def word_pairs(text: Column) -> Column:
    """Hashes of neighbouring words; a paragraph's ends count as a word, so none cross paragraphs."""
    words = F.split(F.concat(F.lit("\n "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" \n")), r"[ \t\x0B\f\r]+")
    pairs = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda one, two: F.xxhash64(one, two))


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, n_pairs, the word sums and the fingerprint of each text (none null).

    ``keys`` must tell the rows apart.
    """
    # In a select of their own, so that they are computed once for each text and not for each pair.
    hashed = texts.select(*keys, paragraph_lanes(F.col(text)).alias("_lanes"), word_pairs(F.col(text)).alias("_pairs"))
    pairs = hashed.select(*keys, "_lanes", F.explode("_pairs").alias("_h"))
    ones = [F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(_PAIR_OF_ONES)).alias(name) for i, name in enumerate(_SUMS)]
    summed = pairs.groupBy(*keys, "_lanes").agg(F.count("*").alias("n_pairs"), *ones)
    digits = F.concat("_lanes", *[F.lpad(F.hex(name), 16, "0") for name in _SUMS])
    return summed.select(*keys, "n_pairs", F.array(*_SUMS).alias("sums"), digits.alias("fingerprint"))


def _lane_by_lane(whole: Column, part: Column, sign: int) -> Column:
    def lane(i: Column) -> Column:
        one, other = (F.conv(F.substring(digits, i * 8 + 1, F.lit(8)), 16, 10).cast("long") for digits in (whole, part))
        return F.lpad(F.hex((one + sign * other).bitwiseAND(_LANE)), 8, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARAGRAPH_LANES + 2 * WORD_SUMS - 1)), lane), "")


def add_paragraphs(whole: Column, part: Column) -> Column:
    """The fingerprint of a text with further paragraphs, from the fingerprints of both; null if either is."""
    return _lane_by_lane(whole, part, 1)


def remove_paragraphs(whole: Column, part: Column) -> Column:
    """The fingerprint of a text without some of its paragraphs, from the fingerprints of both; null if either is."""
    return _lane_by_lane(whole, part, -1)


def _centred(sums: Column, n: Column) -> Column:
    """Each counter's surplus of ones over zeros."""
    both = F.concat(F.transform(sums, lambda s: s.bitwiseAND(_LANE)), F.transform(sums, lambda s: F.shiftrightunsigned(s, 32)))
    return F.transform(both, lambda ones: (2 * ones - n).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """The cosine of two word vectors (0 to 1; opposite ones count as 0)."""
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size))).otherwise(F.lit(0.0))


def with_next(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """(doc_id, text, next_id, next_text): each document and the one with the next smaller doc_id.

    After the least comes the greatest.  Documents are dealt into ranges of
    doc_id, and each range also gets the greatest document of the range below,
    so that no task orders more than its own range.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    edges = F.array(*[F.lit(int(x)).cast("long") for x in sorted(set(edges))]) if edges else F.array().cast("array<long>")
    place = F.size(F.filter(edges, lambda edge: edge < F.col("doc_id")))
    tops = docs.select("doc_id", place.alias("range")).groupBy("range").agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    above = {row["top"]: up["range"] for row, up in zip(tops, [*tops[1:], *tops[:1]])}

    # A guest goes to the end of the range above; the greatest document goes to the end of the lowest.
    guest = F.lit(None).cast("int")
    if above:
        guest = F.get(F.array(*[F.lit(r) for r in above.values()]), F.array_position(F.array(*[F.lit(t).cast("long") for t in above]), F.col("doc_id")).cast("int") - 1)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("_own"), guest.alias("_guest"))
    seats = F.array_compact(F.array(F.struct(F.col("_own").alias("range"), F.lit(0).alias("late")), F.when(F.col("_guest").isNotNull(), F.struct(F.col("_guest").alias("range"), F.lit(1).alias("late")))))
    rows = rows.select("doc_id", "text", F.explode(seats).alias("_seat")).select("doc_id", "text", "_seat.*")
    order = Window.partitionBy("range").orderBy("late", F.desc("doc_id"))
    fresh = ~F.coalesce((F.lag("doc_id").over(order) == F.col("doc_id")) & (F.lag("late").over(order) == F.col("late")), F.lit(False))
    rows = rows.withColumn("_fresh", fresh).where("_fresh")
    rows = rows.withColumn("next_id", F.lead("doc_id").over(order)).withColumn("next_text", F.lead("text").over(order))
    return rows.where("late = 0").select("doc_id", "text", "next_id", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited form of it, and how alike they are.

    The edited text has its last third replaced by the start of the next
    document in descending doc_id.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text and to the next document, 0 to 1).  A null text is an empty
    one.  Rows that repeat a doc_id count as one document.
    """
    workspace = Workspace(docs.sparkSession, "fingerprints")
    rows = with_next(docs.select("doc_id", "text"), workspace)
    n_chars = F.length("text").cast("long")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), (n_chars - third).cast("int")), F.substring(F.col("next_text"), F.lit(1), third)
    )
    forms = rows.select("doc_id", "next_id", n_chars.alias("n_chars"), F.array("text", edited).alias("forms"))
    forms = forms.select("doc_id", "next_id", "n_chars", F.posexplode("forms").alias("form", "text"))
    digest = F.when(F.col("form") == 1, F.sha2(F.encode("text", "UTF-8"), 256))
    prints = fingerprint(forms.withColumn("sha256", digest), ["doc_id", "form", "next_id", "n_chars", "sha256"])
    prints = workspace.save(prints, "prints")
    vector = _centred(F.col("sums"), F.col("n_pairs"))
    own = prints.where("form = 0").select("doc_id", "next_id", "n_chars", "fingerprint", vector.alias("_own"))
    changed = prints.where("form = 1").select(
        "doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint"), vector.alias("_edited")
    )
    following = prints.where("form = 0").select(F.col("doc_id").alias("next_id"), vector.alias("_next"))
    joined = own.join(changed, "doc_id").join(following, "next_id")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
