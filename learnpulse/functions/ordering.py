"""Ordering helpers: newest record per key, top-k per group and global ranks.

``latest_by`` picks one record per key with a single ``max_by`` aggregate
over a composite ordering key.  Unlike ``row_number`` over
``partitionBy(key)``, an aggregate combines partially before the shuffle, so
a key holding a third of all rows costs one partial row per input partition
rather than one task sorting a third of the table.

Mixed directions (newest first, then the *smallest* type) are folded into
one ascending key: an ascending text column is replaced by an
order-inverting encoding of its UTF-8 bytes (each hex digit mirrored, then a
terminator that sorts above every digit, so a prefix ranks after its
extensions).

``rank_globally`` numbers rows of a total order without funnelling them
through one task: rows are range partitioned, sorted and written once, each
partition is counted from that copy, and a row's rank is the count of all
earlier partitions plus its position in its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.session import work_dir

_HEX = "0123456789ABCDEF"
_HEX_MIRRORED = "FEDCBA9876543210"


def descending_text_key(text: Column) -> Column:
    """A string that sorts in the reverse order of ``text``; null stays null."""
    return F.concat(F.translate(F.hex(F.encode(text, "UTF-8")), _HEX, _HEX_MIRRORED), F.lit("G"))


# Offsets that make both parts of ``time_seq_key`` positive, with 0 left for null.
_MICROS_OFFSET = 10**17
_LONG_OFFSET = Decimal(2**63 + 1)
_SEQ_SPAN = Decimal(10**20)


def time_seq_key(ts: Column, seq: Column) -> Column:
    """``(ts, seq)`` folded into one ``decimal(38,0)`` that orders like the struct.

    Null components rank lowest, as in struct ordering.  A decimal is a
    fixed-size aggregation buffer, so ``max`` of this key runs as a hash
    aggregate, where ``max`` or ``max_by`` over a struct needs a sort.
    """
    micros = F.coalesce(F.unix_micros(ts) + F.lit(_MICROS_OFFSET), F.lit(0)).cast("decimal(38,0)")
    position = F.coalesce(seq.cast("decimal(20,0)") + F.lit(_LONG_OFFSET), F.lit(0)).cast("decimal(38,0)")
    return (micros * F.lit(_SEQ_SPAN) + position).cast("decimal(38,0)")


def latest_by(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row with the greatest ``order``.

    ``order`` is compared left to right as a struct, larger wins; null
    components rank lowest.
    """
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_latest")
    )
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in payload])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with ranks 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so only ``k`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))


def rank_globally(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Number every row by a total order (``order`` must break all ties).

    The sorted data is spread over ``partitions`` range partitions; only the
    per-partition counts (one row per partition) meet in one place.
    ``rank_type`` is the rank's type; use "bigint" when the ranked rows may
    exceed the int range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Range bounds come from a sample that each execution draws anew, so the
    # counts and the rows must be read from one written copy.
    path = work_dir(spark, "ranked")
    placed.write.mode("overwrite").parquet(path)
    sorted_rows = spark.read.schema(placed.schema).parquet(path)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # _pos is (partition << 33) + row position inside the partition.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + local + F.lit(1)).cast(rank_type))
        .drop("_part", "_pos", "_before")
    )


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank rows inside each group without sorting a whole group in one task.

    Rows are ranked globally by (group, order); a row's rank in its group is
    its global rank minus the group's first global rank, plus one.
    """
    # The global rank spans all groups, so it is kept 64-bit; only the rank
    # inside a group is narrowed to int.
    ranked = rank_globally(df, [F.col(c).asc_nulls_first() for c in group] + list(order), "_grank", rank_type="bigint")
    firsts = ranked.groupBy(*group).agg(F.min("_grank").alias("_gfirst"))
    firsts = firsts.select(*[F.col(c).alias("_g_" + c) for c in group], "_gfirst")
    left = ranked.alias("_r")
    cond = [F.col("_r." + c).eqNullSafe(F.col("_g_" + c)) for c in group]
    return (
        left.join(firsts, cond)
        .withColumn(rank_col, (F.col("_grank") - F.col("_gfirst") + F.lit(1)).cast("int"))
        .drop("_grank", "_gfirst", *["_g_" + c for c in group])
    )
