"""Arrival-order checks on topic tables: late messages and producer retries.

Lateness is a running maximum of ``event_time`` in offset order within a
Kafka partition.  A plain window over ``partitionBy(kafka_partition)``
would sort a whole partition in one task, and a topic may have a single
partition.  The scan is split instead: offsets are cut into fixed-size
blocks, the maximum of every earlier block comes from a small window over
block maxima, and only the rows of one block are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def running_max_before(
    rows: DataFrame,
    value: str = "event_time",
    partition: str = "kafka_partition",
    offset: str = "kafka_offset",
    tie: str = "seq",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` among earlier rows of the same partition."""
    blocked = rows.withColumn("_block", F.floor(F.col(offset) / F.lit(block_size)).cast("bigint"))
    block_max = blocked.groupBy(partition, "_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = block_max.select(
        partition,
        "_block",
        F.max("_block_max")
        .over(Window.partitionBy(partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior_max"),
    )
    in_block = Window.partitionBy(partition, "_block").orderBy(offset, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_block_prefix", F.max(value).over(in_block))
        .join(earlier_blocks, [partition, "_block"], "left")
        .withColumn("max_before", F.greatest(F.col("_block_prefix"), F.col("_prior_max")))
        .drop("_block", "_block_prefix", "_prior_max")
    )


def late_rows(rows: DataFrame, delay_seconds: float = 0.0, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose event_time is below (max_before - delay), with lateness in microseconds."""
    delay_us = int(round(delay_seconds * 1_000_000))
    scanned = running_max_before(rows, block_size=block_size)
    lateness = F.unix_micros("max_before") - F.unix_micros("event_time")
    return (
        scanned.filter(F.col("max_before").isNotNull() & (lateness > F.lit(delay_us)))
        .select(
            "seq",
            "kafka_partition",
            "kafka_offset",
            "event_time",
            "max_before",
            lateness.cast("bigint").alias("lateness_us"),
        )
    )


def producer_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of messages with equal partition, event_time and value text (two or more)."""
    present = messages.filter(F.col("value").isNotNull())
    groups = present.groupBy("kafka_partition", "event_time", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("seq", F.struct("kafka_offset", "seq")).alias("first_seq"),
        F.max("kafka_offset").alias("last_offset"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_seq", "kafka_partition", "event_time", "copies", "last_offset"
    )
