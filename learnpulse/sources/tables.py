"""Declared schemas of the service's raw and stored tables, and their readers.

Topic tables are Kafka exports: an envelope (``seq``, partition, offset,
``event_time``) and the message text in ``value``.  Reading with a declared
schema skips inference, and keeps a streaming read of the same folder typed
exactly like the batch read.  For a live broker, ``read_topic_stream`` takes
``format="kafka"`` and the broker options; the envelope is then derived from
Kafka's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("points", T.IntegerType()),
    ]
)

DISTRIBUTION_TYPE = T.StructType(
    [
        T.StructField("high", T.LongType()),
        T.StructField("medium", T.LongType()),
        T.StructField("low", T.LongType()),
    ]
)

# The stored insight history: the nullable union of every result kind.
INSIGHT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("insight_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("mentor_id", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("focus_index", T.DoubleType()),
        T.StructField("focus_score", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("trend", T.StringType()),
        T.StructField("is_at_risk", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("severity", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("distribution", DISTRIBUTION_TYPE),
        T.StructField("section", T.StringType()),
        T.StructField("weak_topic", T.StringType()),
        T.StructField("engagement_score", T.LongType()),
        T.StructField("time_spent", T.LongType()),
        T.StructField("alert", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

INSIGHT_LOG_COLUMNS = [f.name for f in INSIGHT_LOG_SCHEMA.fields]

TABLE_SCHEMAS = {
    "focus_messages": TOPIC_SCHEMA,
    "activity_messages": TOPIC_SCHEMA,
    "insight_messages": TOPIC_SCHEMA,
    "activity_submissions": SUBMISSION_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
    "insight_log": INSIGHT_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables from ``base_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.names)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the rows out anew where the session asks for it; otherwise ``df`` unchanged.

    A large file with one row group is read by one task, and message parsing
    would run in that task alone.  ``spark.learnpulse.spreadPartitions`` gives
    the partitions to deal such input into, on a unique key, so that a retried
    task sees the same rows.  It is off by default: input of many files or row
    groups gains nothing from another shuffle.
    """
    partitions = int(df.sparkSession.conf.get("spark.learnpulse.spreadPartitions", "0"))
    return df.repartition(partitions, *keys) if partitions else df


def spread_by_size(stored: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Deal a written table out to tasks of about ``rows`` rows each, where plain reading would give them more.

    Files are split by their compressed size, so a task's share of narrow rows
    grows with the table up to many millions.
    """
    tasks = -(-stored.count() // rows)
    return stored.repartition(tasks, *keys) if tasks > stored.sparkSession.sparkContext.defaultParallelism else stored


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table folder as a file stream with the same declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    import os

    if "://" not in path and os.path.isfile(path):
        # A single exported file: stream its folder, restricted to that file.
        folder, fname = os.path.split(path)
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    source_format: str,
    options: dict[str, str],
    path: str | None = None,
) -> DataFrame:
    """Read a message topic as a stream, yielding the topic envelope columns.

    ``source_format="kafka"`` maps Kafka's ``partition``, ``offset``,
    ``timestamp`` and ``value`` onto the envelope; ``seq`` is derived from
    partition and offset.  Any file format is read with ``TOPIC_SCHEMA``.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if source_format == "kafka":
        raw = reader.load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("event_time"),
            F.col("value").cast("string").alias("value"),
        )
    return reader.schema(TOPIC_SCHEMA).load(path)
