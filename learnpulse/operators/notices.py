"""What people are told, and what they are spared: silent accounts and thinned mentor alerts.

``pauses`` finds the quiet periods of accounts.  Only the first and last event of
each account and block of time matter, since events of one block are closer than a
pause; so an account with a third of all events is one row per input partition and
block before anything is shuffled.

``thin_alerts`` holds back repeats.  Whether an alert is sent depends on the ones
sent before it, so each section's alerts are walked in order of time.  The walk
reads sorted rows one batch at a time and remembers four values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S

QUIET_SECONDS = 120
REPEAT_SECONDS = 600
BLOCKS = "user_id string, block bigint, first bigint, last bigint"
SECTION = ["department", "year", "section_id"]
ALERTS = (
    "department string, year int, section_id string, window_start timestamp, window_end timestamp, "
    "mentor_id string, severity string, message string"
)
ALERT_COLUMNS = [column.split()[0] for column in ALERTS.split(", ")]
#: An alert with its verdict, and when the section last had any alert and a critical one sent.
#: ``fresh`` tells alerts decided now from those decided earlier.
DECIDED = f"{ALERTS}, fresh boolean, sent boolean, held_back bigint, sent_at bigint, critical_at bigint"
_VERDICT = ["sent", "held_back", "sent_at", "critical_at"]


# ------------------------------------------------------------------ silence


def activity_blocks(events: DataFrame, quiet_seconds: float = QUIET_SECONDS) -> DataFrame:
    """First and last event (microseconds) of each account in each block as long as a pause."""
    at = F.unix_micros("event_time")
    return events.groupBy("user_id", (at - F.pmod(at, F.lit(_micros(quiet_seconds)))).alias("block")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")
    )


def merge_blocks(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other).groupBy("user_id", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def starts_pause(quiet_seconds: float = QUIET_SECONDS) -> Column:
    """Whether nothing follows a block's last event for the length of a pause."""
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("block"))
    return following.isNull() | (following - F.col("last") >= _micros(quiet_seconds))


def silence_alerts(pauses: DataFrame, quiet_seconds: float = QUIET_SECONDS) -> DataFrame:
    """The alert of each pause, from its block."""
    return pauses.select(
        "user_id",
        F.timestamp_micros("last").alias("silent_since"),
        F.timestamp_micros(F.col("last") + _micros(quiet_seconds)).alias("alert_at"),
        F.lit(S.LOW_ENGAGEMENT_TEXT).alias("alert"),
    )


def pauses(events: DataFrame, quiet_seconds: float = QUIET_SECONDS) -> DataFrame:
    """One alert for each event that its account's next one follows ``quiet_seconds`` later or more, or never."""
    blocks = activity_blocks(events, quiet_seconds).withColumn("pause", starts_pause(quiet_seconds))
    return silence_alerts(blocks.where("pause"), quiet_seconds)


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


# ------------------------------------------------------------------ repeats


def _decide(repeat: int):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, held, sent_at, critical_at = None, 0, None, None
        for batch in batches:
            decided = []
            for row in batch.select([*SECTION, "at", "severity", "fresh", *_VERDICT]).to_pylist():
                if section != (section := tuple(row[c] for c in SECTION)):
                    held, sent_at, critical_at = 0, None, None
                if row["fresh"]:
                    critical = row["severity"] == S.CRITICAL
                    before = critical_at if critical else sent_at
                    row["sent"] = before is None or row["at"] - before >= repeat
                    row["held_back"] = held if row["sent"] else held + 1
                    row["sent_at"] = row["at"] if row["sent"] else sent_at
                    row["critical_at"] = row["at"] if row["sent"] and critical else critical_at
                held = 0 if row["sent"] else row["held_back"]
                sent_at, critical_at = row["sent_at"], row["critical_at"]
                decided.append(row)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "at"}
            columns |= {name: pa.array([row[name] for row in decided], batch.schema.field(name).type) for name in _VERDICT}
            yield pa.RecordBatch.from_pydict(columns)

    return walk


def thin_alerts(alerts: DataFrame, earlier: DataFrame | None = None, repeat_seconds: float = REPEAT_SECONDS) -> DataFrame:
    """Every mentor alert with ``sent`` and ``held_back``.

    An alert is sent unless one of the same or a higher severity was sent for its
    section less than ``repeat_seconds`` before.  On a sent alert, held_back counts
    those held back since the one sent before it.  ``earlier`` holds each section's
    last decided alert, from which the walk goes on; these rows come back with
    ``fresh`` false.
    """
    rows = alerts.select(
        *ALERT_COLUMNS, F.lit(True).alias("fresh"), F.lit(None).cast("boolean").alias("sent"),
        *[F.lit(None).cast("bigint").alias(name) for name in _VERDICT[1:]],
    )
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("fresh", F.lit(False)))
    rows = rows.withColumn("at", F.unix_micros("window_start")).repartition(*SECTION).sortWithinPartitions(*SECTION, "window_start")
    return rows.mapInArrow(_decide(_micros(repeat_seconds)), DECIDED)
