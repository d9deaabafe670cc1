"""Result rows as log records and as topic messages.

``to_log_rows`` conforms focus and learning results to the stored history
schema (the backfill path); ``to_json_messages`` renders them as the JSON
messages their topics carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ids import new_record_id
from learnpulse.operators.ingest import iso_millis
from learnpulse.sources.tables import INSIGHT_LOG_SCHEMA


def to_log_rows(results: DataFrame) -> DataFrame:
    """Conform result rows (focus or learning kinds) to the log; created_at = window_end."""
    present = set(results.columns)
    has_dist = {"high", "medium", "low"} <= present
    out = []
    for f in INSIGHT_LOG_SCHEMA.fields:
        name = f.name
        if name == "insight_id":
            col = new_record_id()
        elif name == "created_at":
            col = F.col("window_end")
        elif name == "distribution":
            col = (
                F.when(
                    F.col("type") == S.SECTION,
                    F.struct(F.col("high").alias("high"), F.col("medium").alias("medium"), F.col("low").alias("low")),
                )
                if has_dist
                else F.lit(None)
            )
        elif name == "is_at_risk":
            col = F.coalesce(F.col(name), F.lit(False)) if name in present else F.lit(False)
        elif name == "reasons":
            col = (
                F.coalesce(F.col(name), F.array().cast("array<string>"))
                if name in present
                else F.array().cast("array<string>")
            )
        elif name in present:
            col = F.col(name)
        else:
            col = F.lit(None)
        out.append(col.cast(f.dataType).alias(name))
    return results.select(*out)


FOCUS_JSON_FIELDS = [
    "type",
    "window_start",
    "window_end",
    "user_id",
    "accuracy",
    "focus_score",
    "status",
    "trend",
    "is_at_risk",
    "section_id",
    "department",
    "mentor_id",
    "focus_index",
    "distribution",
    "reasons",
    "severity",
    "message",
    "section",
]
LEARNING_JSON_FIELDS = [
    "type",
    "window_start",
    "window_end",
    "user_id",
    "accuracy",
    "time_spent",
    "engagement_score",
    "weak_topic",
    "alert",
]


def to_json_messages(focus: DataFrame | None = None, learning: DataFrame | None = None) -> DataFrame:
    """One JSON message per result row: topic, type, window_start, value.

    Null fields are omitted (``to_json`` drops them), ``is_at_risk`` appears
    only when true, section rows carry ``distribution`` as an object, and
    times are ISO-8601 UTC text.  ``to_json`` escapes quotes, backslashes and
    control characters, so every value is valid JSON.
    """
    parts = []
    if focus is not None:
        section = F.col("type") == S.SECTION
        f = focus.select(
            F.lit(S.FOCUS_TOPIC).alias("topic"),
            F.col("type"),
            F.col("window_start"),
            F.to_json(
                F.struct(
                    *[
                        (
                            F.when(section, F.struct("high", "medium", "low"))
                            if name == "distribution"
                            else F.when(F.col("is_at_risk"), F.lit(True))
                            if name == "is_at_risk"
                            else iso_millis(F.col(name))
                            if name in ("window_start", "window_end")
                            else F.col(name)
                        ).alias(name)
                        for name in FOCUS_JSON_FIELDS
                    ]
                )
            ).alias("value"),
        )
        parts.append(f)
    if learning is not None:
        lrn = learning.select(
            F.lit(S.LEARNING_TOPIC).alias("topic"),
            F.col("type"),
            F.col("window_start"),
            F.to_json(
                F.struct(
                    *[
                        (iso_millis(F.col(name)) if name in ("window_start", "window_end") else F.col(name)).alias(
                            name
                        )
                        for name in LEARNING_JSON_FIELDS
                    ]
                )
            ).alias("value"),
        )
        parts.append(lrn)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
