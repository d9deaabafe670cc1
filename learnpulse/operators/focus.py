"""Focus scoring: student, section and department windows, trends, risk and alerts.

Windows are tumbling, epoch aligned and on ``event_time`` (``F.window``), so
a replay gives the same windows as the live run.  The window aggregations
are ordinary ``groupBy`` aggregates: Spark combines partial counts before
the shuffle, which absorbs hot keys (a shared lab login, a five-key
department level).

Trend and streak need each key's previous window.  They are window
functions over ``partitionBy(key).orderBy(window_start)`` on the already
aggregated rows, which hold at most one row per key and window.  The
streak is computed without a second sort: the position of the last
non-low row is a running ``max`` over the same ordering as ``lag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import time_seq_key

DEFAULT_WINDOW = "10 seconds"
SECTION_KEY = ["department", "year", "section"]


def _windowed(events: DataFrame, size: str) -> DataFrame:
    return events.withColumn("_w", F.window("event_time", size))


def student_windows(events: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per user and tumbling window: events, correct answers and total time (64-bit)."""
    return (
        _windowed(events, size)
        .groupBy("user_id", "_w")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("correct")).alias("correct_events"),
            S.total(F.col("time_spent").cast("bigint")).alias("total_time"),
        )
        .select(
            "user_id",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "events",
            "correct_events",
            "total_time",
        )
    )


def score_student_windows(windows: DataFrame) -> DataFrame:
    """Accuracy, focus score and status of each student window (no history yet)."""
    a = S.ratio(F.col("correct_events"), F.col("events"))
    avg_time = S.ratio(F.col("total_time"), F.col("events"))
    score = S.focus_score(a, avg_time)
    return windows.select(
        "user_id",
        "window_start",
        "window_end",
        S.round2(a).alias("accuracy"),
        score.alias("focus_score"),
        S.focus_status(score).alias("status"),
    )


def add_trend_and_risk(scored: DataFrame, key: str = "user_id") -> DataFrame:
    """Trend against the previous window and the at-risk flag from the low streak.

    ``_low_streak`` (kept for the streak reports) is the number of adjacent
    low-accuracy rows ending at this row, 0 on a row that is not low, and
    ``_run`` is the position of the last row that was not low, constant over
    a run of low rows, so it identifies the run.
    """
    w = Window.partitionBy(key).orderBy("window_start")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.col("accuracy") < F.lit(S.LOW_ACCURACY)
    position = F.row_number().over(w)
    last_break = F.coalesce(F.max(F.when(~low, F.col("_pos"))).over(running), F.lit(0))
    return (
        scored.withColumn("_pos", position)
        .withColumn("trend", S.trend(F.col("accuracy"), F.lag("accuracy").over(w)))
        .withColumn("_run", last_break)
        .withColumn("_low_streak", F.when(low, F.col("_pos") - F.col("_run")).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("is_at_risk", F.col("_low_streak") >= F.lit(S.AT_RISK_STREAK))
        .drop("_pos")
    )


STUDENT_COLUMNS = [
    "user_id",
    "window_start",
    "window_end",
    "accuracy",
    "focus_score",
    "status",
    "trend",
    "is_at_risk",
]


def student_insights(events: DataFrame, size: str = DEFAULT_WINDOW, keep_streak: bool = False) -> DataFrame:
    """Scored student windows with trend and at-risk flag."""
    enriched = add_trend_and_risk(score_student_windows(student_windows(events, size)))
    cols = STUDENT_COLUMNS + (["_low_streak", "_run"] if keep_streak else [])
    return enriched.select(*cols)


def section_windows(events: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per (department, year, section) and window: counts and the last mentor.

    The last mentor is the one of the greatest ``(event_time, seq)``, never
    by arrival in a task, so the result does not depend on partitioning.
    The events are first combined per (section, window, mentor) with
    fixed-size buffers (counts and ``max`` of a decimal order key), which
    Spark runs as a hash aggregate with partial combining before the
    shuffle; only those few rows per section window reach the ``max_by``
    that picks the mentor, so no step sorts the raw events.
    """
    per_mentor = (
        _windowed(events, size)
        .groupBy(*SECTION_KEY, "_w", "mentor_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("correct")).alias("correct_events"),
            F.max(time_seq_key(F.col("event_time"), F.col("seq"))).alias("_last"),
        )
    )
    return (
        per_mentor.groupBy(*SECTION_KEY, "_w")
        .agg(
            F.sum("events").alias("events"),
            F.sum("correct_events").alias("correct_events"),
            F.max_by("mentor_id", F.col("_last")).alias("mentor_id"),
        )
        .select(
            *SECTION_KEY,
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "events",
            "correct_events",
            "mentor_id",
        )
    )


def section_reasons(focus_index, trend):
    """'Low Focus Index' below 0.5, then 'Performance Declining' on a decline."""
    return F.array_compact(
        F.array(
            F.when(focus_index < F.lit(S.LOW_FOCUS_INDEX), F.lit(S.LOW_FOCUS_INDEX_REASON)),
            F.when(trend == F.lit(S.DECLINING), F.lit(S.DECLINING_REASON)),
        )
    )


SECTION_COLUMNS = [
    "department",
    "year",
    "section",
    "window_start",
    "window_end",
    "section_id",
    "mentor_id",
    "events",
    "focus_index",
    "high",
    "medium",
    "low",
    "trend",
    "reasons",
]


def score_section_windows(windows: DataFrame) -> DataFrame:
    """Focus index, distribution, trend and reasons of section windows."""
    w = Window.partitionBy(*SECTION_KEY).orderBy("window_start")
    scored = windows.select(
        *SECTION_KEY,
        "window_start",
        "window_end",
        F.concat_ws("-", "department", F.col("year").cast("string"), "section").alias("section_id"),
        "mentor_id",
        "events",
        S.round2(S.ratio(F.col("correct_events"), F.col("events"))).alias("focus_index"),
        F.col("correct_events").alias("high"),
        F.lit(0).cast("bigint").alias("medium"),
        (F.col("events") - F.col("correct_events")).alias("low"),
    )
    with_trend = scored.withColumn("trend", S.trend(F.col("focus_index"), F.lag("focus_index").over(w)))
    return with_trend.withColumn("reasons", section_reasons(F.col("focus_index"), F.col("trend"))).select(
        *SECTION_COLUMNS
    )


def section_insights(events: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Scored section windows with trend and reasons."""
    return score_section_windows(section_windows(events, size))


def department_insights(events: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per department and window: truncated percentage of correct answers."""
    return (
        _windowed(events, size)
        .groupBy("department", "_w")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("correct")).alias("correct_events"))
        .select(
            "department",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "events",
            S.truncated_percent(S.ratio(F.col("correct_events"), F.col("events"))).alias("focus_index"),
        )
    )


def departments_from_sections(windows: DataFrame) -> DataFrame:
    """Department windows rolled up from section window counts (``section_windows`` rows).

    Every event belongs to exactly one section, so summing the sections'
    counts gives the department's counts exactly.  The whole focus job uses
    this instead of a second aggregation over the raw events: the rollup
    reads one row per section and window, not the events.
    """
    return (
        windows.groupBy("department", "window_start", "window_end")
        .agg(F.sum("events").alias("events"), F.sum("correct_events").alias("correct_events"))
        .select(
            "department",
            "window_start",
            "window_end",
            "events",
            S.truncated_percent(S.ratio(F.col("correct_events"), F.col("events"))).alias("focus_index"),
        )
    )


def mentor_alerts(sections: DataFrame) -> DataFrame:
    """One alert per section window with a low index (< 0.4) or any decline."""
    fi = F.col("focus_index")
    flagged = sections.filter((fi < F.lit(S.ALERT_INDEX)) | (F.col("trend") == F.lit(S.DECLINING)))
    return flagged.select(
        "department",
        "year",
        "section_id",
        "window_start",
        "window_end",
        "mentor_id",
        F.when(fi < F.lit(S.CRITICAL_INDEX), F.lit(S.CRITICAL)).otherwise(F.lit(S.WARNING)).alias("severity"),
        F.format_string(S.MENTOR_MESSAGE, F.col("section_id"), S.truncated_percent(fi), F.col("trend")).alias(
            "message"
        ),
        F.col("section_id").alias("section"),
    )


FOCUS_INSIGHT_COLUMNS = [
    ("type", "string"),
    ("window_start", "timestamp"),
    ("window_end", "timestamp"),
    ("user_id", "string"),
    ("accuracy", "double"),
    ("focus_score", "int"),
    ("status", "string"),
    ("trend", "string"),
    ("is_at_risk", "boolean"),
    ("section_id", "string"),
    ("department", "string"),
    ("mentor_id", "string"),
    ("focus_index", "double"),
    ("high", "bigint"),
    ("medium", "bigint"),
    ("low", "bigint"),
    ("reasons", "array<string>"),
    ("severity", "string"),
    ("message", "string"),
    ("section", "string"),
]


def _conform(df: DataFrame, kind: str, columns: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    out = []
    for name, dtype in columns:
        if name == "type":
            out.append(F.lit(kind).alias("type"))
        elif name in keep:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name == "is_at_risk":
            out.append(F.lit(False).alias(name))
        elif name == "reasons":
            out.append(F.array().cast("array<string>").alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def focus_insights(
    students: DataFrame, sections: DataFrame, departments: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Bag union of the four result kinds in one wide, type-tagged schema."""
    cols = FOCUS_INSIGHT_COLUMNS
    parts = [
        _conform(
            students,
            S.STUDENT,
            cols,
            ["window_start", "window_end", "user_id", "accuracy", "focus_score", "status", "trend", "is_at_risk"],
        ),
        _conform(
            sections,
            S.SECTION,
            cols,
            [
                "window_start",
                "window_end",
                "section_id",
                "department",
                "mentor_id",
                "focus_index",
                "high",
                "medium",
                "low",
                "trend",
                "reasons",
            ],
        ),
        _conform(departments, S.DEPARTMENT, cols, ["window_start", "window_end", "department", "focus_index"]),
        _conform(
            alerts,
            S.MENTOR_ALERT,
            cols,
            ["window_start", "window_end", "section_id", "department", "mentor_id", "severity", "message", "section"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def focus_insights_from_windows(students: DataFrame, windows: DataFrame) -> DataFrame:
    """All four result kinds from scored students and section window counts.

    Sections, their alerts and the departments all derive from ``windows``
    (``section_windows`` rows), so a job that writes those once aggregates
    the raw events only twice: per student and per section window.
    """
    sections = score_section_windows(windows)
    return focus_insights(students, sections, departments_from_sections(windows), mentor_alerts(sections))


def focus_insights_from_events(events: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """The whole focus job over decoded events."""
    return focus_insights_from_windows(student_insights(events, size), section_windows(events, size))
