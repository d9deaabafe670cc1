"""Reports derived from the scored windows: risk, streaks, alert rates, weak topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import latest_by


def at_risk_students(students: DataFrame) -> DataFrame:
    """Students whose latest scored window (greatest window_start) is flagged at risk."""
    latest = latest_by(
        students,
        ["user_id"],
        [F.col("window_start")],
        ["window_start", "accuracy", "focus_score", "status", "trend", "is_at_risk"],
    )
    return latest.filter(F.col("is_at_risk")).select(
        "user_id", "window_start", "accuracy", "focus_score", "status", "trend"
    )


def at_risk_streaks(students_with_streak: DataFrame, min_windows: int = S.AT_RISK_STREAK) -> DataFrame:
    """Every maximal run of adjacent low-accuracy windows of at least ``min_windows`` rows.

    Expects the ``_low_streak`` and ``_run`` columns of
    ``student_insights(..., keep_streak=True)``; a run is the set of low rows
    sharing ``(user_id, _run)``, so it is one ordinary aggregate.
    """
    low = students_with_streak.filter(F.col("_low_streak") > 0)
    runs = low.groupBy("user_id", "_run").agg(
        F.min("window_start").alias("streak_start"),
        F.max("window_end").alias("streak_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("accuracy").alias("min_accuracy"),
    )
    return runs.filter(F.col("windows") >= F.lit(min_windows)).select(
        "user_id", "streak_start", "streak_end", "windows", "min_accuracy"
    )


def at_risk_recovery(students_with_streak: DataFrame, min_windows: int = S.AT_RISK_STREAK) -> DataFrame:
    """Per at-risk streak: how long it lasted and how long the student took to reach high focus again.

    A streak is a maximal run of at least ``min_windows`` adjacent low-accuracy
    windows (as in ``at_risk_streaks``); the student is flagged at risk from its
    ``min_windows``-th window on.  Recovery is the student's first HIGH_FOCUS
    window after the streak: ``windows_to_recover`` counts the scored windows
    after the streak up to and including it, ``recovery_seconds`` runs from the
    streak's end to that window's start; both are null while the student has
    not recovered.

    The next high-focus window is a running minimum over the student's later
    windows (newest first, so the frame grows incrementally), then each run is
    one aggregate keyed by ``(user_id, _run)``: no self-join, and a student's
    partition holds one row per window it was active in, not its raw events.
    """
    by_time = Window.partitionBy("user_id").orderBy("window_start")
    later = (
        Window.partitionBy("user_id")
        .orderBy(F.col("window_start").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high = F.col("status") == F.lit(S.HIGH_FOCUS)
    rows = (
        students_with_streak.withColumn("_pos", F.row_number().over(by_time))
        .withColumn("_next_high_pos", F.min(F.when(high, F.col("_pos"))).over(later))
        .withColumn("_next_high_start", F.min(F.when(high, F.col("window_start"))).over(later))
    )
    runs = (
        rows.filter(F.col("_low_streak") > 0)
        .groupBy("user_id", "_run")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count(F.lit(1)).alias("windows"),
            F.max("_pos").alias("_last_pos"),
            F.max_by("_next_high_pos", F.col("_pos")).alias("_next_high_pos"),
            F.max_by("_next_high_start", F.col("_pos")).alias("_next_high_start"),
        )
        .filter(F.col("windows") >= F.lit(min_windows))
    )
    recovered_at = F.col("_next_high_start")
    return runs.select(
        "user_id",
        "streak_start",
        "streak_end",
        "windows",
        (F.col("windows") - F.lit(min_windows - 1)).alias("at_risk_windows"),
        recovered_at.alias("recovered_at"),
        (F.col("_next_high_pos") - F.col("_last_pos")).cast("bigint").alias("windows_to_recover"),
        ((F.unix_micros(recovered_at) - F.unix_micros(F.col("streak_end"))) / F.lit(1_000_000.0)).alias(
            "recovery_seconds"
        ),
    )


def student_risk_summary(students_with_streak: DataFrame) -> DataFrame:
    """Per student: windows, at-risk windows, longest low streak and the latest window's figures."""
    summary = students_with_streak.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("is_at_risk")).cast("bigint").alias("at_risk_windows"),
        F.max("_low_streak").cast("bigint").alias("longest_low_streak"),
        F.max_by(F.struct("window_start", "focus_score", "status", "trend"), F.col("window_start")).alias("_last"),
    )
    return summary.select(
        "user_id",
        "windows",
        "at_risk_windows",
        "longest_low_streak",
        F.col("_last.window_start").alias("last_window_start"),
        F.col("_last.focus_score").alias("last_focus_score"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.trend").alias("last_trend"),
    )


def section_alert_rates(sections: DataFrame) -> DataFrame:
    """Per section: scored windows, windows that raised a mentor alert, critical ones, share.

    The alert rule is applied to the section rows themselves, so this is
    one aggregate with no join back to the alert stream.
    """
    fi = F.col("focus_index")
    alerted = (fi < F.lit(S.ALERT_INDEX)) | (F.col("trend") == F.lit(S.DECLINING))
    critical = alerted & (fi < F.lit(S.CRITICAL_INDEX))
    agg = sections.groupBy("department", "year", "section").agg(
        F.first("section_id").alias("section_id"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(alerted).cast("bigint").alias("alert_windows"),
        F.count_if(critical).cast("bigint").alias("critical_windows"),
    )
    return agg.select(
        "department",
        "year",
        "section",
        "section_id",
        "windows",
        "alert_windows",
        "critical_windows",
        (F.col("alert_windows") / F.col("windows")).alias("alert_share"),
    )


def weak_topic_counts(summaries: DataFrame) -> DataFrame:
    """Per non-empty weak topic: summaries naming it and distinct accounts."""
    named = summaries.filter(F.col("weak_topic").isNotNull() & (F.col("weak_topic") != ""))
    return named.groupBy("weak_topic").agg(
        F.count(F.lit(1)).alias("summaries"), F.count_distinct("user_id").cast("bigint").alias("users")
    )


def section_focus_daily(log: DataFrame) -> DataFrame:
    """Per section and UTC day: stored section windows, mean focus index, declines and mentor alerts.

    Section records and alert records are unioned on (section id, day) and
    counted with conditional aggregates: one shuffle, no join.
    """
    sections = log.filter((F.col("type") == S.SECTION) & F.col("section_id").isNotNull()).select(
        F.col("section_id"), F.to_date("created_at").alias("day"), "type", "focus_index", "trend", "severity"
    )
    alerts = log.filter((F.col("type") == S.MENTOR_ALERT) & F.col("section").isNotNull()).select(
        F.col("section").alias("section_id"), F.to_date("created_at").alias("day"), "type", "focus_index", "trend", "severity"
    )
    is_section = F.col("type") == S.SECTION
    is_alert = F.col("type") == S.MENTOR_ALERT
    return (
        sections.unionByName(alerts)
        .groupBy("section_id", "day")
        .agg(
            F.count_if(is_section).cast("bigint").alias("section_windows"),
            F.avg(F.when(is_section, F.col("focus_index"))).alias("mean_focus_index"),
            F.count_if(is_section & (F.col("trend") == S.DECLINING)).cast("bigint").alias("declining_windows"),
            F.count_if(is_alert).cast("bigint").alias("mentor_alerts"),
            F.count_if(is_alert & (F.col("severity") == S.CRITICAL)).cast("bigint").alias("critical_alerts"),
        )
    )


def mentor_alert_load_daily(log: DataFrame) -> DataFrame:
    """Per mentor and UTC day: alerts received by severity and the distinct sections they concern."""
    alerts = log.filter((F.col("type") == S.MENTOR_ALERT) & F.col("mentor_id").isNotNull())
    return alerts.groupBy("mentor_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == S.CRITICAL).cast("bigint").alias("critical"),
        F.count_if(F.col("severity") == S.WARNING).cast("bigint").alias("warning"),
        F.count_distinct("section").cast("bigint").alias("sections"),
    )


def topic_accuracy_daily(events: DataFrame) -> DataFrame:
    """Per topic and UTC day of quiz events: quizzes, correct answers, accuracy percent and accounts."""
    quizzes = events.filter((F.col("event_type") == S.QUIZ_EVENT) & F.col("topic").isNotNull())
    agg = quizzes.groupBy("topic", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("quizzes"),
        F.count_if(F.col("is_correct")).cast("bigint").alias("correct"),
        F.count_distinct("user_id").cast("bigint").alias("accounts"),
    )
    return agg.select(
        "topic",
        "day",
        "quizzes",
        "correct",
        S.round2(S.ratio(F.col("correct"), F.col("quizzes")) * F.lit(100.0)).alias("accuracy"),
        "accounts",
    )
