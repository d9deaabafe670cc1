"""Scoring formulas, thresholds and message texts of the engagement service.

All arithmetic is in doubles and in the service's order of operations, so
truncations and half-up roundings land on the same values (29 correct of
100 gives a department index of 28, 0.395 rounds to 0.40 and is not low).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Student focus score: weights, engagement cap time (seconds), clamp bounds.
ACCURACY_WEIGHT = 70.0
ENGAGEMENT_WEIGHT = 30.0
ENGAGEMENT_FULL_SECONDS = 120.0
SCORE_FLOOR = 20
SCORE_CEILING = 100

# Focus status bands over the focus score.
HIGH_FOCUS_MIN = 70
MEDIUM_FOCUS_MIN = 40
HIGH_FOCUS = "HIGH_FOCUS"
MEDIUM_FOCUS = "MEDIUM_FOCUS"
LOW_FOCUS = "LOW_FOCUS"

# Trend labels.
IMPROVING = "IMPROVING"
DECLINING = "DECLINING"
STABLE = "STABLE"

# At-risk rule: rounded accuracy below this is a low window; a streak of
# AT_RISK_STREAK low windows in a row flags the student.
LOW_ACCURACY = 0.4
AT_RISK_STREAK = 2

# Section reasons and mentor alert rules.
LOW_FOCUS_INDEX = 0.5
LOW_FOCUS_INDEX_REASON = "Low Focus Index"
DECLINING_REASON = "Performance Declining"
ALERT_INDEX = 0.4
CRITICAL_INDEX = 0.3
CRITICAL = "CRITICAL"
WARNING = "WARNING"
MENTOR_MESSAGE = "Section %s focus index is %d%% with %s trend."

# Learning summaries: points per event, seconds per engagement point.
POINTS_PER_EVENT = 10
SECONDS_PER_POINT = 60
WEAK_ACCURACY = 50.0
QUIZ_EVENT = "quiz_result"
TIME_EVENT = "time_spent"

# Low-engagement alerts.
LOW_ENGAGEMENT_MIN_EVENTS = 2
LOW_ENGAGEMENT_TEXT = "Low engagement detected in last 2 mins"

# Result type tags as they appear on the wire and in the log.
STUDENT = "STUDENT"
SECTION = "SECTION_ANALYTICS"
DEPARTMENT = "DEPARTMENT_ANALYTICS"
MENTOR_ALERT = "MENTOR_ALERT"
ANALYTICS = "analytics"
ALERT = "alert"
FOCUS_TYPES = [STUDENT, SECTION, DEPARTMENT, MENTOR_ALERT]

# Output topics.
FOCUS_TOPIC = "focus-output"
LEARNING_TOPIC = "processed_insights"

# Departments of the dashboard scoreboard, in its order.
DEFAULT_DEPARTMENTS = ["CSE", "ECE", "MECH", "CIVIL", "IT"]


def ratio(part: Column, whole: Column) -> Column:
    """part / whole in doubles; null when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def exact_total(x: Column) -> Column:
    """Sum of 64-bit integers as a decimal that none of them can overflow; partial sums may be summed again."""
    return F.sum(x.cast("decimal(28,0)")).cast("decimal(38,0)")


def narrowed(x: Column) -> Column:
    """A decimal total as a 64-bit integer, stopped at that type's limits."""
    top, bottom = (F.lit(str(v)).cast("decimal(38,0)") for v in (2**63 - 1, -(2**63)))
    return F.when(x.isNotNull(), F.greatest(F.least(x, top), bottom)).cast("bigint")


def total(x: Column) -> Column:
    """Sum of 64-bit integers that stops at the type's limits, whatever the order of the rows."""
    return narrowed(exact_total(x))


def round2(x: Column) -> Column:
    """Half-up rounding to 2 places, as the service prints its metrics."""
    return F.round(x, 2)


def focus_score(accuracy: Column, avg_time: Column) -> Column:
    """trunc(70 a + 30 e) clamped to [20, 100], e = min(1, avg_time / 120)."""
    engagement = F.least(F.lit(1.0), avg_time / F.lit(ENGAGEMENT_FULL_SECONDS))
    raw = accuracy * F.lit(ACCURACY_WEIGHT) + engagement * F.lit(ENGAGEMENT_WEIGHT)
    # Clamped before it is narrowed: a time far below zero would not fit an integer.
    return F.greatest(F.lit(float(SCORE_FLOOR)), F.least(F.lit(float(SCORE_CEILING)), raw)).cast("int")


def focus_status(score: Column) -> Column:
    return (
        F.when(score >= HIGH_FOCUS_MIN, F.lit(HIGH_FOCUS))
        .when(score >= MEDIUM_FOCUS_MIN, F.lit(MEDIUM_FOCUS))
        .otherwise(F.lit(LOW_FOCUS))
    )


def trend(current: Column, previous: Column) -> Column:
    """IMPROVING / DECLINING against the previous value, STABLE if equal or first."""
    return (
        F.when(previous.isNull(), F.lit(STABLE))
        .when(current > previous, F.lit(IMPROVING))
        .when(current < previous, F.lit(DECLINING))
        .otherwise(F.lit(STABLE))
    )


def truncated_percent(x: Column) -> Column:
    """x * 100 in doubles, truncated toward zero."""
    return (x * F.lit(100.0)).cast("int")


def half_up_whole(x: Column) -> Column:
    """Round to a whole number, halves upward, as a 64-bit integer."""
    return F.round(x, 0).cast("bigint")
