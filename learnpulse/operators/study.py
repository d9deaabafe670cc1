"""Study habits and follow-up lists: who studies when, who stopped, what to review, whom to help."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import latest_by

SESSION_GAP_SECONDS = 30 * 60
QUIET_DAYS = 7

#: Events of an account are first joined into runs within blocks of this length, so no task holds a busy account whole.
BLOCK_SECONDS = 3600
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def _run_start(by_time: Window, start: str, end: str, gap_seconds: float):
    """The row's time where it begins a run, after a longer pause than the gap; else null."""
    pause = F.unix_micros(start) - F.lag(F.unix_micros(end)).over(by_time)
    return F.when(pause.isNull() | (pause > round(gap_seconds * 1_000_000)), F.col(start))


def learning_sessions(events: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Each account's activity in sittings: runs of events with no pause longer than the gap.

    Runs are found within each hour first and summed up there; an account's
    few summed runs are then joined where the pause between them is short.
    """
    in_block = Window.partitionBy("user_id", "block").orderBy("event_time")
    per_user = Window.partitionBy("user_id").orderBy("first")
    is_quiz = F.col("event_type") == S.QUIZ_EVENT
    runs = (
        events.withColumn("block", F.floor(F.unix_seconds("event_time") / BLOCK_SECONDS))
        .withColumn("begins", _run_start(in_block, "event_time", "event_time", gap_seconds))
        .withColumn("run", F.max("begins").over(in_block))
        .groupBy("user_id", "block", "run")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            F.count_if(is_quiz).alias("quizzes"),
            F.count_if(is_quiz & F.col("is_correct")).alias("correct"),
            F.sum(F.when(F.col("event_type") == S.TIME_EVENT, F.col("duration").cast("decimal(38,0)"))).alias("time_spent"),
            F.collect_set("topic").alias("topics"),
        )
    )
    sessions = (
        runs.withColumn("begins", _run_start(per_user, "first", "last", gap_seconds))
        .withColumn("session_start", F.max("begins").over(per_user))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "quizzes", "correct")],
            F.coalesce(F.sum("time_spent"), F.lit(0)).alias("time_spent"),
            F.size(F.array_distinct(F.flatten(F.collect_list("topics")))).cast("bigint").alias("topics"),
        )
    )
    limited = F.greatest(F.least("time_spent", F.lit(_LONG_MAX)), F.lit(_LONG_MIN)).cast("bigint")
    return sessions.withColumn("time_spent", limited)


def silent_accounts(accounts: DataFrame, events: DataFrame, as_of=None, quiet_days: float = QUIET_DAYS) -> DataFrame:
    """Accounts without an event in the quiet period before ``as_of`` (default: the last event's time)."""
    if as_of is None:
        as_of = F.timestamp_micros(F.lit(events.agg(F.unix_micros(F.max("event_time"))).first()[0]).cast("bigint"))
    else:
        as_of = F.lit(as_of).cast("timestamp")
    last = events.where(F.col("event_time") <= as_of).groupBy("user_id").agg(F.max("event_time").alias("last_event_at"))
    found = accounts.join(last, accounts.account_id == last.user_id, "left")
    quiet = F.unix_micros("last_event_at") < F.unix_micros(as_of) - round(quiet_days * 86_400_000_000)
    return found.where(F.col("last_event_at").isNull() | quiet).select("account_id", "username", "points", "last_event_at")


def study_plan(events: DataFrame) -> DataFrame:
    """Each account's quiz topics from weakest to strongest over its whole history."""
    quizzes = events.where((F.col("event_type") == S.QUIZ_EVENT) & F.col("topic").isNotNull())
    topics = quizzes.groupBy("user_id", "topic").agg(
        F.count("*").alias("quizzes"),
        F.count_if("is_correct").alias("correct"),
        F.max("event_time").alias("last_quiz_at"),
    )
    exact = S.ratio(F.col("correct"), F.col("quizzes")) * F.lit(100.0)
    weakest_first = Window.partitionBy("user_id").orderBy("exact", "topic")
    return topics.withColumn("exact", exact).select(
        "user_id",
        F.row_number().over(weakest_first).alias("rank"),
        "topic",
        "quizzes",
        "correct",
        S.round2(F.col("exact")).alias("accuracy"),
        (F.col("exact") < S.WEAK_ACCURACY).alias("weak"),
        "last_quiz_at",
    )


def scored_windows(log: DataFrame) -> DataFrame:
    """Every scored window of a student once, at the time it was first stored."""
    students = log.where((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull())
    content = [c for c in log.columns if c not in ("insight_id", "created_at")]
    return students.groupBy(*content).agg(F.min("created_at").alias("created_at"))


def student_focus_daily(log: DataFrame) -> DataFrame:
    """Per student and UTC day: scored windows, mean focus score, windows of each status and at-risk ones.

    A window stored more than once counts on the day it was first stored.
    """
    windows = scored_windows(log)
    status = lambda name: F.count_if(F.col("status") == name)
    return windows.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("windows"),
        F.avg("focus_score").alias("mean_focus_score"),
        status(S.HIGH_FOCUS).alias("high_windows"),
        status(S.MEDIUM_FOCUS).alias("medium_windows"),
        status(S.LOW_FOCUS).alias("low_windows"),
        F.count_if("is_at_risk").alias("at_risk_windows"),
    )


def mentor_action_list(events: DataFrame, students_with_streak: DataFrame, sections: DataFrame) -> DataFrame:
    """Every student at risk now, since when, and the mentor and state of the section they last sat in.

    Needs the run columns of ``student_insights(..., keep_streak=True)``.  A
    student's windows are summed up by run before the latest run is chosen.
    """
    window = F.struct("window_start", "accuracy", "focus_score", "trend", "is_at_risk")
    runs = students_with_streak.groupBy("user_id", "_run", (F.col("_low_streak") > 0).alias("low")).agg(
        F.min("window_start").alias("low_since"), F.count("*").alias("low_windows"), F.max(window).alias("latest")
    )
    now = runs.groupBy("user_id").agg(F.max(F.struct("latest", "low_since", "low_windows")).alias("run"))
    now = now.where("run.latest.is_at_risk").select("user_id", "run.low_since", "run.low_windows", "run.latest.*")
    place = ["department", "year", "section"]
    seats = latest_by(events, ["user_id"], [F.col("event_time"), F.col("seq")], place)
    state = latest_by(sections, place, [F.col("window_start")], ["section_id", "mentor_id", "focus_index", "trend"])
    state = state.withColumnsRenamed({"focus_index": "section_focus_index", "trend": "section_trend"})
    return now.join(seats, "user_id").join(state, place).select(
        "mentor_id", "section_id", "user_id", "low_since", "low_windows", "accuracy", "focus_score", "trend",
        "section_focus_index", "section_trend",
    )
