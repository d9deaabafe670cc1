"""Named jobs over a folder of service tables.

Every function here takes a session and the folder holding the service's
Parquet tables (``focus_messages.parquet``, ``insight_log.parquet``, ...) and
returns the job's result as a DataFrame.  Jobs that must persist outputs
(quarantines, JSON messages, log tables) write them below the session's
checkpoint folder (see ``learnpulse.session.work_dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.operators import arrival as A
from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import forecast as FC
from learnpulse.operators import history as H
from learnpulse.operators import learning as L
from learnpulse.operators import messages as M
from learnpulse.operators import peaks as P
from learnpulse.operators import pulse as PU
from learnpulse.operators import reports as R
from learnpulse.operators import study as ST
from learnpulse.session import configure, work_dir
from learnpulse.sources.pointer import swap_pointer
from learnpulse.sources.tables import read_table, spread, table_path

# Unique keys used to spread raw tables that arrive as few partitions.
SPREAD_KEYS = {
    "focus_messages": ["seq"],
    "activity_messages": ["kafka_partition", "kafka_offset"],
    "insight_messages": ["seq"],
    "activity_submissions": ["submission_id"],
}


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = read_table(spark, base_dir, name)
    if name in SPREAD_KEYS:
        df = spread(df, SPREAD_KEYS[name])
    return df


def _focus_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.decode_focus_events(_read(spark, base_dir, "focus_messages"))


def _activity_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.decode_activity_events(_read(spark, base_dir, "activity_messages"))


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "insight_log")


# ------------------------------------------------------------------ decoding


def decode_focus_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed focus events; the quarantine is written alongside."""
    out = work_dir(spark, "decode_focus_events")
    staged_path = f"{out}/staged"
    D.stage_focus_messages(_read(spark, base_dir, "focus_messages")).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    D.quarantine_of(staged).write.parquet(f"{out}/quarantine")
    return D.events_of(staged, D.FOCUS_EVENT_COLUMNS)


def quarantine_focus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.quarantine_focus_messages(_read(spark, base_dir, "focus_messages"))


def focus_field_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-field absent / null / wrong-type counts; rejected counts by reason are written alongside."""
    raw = _read(spark, base_dir, "focus_messages")
    out = work_dir(spark, "focus_field_defaults")
    D.rejected_counts(D.quarantine_focus_messages(raw)).write.parquet(f"{out}/rejected_counts")
    return D.focus_field_report(raw)


def decode_activity_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed activity events, one per distinct message; the quarantine is written alongside."""
    out = work_dir(spark, "decode_activity_events")
    staged_path = f"{out}/staged"
    D.stage_activity_messages(_read(spark, base_dir, "activity_messages")).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    D.activity_quarantine_of(staged).write.parquet(f"{out}/quarantine")
    return D.events_of(staged, D.ACTIVITY_EVENT_COLUMNS)


def quarantine_activity_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.quarantine_activity_messages(_read(spark, base_dir, "activity_messages"))


# ------------------------------------------------------------------ focus scoring


def student_windows(spark: SparkSession, base_dir: str, size: str = FO.DEFAULT_WINDOW) -> DataFrame:
    return FO.student_windows(_focus_events(spark, base_dir), size)


def student_insights(spark: SparkSession, base_dir: str, size: str = FO.DEFAULT_WINDOW) -> DataFrame:
    return FO.student_insights(_focus_events(spark, base_dir), size)


def section_insights(spark: SparkSession, base_dir: str, size: str = FO.DEFAULT_WINDOW) -> DataFrame:
    return FO.section_insights(_focus_events(spark, base_dir), size)


def department_insights(spark: SparkSession, base_dir: str, size: str = FO.DEFAULT_WINDOW) -> DataFrame:
    return FO.department_insights(_focus_events(spark, base_dir), size)


def mentor_alerts(spark: SparkSession, base_dir: str, size: str = FO.DEFAULT_WINDOW) -> DataFrame:
    return FO.mentor_alerts(FO.section_insights(_focus_events(spark, base_dir), size))


# ------------------------------------------------------------------ learning


def learning_summaries(spark: SparkSession, base_dir: str, size: str = L.SUMMARY_WINDOW) -> DataFrame:
    return L.learning_summaries(_activity_events(spark, base_dir), size)


def low_engagement_alerts(
    spark: SparkSession, base_dir: str, size: str = L.ALERT_WINDOW, slide: str = L.ALERT_SLIDE
) -> DataFrame:
    return L.low_engagement_alerts(_activity_events(spark, base_dir), size, slide)


# ------------------------------------------------------------------ arrival


def late_focus_events(spark: SparkSession, base_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    return A.late_rows(_read(spark, base_dir, "focus_messages"), delay_seconds)


def late_activity_events(spark: SparkSession, base_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    events = _activity_events(spark, base_dir).select("seq", "kafka_partition", "kafka_offset", "event_time")
    return A.late_rows(_staged(spark, events, "late_activity_events"), delay_seconds)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.producer_retry_duplicates(_read(spark, base_dir, "focus_messages"))


# ------------------------------------------------------------------ risk reports


def at_risk_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.at_risk_students(FO.student_insights(_focus_events(spark, base_dir)))


def at_risk_streaks(spark: SparkSession, base_dir: str, min_windows: int = S.AT_RISK_STREAK) -> DataFrame:
    return R.at_risk_streaks(FO.student_insights(_focus_events(spark, base_dir), keep_streak=True), min_windows)


def at_risk_recovery(spark: SparkSession, base_dir: str, min_windows: int = S.AT_RISK_STREAK) -> DataFrame:
    return R.at_risk_recovery(FO.student_insights(_focus_events(spark, base_dir), keep_streak=True), min_windows)


def student_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.student_risk_summary(FO.student_insights(_focus_events(spark, base_dir), keep_streak=True))


def student_risk_forecast(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """The chance that each student's next windows are low; the fitted model is stored alongside.

    ``as_of`` is a UTC timestamp; by default, four fifths of all windows have ended by then.
    """
    out = work_dir(spark, "student_risk_forecast")
    FO.student_insights(_focus_events(spark, base_dir)).select("user_id", "window_start", "window_end", "accuracy").write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    instant = FC.share_point(scored) if as_of is None else spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    FC.fit(scored, instant or 0).write.parquet(f"{out}/model")
    return FC.forecast(scored, spark.read.schema(FC.MODEL_SCHEMA).parquet(f"{out}/model"))


def section_alert_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.section_alert_rates(FO.section_insights(_focus_events(spark, base_dir)))


def weak_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.weak_topic_counts(L.learning_summaries(_activity_events(spark, base_dir)))


# ------------------------------------------------------------------ ingestion and the log


def latest_focus_day(log: DataFrame):
    """The most recent UTC day holding focus records (the default rebuild day)."""
    return (
        log.filter(F.col("type").isin(S.FOCUS_TYPES)).agg(F.max(F.to_date("created_at")).cast("string")).first()[0]
    )


def split_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the log into four typed outputs (written); returns the routing index."""
    out = work_dir(spark, "split_insights")
    log = _log(spark, base_dir)
    # The log is read once; each typed output then reads its own type's folder.
    log.where(F.col("type").isin(S.FOCUS_TYPES)).write.partitionBy("type").parquet(f"{out}/by_type")
    log = spark.read.schema(log.schema).parquet(f"{out}/by_type")
    for kind, typed in H.split_insights(log).items():
        typed.write.parquet(f"{out}/{kind}")
    return H.split_index(log)


# ------------------------------------------------------------------ dashboard queries


def active_students(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return H.active_students(_log(spark, base_dir), as_of)


def approx_active_students(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return H.approx_active_students(_log(spark, base_dir), as_of)


def at_risk_count(spark: SparkSession, base_dir: str, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    return H.at_risk_count(_log(spark, base_dir), as_of, lookback_seconds)


def global_focus_index(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return H.global_focus_index(_log(spark, base_dir), as_of)


def global_kpis(spark: SparkSession, base_dir: str, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    return H.global_kpis(_log(spark, base_dir), as_of, lookback_seconds)


def dashboard_summary(spark: SparkSession, base_dir: str, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    return H.dashboard_summary(_log(spark, base_dir), as_of, lookback_seconds)


def daily_engagement_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.daily_engagement_kpis(_log(spark, base_dir))


def latest_student_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_student_state(_log(spark, base_dir))


def latest_section_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_section_state(_log(spark, base_dir))


def latest_department_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_department_state(_log(spark, base_dir))


def latest_user_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_user_insight(_log(spark, base_dir))


def recent_section_insights(
    spark: SparkSession, base_dir: str, k: int = 10, department: str | None = None
) -> DataFrame:
    return H.recent_section_insights(_log(spark, base_dir), k, department)


def section_roster(spark: SparkSession, base_dir: str, section_id: str = "CSE-1-A") -> DataFrame:
    return H.section_roster(_log(spark, base_dir), section_id)


def live_section_roster(spark: SparkSession, base_dir: str, section_id: str = "CSE-1-A") -> DataFrame:
    return H.live_section_roster(_log(spark, base_dir), section_id)


def all_section_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.all_section_rosters(_log(spark, base_dir))


def mentor_alert_inbox(spark: SparkSession, base_dir: str, k: int = 20, mentor_id: str | None = None) -> DataFrame:
    return H.mentor_alert_inbox(_log(spark, base_dir), k, mentor_id)


def recent_alerts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return H.recent_alerts(_log(spark, base_dir), k)


def student_leaderboard(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return H.student_leaderboard(_log(spark, base_dir), k)


def top_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.top_department(_log(spark, base_dir))


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.recommendations(_read(spark, base_dir, "accounts"), _log(spark, base_dir))


def section_heatmap(spark: SparkSession, base_dir: str, department: str | None = None) -> DataFrame:
    return H.section_heatmap(_log(spark, base_dir), department)


def department_scoreboard(spark: SparkSession, base_dir: str, departments: list[str] | None = None) -> DataFrame:
    return H.department_scoreboard(_log(spark, base_dir), departments)


def mentor_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.mentor_alert_summary(_log(spark, base_dir))


def duplicate_insight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.duplicate_insight_records(_log(spark, base_dir))


# ------------------------------------------------------------------ daily reports


def section_focus_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.section_focus_daily(_log(spark, base_dir))


def mentor_alert_load_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.mentor_alert_load_daily(_log(spark, base_dir))


def topic_accuracy_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.topic_accuracy_daily(_activity_events(spark, base_dir))


# ------------------------------------------------------------------ study habits and follow-up


def _staged(spark: SparkSession, events: DataFrame, name: str) -> DataFrame:
    """Decoded events written once, for jobs that read them more than once."""
    path = f"{work_dir(spark, name)}/events"
    events.write.parquet(path)
    return spark.read.schema(events.schema).parquet(path)


def student_focus_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.student_focus_daily(_log(spark, base_dir))


def learning_sessions(spark: SparkSession, base_dir: str, gap_seconds: float = ST.SESSION_GAP_SECONDS) -> DataFrame:
    return ST.learning_sessions(_activity_events(spark, base_dir), gap_seconds)


def silent_accounts(spark: SparkSession, base_dir: str, as_of=None, quiet_days: float = ST.QUIET_DAYS) -> DataFrame:
    events = _activity_events(spark, base_dir).select("user_id", "event_time")
    return ST.silent_accounts(
        _read(spark, base_dir, "accounts"), _staged(spark, events, "silent_accounts"), as_of, quiet_days
    )


def study_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.study_plan(_activity_events(spark, base_dir))


def mentor_action_list(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _staged(spark, _focus_events(spark, base_dir), "mentor_action_list")
    return ST.mentor_action_list(events, FO.student_insights(events, keep_streak=True), FO.section_insights(events))


def at_risk_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When most students were at risk at once, per section and overall."""
    events = _staged(spark, _focus_events(spark, base_dir), "at_risk_peaks")
    students = FO.student_insights(events).select("user_id", "window_start", "window_end", "is_at_risk")
    return P.at_risk_peaks(events, _staged(spark, students, "at_risk_peaks"))


def section_weekly_pulse(spark: SparkSession, base_dir: str, days: int = PU.PULSE_DAYS) -> DataFrame:
    """Students reached and the spread of focus scores per section, over the days up to each; daily summaries are stored."""
    path = f"{work_dir(spark, 'section_weekly_pulse')}/summaries"
    summaries = PU.daily_summaries(_log(spark, base_dir))
    summaries.write.parquet(path)
    return PU.section_pulse(spark.read.schema(summaries.schema).parquet(path), days)


# ------------------------------------------------------------------ care of the stored data
