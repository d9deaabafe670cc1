"""Streaming jobs over a folder of service tables.

Each function reads its table folder as a file stream (``maxFilesPerTrigger``
controls how a replay is cut into micro-batches), runs the job's
foreachBatch processor until everything available is read, and returns
the job's final result.  Jobs with event-time windows then close the
windows still open, since a finite replay has no later events to close
them.  Passing the same ``root`` again resumes from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from learnpulse.operators import focus as FO
from learnpulse.operators import learning as L
from learnpulse.operators import notices as N
from learnpulse.session import configure, work_dir
from learnpulse.sources.tables import read_table_stream, read_topic_stream
from learnpulse.streaming.focus_stream import FocusStream
from learnpulse.streaming.learning_stream import LearningStream
from learnpulse.streaming.live import (
    ActivityIngestStream,
    CurrentStateUpsert,
    InsightLogIngestStream,
    LiveAlertFeed,
    LiveKpis,
    LiveLeaderboard,
    LiveSectionState,
)
from learnpulse.streaming.live_log import LiveInsightLog
from learnpulse.streaming.microbatch import run_stream
from learnpulse.streaming.notices import MentorNotifications, SilenceStream


@dataclass(frozen=True)
class Feed:
    """Where a job reads its topic instead of the table folder, and when its micro-batches run.

    ``Feed("kafka", {"kafka.bootstrap.servers": ..., "subscribe": ...},
    trigger={"processingTime": "10 seconds"})`` follows a broker until the
    stream is stopped.
    """

    source_format: str
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    trigger: dict | None = None


def _stream(spark, base_dir, table, max_files_per_trigger, feed=None):
    configure(spark)
    if feed:
        return read_topic_stream(spark, feed.source_format, feed.options, feed.path)
    return read_table_stream(spark, base_dir, table, max_files_per_trigger)


def _run(spark, base_dir, table, processor, root, max_files_per_trigger, feed=None):
    stream = _stream(spark, base_dir, table, max_files_per_trigger, feed)
    run_stream(stream, processor.process, f"{root}/_checkpoint", trigger=feed.trigger if feed else None)


def focus_insights_stream(
    spark: SparkSession,
    base_dir: str,
    size: str = FO.DEFAULT_WINDOW,
    delay_seconds: float = 0.0,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """The focus job over focus_messages read as a stream; returns every emitted insight."""
    root = root or work_dir(spark, "focus_insights_stream")
    job = FocusStream(spark, root, size, delay_seconds)
    _run(spark, base_dir, "focus_messages", job, root, max_files_per_trigger, feed)
    job.finish()
    return job.insights()


def learning_insights_stream(
    spark: SparkSession,
    base_dir: str,
    delay_seconds: float = 5.0,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """The learning job over activity_messages read as a stream; returns every emitted result."""
    root = root or work_dir(spark, "learning_insights_stream")
    job = LearningStream(spark, root, L.SUMMARY_WINDOW, L.ALERT_WINDOW, L.ALERT_SLIDE, delay_seconds)
    _run(spark, base_dir, "activity_messages", job, root, max_files_per_trigger, feed)
    job.finish()
    return job.insights()


def activity_ingest_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """Stamped activity messages published from activity_submissions read as a stream."""
    root = root or work_dir(spark, "activity_ingest_stream")
    job = ActivityIngestStream(spark, root)
    _run(spark, base_dir, "activity_submissions", job, root, max_files_per_trigger)
    return job.published()


def insight_log_ingest_stream(
    spark: SparkSession,
    base_dir: str,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """The insight log built from insight_messages read as a stream."""
    root = root or work_dir(spark, "insight_log_ingest_stream")
    job = InsightLogIngestStream(spark, root)
    _run(spark, base_dir, "insight_messages", job, root, max_files_per_trigger, feed)
    return job.log()


def live_kpis_stream(
    spark: SparkSession,
    base_dir: str,
    lookback_seconds: int = 60,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Headline figures after the whole insight_log has streamed in."""
    root = root or work_dir(spark, "live_kpis_stream")
    job = LiveKpis(spark, root, lookback_seconds)
    _run(spark, base_dir, "insight_log", job, root, max_files_per_trigger)
    return job.current()


def live_leaderboard_stream(
    spark: SparkSession, base_dir: str, k: int = 5, max_files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    root = root or work_dir(spark, "live_leaderboard_stream")
    job = LiveLeaderboard(spark, root, k)
    _run(spark, base_dir, "insight_log", job, root, max_files_per_trigger)
    return job.current()


def live_alert_feed_stream(
    spark: SparkSession, base_dir: str, k: int = 10, max_files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    root = root or work_dir(spark, "live_alert_feed_stream")
    job = LiveAlertFeed(spark, root, k)
    _run(spark, base_dir, "insight_log", job, root, max_files_per_trigger)
    return job.current()


def live_section_state_stream(
    spark: SparkSession,
    base_dir: str,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    root = root or work_dir(spark, "live_section_state_stream")
    job = LiveSectionState(spark, root)
    _run(spark, base_dir, "insight_messages", job, root, max_files_per_trigger, feed)
    return job.current()


def current_state_upsert(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, root: str | None = None
) -> DataFrame:
    """The current-state table after merging every batch of insight_log read as a stream."""
    root = root or work_dir(spark, "current_state_upsert")
    job = CurrentStateUpsert(spark, root)
    _run(spark, base_dir, "insight_log", job, root, max_files_per_trigger)
    return job.current()


def insight_log_live(
    spark: SparkSession,
    base_dir: str,
    size: str = FO.DEFAULT_WINDOW,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    focus_feed: Feed | None = None,
    activity_feed: Feed | None = None,
) -> DataFrame:
    """One insight log kept from both raw topics, complete however late messages come.

    The focus feed's trigger runs the stream.  The result also holds the windows that
    a finished replay leaves open.
    """
    root = root or work_dir(spark, "insight_log_live")
    job = LiveInsightLog(spark, root, size)
    focus = _stream(spark, base_dir, "focus_messages", max_files_per_trigger, focus_feed)
    activity = _stream(spark, base_dir, "activity_messages", max_files_per_trigger, activity_feed)
    run_stream(job.topics(focus, activity), job.process, f"{root}/_checkpoint", trigger=focus_feed.trigger if focus_feed else None)
    job.close()
    return job.log(closed=True)


def silence_alerts_stream(
    spark: SparkSession,
    base_dir: str,
    quiet_seconds: float = N.QUIET_SECONDS,
    delay_seconds: float = 5.0,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """One alert for every quiet period of an account, raised while activity_messages stream in."""
    root = root or work_dir(spark, "silence_alerts_stream")
    job = SilenceStream(spark, root, quiet_seconds, delay_seconds)
    _run(spark, base_dir, "activity_messages", job, root, max_files_per_trigger, feed)
    job.finish()
    return job.alerts()


def mentor_notifications_stream(
    spark: SparkSession,
    base_dir: str,
    repeat_seconds: float = N.REPEAT_SECONDS,
    size: str = FO.DEFAULT_WINDOW,
    delay_seconds: float = 0.0,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """The mentor alerts sent while focus_messages stream in, without repeats of the same or a lower severity."""
    root = root or work_dir(spark, "mentor_notifications_stream")
    job = MentorNotifications(spark, root, size, delay_seconds, repeat_seconds)
    _run(spark, base_dir, "focus_messages", job, root, max_files_per_trigger, feed)
    job.finish()
    return job.notifications()
