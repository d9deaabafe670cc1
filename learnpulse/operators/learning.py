"""Learning analytics: 5-minute summaries and sliding low-engagement alerts.

Both are plain window aggregates over decoded activity events.  The weak
topic is the topic of the last event that has one, chosen with ``max_by``
over ``(event_time, seq)``; events without a topic are skipped by making
their ordering value null.  The summary first combines events per topic
with fixed-size buffers (a hash aggregate), so no step sorts the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import time_seq_key

SUMMARY_WINDOW = "5 minutes"
ALERT_WINDOW = "2 minutes"
ALERT_SLIDE = "30 seconds"
# Every event opens a count in each sliding window around it, so a task that
# counts stored events takes no more of them than this.
ALERT_EVENTS_PER_TASK = 500_000


def learning_summaries(events: DataFrame, size: str = SUMMARY_WINDOW) -> DataFrame:
    """Per user and tumbling window: quiz accuracy (0-100), time spent, engagement score, weak topic."""
    quiz = F.col("event_type") == F.lit(S.QUIZ_EVENT)
    timed = F.col("event_type") == F.lit(S.TIME_EVENT)
    has_topic = F.col("topic").isNotNull()
    # Per (user, window, topic) first, with fixed-size buffers only, so the raw
    # events go through a hash aggregate; the topic pick then sees a few rows
    # per user window.
    per_topic = (
        events.withColumn("_w", F.window("event_time", size))
        .groupBy("user_id", "_w", "topic")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(quiz).alias("q"),
            F.count_if(quiz & F.col("is_correct")).alias("k"),
            S.total(F.when(timed, F.col("duration"))).alias("time_spent"),
            F.max(F.when(has_topic, time_seq_key(F.col("event_time"), F.col("seq")))).alias("_last"),
        )
    )
    agg = per_topic.groupBy("user_id", "_w").agg(
        F.sum("n").alias("n"),
        F.sum("q").alias("q"),
        F.sum("k").alias("k"),
        F.coalesce(S.total(F.col("time_spent")), F.lit(0).cast("bigint")).alias("time_spent"),
        F.max_by("topic", F.col("_last")).alias("last_topic"),
    )
    raw_accuracy = S.ratio(F.col("k"), F.col("q")) * F.lit(100.0)
    weak = (F.col("q") > 0) & (raw_accuracy < F.lit(S.WEAK_ACCURACY))
    return agg.select(
        "user_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.when(F.col("q") > 0, S.round2(raw_accuracy)).otherwise(F.lit(0.0)).alias("accuracy"),
        F.col("time_spent").cast("bigint").alias("time_spent"),
        (F.lit(S.POINTS_PER_EVENT) * F.col("n") + (F.col("time_spent") / F.lit(S.SECONDS_PER_POINT)).cast("bigint"))
        .cast("bigint")
        .alias("engagement_score"),
        F.when(weak, F.coalesce(F.col("last_topic"), F.lit(""))).otherwise(F.lit("")).alias("weak_topic"),
    )


def low_engagement_alerts(
    events: DataFrame, size: str = ALERT_WINDOW, slide: str = ALERT_SLIDE
) -> DataFrame:
    """One alert per user and sliding window that holds a single event.

    Windows without events never exist, so "fewer than two" means one.
    """
    return (
        events.withColumn("_w", F.window("event_time", size, slide))
        .groupBy("user_id", "_w")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") < F.lit(S.LOW_ENGAGEMENT_MIN_EVENTS))
        .select(
            "user_id",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.lit(S.LOW_ENGAGEMENT_TEXT).alias("alert"),
        )
    )


LEARNING_INSIGHT_COLUMNS = [
    ("type", "string"),
    ("window_start", "timestamp"),
    ("window_end", "timestamp"),
    ("user_id", "string"),
    ("accuracy", "double"),
    ("time_spent", "bigint"),
    ("engagement_score", "bigint"),
    ("weak_topic", "string"),
    ("alert", "string"),
]


def learning_insights(summaries: DataFrame, alerts: DataFrame) -> DataFrame:
    """Bag union of summaries (type 'analytics') and alerts (type 'alert')."""

    def conform(df: DataFrame, kind: str) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *[
                F.lit(kind).alias(name)
                if name == "type"
                else (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
                for name, dtype in LEARNING_INSIGHT_COLUMNS
            ]
        )

    return conform(summaries, S.ANALYTICS).unionByName(conform(alerts, S.ALERT))


def learning_insights_from_events(
    events: DataFrame,
    summary_size: str = SUMMARY_WINDOW,
    alert_size: str = ALERT_WINDOW,
    alert_slide: str = ALERT_SLIDE,
) -> DataFrame:
    return learning_insights(
        learning_summaries(events, summary_size), low_engagement_alerts(events, alert_size, alert_slide)
    )
