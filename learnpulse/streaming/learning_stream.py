"""The learning job as a stream: 5-minute summaries and sliding low-engagement alerts.

Event time is the stamped ``timestamp`` of each activity message.  Per
micro-batch the events are de-duplicated by (partition, offset) against the
batch and against the offsets already counted, events below the watermark
(greatest event time of earlier batches minus the allowed delay, 5 s by
default) are dropped and recorded, and the rest update the open window
partials.  A window is emitted once it ends at or before the new watermark,
so an alert is never raised on a partial count.

The set of counted offsets only needs entries at or above the watermark: a
replayed copy of an older event is below the watermark and dropped anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import time_seq_key
from learnpulse.operators import decode as D
from learnpulse.operators import learning as L
from learnpulse.operators import messages as M
from learnpulse.sources.tables import spread, spread_by_size
from learnpulse.streaming.microbatch import VersionedStore

SEEN = "kafka_partition int, kafka_offset bigint, event_time timestamp"
OPEN_SUMMARIES = (
    "user_id string, window_start timestamp, window_end timestamp, n bigint, q bigint, k bigint, "
    "time_spent bigint, last struct<topic:string,o:decimal(38,0)>"
)
OPEN_ALERTS = "user_id string, window_start timestamp, window_end timestamp, n bigint"
LATE = "seq bigint, kafka_partition int, kafka_offset bigint, event_time timestamp, watermark timestamp"
ACTIVITY_EVENT_SCHEMA = (
    "seq bigint, kafka_partition int, kafka_offset bigint, event_time timestamp, user_id string, "
    "event_type string, topic string, is_correct boolean, duration bigint"
)
INSIGHTS = ", ".join(f"`{n}` {t}" for n, t in L.LEARNING_INSIGHT_COLUMNS)


def _delay(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(round(seconds * 1_000_000))} MICROSECONDS")


def summarize_partials(partials: DataFrame) -> DataFrame:
    """Learning summaries from merged partial counts (same rules as ``learning_summaries``)."""
    raw_accuracy = S.ratio(F.col("k"), F.col("q")) * F.lit(100.0)
    weak = (F.col("q") > 0) & (raw_accuracy < F.lit(S.WEAK_ACCURACY))
    return partials.select(
        "user_id",
        "window_start",
        "window_end",
        F.when(F.col("q") > 0, S.round2(raw_accuracy)).otherwise(F.lit(0.0)).alias("accuracy"),
        F.col("time_spent").cast("bigint").alias("time_spent"),
        (F.lit(S.POINTS_PER_EVENT) * F.col("n") + (F.col("time_spent") / F.lit(S.SECONDS_PER_POINT)).cast("bigint"))
        .cast("bigint")
        .alias("engagement_score"),
        F.when(weak, F.coalesce(F.col("last.topic"), F.lit(""))).otherwise(F.lit("")).alias("weak_topic"),
    )


class LearningStream:
    """foreachBatch processor of the learning job; state and outputs under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        summary_size: str = L.SUMMARY_WINDOW,
        alert_size: str = L.ALERT_WINDOW,
        alert_slide: str = L.ALERT_SLIDE,
        delay_seconds: float = 5.0,
    ):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.summary_size = summary_size
        self.alert_size = alert_size
        self.alert_slide = alert_slide
        self.delay_seconds = delay_seconds

    def _partials(self, events: DataFrame):
        quiz = F.col("event_type") == F.lit(S.QUIZ_EVENT)
        timed = F.col("event_type") == F.lit(S.TIME_EVENT)
        order = time_seq_key(F.col("event_time"), F.col("seq"))
        # Per topic first (hash aggregate, fixed-size buffers), then the last topic
        # by the (event_time, seq) order key over those few rows.
        per_topic = (
            events.withColumn("_w", F.window("event_time", self.summary_size))
            .groupBy("user_id", "_w", "topic")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(quiz).alias("q"),
                F.count_if(quiz & F.col("is_correct")).alias("k"),
                S.total(F.when(timed, F.col("duration"))).alias("time_spent"),
                F.max(F.when(F.col("topic").isNotNull(), order)).alias("o"),
            )
        )
        summaries = (
            per_topic.groupBy("user_id", "_w")
            .agg(
                F.sum("n").alias("n"),
                F.sum("q").alias("q"),
                F.sum("k").alias("k"),
                F.coalesce(S.total(F.col("time_spent")), F.lit(0).cast("bigint")).alias("time_spent"),
                F.max_by(F.struct("topic", "o"), F.col("o")).alias("last"),
            )
            .select(
                "user_id",
                F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"),
                "n",
                "q",
                "k",
                "time_spent",
                "last",
            )
        )
        alerts = (
            spread_by_size(events, L.ALERT_EVENTS_PER_TASK, D.MESSAGE_KEY)
            .withColumn("_w", F.window("event_time", self.alert_size, self.alert_slide))
            .groupBy("user_id", "_w")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("user_id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n")
        )
        return summaries, alerts

    @staticmethod
    def _merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
        return (
            a.unionByName(b)
            .groupBy("user_id", "window_start", "window_end")
            .agg(
                F.sum("n").alias("n"),
                F.sum("q").alias("q"),
                F.sum("k").alias("k"),
                S.total(F.col("time_spent")).alias("time_spent"),
                F.max_by("last", F.col("last.o")).alias("last"),
            )
        )

    @staticmethod
    def _merge_alerts(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.unionByName(b).groupBy("user_id", "window_start", "window_end").agg(F.sum("n").alias("n"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        store.write_out("staged", batch_id, D.stage_activity_messages(spread(batch, D.MESSAGE_KEY)))
        staged = self.spark.read.parquet(store.out_path("staged", batch_id))
        store.write_out(
            "quarantine",
            batch_id,
            D.activity_quarantine_of(staged),
        )
        events = D.events_of(staged, D.ACTIVITY_EVENT_COLUMNS)
        earlier_us = store.clock_after(prev)
        batch_max = events.agg(F.unix_micros(F.max("event_time"))).first()[0]

        seen = store.read_state("seen", prev, SEEN)
        fresh = events.join(seen.select("kafka_partition", "kafka_offset"), D.MESSAGE_KEY, "left_anti")
        watermark = F.timestamp_micros(F.lit(earlier_us).cast("bigint")) - _delay(self.delay_seconds)
        late = fresh.filter(F.col("event_time") < watermark)
        store.write_out("late", batch_id, late.select(*D.ENVELOPE, watermark.alias("watermark")))
        if earlier_us is not None:
            fresh = fresh.filter(F.col("event_time") >= watermark)
        candidates = [v for v in (earlier_us, batch_max) if v is not None]
        new_max_us = max(candidates) if candidates else None
        fresh = store.write_state("fresh", batch_id, fresh)
        self._advance(batch_id, prev, fresh, seen, new_max_us, close_all=False)

    def finish(self) -> None:
        """Add the windows that are still open to this run's result; nothing is committed."""
        store = self.store
        prev = store.last_complete()
        batch_id = 0 if prev is None else prev + 1
        store.begin(batch_id)
        empty = self.spark.createDataFrame([], ACTIVITY_EVENT_SCHEMA)
        self._advance(batch_id, prev, empty, store.read_state("seen", prev, SEEN), store.clock_after(prev), True)

    def _advance(self, batch_id, prev, fresh: DataFrame, seen: DataFrame, new_max_us, close_all: bool) -> None:
        store = self.store
        s_new, a_new = self._partials(fresh)
        if close_all:
            closed_flag = F.lit(True)
            keep_seen = F.lit(False)
        elif new_max_us is None:
            closed_flag = F.lit(False)
            keep_seen = F.lit(True)
        else:
            new_watermark = F.timestamp_micros(F.lit(new_max_us)) - _delay(self.delay_seconds)
            closed_flag = F.col("window_end") <= new_watermark
            keep_seen = F.col("event_time") >= new_watermark

        def merged(name, schema, merge, incoming):
            # One write per table: the merged partials, split by whether the window closed.
            table = merge(store.read_state(name, prev, schema).filter(~F.col("window_closed")).drop("window_closed"), incoming)
            return store.write_state(name, batch_id, table.withColumn("window_closed", closed_flag), ["window_closed"])

        summaries = merged("summaries", OPEN_SUMMARIES + ", window_closed boolean", self._merge_summaries, s_new)
        alerts = merged("alerts", OPEN_ALERTS + ", window_closed boolean", self._merge_alerts, a_new)
        closed = F.col("window_closed")
        out = L.learning_insights(
            summarize_partials(summaries.filter(closed)),
            alerts.filter(closed & (F.col("n") < F.lit(S.LOW_ENGAGEMENT_MIN_EVENTS))).select(
                "user_id", "window_start", "window_end", F.lit(S.LOW_ENGAGEMENT_TEXT).alias("alert")
            ),
        )
        store.write_out("insights", batch_id, out)
        written = self.spark.read.schema(INSIGHTS).parquet(store.out_path("insights", batch_id))
        store.write_out("messages", batch_id, M.to_json_messages(learning=written))
        store.write_state(
            "seen",
            batch_id,
            seen.unionByName(fresh.select("kafka_partition", "kafka_offset", "event_time")).filter(keep_seen),
        )
        if close_all:
            store.show_uncommitted(batch_id)
        else:
            store.commit(batch_id, new_max_us)

    def insights(self) -> DataFrame:
        return self.store.read_out("insights", INSIGHTS)

    def late_rows(self) -> DataFrame:
        return self.store.read_out("late", LATE)

    def late_count(self) -> int:
        """How many events were dropped because they arrived behind the watermark."""
        return self.late_rows().count()
