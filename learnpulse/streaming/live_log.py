"""The whole service as one stream: both raw topics in, one complete insight log out.

Other streams drop what comes too late.  This one drops nothing: a message that
belongs to a window already stored corrects that window, and with it every later
trend, flag, reason and alert of the same student or section.

The log is kept by day.  A micro-batch adds its events to the counts of their
windows, then scores again the days from the earliest window that changed or was
still open.  In step with the topics that is the present day alone; a message
that is days late costs the days since.  Students and sections enter the first of
these days with their last window before it.

Each micro-batch writes to a new folder, and a pointer file then takes the days
over from older folders in one step.  It also names the micro-batch, so one that
Spark repeats after a failure is not counted twice:

    <root>/_checkpoint/       Spark's own record of what was read
    <root>/data/<batch>-.../  window counts, scored windows, log and quarantine
    <root>/current            the pointer
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import latest_by, time_seq_key
from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import learning as L
from learnpulse.operators import messages as M
from learnpulse.sources import log_table as LT
from learnpulse.sources.pointer import read_pointer, swap_pointer
from learnpulse.streaming.focus_stream import FOCUS_EVENT_SCHEMA, continue_section_history, section_scores, student_history
from learnpulse.streaming.learning_stream import ACTIVITY_EVENT_SCHEMA, summarize_partials

FOCUS, ACTIVITY = "focus", "activity"
_BOUNDS = "window_start timestamp, window_end timestamp"
#: The tables that a micro-batch writes beside the log, each also partitioned by day.
TABLES = {
    "students": f"user_id string, {_BOUNDS}, events bigint, correct_events bigint, total_time decimal(38,0)",
    "sections": f"department string, year int, section string, {_BOUNDS}, events bigint, correct_events bigint, mentor_id string, mentor_order decimal(38,0)",
    "summaries": f"user_id string, {_BOUNDS}, topic string, n bigint, q bigint, k bigint, time_spent decimal(38,0), topic_order decimal(38,0)",
    "alerts": f"user_id string, {_BOUNDS}, n bigint",
    "offsets": "kafka_partition int, kafka_offset bigint, event_time timestamp",
    "scored_students": f"user_id string, {_BOUNDS}, accuracy double, focus_score int, status string, trend string, is_at_risk boolean, streak bigint",
    "scored_sections": (
        f"department string, year int, section string, {_BOUNDS}, section_id string, mentor_id string, events bigint, "
        "focus_index double, high bigint, medium bigint, low bigint, trend string, reasons array<string>"
    ),
}
#: What is remembered of the last window of each student and section.
LAST = {"students": (["user_id"], ["window_start", "accuracy", "streak"]), "sections": (FO.SECTION_KEY, ["window_start", "focus_index"])}
DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _windows(events: DataFrame, *window) -> DataFrame:
    found = events.withColumn("_w", F.window("event_time", *window))
    return found.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})


def count_windows(focus: DataFrame, activity: DataFrame, size: str) -> dict[str, DataFrame]:
    """What new events add to the counts of their windows."""
    focus, bounds = _windows(focus, size), ["window_start", "window_end"]
    quiz, timed = F.col("event_type") == S.QUIZ_EVENT, F.col("event_type") == S.TIME_EVENT
    order = time_seq_key(F.col("event_time"), F.col("seq"))
    counts = [F.count(F.lit(1)).alias("events"), F.count_if("correct").alias("correct_events")]
    return {
        "students": focus.groupBy("user_id", *bounds).agg(*counts, S.exact_total(F.col("time_spent")).alias("total_time")),
        "sections": focus.groupBy(*FO.SECTION_KEY, *bounds, "mentor_id").agg(*counts, F.max(order).alias("mentor_order")),
        "summaries": _windows(activity, L.SUMMARY_WINDOW).groupBy("user_id", *bounds, "topic").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(quiz).alias("q"), F.count_if(quiz & F.col("is_correct")).alias("k"),
            S.exact_total(F.when(timed, F.col("duration"))).alias("time_spent"),
            F.max(F.when(F.col("topic").isNotNull(), order)).alias("topic_order"),
        ),
        "alerts": _windows(activity, L.ALERT_WINDOW, L.ALERT_SLIDE).groupBy("user_id", *bounds).agg(F.count(F.lit(1)).alias("n")),
    }


def add_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new counts of the same windows, added up."""
    both = old.unionByName(new)
    added = {"events", "correct_events", "total_time", "n", "q", "k", "time_spent"}
    latest = {"mentor_order", "topic_order"}
    keys = [c for c in both.columns if c not in added | latest]
    return both.groupBy(*keys).agg(*[(F.max(c) if c in latest else F.sum(c)).cast(both.schema[c].dataType).alias(c) for c in both.columns if c not in keys])


def _section_windows(counts: DataFrame) -> DataFrame:
    """Section windows with their last mentor, from counts by mentor."""
    return counts.groupBy(*FO.SECTION_KEY, "window_start", "window_end").agg(
        F.sum("events").alias("events"), F.sum("correct_events").alias("correct_events"), F.max_by("mentor_id", "mentor_order").alias("mentor_id")
    )


def _summaries(counts: DataFrame) -> DataFrame:
    """Learning summaries from counts by topic."""
    whole = counts.groupBy("user_id", "window_start", "window_end").agg(
        *[F.sum(c).alias(c) for c in ("n", "q", "k")],
        F.coalesce(S.narrowed(F.sum("time_spent")), F.lit(0)).alias("time_spent"),
        F.struct(F.max_by("topic", "topic_order").alias("topic")).alias("last"),
    )
    return summarize_partials(whole)


class LiveInsightLog:
    """foreachBatch processor of both topics; everything it writes lies below ``root``."""

    def __init__(self, spark: SparkSession, root: str, size: str = FO.DEFAULT_WINDOW):
        self.spark, self.root, self.size = spark, root.rstrip("/"), size
        self.pointer = f"{self.root}/current"

    @staticmethod
    def topics(focus: DataFrame, activity: DataFrame) -> DataFrame:
        """Both topics as one stream, so that a micro-batch of both counts as a whole."""
        return focus.withColumn("topic", F.lit(FOCUS)).unionByName(activity.withColumn("topic", F.lit(ACTIVITY)))

    def _state(self) -> dict:
        return read_pointer(self.spark, self.pointer) or {"batch": -1, "clocks": {}, "parts": [], "last": None}

    def _read(self, state: dict, name: str, since: int | None = None, before: int | None = None) -> DataFrame:
        """Rows of one table, of the days from ``since`` up to ``before`` (in days since 1970)."""
        found = self.spark.createDataFrame([], TABLES[name])
        for part in state["parts"]:
            start = max((day for day in (part["from"], since) if day is not None), default=None)
            end = min((day for day in (part["to"], before) if day is not None), default=None)
            if end is None or start is None or start < end:
                rows = self.spark.read.schema(f"{TABLES[name]}, day date").parquet(f"{part['path']}/{name}")
                found = found.unionByName(LT.between_days(rows, "day", start, end).drop("day"))
        return found

    def _write(self, folder: str, name: str, rows: DataFrame, time: str = "window_end") -> DataFrame:
        # Few files for quiet days, several for a busy one.
        rows.withColumn("day", F.to_date(time)).hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/{name}")
        return self.spark.read.schema(f"{TABLES[name]}, day date").parquet(f"{folder}/{name}").drop("day")

    def _last_before(self, state: dict, since: int, folder: str) -> tuple[dict[str, DataFrame], dict]:
        """The last window of every student and section before a day, and where it is written."""
        at = state["last"]
        if at is None or at["before"] != since:
            known = at if at and at["before"] < since else None
            for name, (keys, columns) in LAST.items():
                rows = self._read(state, f"scored_{name}", known and known["before"], since).select(*keys, *columns)
                if known:
                    rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(f"{known['path']}/last_{name}"))
                latest_by(rows, keys, [F.col("window_start")], columns).write.parquet(f"{folder}/last_{name}")
            at = {"before": since, "path": folder}
        return {name: self.spark.read.parquet(f"{at['path']}/last_{name}") for name in LAST}, at

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state()
        if batch_id <= state["batch"]:
            return
        folder = f"{self.root}/data/{batch_id}-{uuid.uuid4().hex}"
        of = lambda topic: batch.where(F.col("topic") == topic).drop("topic")
        D.stage_focus_messages(of(FOCUS)).write.parquet(f"{folder}/staged_focus")
        D.stage_activity_messages(of(ACTIVITY)).write.parquet(f"{folder}/staged_activity")
        focus, activity = (self.spark.read.parquet(f"{folder}/staged_{topic}") for topic in (FOCUS, ACTIVITY))
        rejected = D.quarantine_of(focus).withColumn("topic", F.lit(FOCUS)).unionByName(D.activity_quarantine_of(activity).withColumn("topic", F.lit(ACTIVITY)))
        rejected.write.parquet(f"{folder}/quarantine")
        self._advance(state, batch_id, folder, D.events_of(focus, D.FOCUS_EVENT_COLUMNS), D.events_of(activity, D.ACTIVITY_EVENT_COLUMNS))

    def close(self) -> None:
        """Store the windows still open as well, in a log of its own that a finished replay can read.

        The stream's own log keeps to closed windows, and a later run goes on from it.
        """
        state = self._state()
        focus, activity = (self.spark.createDataFrame([], schema) for schema in (FOCUS_EVENT_SCHEMA, ACTIVITY_EVENT_SCHEMA))
        self._advance(state, None, f"{self.root}/data/closed-{uuid.uuid4().hex}", focus, activity)

    def log(self, closed: bool = False) -> DataFrame:
        """The insight log as the last micro-batch left it, or as ``close`` did."""
        return LT.read_current(self.spark, f"{self.pointer}-closed" if closed else self.pointer, "log")

    def _advance(self, state: dict, batch_id: int | None, folder: str, focus: DataFrame, activity: DataFrame) -> None:
        closing, clocks, times = batch_id is None, dict(state["clocks"]), list(state["clocks"].values())
        for topic, events in ((FOCUS, focus), (ACTIVITY, activity)):
            first, last = events.agg(F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))).first()
            if last is not None:
                clocks[topic] = max(last, clocks.get(topic, last))
                times.append(first)
        if not times:
            name = f"{self.pointer}-closed" if closing else self.pointer
            swap_pointer(self.spark, name, state if closing else {**state, "batch": batch_id})
            return
        # The earliest day with a window that changes, or that was still open.
        since = min(times) // DAY_MICROS

        known = self._read(state, "offsets", since)
        activity = activity.join(known.select(*D.MESSAGE_KEY).distinct(), D.MESSAGE_KEY, "left_anti")
        self._write(folder, "offsets", known.unionByName(activity.select(*D.MESSAGE_KEY, "event_time")), "event_time")
        tables = {name: self._write(folder, name, add_counts(self._read(state, name, since), new)) for name, new in count_windows(focus, activity, self.size).items()}

        def closed(name: str, topic: str) -> DataFrame:
            return tables[name] if closing else tables[name].where(F.col("window_end") <= F.timestamp_micros(F.lit(clocks.get(topic, 0))))

        last, last_at = self._last_before(state, since, folder)
        students = FO.score_student_windows(closed("students", FOCUS).withColumn("total_time", S.narrowed(F.col("total_time"))))
        students = student_history(students, last["students"]).where("_anchor_streak is null").select(*FO.STUDENT_COLUMNS, "streak")
        students = self._write(folder, "scored_students", students)
        windows = _section_windows(closed("sections", FOCUS))
        sections = self._write(folder, "scored_sections", continue_section_history(section_scores(windows), last["sections"])[0])
        insights = FO.focus_insights(students.select(*FO.STUDENT_COLUMNS), sections, FO.departments_from_sections(windows), FO.mentor_alerts(sections))
        alerts = closed("alerts", ACTIVITY).where(F.col("n") < S.LOW_ENGAGEMENT_MIN_EVENTS).withColumn("alert", F.lit(S.LOW_ENGAGEMENT_TEXT)).drop("n")
        learned = L.learning_insights(_summaries(closed("summaries", ACTIVITY)), alerts)
        LT.write_log(M.to_log_rows(insights).unionByName(M.to_log_rows(learned)), f"{folder}/log", mode="errorifexists")

        parts = [{**part, "to": since if part["to"] is None else min(part["to"], since)} for part in state["parts"] if part["from"] < since]
        parts.append({"path": folder, "from": since, "to": None})
        if closing:
            swap_pointer(self.spark, f"{self.pointer}-closed", {**state, "parts": parts})
        else:
            swap_pointer(self.spark, self.pointer, {"batch": batch_id, "clocks": clocks, "parts": parts, "last": last_at})
