"""The focus scoring job as a stream.

Per micro-batch:

1. the batch is decoded once; rejected messages go to the quarantine;
2. events with ``event_time`` below the watermark (greatest event time of
   all earlier batches minus the allowed delay) are dropped and recorded;
3. the rest are aggregated into window partials and merged with the open
   partials of earlier batches;
4. windows that end at or before the new watermark can receive no more
   events: they are scored and emitted, the others stay open;
5. trend and streak continue from each key's last emitted window, kept as
   one state row per key.

Every window is emitted once, after it closes.  ``finish`` closes all
remaining windows when a finite replay has been read completely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import latest_by, time_seq_key
from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import messages as M
from learnpulse.sources.tables import spread
from learnpulse.streaming.microbatch import VersionedStore

OPEN_STUDENTS = "user_id string, window_start timestamp, window_end timestamp, events bigint, correct_events bigint, total_time bigint"
OPEN_SECTIONS = (
    "department string, year int, section string, window_start timestamp, window_end timestamp, "
    "events bigint, correct_events bigint, mentor_id string, mentor_order decimal(38,0)"
)
OPEN_DEPARTMENTS = "department string, window_start timestamp, window_end timestamp, events bigint, correct_events bigint"
LAST_STUDENTS = "user_id string, window_start timestamp, accuracy double, streak bigint"
LAST_SECTIONS = "department string, year int, section string, window_start timestamp, focus_index double"
LATE = "seq bigint, kafka_partition int, kafka_offset bigint, event_time timestamp, watermark timestamp"
FOCUS_EVENT_SCHEMA = (
    "seq bigint, kafka_partition int, kafka_offset bigint, event_time timestamp, user_id string, "
    "department string, year int, section string, mentor_id string, time_spent bigint, correct boolean"
)
INSIGHTS = ", ".join(f"`{n}` {t}" for n, t in FO.FOCUS_INSIGHT_COLUMNS)


def _delay(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(round(seconds * 1_000_000))} MICROSECONDS")


def student_history(scored: DataFrame, last: DataFrame) -> DataFrame:
    """Trend and streak for student windows that follow each student's last one.

    Returns the rows of ``scored`` and ``last``; those of ``last`` have an ``_anchor_streak``.

    Each key's last emitted window joins the new rows as an anchor row.  The
    streak is (position - position of the last row that broke the run); an
    anchor with streak s stands for a break s rows before it.
    """
    anchors = last.select(
        "user_id",
        "window_start",
        F.lit(None).cast("timestamp").alias("window_end"),
        "accuracy",
        F.lit(None).cast("int").alias("focus_score"),
        F.lit(None).cast("string").alias("status"),
        F.col("streak").alias("_anchor_streak"),
    )
    rows = scored.withColumn("_anchor_streak", F.lit(None).cast("bigint")).unionByName(anchors)
    w = Window.partitionBy("user_id").orderBy("window_start")
    low = F.col("accuracy") < F.lit(S.LOW_ACCURACY)
    is_anchor = F.col("_anchor_streak").isNotNull()
    marker = F.when(is_anchor, F.col("_pos") - F.col("_anchor_streak")).when(~low, F.col("_pos"))
    return (
        rows.withColumn("_pos", F.row_number().over(w))
        .withColumn("trend", S.trend(F.col("accuracy"), F.lag("accuracy").over(w)))
        .withColumn("_break", F.max(marker).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn(
            "streak",
            F.when(low, F.col("_pos") - F.coalesce(F.col("_break"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        )
        .withColumn("is_at_risk", F.col("streak") >= F.lit(S.AT_RISK_STREAK))
    )


def continue_student_history(scored: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newly closed student windows with their history, and each student's last window after them."""
    enriched = student_history(scored, last)
    emitted = enriched.filter(F.col("_anchor_streak").isNull())
    new_last = latest_by(
        enriched.select("user_id", "window_start", "accuracy", "streak"),
        ["user_id"],
        [F.col("window_start")],
        ["window_start", "accuracy", "streak"],
    )
    return emitted.select(*FO.STUDENT_COLUMNS), new_last


def continue_section_history(scored: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trend for newly closed section windows from each section's last emitted index."""
    key = FO.SECTION_KEY
    anchors = last.select(*key, "window_start", "focus_index", F.lit(True).alias("_anchor"))
    rows = scored.withColumn("_anchor", F.lit(False)).unionByName(anchors, allowMissingColumns=True)
    w = Window.partitionBy(*key).orderBy("window_start")
    enriched = rows.withColumn("trend", S.trend(F.col("focus_index"), F.lag("focus_index").over(w)))
    emitted = enriched.filter(~F.col("_anchor")).withColumn(
        "reasons", FO.section_reasons(F.col("focus_index"), F.col("trend"))
    )
    new_last = latest_by(
        enriched.select(*key, "window_start", "focus_index"), key, [F.col("window_start")], ["window_start", "focus_index"]
    )
    return emitted.select(*FO.SECTION_COLUMNS), new_last


def section_scores(closed: DataFrame) -> DataFrame:
    return closed.select(
        *FO.SECTION_KEY,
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


class FocusStream:
    """foreachBatch processor of the focus job; state and outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, size: str = FO.DEFAULT_WINDOW, delay_seconds: float = 0.0):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.size = size
        self.delay_seconds = delay_seconds

    # -------------------------------------------------------------- partials

    def _partials(self, events: DataFrame):
        w = F.window("event_time", self.size)
        ev = events.withColumn("_w", w)
        students = ev.groupBy("user_id", "_w").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("correct").alias("correct_events"),
            S.total(F.col("time_spent").cast("bigint")).alias("total_time"),
        )
        # Per mentor first (hash aggregate, fixed-size buffers), then the last mentor
        # by the (event_time, seq) order key over those few rows.
        per_mentor = ev.groupBy(*FO.SECTION_KEY, "_w", "mentor_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("correct").alias("correct_events"),
            F.max(time_seq_key(F.col("event_time"), F.col("seq"))).alias("mentor_order"),
        )
        sections = per_mentor.groupBy(*FO.SECTION_KEY, "_w").agg(
            F.sum("events").alias("events"),
            F.sum("correct_events").alias("correct_events"),
            F.max_by(F.struct("mentor_id", "mentor_order"), F.col("mentor_order")).alias("_m"),
        )
        departments = ev.groupBy("department", "_w").agg(
            F.count(F.lit(1)).alias("events"), F.count_if("correct").alias("correct_events")
        )
        bounds = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]
        return (
            students.select("user_id", *bounds, "events", "correct_events", "total_time"),
            sections.select(
                *FO.SECTION_KEY,
                *bounds,
                "events",
                "correct_events",
                F.col("_m.mentor_id").alias("mentor_id"),
                F.col("_m.mentor_order").alias("mentor_order"),
            ),
            departments.select("department", *bounds, "events", "correct_events"),
        )

    @staticmethod
    def _merge_students(a: DataFrame, b: DataFrame) -> DataFrame:
        return (
            a.unionByName(b)
            .groupBy("user_id", "window_start", "window_end")
            .agg(
                F.sum("events").alias("events"),
                F.sum("correct_events").alias("correct_events"),
                S.total(F.col("total_time")).alias("total_time"),
            )
        )

    @staticmethod
    def _merge_sections(a: DataFrame, b: DataFrame) -> DataFrame:
        m = F.max_by(F.struct("mentor_id", "mentor_order"), F.col("mentor_order")).alias("_m")
        return (
            a.unionByName(b)
            .groupBy(*FO.SECTION_KEY, "window_start", "window_end")
            .agg(F.sum("events").alias("events"), F.sum("correct_events").alias("correct_events"), m)
            .select(
                *FO.SECTION_KEY,
                "window_start",
                "window_end",
                "events",
                "correct_events",
                F.col("_m.mentor_id").alias("mentor_id"),
                F.col("_m.mentor_order").alias("mentor_order"),
            )
        )

    @staticmethod
    def _merge_departments(a: DataFrame, b: DataFrame) -> DataFrame:
        return (
            a.unionByName(b)
            .groupBy("department", "window_start", "window_end")
            .agg(F.sum("events").alias("events"), F.sum("correct_events").alias("correct_events"))
        )

    # -------------------------------------------------------------- batches

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        store.write_out("staged", batch_id, D.stage_focus_messages(spread(batch, ["seq"])))
        staged = self.spark.read.parquet(store.out_path("staged", batch_id))
        store.write_out("quarantine", batch_id, D.quarantine_of(staged))

        earlier_us = store.clock_after(prev)
        batch_max = staged.agg(F.unix_micros(F.max("event_time"))).first()[0]
        events = D.events_of(staged, D.FOCUS_EVENT_COLUMNS)
        watermark = F.timestamp_micros(F.lit(earlier_us).cast("bigint")) - _delay(self.delay_seconds)
        late = events.filter(F.col("event_time") < watermark)
        store.write_out("late", batch_id, late.select(*D.ENVELOPE, watermark.alias("watermark")))
        if earlier_us is not None:
            events = events.filter(F.col("event_time") >= watermark)
        candidates = [v for v in (earlier_us, batch_max) if v is not None]
        new_max_us = max(candidates) if candidates else None
        self._advance(batch_id, prev, events, new_max_us, close_all=False)

    def finish(self) -> None:
        """Add the windows that are still open to this run's result.

        Nothing is committed: state and batch ids stay as the last micro-batch
        left them, and a later run goes on from there.
        """
        store = self.store
        prev = store.last_complete()
        batch_id = 0 if prev is None else prev + 1
        store.begin(batch_id)
        empty = self.spark.createDataFrame([], FOCUS_EVENT_SCHEMA)
        self._advance(batch_id, prev, empty, store.clock_after(prev), close_all=True)

    def _advance(self, batch_id: int, prev: int | None, events: DataFrame, new_max_us, close_all: bool) -> None:
        store = self.store
        s_new, c_new, d_new = self._partials(events)
        if close_all:
            closed_flag = F.lit(True)
        elif new_max_us is None:
            closed_flag = F.lit(False)
        else:
            new_watermark = F.timestamp_micros(F.lit(new_max_us)) - _delay(self.delay_seconds)
            closed_flag = F.col("window_end") <= new_watermark

        def merged(name, schema, merge, incoming):
            # One write per level: the merged partials, split by whether the window closed.
            table = merge(store.read_state(name, prev, schema).filter(~F.col("window_closed")).drop("window_closed"), incoming)
            return store.write_state(name, batch_id, table.withColumn("window_closed", closed_flag), ["window_closed"])

        students = merged("students", OPEN_STUDENTS + ", window_closed boolean", self._merge_students, s_new)
        sections = merged("sections", OPEN_SECTIONS + ", window_closed boolean", self._merge_sections, c_new)
        departments = merged("departments", OPEN_DEPARTMENTS + ", window_closed boolean", self._merge_departments, d_new)
        closed = F.col("window_closed")

        student_rows, last_students = continue_student_history(
            FO.score_student_windows(students.filter(closed).drop("window_closed")),
            store.read_state("last_students", prev, LAST_STUDENTS),
        )
        section_rows, last_sections = continue_section_history(
            section_scores(sections.filter(closed).drop("window_closed")),
            store.read_state("last_sections", prev, LAST_SECTIONS),
        )
        department_rows = departments.filter(closed).select(
            "department",
            "window_start",
            "window_end",
            "events",
            S.truncated_percent(S.ratio(F.col("correct_events"), F.col("events"))).alias("focus_index"),
        )
        section_rows = store.write_state("emitted_sections", batch_id, section_rows)
        insights = FO.focus_insights(student_rows, section_rows, department_rows, FO.mentor_alerts(section_rows))
        store.write_out("insights", batch_id, insights)
        written = self.spark.read.schema(INSIGHTS).parquet(store.out_path("insights", batch_id))
        store.write_out("messages", batch_id, M.to_json_messages(focus=written))
        store.write_state("last_students", batch_id, last_students)
        store.write_state("last_sections", batch_id, last_sections)
        if close_all:
            store.show_uncommitted(batch_id)
        else:
            store.commit(batch_id, new_max_us)

    # -------------------------------------------------------------- results

    def insights(self) -> DataFrame:
        return self.store.read_out("insights", INSIGHTS)

    def late_rows(self) -> DataFrame:
        return self.store.read_out("late", LATE)

    def late_count(self) -> int:
        """How many events were dropped because they arrived behind the watermark."""
        return self.late_rows().count()

    def quarantine(self) -> DataFrame:
        return self.store.read_out(
            "quarantine", "seq bigint, kafka_partition int, kafka_offset bigint, event_time timestamp, value string, reason string"
        )
