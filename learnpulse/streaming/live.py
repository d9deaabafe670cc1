"""Streaming ingestion and live dashboard views, as foreachBatch processors.

Every processor merges a micro-batch into state that does not depend on
batch order or split (newest-by-key, distinct sets, sums, a bounded top-k),
so a replay in any split, or a restart from the checkpoint, ends in the same
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import latest_by
from learnpulse.operators import history as H
from learnpulse.operators import decode as D
from learnpulse.operators import ingest as I
from learnpulse.sources import log_table as LT
from learnpulse.sources.tables import INSIGHT_LOG_SCHEMA, read_table, spread, table_path
from learnpulse.streaming.microbatch import VersionedStore

STAMPED = "submission_id bigint, user_id string, event_time timestamp, value string"


class ActivityIngestStream:
    """Stamp submissions and publish them; bodies that are not objects go to the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        store.write_out("quarantine", batch_id, I.quarantine_submissions(batch))
        store.write_out("topic", batch_id, I.stamp_activity(batch))
        store.commit(batch_id)

    def published(self) -> DataFrame:
        return self.store.read_out("topic", STAMPED)


class InsightLogIngestStream:
    """Parse insight messages and append accepted rows to the log.

    The log is the table ``insight_log`` of the job's folder: every dashboard
    query can read it there, and sees whole batches only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        store.write_out("parsed", batch_id, I.parse_insight_messages(spread(batch, ["seq"])))
        parsed = self.spark.read.parquet(store.out_path("parsed", batch_id))
        store.write_out(
            "log",
            batch_id,
            LT.arrange(parsed.filter(F.col("reason").isNull())),
            partition_by=LT.PARTITION_COLUMNS,
        )
        store.write_out("skipped_counts", batch_id, D.rejected_counts(parsed.filter(F.col("reason").isNotNull())))
        store.publish("log", batch_id, table_path(store.root, "insight_log"))
        store.commit(batch_id)

    def log(self) -> DataFrame:
        if self.store.last_complete() is None:
            return self.spark.createDataFrame([], INSIGHT_LOG_SCHEMA)
        return read_table(self.spark, self.store.root, "insight_log")


KPI_ROW = "total_active bigint, global_focus_index double, global_focus_percent bigint, at_risk_count bigint"


class LiveKpis:
    """Headline figures kept current while log rows stream in.

    State: the distinct student ids, the department index sum and count,
    the greatest created_at, and the at-risk records within the look-back
    of it (older ones can never count again, since the bound only grows).
    """

    def __init__(self, spark: SparkSession, root: str, lookback_seconds: int = 60):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.lookback_seconds = lookback_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        rows = batch.select("type", "user_id", "focus_index", "is_at_risk", "created_at")
        store.write_out("staged", batch_id, rows)
        rows = self.spark.read.parquet(store.out_path("staged", batch_id))

        students = (
            store.read_state("students", prev, "user_id string")
            .unionByName(rows.filter((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull()).select("user_id"))
            .distinct()
        )
        dept = rows.filter((F.col("type") == S.DEPARTMENT) & F.col("focus_index").isNotNull())
        sums = (
            store.read_state("department_sums", prev, "total double, n bigint")
            .unionByName(dept.agg(F.sum("focus_index").alias("total"), F.count(F.lit(1)).alias("n")))
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        clock = store.read_state("clock", prev, "max_created_us bigint").first()
        batch_max = rows.agg(F.unix_micros(F.max("created_at"))).first()[0]
        candidates = [v for v in ((clock[0] if clock else None), batch_max) if v is not None]
        new_max = max(candidates) if candidates else None
        recent = store.read_state("recent_at_risk", prev, "created_at timestamp").unionByName(
            rows.filter(F.col("is_at_risk")).select("created_at")
        )
        if new_max is not None:
            bound = F.timestamp_micros(F.lit(new_max))
            recent = recent.filter(F.col("created_at") >= bound - F.expr(f"INTERVAL {int(self.lookback_seconds)} SECONDS"))

        students = store.write_state("students", batch_id, students)
        sums = store.write_state("department_sums", batch_id, sums)
        recent = store.write_state("recent_at_risk", batch_id, recent)
        store.write_state("clock", batch_id, self.spark.range(1).select(F.lit(new_max).cast("bigint").alias("max_created_us")))

        parts = (
            students.agg(F.count(F.lit(1)).alias("total_active"))
            .unionByName(
                sums.select(F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)).alias("global_focus_index")),
                allowMissingColumns=True,
            )
            .unionByName(recent.agg(F.count(F.lit(1)).alias("at_risk_count")), allowMissingColumns=True)
        )
        # Three one-row frames: keep each column's one value.
        one = parts.agg(
            F.coalesce(F.max("total_active"), F.lit(0)).alias("total_active"),
            F.coalesce(F.max("global_focus_index"), F.lit(0.0)).alias("global_focus_index"),
            F.coalesce(F.max("at_risk_count"), F.lit(0)).alias("at_risk_count"),
        )
        row = one.select(
            F.col("total_active").cast("bigint"),
            "global_focus_index",
            S.half_up_whole(F.col("global_focus_index")).alias("global_focus_percent"),
            F.col("at_risk_count").cast("bigint"),
        )
        store.write_out("kpis", batch_id, row)
        store.commit(batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_complete()
        if last is None:
            return self.spark.createDataFrame([(0, 0.0, 0, 0)], KPI_ROW)
        return self.store.read_committed_out("kpis", last, KPI_ROW)


LEADER_STATE = "user_id string, created_at timestamp, insight_id string, focus_score int"
LEADERBOARD = "rank int, user_id string, department string, focus_score int"


class LiveLeaderboard:
    """Top-k students by the score of their newest STUDENT record."""

    def __init__(self, spark: SparkSession, root: str, k: int = 5):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.k = k

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        incoming = batch.filter((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull()).select(
            "user_id", "created_at", "insight_id", "focus_score"
        )
        merged = latest_by(
            store.read_state("students", prev, LEADER_STATE).unionByName(incoming),
            ["user_id"],
            [F.col("created_at"), F.col("insight_id")],
            ["created_at", "insight_id", "focus_score"],
        )
        state = store.write_state("students", batch_id, merged)
        order = [F.col("focus_score").desc(), F.col("user_id").asc()]
        top = state.filter(F.col("focus_score").isNotNull()).orderBy(*order).limit(self.k)
        ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
        store.write_out(
            "leaderboard",
            batch_id,
            ranked.select(
                F.col("rank").cast("int"), "user_id", F.substring_index("user_id", "_", 1).alias("department"), "focus_score"
            ),
        )
        store.commit(batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_complete()
        if last is None:
            return self.spark.createDataFrame([], LEADERBOARD)
        return self.store.read_committed_out("leaderboard", last, LEADERBOARD)


FEED_COLUMNS = ["insight_id", "created_at", "mentor_id", "severity", "message", "section"]
FEED = "insight_id string, created_at timestamp, mentor_id string, severity string, message string, section string"
FEED_RANKED = "rank int, " + FEED


class LiveAlertFeed:
    """The k newest mentor alerts; the state is the current top-k, merged per batch."""

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.k = k

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        incoming = batch.filter(F.col("type") == S.MENTOR_ALERT).select(*FEED_COLUMNS)
        order = [F.col("created_at").desc(), F.col("section").asc_nulls_last(), F.col("insight_id").asc()]
        top = store.read_state("feed", prev, FEED).unionByName(incoming).orderBy(*order).limit(self.k)
        feed = store.write_state("feed", batch_id, top)
        ranked = feed.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
        store.write_out("feed", batch_id, ranked.select(F.col("rank").cast("int"), *FEED_COLUMNS))
        store.commit(batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_complete()
        if last is None:
            return self.spark.createDataFrame([], FEED_RANKED)
        return self.store.read_committed_out("feed", last, FEED_RANKED)


SECTION_STATE = "level string, entity string, seq bigint, created_at timestamp, focus_index double"


class LiveSectionState:
    """Newest section and department record per key, from the insight topic."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        parsed = D.rows_where(
            I.parse_insight_messages(batch, created_from_message_time=True),
            F.col("reason").isNull(),
            ["type", "section_id", "department", "seq", "created_at", "focus_index"],
        )
        entity = F.when(F.col("type") == S.SECTION, F.col("section_id")).when(
            F.col("type") == S.DEPARTMENT, F.col("department")
        )
        incoming = (
            parsed.filter(F.col("type").isin(S.SECTION, S.DEPARTMENT))
            .select(F.col("type").alias("level"), entity.alias("entity"), "seq", "created_at", "focus_index")
            .filter(F.col("entity").isNotNull())
        )
        merged = latest_by(
            store.read_state("state", prev, SECTION_STATE).unionByName(incoming),
            ["level", "entity"],
            [F.col("created_at"), F.col("seq")],
            ["seq", "created_at", "focus_index"],
        )
        store.write_state("state", batch_id, merged)
        store.commit(batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_complete()
        if last is None:
            return self.spark.createDataFrame([], SECTION_STATE)
        return self.spark.read.schema(SECTION_STATE).parquet(self.store.state_path("state", last))


CURRENT_STATE = "level string, entity string, insight_id string, created_at timestamp"


class CurrentStateUpsert:
    """Newest record per (level, entity), merged from log batches in any split or order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if not store.begin(batch_id):
            return
        prev = store.last_complete(before=batch_id)
        state = store.read_state("state", prev, CURRENT_STATE) if prev is not None else None
        store.write_state("state", batch_id, H.merge_current_state(state, batch))
        store.commit(batch_id)

    def current(self) -> DataFrame:
        last = self.store.last_complete()
        if last is None:
            return self.spark.createDataFrame([], CURRENT_STATE)
        return self.spark.read.schema(CURRENT_STATE).parquet(self.store.state_path("state", last))
