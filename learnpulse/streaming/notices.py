"""Streams that notify people: accounts that fall silent, and mentors without the repeats.

Both read, decode, quarantine and drop late rows as the scoring streams do, and
keep their own small state: the last moments of each active account, and each
section's last alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnpulse.functions.ordering import latest_by
from learnpulse.operators import focus as FO
from learnpulse.operators import notices as N
from learnpulse.operators.ingest import iso_millis
from learnpulse.streaming.focus_stream import LAST_SECTIONS, OPEN_SECTIONS, FocusStream, continue_section_history, section_scores
from learnpulse.streaming.learning_stream import SEEN, LearningStream

SILENCES = "user_id string, silent_since timestamp, alert_at timestamp, alert string"
NOTIFICATIONS = f"{N.ALERTS}, held_back bigint"


def _as_json(rows: DataFrame, kind: str) -> DataFrame:
    """One JSON message a row, times as ISO-8601 text."""
    value = lambda name, dtype: iso_millis(F.col(name)).alias(name) if dtype == "timestamp" else F.col(name)
    return rows.select(F.to_json(F.struct(F.lit(kind).alias("type"), *[value(*column) for column in rows.dtypes])).alias("value"))


class SilenceStream(LearningStream):
    """foreachBatch processor that alerts once for every quiet period of an account.

    A pause is over for good once the watermark has passed its length: whatever
    comes later is later than that.  So an alert needs no further event of its
    account and is never taken back, and older blocks can be forgotten.
    """

    def __init__(self, spark: SparkSession, root: str, quiet_seconds: float = N.QUIET_SECONDS, delay_seconds: float = 5.0):
        super().__init__(spark, root, delay_seconds=delay_seconds)
        self.quiet_seconds = quiet_seconds

    def _advance(self, batch_id, prev, fresh: DataFrame, seen: DataFrame, new_max_us, close_all: bool) -> None:
        store = self.store
        watermark = None if new_max_us is None else new_max_us - round(self.delay_seconds * 1_000_000)
        alert_at = F.col("last") + round(self.quiet_seconds * 1_000_000)
        settled = F.lit(True) if close_all else F.coalesce(alert_at <= F.lit(watermark).cast("bigint"), F.lit(False))
        known = store.read_state("blocks", prev, f"{N.BLOCKS}, pause boolean, settled boolean").where("not settled")
        blocks = N.merge_blocks(known.drop("pause", "settled"), N.activity_blocks(fresh, self.quiet_seconds))
        blocks = blocks.withColumn("pause", N.starts_pause(self.quiet_seconds)).withColumn("settled", settled)
        blocks = store.write_state("blocks", batch_id, blocks, ["settled"])

        store.write_out("silences", batch_id, N.silence_alerts(blocks.where("settled and pause"), self.quiet_seconds))
        written = self.spark.read.schema(SILENCES).parquet(store.out_path("silences", batch_id))
        store.write_out("messages", batch_id, _as_json(written, "silence_alert"))
        if close_all:
            store.show_uncommitted(batch_id)
            return
        seen = seen.unionByName(fresh.select(*seen.columns))
        store.write_state("seen", batch_id, seen.where(F.unix_micros("event_time") >= F.lit(watermark).cast("bigint")))
        store.commit(batch_id, new_max_us)

    def alerts(self) -> DataFrame:
        return self.store.read_out("silences", SILENCES)


class MentorNotifications(FocusStream):
    """foreachBatch processor that sends mentors their alerts and holds back repeats.

    A section's windows close in order of time, so its alerts are decided in the
    order in which a finished table would decide them.
    """

    def __init__(
        self, spark: SparkSession, root: str, size: str = FO.DEFAULT_WINDOW, delay_seconds: float = 0.0,
        repeat_seconds: float = N.REPEAT_SECONDS,
    ):
        super().__init__(spark, root, size, delay_seconds)
        self.repeat_seconds = repeat_seconds

    def _advance(self, batch_id: int, prev: int | None, events: DataFrame, new_max_us, close_all: bool) -> None:
        store = self.store
        watermark = None if new_max_us is None else new_max_us - round(self.delay_seconds * 1_000_000)
        ended = F.unix_micros("window_end") <= F.lit(watermark).cast("bigint")
        closed = F.lit(True) if close_all else F.coalesce(ended, F.lit(False))
        known = store.read_state("sections", prev, f"{OPEN_SECTIONS}, window_closed boolean").where("not window_closed")
        sections = self._merge_sections(known.drop("window_closed"), self._partials(events)[1])
        sections = store.write_state("sections", batch_id, sections.withColumn("window_closed", closed), ["window_closed"])

        scored, last_sections = continue_section_history(
            section_scores(sections.where("window_closed").drop("window_closed")), store.read_state("last_sections", prev, LAST_SECTIONS)
        )
        earlier = store.read_state("last_alerts", prev, N.DECIDED)
        decided = N.thin_alerts(FO.mentor_alerts(scored), earlier, self.repeat_seconds)
        decided = store.write_state("decided", batch_id, decided)
        store.write_out("notifications", batch_id, decided.where("sent and fresh").select(*N.ALERT_COLUMNS, "held_back"))
        written = self.spark.read.schema(NOTIFICATIONS).parquet(store.out_path("notifications", batch_id))
        store.write_out("messages", batch_id, _as_json(written, "mentor_notification"))
        if close_all:
            store.show_uncommitted(batch_id)
            return
        store.write_state("last_sections", batch_id, last_sections)
        columns = [c for c in earlier.columns if c not in N.SECTION]
        store.write_state("last_alerts", batch_id, latest_by(decided, N.SECTION, [F.col("window_start")], columns).select(*earlier.columns))
        store.commit(batch_id, new_max_us)

    def notifications(self) -> DataFrame:
        return self.store.read_out("notifications", NOTIFICATIONS)
