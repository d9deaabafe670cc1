"""Streaming jobs: equal to the batch jobs, exact late drops, restart from checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import history as H
from learnpulse.sources.tables import read_table
from learnpulse.streaming import jobs as SJ
from learnpulse.streaming.microbatch import VersionedStore
from tests.compare import spark_rows


def split_table(src_dir: str, name: str, parts: int, dest_root: str, order: str = "kafka_offset") -> str:
    """Copy a table as ``parts`` files in ``order``, returned as a folder of tables."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder)
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest_root


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_focus_stream_one_batch_equals_batch(spark, small):
    streamed = SJ.focus_insights_stream(spark, small)
    batch = FO.focus_insights_from_events(D.decode_focus_events(read_table(spark, small, "focus_messages")))
    assert spark_rows(streamed) == spark_rows(batch)


def test_focus_stream_drops_exactly_the_late_rows(spark, small):
    tmp = tempfile.mkdtemp(prefix="focus-split-")
    base = split_table(small, "focus_messages", 4, tmp)
    root = os.path.join(tmp, "job")
    streamed = SJ.focus_insights_stream(spark, base, max_files_per_trigger=1, root=root)
    from learnpulse.streaming.focus_stream import FocusStream

    late = FocusStream(spark, root).late_rows().select("seq")
    assert late.count() > 0
    kept = read_table(spark, base, "focus_messages").join(late, "seq", "left_anti")
    expected = FO.focus_insights_from_events(D.decode_focus_events(kept))
    assert spark_rows(streamed) == spark_rows(expected)


def test_focus_stream_restart_equals_uninterrupted(spark, small):
    tmp = tempfile.mkdtemp(prefix="focus-restart-")
    full = split_table(small, "focus_messages", 4, os.path.join(tmp, "full"))
    uninterrupted = spark_rows(
        SJ.focus_insights_stream(spark, full, max_files_per_trigger=1, root=os.path.join(tmp, "a"))
    )
    # First run sees two files, the second run (same checkpoint) the rest.
    growing = os.path.join(tmp, "growing", "focus_messages.parquet")
    os.makedirs(growing)
    files = sorted(os.listdir(os.path.join(full, "focus_messages.parquet")))
    root = os.path.join(tmp, "b")
    from learnpulse.streaming.focus_stream import FocusStream
    from learnpulse.streaming.microbatch import run_stream

    def add(i):
        src = os.path.join(full, "focus_messages.parquet", files[i])
        dst = os.path.join(growing, files[i])
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))

    from learnpulse.sources.tables import read_table_stream

    for i in (0, 1):
        add(i)
    job = FocusStream(spark, root)
    run_stream(read_table_stream(spark, os.path.dirname(growing), "focus_messages", 1), job.process, f"{root}/_checkpoint")
    for i in (2, 3):
        add(i)
    job = FocusStream(spark, root)
    run_stream(read_table_stream(spark, os.path.dirname(growing), "focus_messages", 1), job.process, f"{root}/_checkpoint")
    job.finish()
    assert spark_rows(job.insights()) == uninterrupted


def test_live_views_equal_batch_queries_in_any_order(spark, small):
    tmp = tempfile.mkdtemp(prefix="live-split-")
    # Shuffled order: the log sorted by insight_id is not created_at order.
    base = split_table(small, "insight_log", 3, tmp, order="insight_id")
    log = read_table(spark, small, "insight_log")
    assert spark_rows(SJ.live_kpis_stream(spark, base, max_files_per_trigger=1)) == spark_rows(H.global_kpis(log))
    assert spark_rows(SJ.live_leaderboard_stream(spark, base, max_files_per_trigger=1)) == spark_rows(
        H.student_leaderboard(log)
    )
    assert spark_rows(SJ.live_alert_feed_stream(spark, base, max_files_per_trigger=1)) == spark_rows(
        H.recent_alerts(log)
    )


def test_a_failed_attempt_is_never_seen_and_old_state_goes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for batch in range(6):
        for attempt in range(2):
            assert store.begin(batch)
            store.write_state("n", batch, spark.range(1))
            store.write_out("rows", batch, spark.range(batch + 1))
            if attempt:
                store.publish("rows", batch, f"{tmp_path}/table")
                store.commit(batch)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 21
    assert len(list(tmp_path.glob("state/n/batch=*/attempt=*"))) == 4
