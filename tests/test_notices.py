"""Silence alerts and thinned mentor alerts, against plain loops over the same events."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import notices as N
from learnpulse.sources.tables import read_table
from learnpulse.streaming import jobs as SJ
from learnpulse.streaming.notices import MentorNotifications, SilenceStream
from tests.compare import spark_rows
from tests.test_streams import split_table

START = dt.datetime(2024, 3, 4, 9, 0)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def silences(events, quiet):
    """{(user, moment)} after which nothing came for ``quiet``."""
    times = defaultdict(set)
    for user, at in events:
        times[user].add(at)
    return {
        (user, at)
        for user, moments in times.items()
        for at, after in zip(sorted(moments), [*sorted(moments)[1:], None])
        if after is None or after - at >= quiet
    }


def sent_alerts(alerts, repeat):
    """{(section, window_start): held_back} of the alerts that go out."""
    found, sent, held = {}, defaultdict(list), defaultdict(int)
    for a in sorted(alerts, key=lambda a: a["window_start"]):
        section = (a["department"], a["year"], a["section_id"])
        as_severe = [at for at, severity in sent[section] if severity == "CRITICAL" or a["severity"] == "WARNING"]
        if any(a["window_start"] - at < repeat for at in as_severe):
            held[section] += 1
            continue
        found[section, a["window_start"]] = held[section]
        sent[section].append((a["window_start"], a["severity"]))
        held[section] = 0
    return found


def test_pause_of_exactly_the_limit_counts(spark):
    """Invented activity: a pause just too short, one of the exact length, events that share a moment, a null account."""
    seconds = {"a": [0, 119.999999, 240, 360, 360], "b": [100], "A": [0, 1000], None: [5]}
    events = [(user, START + dt.timedelta(seconds=s)) for user, moments in seconds.items() for s in moments]
    rows = N.pauses(spark.createDataFrame(events, "user_id string, event_time timestamp")).collect()
    assert {(r.user_id, r.silent_since) for r in rows} == silences(events, dt.timedelta(seconds=120))
    assert len(rows) == 7 and all(r.alert_at - r.silent_since == dt.timedelta(seconds=120) for r in rows)


def test_silence_stream_over_several_batches_and_a_restart(spark, small, tmp_path):
    base, root = split_table(small, "activity_messages", 3, str(tmp_path / "tables")), str(tmp_path / "job")
    found = SJ.silence_alerts_stream(spark, base, max_files_per_trigger=1, root=root)
    job = SilenceStream(spark, root)
    assert 0 < job.alerts().count() < found.count()
    late = job.late_rows().select(*D.MESSAGE_KEY)
    kept = D.decode_activity_events(read_table(spark, base, "activity_messages")).join(late, D.MESSAGE_KEY, "left_anti")
    expected = silences([(r.user_id, r.event_time) for r in kept.collect()], dt.timedelta(seconds=120))
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.user_id, r.silent_since) for r in rows} == expected
    again = SJ.silence_alerts_stream(spark, base, max_files_per_trigger=1, root=root)
    assert spark_rows(again) == spark_rows(found)


def test_repeats_are_held_back_unless_more_severe(spark):
    """Invented alerts of two sections."""
    minutes = [(0, "WARNING"), (4, "WARNING"), (5, "CRITICAL"), (12, "WARNING"), (15, "CRITICAL")]
    rows = [("CSE", year, "CSE-A", START + dt.timedelta(minutes=m), START, None, severity, "m") for year in (1, None) for m, severity in minutes]
    alerts = spark.createDataFrame(rows, N.ALERTS)
    found = [(r.year, (r.window_start - START).seconds // 60, r.held_back) for r in N.thin_alerts(alerts).where("sent").collect()]
    assert sorted(found, key=str) == sorted([(y, m, h) for y in (1, None) for m, h in ((0, 0), (5, 1), (15, 1))], key=str)


def test_mentor_notifications_over_several_batches(spark, small, tmp_path):
    base, root = split_table(small, "focus_messages", 3, str(tmp_path / "tables")), str(tmp_path / "job")
    found = SJ.mentor_notifications_stream(spark, base, max_files_per_trigger=1, root=root)
    job = MentorNotifications(spark, root)
    assert 0 < job.notifications().count()
    kept = D.decode_focus_events(read_table(spark, base, "focus_messages").join(job.late_rows().select("seq"), "seq", "left_anti"))
    alerts = [r.asDict() for r in FO.mentor_alerts(FO.section_insights(kept)).collect()]
    expected = sent_alerts(alerts, dt.timedelta(minutes=10))
    rows = {((r.department, r.year, r.section_id), r.window_start): r.held_back for r in found.collect()}
    assert rows == expected and len(rows) < len(alerts) and found.count() == len(rows)
