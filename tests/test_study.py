"""Study habits and follow-up lists against plain Python over the decoded events."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from learnpulse.operators import study
from learnpulse.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def activity(spark, tables):
    return Q.decode_activity_events(spark, tables).collect()


def sittings(events, gap=timedelta(minutes=30)):
    by_user = defaultdict(list)
    for e in events:
        by_user[e.user_id].append(e)
    for user, rows in by_user.items():
        rows.sort(key=lambda e: e.event_time)
        run = [rows[0]]
        for e in rows[1:]:
            if e.event_time - run[-1].event_time > gap:
                yield user, run
                run = []
            run.append(e)
        yield user, run


def test_learning_sessions(spark, tables, activity):
    expected = set()
    for user, run in sittings(activity):
        quizzes = [e for e in run if e.event_type == "quiz_result"]
        spent = sum(e.duration or 0 for e in run if e.event_type == "time_spent")
        expected.add((
            user, run[0].event_time, run[-1].event_time, len(run), len(quizzes), sum(bool(e.is_correct) for e in quizzes),
            max(-(2**63), min(2**63 - 1, spent)), len({e.topic for e in run} - {None}),
        ))
    got = [tuple(r) for r in Q.learning_sessions(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_sessions_split_only_after_the_gap_and_limit_sums(spark):
    """Made-up events around midnight, with pauses of exactly the gap and just over it."""
    start = datetime(2026, 3, 2, 23, 40)
    times = [start, start + timedelta(minutes=30), start + timedelta(minutes=60, microseconds=1)]
    rows = [("u", t, "time_spent", None, None, 2**63 - 1) for t in times]
    events = spark.createDataFrame(rows, "user_id string, event_time timestamp, event_type string, topic string, is_correct boolean, duration long")
    got = {(r.session_start, r.session_end, r.events, r.time_spent) for r in study.learning_sessions(events).collect()}
    assert got == {(times[0], times[1], 2, 2**63 - 1), (times[2], times[2], 1, 2**63 - 1)}


def test_silent_accounts(spark, tables, activity):
    last = {}
    for e in activity:
        last[e.user_id] = max(e.event_time, last.get(e.user_id, e.event_time))
    since = max(last.values()) - timedelta(days=7)
    accounts = spark.read.parquet(f"{tables}/accounts.parquet").collect()
    expected = sorted(
        (str(a.account_id), a.username, a.points, last.get(a.account_id))
        for a in accounts if a.account_id not in last or last[a.account_id] < since
    )
    got = [(str(r[0]), *r[1:]) for r in Q.silent_accounts(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    nothing = Q.decode_activity_events(spark, tables).limit(0)
    assert study.silent_accounts(spark.read.parquet(f"{tables}/accounts.parquet"), nothing).count() == len(accounts)


def test_study_plan(spark, tables, activity):
    topics = defaultdict(list)
    for e in activity:
        if e.event_type == "quiz_result" and e.topic is not None:
            topics[e.user_id, e.topic].append(e)
    by_user = defaultdict(list)
    for (user, topic), rows in topics.items():
        correct = sum(bool(e.is_correct) for e in rows)
        by_user[user].append((correct / len(rows) * 100.0, topic, len(rows), correct, max(e.event_time for e in rows)))
    expected = {
        (user, rank, topic, n, correct, exact < 50, at)
        for user, rows in by_user.items() for rank, (exact, topic, n, correct, at) in enumerate(sorted(rows), 1)
    }
    got = Q.study_plan(spark, tables).collect()
    assert {(r.user_id, r.rank, r.topic, r.quizzes, r.correct, r.weak, r.last_quiz_at) for r in got} == expected
    assert all(abs(r.accuracy - 100 * r.correct / r.quizzes) <= 0.005001 for r in got)


def test_mentor_action_list(spark, tables):
    windows, sections, seat = defaultdict(list), {}, {}
    for r in Q.student_insights(spark, tables).collect():
        windows[r.user_id].append(r)
    for r in sorted(Q.section_insights(spark, tables).collect(), key=lambda r: r.window_start):
        sections[r.department, r.year, r.section] = (r.mentor_id, r.section_id, r.focus_index, r.trend)
    for e in sorted(Q.decode_focus_events(spark, tables).collect(), key=lambda e: (e.event_time, e.seq)):
        seat[e.user_id] = (e.department, e.year, e.section)
    expected = set()
    for user, rows in windows.items():
        rows.sort(key=lambda r: r.window_start)
        low = 0
        while low < len(rows) and rows[-1 - low].accuracy < 0.4:
            low += 1
        if low >= 2:
            mentor, section, index, trend = sections[seat[user]]
            last = rows[-1]
            expected.add((mentor, section, user, rows[-low].window_start, low, last.accuracy, last.focus_score, last.trend, index, trend))
    got = [tuple(r) for r in Q.mentor_action_list(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected
