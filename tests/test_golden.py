"""Golden cases for every threshold and rounding rule, on rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import history as H
from learnpulse.operators import learning as L
from learnpulse.operators import reports as R
from learnpulse.sources.tables import INSIGHT_LOG_SCHEMA, TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def focus_rows(spark, values, start=T0, step_s=1):
    rows = [(i, 0, i, start + dt.timedelta(seconds=i * step_s), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def event(user="IT_1_A_3", correct=True, time_spent=60, mentor="m1", dept="IT", year=1, section="A"):
    import json

    return json.dumps(
        dict(user_id=user, department=dept, year=year, section=section, mentor_id=mentor, time_spent=time_spent, correct=correct)
    )


@pytest.mark.parametrize(
    "correct,total,total_time,accuracy,score,status",
    [
        (1, 1, 600, 1.00, 100, "HIGH_FOCUS"),
        (1, 1, 0, 1.00, 70, "HIGH_FOCUS"),
        (2, 3, 180, 0.67, 61, "MEDIUM_FOCUS"),
        (1, 2, 40, 0.50, 40, "MEDIUM_FOCUS"),
        (1, 2, 38, 0.50, 39, "LOW_FOCUS"),
        (0, 1, 10, 0.00, 20, "LOW_FOCUS"),
        (1, 8, 480, 0.13, 23, "LOW_FOCUS"),
        (79, 200, 12000, 0.40, 42, "MEDIUM_FOCUS"),
    ],
)
def test_student_score(spark, correct, total, total_time, accuracy, score, status):
    windows = spark.createDataFrame(
        [("u", T0, T0, total, correct, total_time)],
        "user_id string, window_start timestamp, window_end timestamp, events bigint, correct_events bigint, total_time bigint",
    )
    row = FO.score_student_windows(windows).first()
    assert (row.accuracy, row.focus_score, row.status) == (accuracy, score, status)


def test_student_history_trend_and_risk(spark):
    # One student, accuracy per 10 s window: 0.30 0.20 0.20 0.40 0.10 (gap) 0.35.
    plan = [(3, 10), (2, 10), (2, 10), (4, 10), (1, 10), None, (7, 20)]
    values = []
    start = T0
    for i, p in enumerate(plan):
        if p is None:
            continue
        c, n = p
        for j in range(n):
            values.append((start + dt.timedelta(seconds=10 * i, milliseconds=j), event(correct=j < c)))
    rows = [(k, 0, k, t, v) for k, (t, v) in enumerate(values)]
    events = D.decode_focus_events(spark.createDataFrame(rows, TOPIC_SCHEMA))
    got = FO.student_insights(events).orderBy("window_start").collect()
    assert [r.trend for r in got] == ["STABLE", "DECLINING", "STABLE", "IMPROVING", "DECLINING", "IMPROVING"]
    assert [r.is_at_risk for r in got] == [False, True, True, False, False, True]


def test_section_history_reasons_and_alerts(spark):
    # Section index per window: 1.00 0.99 0.29 0.30 0.40 0.50.
    plan = [(1, 1), (99, 100), (29, 100), (3, 10), (4, 10), (1, 2)]
    rows = []
    k = 0
    for i, (c, n) in enumerate(plan):
        for j in range(n):
            rows.append((k, 0, k, T0 + dt.timedelta(seconds=10 * i, microseconds=j), event(user=f"u{j}", correct=j < c)))
            k += 1
    events = D.decode_focus_events(spark.createDataFrame(rows, TOPIC_SCHEMA))
    sections = FO.section_insights(events).orderBy("window_start").collect()
    assert [r.focus_index for r in sections] == [1.0, 0.99, 0.29, 0.3, 0.4, 0.5]
    assert [r.trend for r in sections] == ["STABLE", "DECLINING", "DECLINING", "IMPROVING", "IMPROVING", "IMPROVING"]
    assert [r.reasons for r in sections] == [
        [],
        ["Performance Declining"],
        ["Low Focus Index", "Performance Declining"],
        ["Low Focus Index"],
        ["Low Focus Index"],
        [],
    ]
    alerts = FO.mentor_alerts(FO.section_insights(events)).orderBy("window_start").collect()
    assert [(a.severity, a.message) for a in alerts] == [
        ("WARNING", "Section IT-1-A focus index is 99% with DECLINING trend."),
        ("CRITICAL", "Section IT-1-A focus index is 28% with DECLINING trend."),
        ("WARNING", "Section IT-1-A focus index is 30% with IMPROVING trend."),
    ]


def test_section_distribution_and_last_mentor(spark):
    values = [event(correct=True, mentor="m1"), event(correct=True, mentor="m1"), event(correct=False, mentor="m2")]
    row = FO.section_insights(D.decode_focus_events(focus_rows(spark, values))).first()
    assert (row.focus_index, row.high, row.medium, row.low, row.mentor_id) == (0.67, 2, 0, 1, "m2")


def test_department_truncation(spark):
    values = [event(correct=i < 29) for i in range(100)]
    events = D.decode_focus_events(focus_rows(spark, values, step_s=0))
    assert FO.department_insights(events).first().focus_index == 28


def test_decode_defaults_and_coercions(spark):
    # Made-up messages covering absent, null, text and number coercions.
    values = ["{}", '{"user_id": null, "year": "3", "correct": 1}', "{oops", '{"year": 2.9, "time_spent": "57.5", "correct": "true"}', '{"user_id": "a", "user_id": "b"}', "[]", None, "", '{"a":1}}']
    raw = focus_rows(spark, values)
    events = {r.seq: r for r in D.decode_focus_events(raw).collect()}
    assert (events[0].user_id, events[0].department, events[0].year, events[0].section, events[0].mentor_id) == (
        "unknown",
        "UNKNOWN",
        1,
        "A",
        "unknown",
    )
    assert (events[0].time_spent, events[0].correct) == (0, False)
    assert (events[1].user_id, events[1].year, events[1].correct) == ("null", 3, True)
    assert (events[3].year, events[3].time_spent, events[3].correct) == (2, 57, True)
    assert events[4].user_id == "b"
    reasons = {r.seq: r.reason for r in D.quarantine_focus_messages(raw).collect()}
    assert reasons == {2: "not_json", 5: "not_object", 6: "null_value", 7: "not_json", 8: "not_json"}


def activity_rows(spark, items):
    import json

    rows = []
    for i, (t, fields) in enumerate(items):
        body = dict(fields, user_id="acct1", timestamp=t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z")
        rows.append((i, 0, i, t, json.dumps(body)))
    return D.decode_activity_events(spark.createDataFrame(rows, TOPIC_SCHEMA))


def test_learning_summary_cases(spark):
    t = T0
    items = [
        (t, dict(event_type="quiz_result", topic="algebra", is_correct=True)),
        (t + dt.timedelta(seconds=1), dict(event_type="quiz_result", topic="algebra", is_correct=False)),
        (t + dt.timedelta(seconds=2), dict(event_type="quiz_result", topic="algebra", is_correct=False)),
        (t + dt.timedelta(seconds=3), dict(event_type="time_spent", topic="geometry", duration=130)),
    ]
    row = L.learning_summaries(activity_rows(spark, items)).first()
    assert (row.accuracy, row.time_spent, row.engagement_score, row.weak_topic) == (33.33, 130, 42, "geometry")
    row = L.learning_summaries(activity_rows(spark, [(t, dict(event_type="video_play"))])).first()
    assert (row.accuracy, row.time_spent, row.engagement_score, row.weak_topic) == (0.0, 0, 10, "")


def test_activity_duration_reads_booleans_as_zero(spark):
    events = activity_rows(spark, [(T0, dict(event_type="time_spent", duration=True)), (T0, dict(event_type="time_spent", duration="75.9"))])
    assert sorted(r.duration for r in events.collect()) == [0, 75]


def test_low_engagement_cases(spark):
    lone = activity_rows(spark, [(T0, dict(event_type="login"))])
    assert L.low_engagement_alerts(lone).count() == 4
    pair = activity_rows(spark, [(T0, dict(event_type="login")), (T0, dict(event_type="page_view"))])
    assert L.low_engagement_alerts(pair).count() == 0


def log_rows(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in INSIGHT_LOG_SCHEMA.fields}
        d.update(is_at_risk=False, reasons=[])
        d.update(r)
        full.append(tuple(d[f.name] for f in INSIGHT_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, INSIGHT_LOG_SCHEMA)


def test_empty_log_defaults(spark):
    empty = log_rows(spark, [])
    row = H.global_kpis(empty).first()
    assert (row.total_active, row.global_focus_index, row.global_focus_percent, row.at_risk_count) == (0, 0.0, 0, 0)
    assert H.top_department(empty).first().top_department == "N/A"
    assert H.dashboard_summary(empty).first().top_department == "N/A"


def test_at_risk_window_bounds(spark):
    as_of = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        dict(insight_id=f"i{s}", type="STUDENT", user_id="u", is_at_risk=True, created_at=as_of - dt.timedelta(seconds=s))
        for s in (0, 60, 61)
    ]
    assert H.at_risk_count(log_rows(spark, rows)).first().at_risk_count == 2


def test_roster_prefix_and_substring(spark):
    now = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        dict(insight_id="a", type="STUDENT", user_id="IT_1_A_3", focus_score=50, created_at=now),
        dict(insight_id="b", type="STUDENT", user_id="EIT_1_A_3", focus_score=60, created_at=now),
    ]
    log = log_rows(spark, rows)
    assert [r.user_id for r in H.section_roster(log, "IT-1-A").collect()] == ["IT_1_A_3"]
    live = H.live_section_roster(log, "IT-1-A").orderBy("rank").collect()
    assert [(r.rank, r.user_id) for r in live] == [(1, "EIT_1_A_3"), (2, "IT_1_A_3")]


def test_recommendation_boundaries(spark):
    now = dt.datetime(2026, 3, 2, 10, 0, 0)
    cases = {
        "a1": (49.99, 80, "algebra", "review"),
        "a2": (50.0, 80, "algebra", "advanced"),
        "a3": (80.0, 29, "", "quiz"),
        "a4": (80.0, 30, "", "advanced"),
        "a5": (10.0, 80, "", "review"),
    }
    rows = [
        dict(insight_id=f"i_{a}", type="analytics", user_id=a, accuracy=acc, engagement_score=eng, weak_topic=topic, created_at=now)
        for a, (acc, eng, topic, _) in cases.items()
    ]
    accounts = spark.createDataFrame([(a, a, 0) for a in list(cases) + ["a6"]], "account_id string, username string, points int")
    got = {r.account_id: r for r in H.recommendations(accounts, log_rows(spark, rows)).collect()}
    for a, (_, _, _, kind) in cases.items():
        assert got[a].kind == kind
    assert got["a6"].kind == "keep_learning"
    assert got["a1"].recommendation == "We noticed you're struggling with algebra. Consider reviewing beginner materials."
    assert "recent topics" in got["a5"].recommendation


def test_streak_report_matches_flags(spark):
    values = []
    for i, c in enumerate([0, 0, 0, 5, 0, 0]):
        for j in range(5):
            values.append((T0 + dt.timedelta(seconds=10 * i, milliseconds=j), event(correct=j < c)))
    rows = [(k, 0, k, t, v) for k, (t, v) in enumerate(values)]
    students = FO.student_insights(D.decode_focus_events(spark.createDataFrame(rows, TOPIC_SCHEMA)), keep_streak=True)
    streaks = R.at_risk_streaks(students).orderBy("streak_start").collect()
    assert [(s.windows, s.min_accuracy) for s in streaks] == [(3, 0.0), (2, 0.0)]
    summary = R.student_risk_summary(students).first()
    assert (summary.windows, summary.at_risk_windows, summary.longest_low_streak) == (6, 3, 3)
    assert R.at_risk_students(students).count() == 1
    assert students.filter(F.col("is_at_risk")).count() == 3


def test_recovery_counts_windows_until_high_focus(spark):
    # Window index -> correct answers of 5: a two-window streak, a medium window,
    # an idle gap, a high window, then a streak that never recovers.
    plan = {0: 0, 1: 0, 2: 3, 4: 5, 5: 0, 6: 0}
    values = []
    for i, c in plan.items():
        for j in range(5):
            values.append((T0 + dt.timedelta(seconds=10 * i, milliseconds=j), event(correct=j < c)))
    # A second student with a single low window: no streak, no row.
    values.append((T0, event(user="IT_1_A_4", correct=False)))
    rows = [(k, 0, k, t, v) for k, (t, v) in enumerate(values)]
    students = FO.student_insights(D.decode_focus_events(spark.createDataFrame(rows, TOPIC_SCHEMA)), keep_streak=True)
    got = [
        (r.user_id, r.windows, r.at_risk_windows, r.windows_to_recover, r.recovery_seconds, r.recovered_at)
        for r in R.at_risk_recovery(students).orderBy("streak_start").collect()
    ]
    assert got == [
        ("IT_1_A_3", 2, 1, 2, 20.0, T0 + dt.timedelta(seconds=40)),
        ("IT_1_A_3", 2, 1, None, None, None),
    ]


def test_time_seq_key_orders_like_the_struct(spark):
    from learnpulse.functions.ordering import time_seq_key

    stamps = [None, dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59), T0, T0 + dt.timedelta(microseconds=1)]
    seqs = [None, -(2**63), -1, 0, 1, 2**63 - 1]
    rows = [(i, t, s) for i, (t, s) in enumerate((t, s) for t in stamps for s in seqs)]
    df = spark.createDataFrame(rows, "id int, t timestamp, s bigint")
    by_key = [r.id for r in df.orderBy(time_seq_key(F.col("t"), F.col("s")), "id").collect()]
    by_struct = [r.id for r in df.orderBy(F.struct("t", "s"), "id").collect()]
    assert by_key == by_struct
    assert df.select(time_seq_key(F.col("t"), F.col("s")).alias("k")).distinct().count() == len(rows)


def test_ranks_within_groups_match_a_sorted_scan(spark):
    from learnpulse.functions.ordering import rank_globally, rank_within_groups

    # Groups of uneven size, including a null group and a group of one.
    rows = [("a", i, f"u{i:03d}") for i in range(40)] + [("b", 5, "x"), (None, 1, "n1"), (None, 1, "n0")]
    rows += [("c", i % 3, f"c{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, score int, id string")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {(r.g, r.id): r.rank for r in rank_within_groups(df, ["g"], order).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(members)})
    assert got == expected
    ranked = rank_globally(df, order, partitions=4, rank_type="bigint")
    assert dict(ranked.dtypes)["rank"] == "bigint"
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, len(rows) + 1))
