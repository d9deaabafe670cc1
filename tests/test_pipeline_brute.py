"""The Spark focus and learning pipelines against plain Python versions of the same rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnpulse.operators import arrival as A
from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import learning as L
from learnpulse.operators import reports as R
from learnpulse.sources.tables import read_table
from tests import brute


def as_rows(df, columns):
    """Collect with timestamps as epoch microseconds, floats rounded."""
    out = []
    cols = []
    for c in columns:
        if isinstance(df.schema[c].dataType, T.TimestampType):
            cols.append(F.unix_micros(c).alias(c))
        else:
            cols.append(F.col(c))
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r))
    return Counter(out)


def as_expected(rows, columns):
    return Counter(
        tuple(round(r[c], 9) if isinstance(r[c], float) else tuple(r[c]) if isinstance(r[c], list) else r[c] for c in columns)
        for r in rows
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def focus(tables):
    rows = brute.read_rows(os.path.join(tables, "focus_messages.parquet"))
    return brute.decode_focus(rows)


@pytest.fixture(scope="module")
def activity(tables):
    rows = brute.read_rows(os.path.join(tables, "activity_messages.parquet"))
    return brute.decode_activity(rows)


def test_decode_focus_matches(spark, tables, focus):
    events, rejected = focus
    raw = read_table(spark, tables, "focus_messages")
    cols = ["seq", "event_time", "user_id", "department", "year", "section", "mentor_id", "time_spent", "correct"]
    assert as_rows(D.decode_focus_events(raw), cols) == as_expected(events, cols)
    assert as_rows(D.quarantine_focus_messages(raw), ["seq", "reason"]) == as_expected(rejected, ["seq", "reason"])


def test_decode_activity_matches(spark, tables, activity):
    events, rejected = activity
    raw = read_table(spark, tables, "activity_messages")
    cols = ["seq", "kafka_partition", "kafka_offset", "event_time", "user_id", "event_type", "topic", "is_correct", "duration"]
    assert as_rows(D.decode_activity_events(raw), cols) == as_expected(events, cols)
    got = Counter(
        ((r.kafka_partition, r.kafka_offset), r.reason) for r in D.quarantine_activity_messages(raw).collect()
    )
    assert got == Counter((r["key"], r["reason"]) for r in rejected)


def test_student_insights_match(spark, tables, focus):
    events = D.decode_focus_events(read_table(spark, tables, "focus_messages"))
    expected = brute.student_insights(focus[0])
    cols = ["user_id", "window_start", "window_end", "accuracy", "focus_score", "status", "trend", "is_at_risk"]
    assert as_rows(FO.student_insights(events), cols) == as_expected(expected, cols)
    wcols = ["user_id", "window_start", "window_end", "events", "correct_events", "total_time"]
    assert as_rows(FO.student_windows(events), wcols) == as_expected(expected, wcols)


def test_section_department_alerts_match(spark, tables, focus):
    events = D.decode_focus_events(read_table(spark, tables, "focus_messages"))
    sections = brute.section_insights(focus[0])
    scols = FO.SECTION_COLUMNS
    assert as_rows(FO.section_insights(events), scols) == as_expected(sections, scols)
    dcols = ["department", "window_start", "window_end", "events", "focus_index"]
    assert as_rows(FO.department_insights(events), dcols) == as_expected(brute.department_insights(focus[0]), dcols)
    rolled_up = FO.departments_from_sections(FO.section_windows(events))
    assert as_rows(rolled_up, dcols) == as_expected(brute.department_insights(focus[0]), dcols)
    acols = ["department", "year", "section_id", "window_start", "window_end", "mentor_id", "severity", "message", "section"]
    assert as_rows(FO.mentor_alerts(FO.section_insights(events)), acols) == as_expected(
        brute.mentor_alerts(sections), acols
    )


def test_learning_matches(spark, tables, activity):
    events = D.decode_activity_events(read_table(spark, tables, "activity_messages"))
    cols = ["user_id", "window_start", "window_end", "accuracy", "time_spent", "engagement_score", "weak_topic"]
    assert as_rows(L.learning_summaries(events), cols) == as_expected(brute.learning_summaries(activity[0]), cols)
    acols = ["user_id", "window_start", "window_end", "alert"]
    assert as_rows(L.low_engagement_alerts(events), acols) == as_expected(
        brute.low_engagement_alerts(activity[0]), acols
    )


def test_streaks_and_risk_summary_match(spark, tables, focus):
    events = D.decode_focus_events(read_table(spark, tables, "focus_messages"))
    students = FO.student_insights(events, keep_streak=True)
    expected = brute.student_insights(focus[0])
    # Runs of low rows, rebuilt from the per-row streak counter.
    runs = []
    by_user = {}
    for r in sorted(expected, key=lambda r: (r["user_id"], r["window_start"])):
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rows in by_user.items():
        current = []
        for r in rows + [None]:
            if r is not None and r["streak"] > 0:
                current.append(r)
                continue
            if len(current) >= 2:
                runs.append(
                    dict(
                        user_id=user,
                        streak_start=current[0]["window_start"],
                        streak_end=current[-1]["window_end"],
                        windows=len(current),
                        min_accuracy=min(x["accuracy"] for x in current),
                    )
                )
            current = []
    cols = ["user_id", "streak_start", "streak_end", "windows", "min_accuracy"]
    assert as_rows(R.at_risk_streaks(students), cols) == as_expected(runs, cols)
    flagged = sum(1 for r in expected if r["is_at_risk"])
    assert students.filter("is_at_risk").count() == flagged


def test_at_risk_recovery_matches(spark, tables, focus):
    events = D.decode_focus_events(read_table(spark, tables, "focus_messages"))
    students = FO.student_insights(events, keep_streak=True)
    by_user = {}
    for r in sorted(brute.student_insights(focus[0]), key=lambda r: (r["user_id"], r["window_start"])):
        by_user.setdefault(r["user_id"], []).append(r)
    expected = []
    for user, rows in by_user.items():
        i = 0
        while i < len(rows):
            if rows[i]["streak"] == 0:
                i += 1
                continue
            j = i
            while j + 1 < len(rows) and rows[j + 1]["streak"] > 0:
                j += 1
            if j - i + 1 >= 2:
                nxt = next((k for k in range(j + 1, len(rows)) if rows[k]["status"] == "HIGH_FOCUS"), None)
                expected.append(
                    dict(
                        user_id=user,
                        streak_start=rows[i]["window_start"],
                        streak_end=rows[j]["window_end"],
                        windows=j - i + 1,
                        at_risk_windows=j - i,
                        recovered_at=None if nxt is None else rows[nxt]["window_start"],
                        windows_to_recover=None if nxt is None else nxt - j,
                        recovery_seconds=None
                        if nxt is None
                        else (rows[nxt]["window_start"] - rows[j]["window_end"]) / 1e6,
                    )
                )
            i = j + 1
    cols = [
        "user_id",
        "streak_start",
        "streak_end",
        "windows",
        "at_risk_windows",
        "recovered_at",
        "windows_to_recover",
        "recovery_seconds",
    ]
    assert as_rows(R.at_risk_recovery(students), cols) == as_expected(expected, cols)


def test_late_activity_events_match(spark, tables, activity):
    events = sorted(activity[0], key=lambda e: (e["kafka_partition"], e["kafka_offset"], e["seq"]))
    expected = []
    best = {}
    for e in events:
        p = e["kafka_partition"]
        if p in best and e["event_time"] < best[p] - 5_000_000:
            expected.append(dict(seq=e["seq"], max_before=best[p], lateness_us=best[p] - e["event_time"]))
        best[p] = max(best.get(p, e["event_time"]), e["event_time"])
    decoded = D.decode_activity_events(read_table(spark, tables, "activity_messages"))
    got = A.late_rows(decoded, 5.0, block_size=1000)
    assert as_rows(got, ["seq", "max_before", "lateness_us"]) == as_expected(expected, ["seq", "max_before", "lateness_us"])


def test_topic_accuracy_daily_matches(spark, tables, activity):
    groups = {}
    for e in activity[0]:
        if e["event_type"] != "quiz_result" or e["topic"] is None:
            continue
        day = brute.from_micros(e["event_time"]).date()
        g = groups.setdefault((e["topic"], day), [0, 0, set()])
        g[0] += 1
        g[1] += 1 if e["is_correct"] else 0
        g[2].add(e["user_id"])
    expected = [
        dict(topic=t, day=d, quizzes=n, correct=c, accuracy=brute.half_up(c / n * 100.0, 2), accounts=len(u))
        for (t, d), (n, c, u) in groups.items()
    ]
    events = D.decode_activity_events(read_table(spark, tables, "activity_messages"))
    cols = ["topic", "day", "quizzes", "correct", "accuracy", "accounts"]
    assert as_rows(R.topic_accuracy_daily(events), cols) == as_expected(expected, cols)
