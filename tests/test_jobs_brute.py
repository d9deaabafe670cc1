"""Jobs checked against plain Python restatements or exact invariants."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from learnpulse.plans import queries as Q
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(tables, name):
    return brute.read_rows(os.path.join(tables, f"{name}.parquet"))


def test_focus_field_defaults(spark, tables):
    expected = {f: [0, 0, 0] for f in ["user_id", "department", "year", "section", "mentor_id", "time_spent", "correct"]}
    kinds = {"year": "integer", "time_spent": "integer", "correct": "boolean"}
    for r in _rows(tables, "focus_messages"):
        reason, obj = brute.parse_object(r["value"])
        if reason:
            continue
        for name, counts in expected.items():
            if name not in obj:
                counts[0] += 1
                continue
            v = obj[name]
            if v is None:
                counts[1] += 1
                continue
            kind = kinds.get(name, "string")
            ok = (
                isinstance(v, str)
                if kind == "string"
                else isinstance(v, bool)
                if kind == "boolean"
                else isinstance(v, int) and not isinstance(v, bool)
            )
            counts[2] += 0 if ok else 1
    got = {r.field: [r.absent, r.null_value, r.wrong_type] for r in Q.focus_field_defaults(spark, tables).collect()}
    assert got == expected


def _expected_log_rows(tables):
    accepted, rejected = [], {}
    for r in _rows(tables, "insight_messages"):
        reason, obj = brute.parse_object(r["value"])
        if reason:
            rejected[r["seq"]] = reason
            continue
        accepted.append((r["seq"], obj.get("type"), obj.get("user_id"), obj.get("section_id"), obj.get("focus_index")))
    return accepted, rejected


def test_approx_active_students_within_bound(spark, tables):
    exact = Q.active_students(spark, tables).first().active_students
    estimate = Q.approx_active_students(spark, tables).first().active_students_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_reports_match(spark, tables):
    events, _ = brute.decode_focus(_rows(tables, "focus_messages"))
    students = brute.student_insights(events)
    by_user = {}
    for r in sorted(students, key=lambda r: r["window_start"]):
        by_user.setdefault(r["user_id"], []).append(r)
    expected_risk = {}
    expected_summary = {}
    for user, rows in by_user.items():
        last = rows[-1]
        if last["is_at_risk"]:
            expected_risk[user] = (brute.from_micros(last["window_start"]), last["accuracy"], last["focus_score"], last["trend"])
        expected_summary[user] = (
            len(rows),
            sum(1 for r in rows if r["is_at_risk"]),
            max(r["streak"] for r in rows),
            last["focus_score"],
            last["status"],
            last["trend"],
        )
    got_risk = {
        r.user_id: (r.window_start, r.accuracy, r.focus_score, r.trend) for r in Q.at_risk_students(spark, tables).collect()
    }
    assert got_risk == expected_risk
    got_summary = {
        r.user_id: (r.windows, r.at_risk_windows, r.longest_low_streak, r.last_focus_score, r.last_status, r.last_trend)
        for r in Q.student_risk_summary(spark, tables).collect()
    }
    assert got_summary == expected_summary

    sections = brute.section_insights(events)
    rates = {}
    for s in sections:
        key = (s["department"], s["year"], s["section"])
        g = rates.setdefault(key, [0, 0, 0])
        g[0] += 1
        alerted = s["focus_index"] < 0.4 or s["trend"] == "DECLINING"
        g[1] += alerted
        g[2] += alerted and s["focus_index"] < 0.3
    got_rates = {
        (r.department, r.year, r.section): [r.windows, r.alert_windows, r.critical_windows]
        for r in Q.section_alert_rates(spark, tables).collect()
    }
    assert got_rates == {k: [a, b, c] for k, (a, b, c) in rates.items()}

    activity, _ = brute.decode_activity(_rows(tables, "activity_messages"))
    topics = {}
    for s in brute.learning_summaries(activity):
        if s["weak_topic"]:
            g = topics.setdefault(s["weak_topic"], [0, set()])
            g[0] += 1
            g[1].add(s["user_id"])
    got_topics = {r.weak_topic: (r.summaries, r.users) for r in Q.weak_topic_counts(spark, tables).collect()}
    assert got_topics == {t: (n, len(u)) for t, (n, u) in topics.items()}
