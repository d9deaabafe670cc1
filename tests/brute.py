"""Straightforward Python versions of the decoding and scoring rules.

Row-at-a-time and single-process on purpose: they restate the rules in the
plainest form, to check the Spark plans against on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return (EPOCH + dt.timedelta(microseconds=us)).replace(tzinfo=None)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_object(value):
    """(reason, object): reason None when value is a JSON object (last key wins)."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def as_text(obj, key, default):
    if key not in obj:
        return default
    v = obj[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return ""
    return str(v)


def as_long(obj, key, default, true_as_one=True):
    if key not in obj:
        return default
    v = obj[key]
    if isinstance(v, bool):
        return 1 if (v and true_as_one) else 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(math.trunc(v))
    if isinstance(v, str):
        try:
            return int(math.trunc(float(v)))
        except (ValueError, OverflowError):
            return 0
    return 0


def as_flag(obj, key, default=False):
    if key not in obj:
        return default
    v = obj[key]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v != 0
    if isinstance(v, str):
        return v == "true"
    return False


def decode_focus(rows):
    events, rejected = [], []
    for r in rows:
        reason, obj = parse_object(r["value"])
        if reason:
            rejected.append(dict(seq=r["seq"], reason=reason))
            continue
        events.append(
            dict(
                seq=r["seq"],
                event_time=micros(r["event_time"]),
                user_id=as_text(obj, "user_id", "unknown"),
                department=as_text(obj, "department", "UNKNOWN"),
                year=as_long(obj, "year", 1),
                section=as_text(obj, "section", "A"),
                mentor_id=as_text(obj, "mentor_id", "unknown"),
                time_spent=as_long(obj, "time_spent", 0),
                correct=as_flag(obj, "correct", False),
            )
        )
    return events, rejected


def parse_iso(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return micros(t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC))


def decode_activity(rows):
    seen = set()
    events, rejected = [], []
    for r in rows:
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        reason, obj = parse_object(r["value"])
        if reason is None and "user_id" not in obj:
            reason = "no_user_id"
        if reason:
            rejected.append(dict(key=key, reason=reason))
            continue
        stamped = parse_iso(obj.get("timestamp"))
        events.append(
            dict(
                seq=r["seq"],
                kafka_partition=r["kafka_partition"],
                kafka_offset=r["kafka_offset"],
                event_time=stamped if stamped is not None else micros(r["event_time"]),
                user_id=as_text(obj, "user_id", None),
                event_type=as_text(obj, "event_type", ""),
                topic=as_text(obj, "topic", None),
                is_correct=as_flag(obj, "is_correct", False),
                duration=as_long(obj, "duration", 0, true_as_one=False),
            )
        )
    return events, rejected


def half_up(x: float, places: int) -> float:
    """Half-up rounding of the shortest decimal text of x, as Spark's round does."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def window_of(us: int, size_s: int):
    size = size_s * 1_000_000
    start = (us // size) * size
    return start, start + size


def trend(cur, prev):
    if prev is None or cur == prev:
        return "STABLE"
    return "IMPROVING" if cur > prev else "DECLINING"


def student_insights(events, size_s=10):
    groups = defaultdict(lambda: [0, 0, 0])
    for e in events:
        g = groups[(e["user_id"], window_of(e["event_time"], size_s))]
        g[0] += 1
        g[1] += 1 if e["correct"] else 0
        g[2] += e["time_spent"]
    per_user = defaultdict(list)
    for (user, (ws, we)), (n, c, t) in groups.items():
        per_user[user].append((ws, we, n, c, t))
    out = []
    for user, rows in per_user.items():
        rows.sort()
        prev, streak = None, 0
        for ws, we, n, c, t in rows:
            a = c / n
            e = min(1.0, (t / n) / 120.0)
            score = max(20, min(100, int(a * 70.0 + e * 30.0)))
            status = "HIGH_FOCUS" if score >= 70 else "MEDIUM_FOCUS" if score >= 40 else "LOW_FOCUS"
            acc = half_up(a, 2)
            streak = streak + 1 if acc < 0.4 else 0
            out.append(
                dict(
                    user_id=user,
                    window_start=ws,
                    window_end=we,
                    events=n,
                    correct_events=c,
                    total_time=t,
                    accuracy=acc,
                    focus_score=score,
                    status=status,
                    trend=trend(acc, prev),
                    is_at_risk=streak >= 2,
                    streak=streak,
                )
            )
            prev = acc
    return out


def section_insights(events, size_s=10):
    groups = {}
    for e in events:
        key = (e["department"], e["year"], e["section"], window_of(e["event_time"], size_s))
        g = groups.setdefault(key, [0, 0, None])
        g[0] += 1
        g[1] += 1 if e["correct"] else 0
        order = (e["event_time"], e["seq"])
        if g[2] is None or order > g[2][0]:
            g[2] = (order, e["mentor_id"])
    per_key = defaultdict(list)
    for (d, y, s, (ws, we)), (n, c, m) in groups.items():
        per_key[(d, y, s)].append((ws, we, n, c, m[1]))
    out = []
    for (d, y, s), rows in per_key.items():
        rows.sort()
        prev = None
        for ws, we, n, c, mentor in rows:
            fi = half_up(c / n, 2)
            tr = trend(fi, prev)
            reasons = (["Low Focus Index"] if fi < 0.5 else []) + (["Performance Declining"] if tr == "DECLINING" else [])
            out.append(
                dict(
                    department=d,
                    year=y,
                    section=s,
                    window_start=ws,
                    window_end=we,
                    section_id=f"{d}-{y}-{s}",
                    mentor_id=mentor,
                    events=n,
                    focus_index=fi,
                    high=c,
                    medium=0,
                    low=n - c,
                    trend=tr,
                    reasons=reasons,
                )
            )
            prev = fi
    return out


def department_insights(events, size_s=10):
    groups = defaultdict(lambda: [0, 0])
    for e in events:
        g = groups[(e["department"], window_of(e["event_time"], size_s))]
        g[0] += 1
        g[1] += 1 if e["correct"] else 0
    return [
        dict(department=d, window_start=ws, window_end=we, events=n, focus_index=int(c / n * 100.0))
        for (d, (ws, we)), (n, c) in groups.items()
    ]


def mentor_alerts(sections):
    out = []
    for s in sections:
        fi = s["focus_index"]
        if fi < 0.4 or s["trend"] == "DECLINING":
            out.append(
                dict(
                    department=s["department"],
                    year=s["year"],
                    section_id=s["section_id"],
                    window_start=s["window_start"],
                    window_end=s["window_end"],
                    mentor_id=s["mentor_id"],
                    severity="CRITICAL" if fi < 0.3 else "WARNING",
                    message=f"Section {s['section_id']} focus index is {int(fi * 100.0)}% with {s['trend']} trend.",
                    section=s["section_id"],
                )
            )
    return out


def learning_summaries(events, size_s=300):
    groups = {}
    for e in events:
        key = (e["user_id"], window_of(e["event_time"], size_s))
        g = groups.setdefault(key, dict(n=0, q=0, k=0, t=0, last=None))
        g["n"] += 1
        if e["event_type"] == "quiz_result":
            g["q"] += 1
            g["k"] += 1 if e["is_correct"] else 0
        if e["event_type"] == "time_spent":
            g["t"] += e["duration"]
        if e["topic"] is not None:
            order = (e["event_time"], e["seq"])
            if g["last"] is None or order > g["last"][0]:
                g["last"] = (order, e["topic"])
    out = []
    for (user, (ws, we)), g in groups.items():
        raw = (g["k"] / g["q"]) * 100.0 if g["q"] else None
        weak = g["q"] > 0 and raw < 50.0
        out.append(
            dict(
                user_id=user,
                window_start=ws,
                window_end=we,
                accuracy=half_up(raw, 2) if raw is not None else 0.0,
                time_spent=g["t"],
                engagement_score=10 * g["n"] + int(g["t"] / 60),
                weak_topic=(g["last"][1] if g["last"] else "") if weak else "",
            )
        )
    return out


def low_engagement_alerts(events, size_s=120, slide_s=30):
    counts = defaultdict(int)
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    for e in events:
        t = e["event_time"]
        last_start = (t // slide) * slide
        s = last_start
        while s > t - size:
            counts[(e["user_id"], s)] += 1
            s -= slide
    return [
        dict(user_id=u, window_start=s, window_end=s + size, alert="Low engagement detected in last 2 mins")
        for (u, s), n in counts.items()
        if n < 2
    ]
