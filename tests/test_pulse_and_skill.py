"""Section summaries against exact figures, and the skill model against a direct minimisation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from learnpulse.operators import pulse as PU
from learnpulse.operators import study as ST
from learnpulse.plans import queries as Q


def check_figures(row, windows):
    users, scores = {u for u, _ in windows}, sorted(s for _, s in windows if s is not None)
    assert row.windows == len(windows)
    assert abs(row.students - len(users)) <= 0.05 * len(users)
    for value, p in ((row.q1, 25), (row.median, 50), (row.q3, 75)):
        if not scores:
            assert value is None
            continue
        assert value in scores
        assert sum(s < value for s in scores) <= (p + 2) / 100 * len(scores)
        assert sum(s <= value for s in scores) >= (p - 2) / 100 * len(scores)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("days", [1, 7])
def test_section_pulse(spark, data_root, name, days):
    folder = os.path.join(data_root, name)
    by_day = defaultdict(list)
    for r in ST.scored_windows(Q._log(spark, folder)).collect():
        if "_" in r.user_id:
            by_day[r.user_id.rpartition("_")[0].replace("_", "-"), r.created_at.date()].append((r.user_id, r.focus_score))
    found = {(r.section_id, r.day): r for r in Q.section_weekly_pulse(spark, folder, days).collect()}
    assert found.keys() == by_day.keys()
    for (section, day), row in found.items():
        check_figures(row, [w for i in range(days) for w in by_day.get((section, day - dt.timedelta(i)), [])])


def test_any_range_from_the_summaries(spark, data_root):
    log = Q._log(spark, os.path.join(data_root, "sf0.01"))
    windows = defaultdict(list)
    for r in ST.scored_windows(log).collect():
        if "_" in r.user_id and dt.date(2026, 3, 4) <= r.created_at.date() <= dt.date(2026, 3, 12):
            windows[r.user_id.rpartition("_")[0].replace("_", "-")].append((r.user_id, r.focus_score))
    found = PU.pulse_between(PU.daily_summaries(log), "2026-03-04", "2026-03-12").collect()
    assert {r.section_id for r in found} == windows.keys()
    for row in found:
        check_figures(row, windows[row.section_id])


def minimise(pairs):
    """The chances of every account and topic, by Newton's method on all numbers at once."""
    ids = sorted({("ACCOUNT", a) for a, *_ in pairs} | {("TOPIC", t) for _, t, *_ in pairs})
    at = {key: i for i, key in enumerate(ids)}
    a, t = (np.array([at[kind, p[i]] for p in pairs]) for i, kind in enumerate(("ACCOUNT", "TOPIC")))
    n, correct = (np.array([p[i] for p in pairs], float) for i in (2, 3))
    x = np.zeros(len(ids))
    for _ in range(50):
        s = 1 / (1 + np.exp(-(x[a] + x[t])))
        slope, bend = x.copy(), np.eye(len(ids))
        for side in (a, t):
            np.add.at(slope, side, n * s - correct)
            for other in (a, t):
                np.add.at(bend, (side, other), n * s * (1 - s))
        x -= np.linalg.solve(bend, slope)
    return dict(zip(ids, 1 / (1 + np.exp(-x))))
