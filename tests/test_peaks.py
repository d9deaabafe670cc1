"""Peaks of students at risk against a scan of every instant."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnpulse.operators import focus as FO
from learnpulse.operators import peaks as P
from learnpulse.plans import queries as Q


def scan(students, seats):
    """(section, students, peak, from, until, now) from each student's changes, instant by instant."""
    changes, ever, last = {}, {}, {}
    for user, start, end, at_risk in sorted(students):
        if at_risk != last.get(user, False):
            for section in (seats[user], "ALL"):
                changes.setdefault(section, Counter())[end] += 1 if at_risk else -1
                ever.setdefault(section, set()).add(user)
        last[user] = at_risk
    rows = []
    for section, steps in changes.items():
        number, numbers = 0, []
        for at in sorted(steps):
            number += steps[at]
            numbers.append((at, number))
        peak = max(n for _, n in numbers)
        since = next(at for at, n in numbers if n == peak)
        until = next((at for at, n in numbers if at > since and n < peak), None)
        rows.append((section, len(ever[section]), peak, since, until, number))
    return sorted(rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_peaks_match_a_scan(spark, data_root, name):
    folder = os.path.join(data_root, name)
    events = Q._focus_events(spark, folder)
    seats = {}
    for user, at, seq, *place in events.select("user_id", "event_time", "seq", "department", "year", "section").collect():
        seats[user] = max(seats.get(user, ((at, seq), "")), ((at, seq), "-".join(map(str, place))))
    students = FO.student_insights(events).select("user_id", "window_start", "window_end", "is_at_risk").collect()
    found = sorted(map(tuple, Q.at_risk_peaks(spark, folder).collect()))
    assert found == scan(map(tuple, students), {user: section for user, (_, section) in seats.items()})
    assert len(found) > 3


def test_nobody_at_risk(spark):
    events = spark.createDataFrame([], "user_id string, event_time timestamp, seq long, department string, year int, section string")
    students = spark.createDataFrame([("a", False)], "user_id string, is_at_risk boolean").withColumns({"window_start": F.current_timestamp(), "window_end": F.current_timestamp()})
    assert P.at_risk_peaks(events, students).count() == 0
