"""The history's audit and the erasure of deleted accounts, against plain Python."""

from __future__ import annotations

import os
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnpulse.operators import audit as AU
from learnpulse.operators import erasure as E
from learnpulse.operators.history import CONTENT_COLUMNS
from learnpulse.plans import queries as Q


def contents(log):
    found = Counter()
    for row in log.select(*CONTENT_COLUMNS).collect():
        row = row.asDict(recursive=True)
        if row["type"] == "MENTOR_ALERT":
            row["department"] = row["section_id"] = None
        day = row["window_end"] and row["window_end"].date()
        found[row["type"], day, repr(sorted(row.items()))] += 1
    return found


def test_audit_keeps_the_differing_records(spark, data_root):
    log = Q._log(spark, os.path.join(data_root, "sf0.001"))
    student = log.where("type = 'STUDENT' and focus_score is not null").limit(1)
    changed = student.withColumn("focus_score", F.col("focus_score") + 1)
    rows = {r.finding: r for r in AU.compare_logs(student, changed.union(changed)).collect()}
    assert rows.keys() == {"missing", "unexpected"}
    assert rows["unexpected"].focus_score == rows["missing"].focus_score + 1
    assert (rows["missing"].stored_rows, rows["unexpected"].stored_rows) == (0, 2)


def test_mentions_overlap_and_ignore_case(spark):
    # Made-up ids: a run of 25 digits holds two, and an owner must be an id and no more.
    long = "A" + "b" * 24
    rows = spark.createDataFrame([(1, long, None), (2, "B" * 24, "x"), (3, "b" * 24 + "\n", None)], "n int, owner string, body string")
    found = {r.n: (r[E.OWNER], r[E.MENTIONS]) for r in E.mark(rows, "owner", ["owner", "body"]).collect()}
    assert found == {1: (None, ["a" + "b" * 23, "b" * 24]), 2: ("b" * 24, ["b" * 24]), 3: (None, ["b" * 24])}
