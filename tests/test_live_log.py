"""The live insight log ends in the rows of the batch backfill, whatever order messages come in."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from learnpulse.sources.pointer import read_pointer, swap_pointer

TOPICS = ["focus_messages", "activity_messages"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def deal(source, target, parts, shuffled, only=None):
    """Write both topics as some files, in order of arrival or in any order."""
    for name in TOPICS:
        table = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by("kafka_offset")
        if shuffled:
            table = table.take(random.Random(parts).sample(range(table.num_rows), table.num_rows))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for i in only or range(parts):
            path = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(table.slice(i * table.num_rows // parts, (i + 1) * table.num_rows // parts - i * table.num_rows // parts), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(target)


def test_pointer_is_replaced(spark, tmp_path):
    path = str(tmp_path / "current")
    assert read_pointer(spark, path) is None
    for value in ({"parts": ["ü"]}, {"parts": []}):
        swap_pointer(spark, path, value)
        assert read_pointer(spark, path) == value
