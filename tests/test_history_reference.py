"""History queries against their DuckDB reference statements, on sample and odd tables."""

from __future__ import annotations

import os

import pytest

from learnpulse.operators import history_sql as HS
from tests.compare import diff, duckdb_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_current_state_upsert_any_split(spark, tables, tmp_path):
    from tests.test_streams import split_table
    from learnpulse.streaming import jobs as SJ

    con = duckdb_over(tables)
    base = split_table(tables, "insight_log", 3, str(tmp_path), order="insight_id")
    state = SJ.current_state_upsert(spark, base, max_files_per_trigger=1)
    assert diff(state, con, HS.CURRENT_STATE_SQL) == ""
