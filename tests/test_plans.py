"""Plan checks: no Python on executors, no cartesian products, pruning and partial limits in place."""

from __future__ import annotations

import os

import pytest

from learnpulse.plans import queries as Q

BATCH_QUERIES = [
    "decode_focus_events",
    "quarantine_focus_messages",
    "focus_field_defaults",
    "decode_activity_events",
    "quarantine_activity_messages",
    "student_windows",
    "student_insights",
    "section_insights",
    "department_insights",
    "mentor_alerts",
    "learning_summaries",
    "low_engagement_alerts",
    "late_focus_events",
    "late_activity_events",
    "producer_retry_duplicates",
    "at_risk_students",
    "at_risk_streaks",
    "at_risk_recovery",
    "student_risk_summary",
    "section_alert_rates",
    "weak_topic_counts",
    "active_students",
    "approx_active_students",
    "at_risk_count",
    "global_focus_index",
    "global_kpis",
    "dashboard_summary",
    "daily_engagement_kpis",
    "latest_student_state",
    "latest_section_state",
    "latest_department_state",
    "latest_user_insight",
    "recent_section_insights",
    "section_roster",
    "live_section_roster",
    "all_section_rosters",
    "mentor_alert_inbox",
    "recent_alerts",
    "student_leaderboard",
    "top_department",
    "recommendations",
    "section_heatmap",
    "department_scoreboard",
    "mentor_alert_summary",
    "duplicate_insight_records",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian(spark, sample, name):
    plan = plan_of(getattr(Q, name)(spark, sample))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_top_k_limits_before_the_shuffle(spark, sample):
    plan = plan_of(Q.recent_section_insights(spark, sample))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_kpi_bound_and_columns_reach_the_scan(spark, sample):
    plan = plan_of(Q.global_kpis(spark, sample))
    assert "created_at" in plan and "DataFilters" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "message" not in scan and "reasons" not in scan


def test_history_scans_prune_columns(spark, sample):
    scan = next(line for line in plan_of(Q.latest_department_state(spark, sample)).splitlines() if "FileScan" in line)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,DEPARTMENT_ANALYTICS)" in scan
    assert "user_id" not in scan


def test_json_parsed_by_one_operator_after_the_spread(spark, sample):
    assert "REPARTITION_BY_NUM" not in plan_of(Q.student_windows(spark, sample))
    spark.conf.set("spark.learnpulse.spreadPartitions", "4")
    try:
        lines = plan_of(Q.student_windows(spark, sample)).splitlines()
    finally:
        spark.conf.unset("spark.learnpulse.spreadPartitions")
    parsing = [i for i, line in enumerate(lines) if "parseJson" in line]
    assert len(parsing) == 1
    assert lines[parsing[0]].lstrip(" :+-").startswith("Project")
    exchange = next(i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line)
    assert parsing[0] < exchange
