"""Reference statements, in DuckDB SQL, of what the history queries return.

They read the service tables registered as views under their own names
(``insight_log``, ``accounts``, ``focus_messages``) and state each result
with plain window functions and aggregates, independently of the Spark
plans in ``history`` and ``arrival``.  Defaults match the Spark functions:
as_of is the greatest created_at, the look-back 60 s, the example section
'CSE-1-A'.
"""

_LATEST_STUDENT = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, insight_id DESC) AS rn
        FROM insight_log WHERE type = 'STUDENT' AND user_id IS NOT NULL
    ) WHERE rn = 1
"""

_LATEST_SECTION = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY section_id ORDER BY created_at DESC, insight_id DESC) AS rn
        FROM insight_log WHERE type = 'SECTION_ANALYTICS' AND section_id IS NOT NULL
    ) WHERE rn = 1
"""

_LATEST_DEPARTMENT = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY department ORDER BY created_at DESC, insight_id DESC) AS rn
        FROM insight_log WHERE type = 'DEPARTMENT_ANALYTICS' AND department IS NOT NULL
    ) WHERE rn = 1
"""

ACTIVE_STUDENTS_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS active_students
FROM insight_log
WHERE type = 'STUDENT' AND user_id IS NOT NULL
  AND created_at <= (SELECT max(created_at) FROM insight_log)
"""

AT_RISK_COUNT_SQL = """
WITH bound AS (SELECT max(created_at) AS as_of FROM insight_log)
SELECT count(*) FILTER (
         WHERE l.is_at_risk AND l.created_at >= b.as_of - INTERVAL 60 SECOND AND l.created_at <= b.as_of
       )::BIGINT AS at_risk_count
FROM insight_log l, bound b
"""

GLOBAL_FOCUS_INDEX_SQL = """
SELECT coalesce(avg(focus_index), 0.0)::DOUBLE AS global_focus_index
FROM insight_log
WHERE type = 'DEPARTMENT_ANALYTICS' AND focus_index IS NOT NULL
  AND created_at <= (SELECT max(created_at) FROM insight_log)
"""

_KPIS = f"""
    SELECT
        ({ACTIVE_STUDENTS_SQL}) AS total_active,
        ({GLOBAL_FOCUS_INDEX_SQL}) AS global_focus_index,
        round(({GLOBAL_FOCUS_INDEX_SQL}))::BIGINT AS global_focus_percent,
        ({AT_RISK_COUNT_SQL}) AS at_risk_count
"""

GLOBAL_KPIS_SQL = f"SELECT * FROM ({_KPIS})"

TOP_DEPARTMENT_SQL = f"""
SELECT coalesce((
    SELECT department FROM ({_LATEST_DEPARTMENT})
    WHERE focus_index IS NOT NULL
    ORDER BY focus_index DESC, department ASC
    LIMIT 1
), 'N/A') AS top_department
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT k.total_active, k.global_focus_percent, k.at_risk_count, t.top_department
FROM ({_KPIS}) k, ({TOP_DEPARTMENT_SQL}) t
"""

DAILY_ENGAGEMENT_KPIS_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day,
       count(DISTINCT user_id) FILTER (WHERE type = 'STUDENT')::BIGINT AS active_students,
       count(*) FILTER (WHERE is_at_risk)::BIGINT AS at_risk_records,
       avg(focus_index) FILTER (WHERE type = 'DEPARTMENT_ANALYTICS') AS mean_department_index,
       count(*) FILTER (WHERE type = 'MENTOR_ALERT')::BIGINT AS mentor_alerts
FROM insight_log
GROUP BY 1
"""

LATEST_STUDENT_STATE_SQL = f"""
SELECT user_id, insight_id, created_at, accuracy, focus_score, status, trend, is_at_risk
FROM ({_LATEST_STUDENT})
"""

LATEST_SECTION_STATE_SQL = f"""
SELECT section_id, insight_id, created_at, department, mentor_id, focus_index, trend, reasons,
       distribution.high AS high, distribution.medium AS medium, distribution.low AS low
FROM ({_LATEST_SECTION})
"""

LATEST_DEPARTMENT_STATE_SQL = f"""
SELECT department, insight_id, created_at, focus_index FROM ({_LATEST_DEPARTMENT})
"""

LATEST_USER_INSIGHT_SQL = """
SELECT user_id, insight_id, type, created_at, accuracy, focus_score, engagement_score, weak_topic FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY created_at DESC, type ASC NULLS LAST, insight_id DESC) AS rn
    FROM insight_log WHERE user_id IS NOT NULL
) WHERE rn = 1
"""

CURRENT_STATE_SQL = """
SELECT level, entity, insight_id, created_at FROM (
    SELECT type AS level,
           CASE type WHEN 'STUDENT' THEN user_id WHEN 'SECTION_ANALYTICS' THEN section_id
                     ELSE department END AS entity,
           insight_id, created_at,
           row_number() OVER (
               PARTITION BY type, CASE type WHEN 'STUDENT' THEN user_id WHEN 'SECTION_ANALYTICS' THEN section_id
                                            ELSE department END
               ORDER BY created_at DESC, insight_id DESC) AS rn
    FROM insight_log
    WHERE type IN ('STUDENT', 'SECTION_ANALYTICS', 'DEPARTMENT_ANALYTICS')
) WHERE rn = 1 AND entity IS NOT NULL
"""

SPLIT_INDEX_SQL = """
SELECT insight_id, type,
       CASE type WHEN 'STUDENT' THEN user_id WHEN 'SECTION_ANALYTICS' THEN section_id
                 WHEN 'DEPARTMENT_ANALYTICS' THEN department ELSE mentor_id END AS entity,
       created_at
FROM insight_log
WHERE type IN ('STUDENT', 'SECTION_ANALYTICS', 'DEPARTMENT_ANALYTICS', 'MENTOR_ALERT')
"""

RECENT_SECTION_INSIGHTS_SQL = """
SELECT department, rank::INTEGER AS rank, insight_id, section_id, created_at, focus_index, trend FROM (
    SELECT *, row_number() OVER (
        PARTITION BY department ORDER BY created_at DESC, section_id ASC NULLS LAST, insight_id ASC) AS rank
    FROM insight_log WHERE type = 'SECTION_ANALYTICS' AND department IS NOT NULL
) WHERE rank <= 10
"""

_ROSTER_ORDER = "ORDER BY focus_score DESC NULLS LAST, user_id ASC"

SECTION_ROSTER_SQL = f"""
SELECT (row_number() OVER ({_ROSTER_ORDER}))::INTEGER AS rank,
       user_id, focus_score, status, accuracy, is_at_risk, trend
FROM ({_LATEST_STUDENT})
WHERE starts_with(user_id, 'CSE_1_A')
"""

LIVE_SECTION_ROSTER_SQL = f"""
SELECT (row_number() OVER ({_ROSTER_ORDER}))::INTEGER AS rank,
       user_id, focus_score, status, accuracy, is_at_risk, trend
FROM ({_LATEST_STUDENT})
WHERE contains(user_id, 'CSE_1_A')
"""

ALL_SECTION_ROSTERS_SQL = f"""
SELECT section_id, (row_number() OVER (PARTITION BY section_id {_ROSTER_ORDER}))::INTEGER AS rank,
       user_id, focus_score, status, accuracy, is_at_risk, trend
FROM (
    SELECT * EXCLUDE (section_id), replace(regexp_extract(user_id, '^(.*)_[^_]*$', 1), '_', '-') AS section_id
    FROM ({_LATEST_STUDENT})
    WHERE contains(user_id, '_')
)
"""

MENTOR_ALERT_INBOX_SQL = """
SELECT mentor_id, rank::INTEGER AS rank, insight_id, created_at, severity, message, section FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mentor_id ORDER BY created_at DESC, section ASC NULLS LAST, insight_id ASC) AS rank
    FROM insight_log WHERE type = 'MENTOR_ALERT' AND mentor_id IS NOT NULL
) WHERE rank <= 20
"""

RECENT_ALERTS_SQL = """
SELECT rank::INTEGER AS rank, insight_id, created_at, mentor_id, severity, message, section FROM (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, section ASC NULLS LAST, insight_id ASC) AS rank
    FROM insight_log WHERE type = 'MENTOR_ALERT'
) WHERE rank <= 10
"""

STUDENT_LEADERBOARD_SQL = f"""
SELECT rank::INTEGER AS rank, user_id, split_part(user_id, '_', 1) AS department, focus_score FROM (
    SELECT *, row_number() OVER (ORDER BY focus_score DESC, user_id ASC) AS rank
    FROM ({_LATEST_STUDENT}) WHERE focus_score IS NOT NULL
) WHERE rank <= 5
"""

RECOMMENDATIONS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, insight_id DESC) AS rn
        FROM insight_log WHERE type = 'analytics' AND user_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT a.account_id,
       CASE WHEN l.insight_id IS NULL THEN 'keep_learning'
            WHEN coalesce(l.accuracy, 0) < 50 THEN 'review'
            WHEN coalesce(l.engagement_score, 0) < 30 THEN 'quiz'
            ELSE 'advanced' END AS kind,
       CASE WHEN l.insight_id IS NULL THEN 'Keep learning to unlock personalized recommendations!'
            WHEN coalesce(l.accuracy, 0) < 50 THEN
                'We noticed you''re struggling with ' || coalesce(nullif(l.weak_topic, ''), 'recent topics')
                || '. Consider reviewing beginner materials.'
            WHEN coalesce(l.engagement_score, 0) < 30 THEN
                'Your engagement is low. Try a short, interactive quiz to get back on track!'
            ELSE 'Great job! You are performing well. Try advanced challenges to earn more points!' END
           AS recommendation,
       l.insight_id AS latest_id, l.accuracy, l.engagement_score, l.weak_topic
FROM accounts a LEFT JOIN latest l ON l.user_id = a.account_id
"""

SECTION_HEATMAP_SQL = f"""
SELECT department, section_id, round(focus_index * 100.0)::BIGINT AS percent, trend, reasons,
       distribution.high AS high, distribution.medium AS medium, distribution.low AS low
FROM ({_LATEST_SECTION})
"""

DEPARTMENT_SCOREBOARD_SQL = f"""
SELECT w.department, coalesce(l.focus_index, 0.0) AS focus_index
FROM (VALUES ('CSE'), ('ECE'), ('MECH'), ('CIVIL'), ('IT')) AS w(department)
LEFT JOIN ({_LATEST_DEPARTMENT}) l ON l.department = w.department
"""

MENTOR_ALERT_SUMMARY_SQL = """
SELECT mentor_id, count(*)::BIGINT AS alerts,
       count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical,
       count(*) FILTER (WHERE severity = 'WARNING')::BIGINT AS warning,
       count(DISTINCT section)::BIGINT AS sections,
       max(created_at) AS last_alert_at
FROM insight_log
WHERE type = 'MENTOR_ALERT' AND mentor_id IS NOT NULL
GROUP BY mentor_id
"""

_CONTENT = (
    "type, user_id, section_id, department, mentor_id, accuracy, focus_index, focus_score, status, trend, "
    "is_at_risk, reasons, severity, message, distribution, section, weak_topic, engagement_score, time_spent, "
    "alert, window_start, window_end"
)

DUPLICATE_INSIGHT_RECORDS_SQL = f"""
SELECT keep_id, copies, first_at, last_at FROM (
    SELECT first_value(insight_id) OVER w AS keep_id,
           count(*) OVER (PARTITION BY {_CONTENT}) AS copies,
           min(created_at) OVER (PARTITION BY {_CONTENT}) AS first_at,
           max(created_at) OVER (PARTITION BY {_CONTENT}) AS last_at,
           row_number() OVER w AS rn
    FROM insight_log
    WINDOW w AS (PARTITION BY {_CONTENT} ORDER BY created_at, insight_id)
) WHERE rn = 1 AND copies >= 2
"""

INSIGHT_LOG_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY created_at, insight_id) AS rn
    FROM insight_log
) WHERE rn = 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT arg_min(seq, kafka_offset) AS first_seq, kafka_partition, event_time,
       count(*)::BIGINT AS copies, max(kafka_offset) AS last_offset
FROM focus_messages
WHERE value IS NOT NULL
GROUP BY kafka_partition, event_time, value
HAVING count(*) >= 2
"""

LATE_FOCUS_EVENTS_SQL = """
SELECT seq, kafka_partition, kafka_offset, event_time, max_before,
       (epoch_us(max_before) - epoch_us(event_time))::BIGINT AS lateness_us
FROM (
    SELECT *, max(event_time) OVER (
        PARTITION BY kafka_partition ORDER BY kafka_offset, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM focus_messages
) WHERE max_before IS NOT NULL AND event_time < max_before
"""

SECTION_FOCUS_DAILY_SQL = """
WITH keyed AS (
    SELECT section_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, type, focus_index, trend, severity
    FROM insight_log WHERE type = 'SECTION_ANALYTICS' AND section_id IS NOT NULL
    UNION ALL
    SELECT section AS section_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, type, focus_index, trend, severity
    FROM insight_log WHERE type = 'MENTOR_ALERT' AND section IS NOT NULL
)
SELECT section_id, day,
       count(*) FILTER (WHERE type = 'SECTION_ANALYTICS')::BIGINT AS section_windows,
       avg(focus_index) FILTER (WHERE type = 'SECTION_ANALYTICS') AS mean_focus_index,
       count(*) FILTER (WHERE type = 'SECTION_ANALYTICS' AND trend = 'DECLINING')::BIGINT AS declining_windows,
       count(*) FILTER (WHERE type = 'MENTOR_ALERT')::BIGINT AS mentor_alerts,
       count(*) FILTER (WHERE type = 'MENTOR_ALERT' AND severity = 'CRITICAL')::BIGINT AS critical_alerts
FROM keyed GROUP BY section_id, day
"""

MENTOR_ALERT_LOAD_DAILY_SQL = """
SELECT mentor_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS alerts,
       count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical,
       count(*) FILTER (WHERE severity = 'WARNING')::BIGINT AS warning,
       count(DISTINCT section)::BIGINT AS sections
FROM insight_log
WHERE type = 'MENTOR_ALERT' AND mentor_id IS NOT NULL
GROUP BY 1, 2
"""

STUDENT_FOCUS_DAILY_SQL = """
SELECT user_id, (first_stored AT TIME ZONE 'UTC')::DATE AS day, count(*) AS windows, avg(focus_score) AS mean_focus_score,
       count(*) FILTER (WHERE status = 'HIGH_FOCUS') AS high_windows,
       count(*) FILTER (WHERE status = 'MEDIUM_FOCUS') AS medium_windows,
       count(*) FILTER (WHERE status = 'LOW_FOCUS') AS low_windows,
       count(*) FILTER (WHERE is_at_risk) AS at_risk_windows
FROM (
    SELECT * EXCLUDE (insight_id, created_at), min(created_at) AS first_stored
    FROM insight_log WHERE type = 'STUDENT' AND user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY 1, 2
"""
