"""Queries over the stored insight history: live state, KPIs and rankings.

Every query reads the log as a DataFrame and answers for all keys at once
(optionally filtered to one), so it runs as one distributed job instead of
one lookup per request.  "Newest record" always means greatest
``created_at`` with a stated tie-break, never the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.functions.ordering import (
    descending_text_key,
    latest_by,
    rank_globally,
    rank_within_groups,
    top_k_per_group,
)
from learnpulse.sources.tables import INSIGHT_LOG_COLUMNS

def newest() -> list[Column]:
    """Ordering of "newest record": greatest created_at, ties to the greatest insight_id."""
    return [F.col("created_at"), F.col("insight_id")]

# ---------------------------------------------------------------- latest state

STUDENT_STATE = ["insight_id", "created_at", "accuracy", "focus_score", "status", "trend", "is_at_risk"]


def latest_student_state(log: DataFrame) -> DataFrame:
    """Newest STUDENT record per user_id (ties to the greatest insight_id)."""
    students = log.filter((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull())
    return latest_by(students, ["user_id"], newest(), STUDENT_STATE)


def latest_section_state(log: DataFrame) -> DataFrame:
    """Newest SECTION_ANALYTICS record per section_id, distribution flattened."""
    sections = log.filter((F.col("type") == S.SECTION) & F.col("section_id").isNotNull())
    latest = latest_by(
        sections,
        ["section_id"],
        newest(),
        ["insight_id", "created_at", "department", "mentor_id", "focus_index", "trend", "reasons", "distribution"],
    )
    return latest.select(
        "section_id",
        "insight_id",
        "created_at",
        "department",
        "mentor_id",
        "focus_index",
        "trend",
        "reasons",
        F.col("distribution.high").alias("high"),
        F.col("distribution.medium").alias("medium"),
        F.col("distribution.low").alias("low"),
    )


def latest_department_state(log: DataFrame) -> DataFrame:
    """Newest DEPARTMENT_ANALYTICS record per department (exact text)."""
    departments = log.filter((F.col("type") == S.DEPARTMENT) & F.col("department").isNotNull())
    return latest_by(departments, ["department"], newest(), ["insight_id", "created_at", "focus_index"])


def latest_user_insight(log: DataFrame) -> DataFrame:
    """Newest record of any type per user_id.

    Ties on created_at go to the smallest type (null type last), then to the
    greatest insight_id.
    """
    users = log.filter(F.col("user_id").isNotNull())
    order = [F.col("created_at"), descending_text_key(F.col("type")), F.col("insight_id")]
    return latest_by(
        users,
        ["user_id"],
        order,
        ["insight_id", "type", "created_at", "accuracy", "focus_score", "engagement_score", "weak_topic"],
    )


ENTITY_OF_LEVEL = {S.STUDENT: "user_id", S.SECTION: "section_id", S.DEPARTMENT: "department"}


def entity_column() -> Column:
    """The state key of a record: user, section or department by its type."""
    expr = None
    for level, col in ENTITY_OF_LEVEL.items():
        expr = (F.when if expr is None else expr.when)(F.col("type") == level, F.col(col))
    return expr


def current_state(log: DataFrame) -> DataFrame:
    """(level, entity) -> newest insight_id and created_at, for the three live levels."""
    keyed = log.filter(F.col("type").isin(list(ENTITY_OF_LEVEL))).select(
        F.col("type").alias("level"), entity_column().alias("entity"), "insight_id", "created_at"
    )
    keyed = keyed.filter(F.col("entity").isNotNull())
    return latest_by(keyed, ["level", "entity"], newest(), ["insight_id", "created_at"])


def merge_current_state(state: DataFrame | None, batch_log: DataFrame) -> DataFrame:
    """Merge one batch of log rows into a current-state table.

    Newer records replace older ones by (created_at, insight_id), so the
    result does not depend on batch order or split.
    """
    incoming = current_state(batch_log)
    if state is None:
        return incoming
    return latest_by(state.unionByName(incoming), ["level", "entity"], newest(), ["insight_id", "created_at"])


# ---------------------------------------------------------------- routing


TYPED_COLUMNS = {
    S.STUDENT: ["user_id", "accuracy", "focus_score", "status", "trend", "is_at_risk"],
    S.SECTION: ["section_id", "department", "mentor_id", "focus_index", "distribution", "trend", "reasons"],
    S.DEPARTMENT: ["department", "focus_index"],
    S.MENTOR_ALERT: ["mentor_id", "severity", "message", "section"],
}
ENTITY_OF_TYPE = {S.STUDENT: "user_id", S.SECTION: "section_id", S.DEPARTMENT: "department", S.MENTOR_ALERT: "mentor_id"}
COMMON = ["insight_id", "type", "window_start", "window_end", "created_at"]


def split_insights(log: DataFrame) -> dict[str, DataFrame]:
    """Four typed outputs, each with its type's own columns; other types are dropped."""
    return {
        kind: log.filter(F.col("type") == kind).select(*COMMON, *cols) for kind, cols in TYPED_COLUMNS.items()
    }


def split_index(log: DataFrame) -> DataFrame:
    """One row per routed record: insight_id, type, entity, created_at."""
    routed = log.filter(F.col("type").isin(list(TYPED_COLUMNS)))
    entity = None
    for kind, col in ENTITY_OF_TYPE.items():
        entity = (F.when if entity is None else entity.when)(F.col("type") == kind, F.col(col))
    return routed.select("insight_id", "type", entity.alias("entity"), "created_at")


# ---------------------------------------------------------------- KPIs


def default_as_of(log: DataFrame) -> int | None:
    """Greatest created_at of the log in epoch microseconds (one scalar), None when empty."""
    return log.agg(F.unix_micros(F.max("created_at"))).first()[0]


def as_of_literal(as_of) -> Column:
    """A timestamp literal from epoch microseconds, a datetime or ISO text."""
    if isinstance(as_of, int):
        return F.timestamp_micros(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def _until(log: DataFrame, as_of) -> DataFrame:
    return log.filter(F.col("created_at") <= as_of_literal(as_of))


def active_students(log: DataFrame, as_of=None) -> DataFrame:
    """Distinct non-null user_id of STUDENT records at or before as_of."""
    as_of = as_of if as_of is not None else default_as_of(log)
    students = log.filter((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull())
    if as_of is None:
        students = students.limit(0)
    else:
        students = _until(students, as_of)
    return students.agg(F.count_distinct("user_id").cast("bigint").alias("active_students"))


def approx_active_students(log: DataFrame, as_of=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active_students (relative std. error ``rsd``)."""
    as_of = as_of if as_of is not None else default_as_of(log)
    students = log.filter((F.col("type") == S.STUDENT) & F.col("user_id").isNotNull())
    students = students.limit(0) if as_of is None else _until(students, as_of)
    return students.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_students_estimate"))


def at_risk_count(log: DataFrame, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    """At-risk records with as_of - lookback <= created_at <= as_of (records, not students)."""
    as_of = as_of if as_of is not None else default_as_of(log)
    if as_of is None:
        return log.limit(0).agg(F.count(F.lit(1)).cast("bigint").alias("at_risk_count"))
    start = as_of_literal(as_of) - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
    recent = log.filter((F.col("created_at") >= start) & (F.col("created_at") <= as_of_literal(as_of)))
    return recent.agg(F.count_if(F.col("is_at_risk")).cast("bigint").alias("at_risk_count"))


def global_focus_index(log: DataFrame, as_of=None) -> DataFrame:
    """Mean of every stored department focus_index up to as_of; 0.0 when none."""
    as_of = as_of if as_of is not None else default_as_of(log)
    depts = log.filter((F.col("type") == S.DEPARTMENT) & F.col("focus_index").isNotNull())
    depts = depts.limit(0) if as_of is None else _until(depts, as_of)
    return depts.agg(F.coalesce(F.avg("focus_index"), F.lit(0.0)).alias("global_focus_index"))


def global_kpis(log: DataFrame, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    """Headline figures in one row, from one scan of the log.

    The scan computes all four with conditional aggregates; the at-risk
    window and the as_of bound are literals, so they reach the Parquet
    reader as pushed filters.
    """
    as_of = as_of if as_of is not None else default_as_of(log)
    if as_of is None:
        return log.sparkSession.createDataFrame(
            [(0, 0.0, 0, 0)],
            "total_active bigint, global_focus_index double, global_focus_percent bigint, at_risk_count bigint",
        )
    start = as_of_literal(as_of) - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
    scoped = _until(log, as_of)
    student = (F.col("type") == S.STUDENT) & F.col("user_id").isNotNull()
    dept = (F.col("type") == S.DEPARTMENT) & F.col("focus_index").isNotNull()
    agg = scoped.agg(
        F.count_distinct(F.when(student, F.col("user_id"))).cast("bigint").alias("total_active"),
        F.coalesce(F.avg(F.when(dept, F.col("focus_index"))), F.lit(0.0)).alias("global_focus_index"),
        F.count_if(F.col("is_at_risk") & (F.col("created_at") >= start)).cast("bigint").alias("at_risk_count"),
    )
    return agg.select(
        "total_active",
        "global_focus_index",
        S.half_up_whole(F.col("global_focus_index")).alias("global_focus_percent"),
        "at_risk_count",
    )


def top_department(log: DataFrame) -> DataFrame:
    """Department with the greatest latest focus_index (ties to smallest name), or 'N/A'."""
    latest = latest_department_state(log).filter(F.col("focus_index").isNotNull())
    best = latest.agg(
        F.max_by("department", F.struct(F.col("focus_index"), descending_text_key(F.col("department")))).alias("d")
    )
    return best.select(F.coalesce(F.col("d"), F.lit("N/A")).alias("top_department"))


def dashboard_summary(log: DataFrame, as_of=None, lookback_seconds: int = 60) -> DataFrame:
    """Headline figures plus the best department, one row."""
    kpis = global_kpis(log, as_of, lookback_seconds).select("total_active", "global_focus_percent", "at_risk_count")
    best = top_department(log)
    # Two one-row frames side by side: union them and keep each column's one value.
    both = kpis.unionByName(best, allowMissingColumns=True)
    return both.agg(
        F.max("total_active").alias("total_active"),
        F.max("global_focus_percent").alias("global_focus_percent"),
        F.max("at_risk_count").alias("at_risk_count"),
        F.max("top_department").alias("top_department"),
    )


def daily_engagement_kpis(log: DataFrame) -> DataFrame:
    """Per UTC day of created_at: students seen, at-risk records, mean department index, mentor alerts."""
    student = (F.col("type") == S.STUDENT) & F.col("user_id").isNotNull()
    dept = F.col("type") == S.DEPARTMENT
    return (
        log.withColumn("day", F.to_date("created_at"))
        .groupBy("day")
        .agg(
            F.count_distinct(F.when(student, F.col("user_id"))).cast("bigint").alias("active_students"),
            F.count_if(F.col("is_at_risk")).cast("bigint").alias("at_risk_records"),
            F.avg(F.when(dept, F.col("focus_index"))).alias("mean_department_index"),
            F.count_if(F.col("type") == S.MENTOR_ALERT).cast("bigint").alias("mentor_alerts"),
        )
    )


def mentor_alert_summary(log: DataFrame) -> DataFrame:
    """Per mentor: alerts, critical, warning, distinct sections, latest created_at."""
    alerts = log.filter((F.col("type") == S.MENTOR_ALERT) & F.col("mentor_id").isNotNull())
    return alerts.groupBy("mentor_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == S.CRITICAL).cast("bigint").alias("critical"),
        F.count_if(F.col("severity") == S.WARNING).cast("bigint").alias("warning"),
        F.count_distinct("section").cast("bigint").alias("sections"),
        F.max("created_at").alias("last_alert_at"),
    )


# ---------------------------------------------------------------- rankings


def recent_section_insights(log: DataFrame, k: int = 10, department: str | None = None) -> DataFrame:
    """Each department's k newest section records (ties: section_id, insight_id ascending)."""
    sections = log.filter((F.col("type") == S.SECTION) & F.col("department").isNotNull())
    if department is not None:
        sections = sections.filter(F.col("department") == department)
    order = [F.col("created_at").desc(), F.col("section_id").asc_nulls_last(), F.col("insight_id").asc()]
    top = top_k_per_group(sections, ["department"], order, k)
    return top.select("department", "rank", "insight_id", "section_id", "created_at", "focus_index", "trend")


def mentor_alert_inbox(log: DataFrame, k: int = 20, mentor_id: str | None = None) -> DataFrame:
    """Each mentor's k newest alerts (ties: section, insight_id ascending)."""
    alerts = log.filter((F.col("type") == S.MENTOR_ALERT) & F.col("mentor_id").isNotNull())
    if mentor_id is not None:
        alerts = alerts.filter(F.col("mentor_id") == mentor_id)
    order = [F.col("created_at").desc(), F.col("section").asc_nulls_last(), F.col("insight_id").asc()]
    top = top_k_per_group(alerts, ["mentor_id"], order, k)
    return top.select("mentor_id", "rank", "insight_id", "created_at", "severity", "message", "section")


def recent_alerts(log: DataFrame, k: int = 10) -> DataFrame:
    """The k newest mentor alerts overall, ranked."""
    alerts = log.filter(F.col("type") == S.MENTOR_ALERT)
    order = [F.col("created_at").desc(), F.col("section").asc_nulls_last(), F.col("insight_id").asc()]
    top = alerts.orderBy(*order).limit(k)
    return top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k).select(
        "rank", "insight_id", "created_at", "mentor_id", "severity", "message", "section"
    )


def student_leaderboard(log: DataFrame, k: int = 5) -> DataFrame:
    """Top k students by latest focus_score; department is the id text before the first '_'."""
    latest = latest_student_state(log).filter(F.col("focus_score").isNotNull())
    order = [F.col("focus_score").desc(), F.col("user_id").asc()]
    top = latest.orderBy(*order).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k)
    return ranked.select(
        "rank", "user_id", F.substring_index("user_id", "_", 1).alias("department"), "focus_score"
    )


ROSTER_COLUMNS = ["rank", "user_id", "focus_score", "status", "accuracy", "is_at_risk", "trend"]
def roster_order() -> list[Column]:
    """Best score first, null scores last, ties by user_id."""
    return [F.col("focus_score").desc_nulls_last(), F.col("user_id").asc()]


def _section_prefix(section_id: str) -> str:
    return section_id.replace("-", "_")


def section_roster(log: DataFrame, section_id: str) -> DataFrame:
    """Latest state of students whose id starts with the section id ('-' read as '_')."""
    students = latest_student_state(log).filter(F.col("user_id").startswith(_section_prefix(section_id)))
    return rank_globally(students, roster_order()).select(*ROSTER_COLUMNS)


def live_section_roster(log: DataFrame, section_id: str) -> DataFrame:
    """As section_roster, matching the section id anywhere in the user id."""
    students = latest_student_state(log).filter(F.col("user_id").contains(_section_prefix(section_id)))
    return rank_globally(students, roster_order()).select(*ROSTER_COLUMNS)


def section_of_student(user_id: str):
    """The section that a student's id names: all before its last '_', with '-' for every '_'."""
    return F.translate(F.regexp_extract(user_id, r"(?s)^(.*)_[^_]*$", 1), "_", "-")


def all_section_rosters(log: DataFrame) -> DataFrame:
    """Every section's roster at once; a student's section is its id minus the last '_' token."""
    students = latest_student_state(log).filter(F.col("user_id").contains("_"))
    keyed = students.withColumn("section_id", section_of_student("user_id"))
    ranked = rank_within_groups(keyed, ["section_id"], roster_order())
    return ranked.select("section_id", *ROSTER_COLUMNS)


def section_heatmap(log: DataFrame, department: str | None = None) -> DataFrame:
    """Latest section records as whole percents with trend, reasons and distribution."""
    latest = latest_section_state(log)
    if department is not None:
        latest = latest.filter(F.col("department") == department)
    return latest.select(
        "department",
        "section_id",
        S.half_up_whole(F.col("focus_index") * F.lit(100.0)).alias("percent"),
        "trend",
        "reasons",
        "high",
        "medium",
        "low",
    )


def department_scoreboard(log: DataFrame, departments: list[str] | None = None) -> DataFrame:
    """Latest focus_index of each listed department, 0.0 when never seen or null.

    The list is a parameter of bounded size, so it is broadcast to the
    latest-state aggregate.
    """
    names = list(departments if departments is not None else S.DEFAULT_DEPARTMENTS)
    spark = log.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "department string")
    latest = latest_department_state(log)
    return (
        latest.join(F.broadcast(wanted), "department", "right")
        .select("department", F.coalesce(F.col("focus_index"), F.lit(0.0)).alias("focus_index"))
    )


# ---------------------------------------------------------------- duplicates

CONTENT_COLUMNS = [c for c in INSIGHT_LOG_COLUMNS if c not in ("insight_id", "created_at")]


def duplicate_insight_records(log: DataFrame) -> DataFrame:
    """Groups of records equal in every column but insight_id and created_at.

    A single aggregate over the content columns: partial aggregation keeps a
    huge group of copies from landing whole in one task.
    """
    groups = log.groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("insight_id", F.struct("created_at", "insight_id")).alias("keep_id"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return groups.filter(F.col("copies") >= 2).select("keep_id", "copies", "first_at", "last_at")


def dedup_insight_log(log: DataFrame) -> DataFrame:
    """The log with one row per group of copies: the earliest (created_at, insight_id)."""
    kept = log.groupBy(*CONTENT_COLUMNS).agg(
        F.min_by(F.struct("created_at", "insight_id"), F.struct("created_at", "insight_id")).alias("_keep")
    )
    return kept.select(
        *[
            F.col("_keep.insight_id").alias(c)
            if c == "insight_id"
            else F.col("_keep.created_at").alias(c)
            if c == "created_at"
            else F.col(c)
            for c in INSIGHT_LOG_COLUMNS
        ]
    )


# ---------------------------------------------------------------- recommendations

KEEP_LEARNING = "Keep learning to unlock personalized recommendations!"
REVIEW = "We noticed you're struggling with %s. Consider reviewing beginner materials."
QUIZ = "Your engagement is low. Try a short, interactive quiz to get back on track!"
ADVANCED = "Great job! You are performing well. Try advanced challenges to earn more points!"
REVIEW_FALLBACK_TOPIC = "recent topics"
LOW_ENGAGEMENT_SCORE = 30


def recommendations(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """A study recommendation per account from its newest learning summary."""
    summaries = log.filter((F.col("type") == S.ANALYTICS) & F.col("user_id").isNotNull())
    latest = latest_by(
        summaries, ["user_id"], newest(), ["insight_id", "accuracy", "engagement_score", "weak_topic"]
    ).withColumnRenamed("user_id", "account_id")
    joined = accounts.select("account_id").join(latest, "account_id", "left")
    accuracy = F.coalesce(F.col("accuracy"), F.lit(0.0))
    engagement = F.coalesce(F.col("engagement_score"), F.lit(0))
    topic = F.coalesce(F.nullif(F.col("weak_topic"), F.lit("")), F.lit(REVIEW_FALLBACK_TOPIC))
    has_latest = F.col("insight_id").isNotNull()
    kind = (
        F.when(~has_latest, F.lit("keep_learning"))
        .when(accuracy < F.lit(S.WEAK_ACCURACY), F.lit("review"))
        .when(engagement < F.lit(LOW_ENGAGEMENT_SCORE), F.lit("quiz"))
        .otherwise(F.lit("advanced"))
    )
    text = (
        F.when(~has_latest, F.lit(KEEP_LEARNING))
        .when(accuracy < F.lit(S.WEAK_ACCURACY), F.format_string(REVIEW, topic))
        .when(engagement < F.lit(LOW_ENGAGEMENT_SCORE), F.lit(QUIZ))
        .otherwise(F.lit(ADVANCED))
    )
    return joined.select(
        "account_id",
        kind.alias("kind"),
        text.alias("recommendation"),
        F.col("insight_id").alias("latest_id"),
        "accuracy",
        "engagement_score",
        "weak_topic",
    )
