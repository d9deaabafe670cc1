"""learnpulse: learner-engagement analytics on Spark.

Raw classroom focus events and learning-activity events are decoded, scored
per event-time window (students, sections, departments), enriched with
trends, at-risk streaks and mentor alerts, stored as an insight history and
queried for dashboard figures, rosters, rankings and recommendations.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down as usual.  Jobs that
write tables or run as Structured Streaming queries live in ``plans`` and
``streaming``.
"""

from learnpulse.session import configure, work_dir

__all__ = ["configure", "work_dir"]
