"""Compare the stored insight history with what the raw topics say it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S
from learnpulse.operators.history import CONTENT_COLUMNS

MATCHING, MISSING, UNEXPECTED = "matching", "missing", "unexpected"


def _content(log: DataFrame, stored: bool) -> DataFrame:
    """What makes a record: all but its id and store time, and the place of an alert, which senders leave out."""
    elsewhere = ~F.col("type").eqNullSafe(S.MENTOR_ALERT)
    place = {c: F.when(elsewhere, F.col(c)) for c in ("department", "section_id")}
    return log.withColumns(place).select(*CONTENT_COLUMNS, F.lit(int(stored)).cast("bigint").alias("stored"))


def compare_logs(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct record of either log with its ``day``, a ``finding`` and how many ``stored_rows`` it has.

    Records on both sides are ``matching`` and keep only their type and day, so
    the written comparison is little larger than the differences.
    """
    records = _content(expected, False).unionByName(_content(stored, True)).groupBy(*CONTENT_COLUMNS)
    records = records.agg(F.sum("stored").alias("stored_rows"), (F.min("stored") == 0).alias("expected"))
    finding = F.when(~F.col("expected"), UNEXPECTED).when(F.col("stored_rows") == 0, MISSING).otherwise(MATCHING)
    records = records.withColumns({"finding": finding, "day": F.to_date("window_end")})
    detail = [F.when(F.col("finding") != MATCHING, F.col(c)).alias(c) for c in CONTENT_COLUMNS if c != "type"]
    return records.select("type", "day", *detail, "stored_rows", "finding")


def audit_counts(compared: DataFrame) -> DataFrame:
    """Per type and UTC day of the window's end: records expected, stored, on both sides or one, and extra copies."""
    number = lambda *findings: F.count_if(F.col("finding").isin(*findings))
    return compared.groupBy("type", "day").agg(
        number(MATCHING, MISSING).alias("expected"),
        number(MATCHING, UNEXPECTED).alias("stored"),
        number(MATCHING).alias("matching"),
        number(MISSING).alias("missing"),
        number(UNEXPECTED).alias("unexpected"),
        (F.sum("stored_rows") - number(MATCHING, UNEXPECTED)).alias("copies"),
    )
