"""When most students were at risk at the same time.

A sweep over the instants at which students become at risk or recover.  Changes at
one instant are added up first, and the running number is taken day by day, so no
task holds all instants of a section or of the whole school.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.ordering import latest_by

EVERYWHERE = "ALL"


def risk_changes(students: DataFrame) -> DataFrame:
    """(user_id, at, change): 1 where a student becomes at risk, -1 where they no longer are."""
    before = F.lag("is_at_risk", 1, False).over(Window.partitionBy("user_id").orderBy("window_start"))
    change = F.col("is_at_risk").cast("int") - before.cast("int")
    return students.select("user_id", F.col("window_end").alias("at"), change.cast("bigint").alias("change")).where("change <> 0")


def at_risk_peaks(events: DataFrame, students: DataFrame) -> DataFrame:
    """Per section, and for ``ALL`` of them, the greatest number of students at risk at one instant.

    ``events`` are decoded focus events, ``students`` the rows of ``student_insights``.  A
    student counts for the section of their last event.  ``peak_from`` is the first
    instant with that number and ``peak_until`` the next with a smaller one (null if
    none follows).  No student ever at risk gives no rows.
    """
    place = ["department", "year", "section"]
    seats = latest_by(events, ["user_id"], [F.col("event_time"), F.col("seq")], place)
    seats = seats.select("user_id", F.concat_ws("-", "department", F.col("year").cast("string"), "section").alias("section_id"))
    changes = risk_changes(students).join(seats, "user_id")
    changes = changes.withColumn("section_id", F.explode(F.array("section_id", F.lit(EVERYWHERE))))

    # The count of students is taken from one row for each of them.
    ever = changes.groupBy("section_id", "user_id").agg(F.sum("change").alias("now"))
    ever = ever.groupBy("section_id").agg(F.count("*").alias("students"), F.sum("now").alias("at_risk_now"))

    steps = changes.groupBy("section_id", "at").agg(F.sum("change").alias("change")).where("change <> 0").withColumn("day", F.to_date("at"))
    days = steps.groupBy("section_id", "day").agg(F.sum("change").alias("of_day"))
    earlier = Window.partitionBy("section_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("section_id", "day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("section_id", "day").orderBy("at"))
    numbers = steps.join(days, ["section_id", "day"]).select("section_id", "at", (F.col("before") + so_far).alias("number"))

    first = F.max(F.struct("number", (-F.unix_micros("at")).alias("since"))).alias("top")
    peaks = numbers.groupBy("section_id").agg(first).select("section_id", F.col("top.number").alias("peak"), F.timestamp_micros(-F.col("top.since")).alias("peak_from"))
    after = numbers.join(peaks, "section_id").where((F.col("at") > F.col("peak_from")) & (F.col("number") < F.col("peak")))
    until = after.groupBy("section_id").agg(F.min("at").alias("peak_until"))
    return ever.join(peaks, "section_id").join(until, "section_id", "left").select(
        "section_id", "students", "peak", "peak_from", "peak_until", "at_risk_now"
    )
