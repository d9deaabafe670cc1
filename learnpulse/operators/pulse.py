"""How sections are doing over any range of days, from small daily summaries.

A summary holds a section's number of scored windows on a day and two sketches: one
of its students, one of its focus scores.  Sketches can be merged, so a week, a month
or a term is answered from the summaries of its days, and the history is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.operators.history import section_of_student
from learnpulse.operators.study import scored_windows

PULSE_DAYS = 7
#: Standard error of a number of students: 0.8%.
STUDENT_SKETCH_BITS = 14
#: A quartile's rank is off by less than 0.7% of the scores, in 99 of 100 cases.
SCORE_SKETCH_SIZE = 400
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(log: DataFrame) -> DataFrame:
    """(section_id, day, windows, students, scores) of every section and UTC day with a scored window.

    A window counts on the day it was first stored.  Students whose id names no section are left out.
    """
    windows = scored_windows(log).where(F.contains("user_id", F.lit("_")))
    return windows.groupBy(section_of_student("user_id").alias("section_id"), F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("windows"),
        F.hll_sketch_agg("user_id", STUDENT_SKETCH_BITS).alias("students"),
        F.kll_sketch_agg_bigint(F.col("focus_score").cast("bigint"), SCORE_SKETCH_SIZE).alias("scores"),
    )


def _merged(summaries: DataFrame) -> DataFrame:
    merged = summaries.groupBy("section_id", "day").agg(
        F.sum("windows").alias("windows"),
        F.hll_sketch_estimate(F.hll_union_agg("students")).cast("double").alias("students"),
        F.kll_merge_agg_bigint("scores").alias("scores"),
    )
    quartile = lambda share: F.when(
        F.kll_sketch_get_n_bigint("scores") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(share)).cast("int")
    )
    return merged.select("section_id", "day", "windows", "students", *[quartile(q).alias(name) for name, q in QUARTILES.items()])


def section_pulse(summaries: DataFrame, days: int = PULSE_DAYS) -> DataFrame:
    """Per section and day with a scored window: windows, students and score quartiles of the ``days`` up to that day.

    Quartiles are null where no window of the range has a score.
    """
    covers = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = summaries.select("section_id", covers.alias("day"), "windows", "students", "scores")
    return _merged(spread.join(summaries.select("section_id", "day"), ["section_id", "day"], "left_semi"))


def pulse_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The same figures over one range of days, one row per section; ``day`` is the last day of the range."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return _merged(chosen.withColumn("day", F.lit(last_day).cast("date")))
