"""How likely a student's next windows are to be low, before the at-risk flag can say so.

A student's own share of low windows says much after hundreds of windows and
little after two.  The forecast therefore draws it towards the share of all students,
as if everyone had ``strength`` more windows of the ordinary kind.  The strength is
fitted on past windows alone: the last fifth of them is forecast from the rest, and
the strength with the least squared error is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S

STRENGTHS = [float(2**i) for i in range(15)]
#: The strength where the past is too short to tell.
USUAL_STRENGTH = 16.0
MODEL_SCHEMA = "as_of timestamp, strength double, low_share double, windows bigint"


def share_point(scored: DataFrame, tenths: int = 8):
    """The earliest window_end by which so many tenths of all rows have ended; None without rows."""
    ends = scored.groupBy("window_end").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("window_end"))
    days = ends.groupBy("day").agg(F.sum("n").alias("of_day"))
    # One row for each day is added up in one place, the windows of a day by day.
    days = days.select("day", (F.sum("of_day").over(Window.orderBy("day")) - F.col("of_day")).alias("before"), F.sum("of_day").over(Window.partitionBy(F.lit(1))).alias("whole"))
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("day").orderBy("window_end"))
    reached = ends.join(days, "day").withColumn("so_far", so_far).where(F.col("so_far") * 10 >= F.col("whole") * tenths)
    return reached.agg(F.unix_micros(F.min("window_end"))).first()[0]


def _counts(rows: DataFrame, prefix: str = "") -> DataFrame:
    low = F.count_if(F.col("accuracy") < S.LOW_ACCURACY)
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(f"{prefix}windows"), low.alias(f"{prefix}low_windows"))


def _risk(windows, low_windows, low_share, strength):
    return (low_windows + strength * low_share) / (windows + strength)


def fit(scored: DataFrame, as_of: int) -> DataFrame:
    """The model (one row of MODEL_SCHEMA) from windows that ended by ``as_of`` (in microseconds)."""
    instant = F.timestamp_micros(F.lit(as_of))
    past = scored.where(F.col("window_end") <= instant)
    cut = share_point(past)
    strength = USUAL_STRENGTH
    if cut is not None:
        at = F.timestamp_micros(F.lit(cut))
        known, later = _counts(past.where(F.col("window_end") <= at)), _counts(past.where(F.col("window_start") >= at), "next_")
        both = known.join(later, "user_id")
        share = known.agg((F.sum("low_windows") / F.sum("windows")).alias("share")).first()[0]
        risks = [_risk(F.col("windows"), F.col("low_windows"), F.lit(share), k) for k in STRENGTHS]
        # The sum of (risk - y) ** 2 over a student's later windows, y being 1 where they are low.
        errors = both.agg(*[F.sum(F.col("next_windows") * r * r - 2 * r * F.col("next_low_windows") + F.col("next_low_windows")) for r in risks]).first()
        if errors[0] is not None:
            strength = STRENGTHS[min(range(len(STRENGTHS)), key=errors.__getitem__)]
    whole = _counts(past).agg(F.sum("windows").alias("windows"), F.sum("low_windows").alias("low"))
    return whole.select(
        instant.alias("as_of"), F.lit(strength).alias("strength"), F.coalesce(F.try_divide("low", "windows"), F.lit(0.0)).alias("low_share"),
        F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
    )


def forecast(scored: DataFrame, model: DataFrame) -> DataFrame:
    """(user_id, windows, low_windows, risk) of every student with windows by the model's ``as_of``."""
    row = model.select(F.unix_micros("as_of").alias("as_of"), "strength", "low_share").first()
    counts = _counts(scored.where(F.col("window_end") <= F.timestamp_micros(F.lit(row["as_of"]))))
    risk = _risk(F.col("windows"), F.col("low_windows"), F.lit(row["low_share"]), F.lit(row["strength"]))
    return counts.withColumn("risk", risk)
