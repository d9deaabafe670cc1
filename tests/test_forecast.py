"""The risk forecast against plain forecasts on held-out windows, and the instants it takes them from."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnpulse.operators import forecast as FC
from learnpulse.operators import focus as FO
from learnpulse.plans import queries as Q


def windows_of(spark, folder):
    scored = FO.student_insights(Q._focus_events(spark, folder)).select("user_id", "accuracy", F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"))
    return scored.toPandas()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_is_as_good_as_plain_ones(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = windows_of(spark, folder)
    found = Q.student_risk_forecast(spark, folder).toPandas().set_index("user_id")
    ends = rows["end"].sort_values().to_numpy()
    as_of = ends[-(-len(ends) * 8 // 10) - 1]
    past, future = rows[rows["end"] <= as_of], rows[rows["start"] >= as_of]
    low = (past["accuracy"] < 0.4).groupby(past["user_id"]).agg(["size", "sum"])
    assert found[["windows", "low_windows"]].sort_index().to_numpy().tolist() == low.sort_index().to_numpy().tolist()
    assert found["risk"].between(0, 1).all()
    future = future[future["user_id"].isin(low.index)]
    y = (future["accuracy"] < 0.4).astype(float)
    error = lambda risk: ((risk - y) ** 2).mean()
    own, overall = future["user_id"].map(low["sum"] / low["size"]), low["sum"].sum() / low["size"].sum()
    assert len(future) > 200
    assert error(future["user_id"].map(found["risk"])) <= min(error(own), error(overall)) + 0.003


def test_later_windows_change_nothing(spark):
    """Made-up students: half of them always low, and after the cut everything turns round."""
    rows = [(f"s{i}", 10 * t, 10 * t + 10, float((i % 2 == 0) != (t >= 50))) for i in range(20) for t in range(60)]
    frame = pd.DataFrame(rows, columns=["user_id", "start", "end", "accuracy"])
    scored = spark.createDataFrame(frame).select("user_id", "accuracy", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds("end").alias("window_end"))
    as_of = 500 * 1_000_000
    assert FC.share_point(scored) == 480 * 1_000_000
    results = [FC.forecast(rows, FC.fit(rows, as_of)).orderBy("user_id").collect() for rows in (scored, scored.where("window_end <= timestamp_seconds(500)"))]
    assert results[0] == results[1] and {row["windows"] for row in results[0]} == {50}
    assert all((row["risk"] > 0.9) == (int(row["user_id"][1:]) % 2 == 1) for row in results[0])


def test_no_windows(spark):
    scored = spark.createDataFrame([], "user_id string, window_start timestamp, window_end timestamp, accuracy double")
    assert FC.share_point(scored) is None
    assert FC.forecast(scored, FC.fit(scored, 0)).count() == 0
