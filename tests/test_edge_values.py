"""Edge values that must not change a result's meaning or stop a job."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from learnpulse.functions import jsonfields as J
from learnpulse.functions.ordering import rank_within_groups
from learnpulse.operators import decode as D
from learnpulse.operators import focus as FO
from learnpulse.operators import study as ST
from learnpulse.streaming import jobs as SJ
from tests.compare import spark_rows
from tests.test_streams import split_table


@pytest.mark.parametrize(
    "text, valid",
    [('{"a":1}', True), ('{"a":1}]', False), ('{"a":1}] junk', False), ('{"a":1},{"b":2}', False), ("", False), (" ", False), ("[1]", True), ("{", False), ('{"a":1},"end-of-message"]', False)],
)
def test_only_one_whole_json_value_parses(spark, text, valid):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(J.parse_json(F.col("value")).isNotNull()).first()[0] is valid


def test_number_texts(spark):
    texts = {"3": 3, "2.9999999999": 2, "-2.9": -2, ".5": 0, "1e3": 1000, "57d": None, "x": None, " 7 ": 7, "99999999999999999999": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", J.parse_number_text(F.col("t")).alias("n")).collect()} == texts


def _focus(spark, bodies):
    rows = [(i, 0, i, "2026-03-02 08:00:01", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq long, kafka_partition int, kafka_offset long, event_time string, value string")
    return D.decode_focus_events(df.withColumn("event_time", F.to_timestamp("event_time")))


def test_a_fraction_is_not_a_true_flag(spark):
    got = _focus(spark, ['{"user_id":"a","correct":1.0}', '{"user_id":"b","correct":1}', '{"user_id":"c","correct":true}'])
    assert {r.user_id: r.correct for r in got.collect()} == {"a": False, "b": True, "c": True}


def test_extreme_times_score_and_do_not_fail(spark):
    huge, low = 9_000_000_000_000_000_000, -99_999_999_999_999
    events = _focus(spark, [f'{{"user_id":"a","time_spent":{huge}}}'] * 2 + [f'{{"user_id":"b","time_spent":{low}}}'])
    rows = {r.user_id: r.focus_score for r in FO.student_insights(events).collect()}
    assert rows["b"] == 20 and 20 <= rows["a"] <= 100


def test_time_of_day_alone_is_no_timestamp(spark):
    row = (1, 0, 1, "2026-03-02 08:00:01", '{"user_id":"a","timestamp":"10:11"}')
    df = spark.createDataFrame([row], "seq long, kafka_partition int, kafka_offset long, event_time string, value string")
    got = D.decode_activity_events(df.withColumn("event_time", F.to_timestamp("event_time"))).first()
    assert str(got.event_time) == "2026-03-02 08:00:01"


def test_ranks_are_exact_with_a_poor_range_sample(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        df = spark.range(5000).select("id", (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("v"))
        ranked = rank_within_groups(df, ["g"], [F.col("v").asc()])
        bad = ranked.groupBy("g").agg(F.max("rank").alias("m"), F.countDistinct("rank").alias("d"), F.count("*").alias("n"))
        assert bad.where("m <> n or d <> n").count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


@pytest.mark.parametrize("table, job", [("focus_messages", SJ.focus_insights_stream), ("activity_messages", SJ.learning_insights_stream)])
def test_repeated_runs_equal_one_run(spark, data_root, table, job):
    tmp = tempfile.mkdtemp(prefix="repeated-runs-")
    full = split_table(os.path.join(data_root, "sf0.001"), table, 3, os.path.join(tmp, "full"))
    whole = spark_rows(job(spark, full, max_files_per_trigger=1, root=os.path.join(tmp, "whole")))
    growing = os.path.join(tmp, "growing", f"{table}.parquet")
    os.makedirs(growing)
    for i, name in enumerate(sorted(os.listdir(os.path.join(full, f"{table}.parquet")))):
        shutil.copy2(os.path.join(full, f"{table}.parquet", name), growing)
        got = job(spark, os.path.dirname(growing), max_files_per_trigger=1, root=os.path.join(tmp, "job"))
    assert spark_rows(got) == whole


def test_silent_accounts_after_the_year_9999(spark):
    accounts = spark.createDataFrame([("a", "A", 1)], "account_id string, username string, points int")
    events = spark.createDataFrame([("a", 253402300800)], "user_id string, at long").select("user_id", F.timestamp_seconds("at").alias("event_time"))
    assert ST.silent_accounts(accounts, events).count() == 0
    assert ST.silent_accounts(accounts, events.limit(0)).count() == 1


def test_totals_near_the_limit_do_not_depend_on_order(spark):
    values = [2**63 - 1, 10, -(2**62), -(2**62)]
    for order in (values, values[::-1]):
        rows = spark.createDataFrame([(v,) for v in order], "v long").coalesce(1)
        assert rows.agg(FO.S.total(F.col("v"))).first()[0] == 9
