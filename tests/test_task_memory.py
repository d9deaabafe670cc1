"""Jobs on large tables: no task may have to hold a share that grows with the whole result."""

from __future__ import annotations

from pyspark.sql import functions as F
from learnpulse.session import configure
from learnpulse.sources.tables import read_table, spread_by_size
from learnpulse.streaming.microbatch import VersionedStore


def test_a_batch_of_stream_results_is_read_by_many_tasks(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    assert store.begin(0)
    store.write_out("insights", 0, spark.range(0, 4000, 1, 4))
    store.commit(0)
    assert store.begin(1)
    store.write_out("insights", 1, spark.range(4000, 4100))  # an attempt that was never committed
    rows = store.read_out("insights", "id bigint").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in rows) == list(range(4000))
    assert len({r.task for r in rows}) > 1


def test_stored_rows_are_dealt_out_by_their_number(spark, tmp_path):
    spark.range(0, 1000, 1, 2).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    dealt = spread_by_size(stored, 50, ["id"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 20
    assert spread_by_size(stored, 1000, ["id"]) is stored


def test_results_split_by_kind_are_written_without_a_sort(spark, tmp_path):
    configure(spark)
    spark.sql(f"CREATE TABLE results_by_kind (id bigint, type string) USING parquet PARTITIONED BY (type) LOCATION '{tmp_path}/t'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO results_by_kind SELECT id, string(id % 3) FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE results_by_kind")
    assert "WriteFiles" in plan and "Sort" not in plan
