"""New ids stay dense and in order whatever the gaps between request numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators.ids import assign_ids


def test_one_far_number_leaves_ids_dense(spark):
    rows = spark.range(0, 4000).select(F.col("id").alias("request_seq")).union(spark.sql("SELECT 9000000000000000"))
    got = assign_ids(rows.repartition(7), "request_seq", "new_id", F.lit(100).cast("bigint"))
    pairs = [(r.request_seq, r.new_id) for r in got.orderBy("request_seq").collect()]
    assert [i for _, i in pairs] == list(range(101, 101 + 4001))


def test_no_rows_get_no_ids(spark):
    assert assign_ids(spark.createDataFrame([], "request_seq long"), "request_seq", "new_id", F.lit(1)).count() == 0
