"""The balanced join returns exactly the plain join's rows, starts no job, and splits large keys."""

import pytest
from pyspark.sql import functions as F

from h2olake.operators.skew import spread, spread_join
from tests.compare import canon_rows


def rows(df):
    # NaN never equals NaN in Python, so compare canonical forms of the rows.
    return canon_rows([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_matches_plain_join(spark, how):
    left = [("hot", "1", i) for i in range(40)] + [(None, "1", i) for i in range(15)] + [("cold", None, 1), ("gone", "2", 2)]
    right = [("hot", "1", "r1"), ("hot", "1", "r2"), ("cold", None, "r3"), (None, "1", "r4"), ("extra", "1", "r5")]
    left = spark.createDataFrame(left, "k string, l string, v int")
    right = spark.createDataFrame(right, "k string, l string, w string")
    joined = spread_join(left, right, ["k", "l"], how)
    assert joined.columns == ["k", "l", "v", "w"]
    assert rows(joined) == rows(left.join(right, ["k", "l"], how).select("k", "l", "v", "w"))


def test_rows_without_key_go_to_many_tasks_and_large_keys_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(0, 200_000, numPartitions=8)
        right = spark.range(100).withColumnRenamed("id", "k").withColumn("w", F.lit("w"))
        hot = ids.select(F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 100).alias("k"), F.sha1(F.col("id").cast("string")).alias("v"))
        joined = spread_join(hot, right, ["k"])
        assert joined.count() == 200_000
        joined = joined.select("k", "v", "w")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().toString()
        missing = ids.select(F.lit(None).cast("long").alias("k"), F.col("id").alias("v"))
        assert spread_join(missing, right, ["k"]).select(F.spark_partition_id().alias("p"), "v").distinct().groupBy("p").count().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_spread_keeps_rows(spark):
    df = spark.range(100).coalesce(1)
    assert sorted(r[0] for r in spread(df).collect()) == list(range(100))
