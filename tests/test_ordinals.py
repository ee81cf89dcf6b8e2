from __future__ import annotations

from pyspark.sql import functions as F

from atelier.functions.ordinals import id_bucket, sequential_ids


def test_range_buckets_number_a_single_hot_time_consecutively(spark):
    # 20,000 rows share one timestamp (as one import does); 1,000 more follow.
    hot = spark.range(0, 20_000).select(F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("ts"),
                                        (F.col("id") * 7 % 20_000).alias("key"))
    tail = spark.range(0, 1_000).select(
        (F.lit("2025-01-02 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0),
                                                                                 F.col("id").cast("int")))
        .alias("ts"), (F.col("id") + 50_000).alias("key"))
    rows = hot.unionByName(tail)
    numbered = sequential_ids(rows, ["ts", "key"], id_col="n", start=10, buckets=16)
    got = [(r.ts, r.key, r.n) for r in numbered.orderBy("n").collect()]
    assert [n for _, _, n in got] == list(range(10, 10 + 21_000))
    assert [(t, k) for t, k, _ in got] == sorted((t, k) for t, k, _ in got)
    sizes = (rows.repartitionByRange(16, "ts", "key").groupBy(F.spark_partition_id()).count()
             .agg(F.max("count")).first()[0])
    assert sizes < 21_000 / 4


def test_bucket_and_range_modes_agree_within_partitions(spark):
    df = spark.range(1, 3_001).select((F.col("id") % 7).alias("grp"), F.col("id").alias("rid"))
    a = sequential_ids(df, ["rid"], id_bucket("rid", 100), id_col="pos", partition_cols=["grp"])
    b = sequential_ids(df, ["rid"], id_col="pos", partition_cols=["grp"], buckets=5)
    assert sorted(a.collect()) == sorted(b.collect())
