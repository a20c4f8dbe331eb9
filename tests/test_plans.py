"""What the plans of jobs over long logs must and must not hold."""

from pyspark.sql import functions as F

from eventworks.operators import topics as T


def test_offset_range_reaches_the_scan(spark, tmp_path):
    rows = spark.range(1000).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"))
    path = str(tmp_path / "log")
    rows.write.parquet(path)
    log = spark.read.parquet(path)
    last = T.read_range(log, T.last_n_ranges(log, 10))
    plan = last._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(offset,989)" in plan and "LessThan(offset,1000)" in plan
    assert sorted((r["partition"], r["offset"]) for r in last.collect()) == sorted((k % 2, k) for k in range(990, 1000))
    none = log.where("offset < 0")
    assert T.read_range(none, T.last_n_ranges(none, 10)).count() == 0
