"""The bit table keeps every wanted row and few others."""

from pyspark.sql import functions as F

from lakekit.llm.sieve import likely_in


def test_wanted_rows_stay(spark):
    rows = spark.range(20000).select(F.xxhash64("id").alias("key"), "id").unionByName(
        spark.createDataFrame([(None, -1)], "key long, id long")
    )
    kept = likely_in(rows, "key", rows.where("id % 50 = 0").select("key"))
    assert kept.where("id % 50 = 0 AND id >= 0").count() == 400
    assert kept.count() < 410 and kept.where("id < 0").count() == 0
    assert likely_in(rows, "key", rows.limit(0).select("key")).count() == 0
