"""The balanced ordered scan against plain per-key windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakekit.operators.scan import ordered_scan


def test_ordered_scan_matches_windows_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.2 else rng.randint(0, 1000)
        rows.append((key, rng.randint(0, 500), i, value))
    df = spark.createDataFrame(rows, "k string, t int, id int, v int")
    specs = [
        ("prev_v", "lag", F.col("v")),
        ("next_v", "lead", F.col("v")),
        ("max_before", "max_before", F.col("v")),
        ("last_v", "last_nonnull", F.col("v")),
    ]
    got = ordered_scan(df, ["k"], ["t", "id"], specs, partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = df.select(
        "*",
        F.lag("v").over(w).alias("prev_v"),
        F.lead("v").over(w).alias("next_v"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_v"),
    )
    assert got.count() == len(rows)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
