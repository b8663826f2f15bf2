"""Ranks of a whole table by a distributed radix sort.

The sort keys form one composite key, cut into digits.  Starting with the lowest digit,
every pass is a stable counting sort: rows lie in chunks of consecutive places, a grouped
count gives how often each digit occurs in each chunk, running sums over the chunks give
where each digit of a chunk begins in the next order, and every row moves there.  After
the highest digit, the place of a row is its rank.

No task sees more than a few chunks, however often a key repeats.  The rows
travel once for every digit, so the table should be narrow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import store

BITS = 11
# Chunks for every shuffle partition, so that tasks get about as many rows each.
CHUNKS = 4


def _moved(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """One chunk with the next ``place`` of its rows, given where each digit starts."""
    rows = rows.sort_by("place")
    digits = rows["digit"].to_numpy()
    first = np.zeros(1 << BITS, np.int64)
    first[starts["value"].to_numpy()] = starts["start"].to_numpy()
    order = np.argsort(digits.astype(np.uint16), kind="stable")  # a counting sort for short integers
    counts = np.bincount(digits, minlength=1 << BITS)
    place = np.empty(len(rows), np.int64)
    place[order] = np.arange(len(rows)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return rows.set_column(rows.schema.get_field_index("place"), "place", pa.array(place)).drop_columns(["chunk", "digit"])


def ranked(df: DataFrame, keys: list[Column]) -> DataFrame:
    """``df`` with ``rank``, 1 for the first row in the ascending order of whole-number ``keys``.

    NULL keys come last.  Ranks have no gaps and none repeats; rows equal in all keys
    follow each other in any order.
    """
    spark = df.sparkSession
    names = [f"key{i}" for i in range(len(keys))]
    # The first places only spread the rows; the stored table fixes them.
    rows = store(df.select(
        F.struct(*df.columns).alias("row"), *[key.cast("long").alias(name) for key, name in zip(keys, names)],
        F.monotonically_increasing_id().alias("place"),
    ), "radix-rows")
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[f(c).alias(f.__name__ + c) for c in names for f in (F.min, F.max)]).first()
    digits = []
    for name in reversed(names):
        least, most = found["min" + name] or 0, (found["max" + name] or 0) + 1  # the last value stands for NULL
        if most - least >= 1 << 63:
            raise ValueError("a key spans more than 63 bits")
        above = F.coalesce(F.col(name), F.lit(most)) - F.lit(least)
        digits += [F.shiftright(above, shift).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
                   for shift in range(0, (most - least).bit_length(), BITS)]

    chunks = CHUNKS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(1, -(-found["rows"] // chunks))
    chunk = F.pmod(F.xxhash64("place"), F.lit(chunks))
    for digit in digits:
        rows = store(_next_order(rows.withColumns({"chunk": chunk, "digit": digit})), "radix-pass")
        chunk = F.floor(F.col("place") / F.lit(size))
    return rows.select("row.*", (F.col("place") + 1).alias("rank"))


def _next_order(rows: DataFrame) -> DataFrame:
    """``rows`` with their places after a stable counting sort by ``digit``."""
    counts = rows.groupBy("chunk", "digit").count()
    before = Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # over at most 2 ** BITS rows
    bases = counts.groupBy("digit").agg(F.sum("count").alias("total")).select(
        "digit", F.coalesce(F.sum("total").over(smaller), F.lit(0)).alias("base")
    )
    starts = counts.withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0))).join(bases, "digit").select(
        F.col("chunk").alias("within"), F.col("digit").alias("value"), (F.col("base") + F.col("earlier")).alias("start")
    )
    return rows.groupBy("chunk").cogroup(starts.groupBy("within")).applyInArrow(_moved, rows.drop("chunk", "digit").schema)
