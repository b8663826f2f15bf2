"""Thinning out rows before a join, with a bit table of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the table; it is sent to every task as at most BITS / 64 rows of two longs.
BITS = 1 << 25


def likely_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose long ``key`` may be in the only column of ``wanted``.

    No wanted row is lost, and few others stay while ``wanted`` has well under
    ``BITS`` keys, so the join that follows moves little of ``df``.  Rows with a NULL
    key go.
    """
    place = F.pmod(F.col(wanted.columns[0]), F.lit(BITS))
    table = (
        wanted.select(place.alias("_place"))
        .select(F.shiftright("_place", 6).alias("_word"), F.expr("shiftleft(1L, cast(_place & 63 AS int))").alias("_mask"))
        .groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    )
    own = F.pmod(F.col(key), F.lit(BITS))
    found = (F.shiftright(own, 6) == F.col("_word")) & (
        F.call_function("shiftright", F.col("_mask"), own.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1
    )
    return df.join(F.broadcast(table), found, "left_semi")
