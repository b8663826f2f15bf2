"""Top-k reports with a total order and dense 1..k ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: list[Column], k: int | None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k (all rows when ``k`` is None).

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k merged on
    one task, so only k rows per partition move, and the numbering window
    runs over at most k rows.  Without ``k`` the input must already be an
    aggregate (one row per pipeline, say), because the numbering runs in one
    task.  ``order`` must be total for a stable result.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))
