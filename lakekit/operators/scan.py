"""Ordered per-key scans that stay balanced when one key holds most rows.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the data is processed by a single task.  ``ordered_scan``
computes the same per-key sequential values in three balanced steps:

1. the rows are range-partitioned on (key, order) and stored once; a hot key
   simply spans several consecutive partitions;
2. each value is computed inside its partition (window over partition id and
   key, which spreads a hot key over as many tasks as partitions it spans);
3. a key that continues across a partition edge gets the missing part from
   a summary of the partitions before (or after) it: two summary rows per
   partition, combined with a small window over the summaries and broadcast
   back.

Supported values, all within the key in (order) order:

* ``lag``: the expression at the previous row;
* ``lead``: the expression at the next row;
* ``max_before``: the maximum of the expression over strictly earlier rows;
* ``last_nonnull``: the last non-NULL expression up to and including this row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import store

KINDS = ("lag", "lead", "max_before", "last_nonnull")


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[tuple[str, str, Column]],
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per ``(name, kind, expression)`` in ``specs``.

    ``order`` must make rows of a key unique for lag and lead to be
    deterministic (add an id column as the last tie-break).
    """
    for _, kind, _ in specs:
        if kind not in KINDS:
            raise ValueError(f"unknown scan kind: {kind}")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    exprs = {f"_e{i}": e for i, (_, _, e) in enumerate(specs)}
    ranged = store(
        df.withColumns(exprs)
        .repartitionByRange(n, *[F.col(c) for c in keys + order])
        .withColumn("_pid", F.spark_partition_id()),
        "ordered_scan",
    )

    key_struct = F.struct(*[F.col(k) for k in keys])
    order_struct = F.struct(*[F.col(o) for o in order])
    local = Window.partitionBy("_pid", *keys).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    locals_ = {
        "_first": F.row_number().over(local) == 1,
        "_last": F.lead(F.lit(1)).over(local).isNull(),
    }
    for i, (_, kind, _) in enumerate(specs):
        e = F.col(f"_e{i}")
        if kind == "lag":
            locals_[f"_l{i}"] = F.lag(e).over(local)
        elif kind == "lead":
            locals_[f"_l{i}"] = F.lead(e).over(local)
        elif kind == "max_before":
            locals_[f"_l{i}"] = F.max(e).over(before)
        else:
            locals_[f"_l{i}"] = F.last(e, ignorenulls=True).over(upto)
    scanned = ranged.withColumns(locals_)

    # Summaries only for the keys at the edges of each partition: a key inside
    # a partition never continues into another one.
    edges = ranged.groupBy("_pid").agg(F.min(key_struct).alias("_lo"), F.max(key_struct).alias("_hi"))
    at_edge = ranged.join(F.broadcast(edges), "_pid").where(
        key_struct.eqNullSafe(F.col("_lo")) | key_struct.eqNullSafe(F.col("_hi"))
    )
    aggs = []
    for i, (_, kind, _) in enumerate(specs):
        e = F.col(f"_e{i}")
        if kind == "lag":
            aggs.append(F.max(F.struct(order_struct.alias("o"), e.alias("v"))).alias(f"_s{i}"))
        elif kind == "lead":
            aggs.append(F.min(F.struct(order_struct.alias("o"), e.alias("v"))).alias(f"_s{i}"))
        elif kind == "max_before":
            aggs.append(F.max(e).alias(f"_s{i}"))
        else:
            aggs.append(F.max(F.when(e.isNotNull(), F.struct(order_struct.alias("o"), e.alias("v")))).alias(f"_s{i}"))
    summary = at_edge.groupBy("_pid", *keys).agg(*aggs)
    across = Window.partitionBy(*keys).orderBy("_pid")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carries = {}
    for i, (_, kind, _) in enumerate(specs):
        s = F.col(f"_s{i}")
        if kind == "lag":
            carries[f"_c{i}"] = F.lag(s["v"]).over(across)
        elif kind == "lead":
            carries[f"_c{i}"] = F.lead(s["v"]).over(across)
        elif kind == "max_before":
            carries[f"_c{i}"] = F.max(s).over(earlier)
        else:
            carries[f"_c{i}"] = F.last(s["v"], ignorenulls=True).over(earlier)
    carry = summary.select("_pid", *[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], *[
        c.alias(name) for name, c in carries.items()
    ])

    cond = [F.col("_pid") == F.col("_cpid")] + [F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)]
    joined = scanned.join(F.broadcast(carry.withColumnRenamed("_pid", "_cpid")), cond, "left")
    out = []
    for i, (name, kind, _) in enumerate(specs):
        lv, cv = F.col(f"_l{i}"), F.col(f"_c{i}")
        if kind == "lag":
            value = F.when(F.col("_first"), cv).otherwise(lv)
        elif kind == "lead":
            value = F.when(F.col("_last"), cv).otherwise(lv)
        elif kind == "max_before":
            value = F.greatest(lv, cv)
        else:
            value = F.coalesce(lv, cv)
        out.append(value.alias(name))
    return joined.select(*[F.col(c) for c in cols], *out)
