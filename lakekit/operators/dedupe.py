"""Choosing one row per key and finding repeated keys.

The pick is an aggregate, not a window: ``min(struct(sort key..., row))`` per
key.  Spark combines it map-side (partial aggregation), so a key that holds a
third of all rows costs one small buffer per task instead of one huge sorted
window partition in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import nulls_last_key


# Columns of these types are carried along but not compared.
COMPLEX_TYPES = ("array", "map", "struct")


def row_order_key(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[Column]:
    """Key parts comparing every column left to right with NULLs last.

    Array, map and struct columns are left out of the comparison; they are
    still carried in the picked row.
    """
    parts: list[Column] = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if field.dataType.typeName() in COMPLEX_TYPES:
            continue
        parts.extend(nulls_last_key(field.name))
    return parts


def pick_one_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column] | None = None,
    tie_break_all_columns: bool = True,
    keep_partitioning: bool = False,
) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, then by all columns.

    ``order`` is a list of sort-key parts (see ``nulls_last_key``); the total
    tie-break over every column makes the pick deterministic.  Rows with a
    NULL key form their own group, as in SQL ``GROUP BY``.

    With ``keep_partitioning`` the key columns are those of the grouping, so a join
    on them needs no second shuffle.  Leave it off for floating-point keys: the
    grouping turns -0.0 into 0.0.
    """
    parts = [o.alias(f"_k{i}") for i, o in enumerate(order or [])]
    carried = [c for c in df.columns if not (keep_partitioning and c in keys)]
    if not tie_break_all_columns:
        parts.append(F.struct(*[F.col(c) for c in carried]).alias("_row"))
        place = {c: f"_row.{c}" for c in carried}
    else:
        # The tie-break compares every column once and is also where the row is read from.
        plain = [f.name for f in df.schema.fields if f.name in carried and f.dataType.typeName() not in COMPLEX_TYPES]
        place = {c: f"_v{i}" for i, c in enumerate([*plain, *[c for c in carried if c not in plain]])}
        for c in plain:
            missing, value = nulls_last_key(c)
            parts += [missing.alias(f"_n{place[c]}"), value.alias(place[c])]
        parts += [F.col(c).alias(v) for c, v in place.items() if c not in plain]
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(F.min(F.struct(*parts)).alias("_pick"))
    return picked.select(*[F.col(f"_pick.{place[c]}").alias(c) if c in place else F.col(c) for c in df.columns])


def with_key_count(df: DataFrame, keys: list[str], name: str = "key_count") -> DataFrame:
    """Attach the number of rows sharing each row's key.

    A grouped count joined back on the key: the count is pre-aggregated before
    its shuffle, and adaptive execution splits a skewed key on the join side.
    NULL keys are counted as one group, matching ``GROUP BY`` semantics.
    """
    counts = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias(name)
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = df.join(counts, cond, "left")
    return joined.select(*[F.col(c) for c in df.columns], F.col(name))
