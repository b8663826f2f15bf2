"""Mixing sources to target weights by pivotal dependent rounding.

A mixture repeats or thins each source so that it contributes a target number
of words.  A source with ratio ``r = target / size`` takes every document
``floor(r)`` times; the fraction that is left becomes a probability of one more
copy.  Rounding these probabilities independently would miss the target by a
random amount that grows with the corpus, so they are rounded together: two
documents swap expected words until one of them is settled (taken or not), the
other carries the rest on.  Expected words never change in a swap, so the sum of
a source misses its target only by what the very last open document is rounded,
at most half of its size.  Large documents go first, so that one is mostly small.

The swaps form a reduction tree.  Documents are dealt into small blocks within
their source, each block folds to a single open document, and those meet in
blocks of the next level.  A source that holds most of the corpus only has more
blocks; no task sees more than a few dozen documents of it at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.llm.text import unit_hash, word_count
from lakekit.session import store

# Documents (or open remainders) that meet in one block of the reduction tree.
FAN_IN = 64

# Longest list of copy numbers made in one step for a repeated row.
_STRIDE = 10_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: float = 3.0
) -> DataFrame:
    """Target words per source from rows of ``source`` and ``size``.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_repeat`` times the size
    of its source, and the excess is shared again by weight among the others
    until none is above.  Returns ``source, source_size, target, documents``.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    ordered = store(
        totals.orderBy(F.col("source").asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id()),
        "mix-sources",
    ).withColumns({"_part": F.shiftright("_at", 33), "_row": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    rank = (F.col("_start") + F.col("_row")) % len(weights)
    weighted = ordered.join(starts, "_part").select(
        "source", "source_size", "documents",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * F.lit(float(max_repeat))).alias("_most"),
    )
    total, share = weighted.agg(F.sum("source_size"), F.sum("_weight")).first()
    level, held = (float(total or 0) / share if share else 0.0), -1
    while True:
        full = F.col("_weight") * level >= F.col("_most")
        count, words, free = weighted.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if count == held or not free:
            break
        level, held = (float(total) - (words or 0.0)) / free, count
    return weighted.select(
        "source", "source_size", F.least(F.col("_weight") * level, F.col("_most")).alias("target"), "documents"
    )


def _settle(items: Column, level: int, seed: int, id_type: str) -> Column:
    """Fold a block of documents into one open document and the settled ones.

    ``mass`` is the expected number of words of a document's extra copy.
    """
    settled_type = f"array<struct<id:{id_type},copy:bigint,size:bigint,take:int>>"

    def merge(acc: Column, b: Column) -> Column:
        a = acc["open"]
        room_a, room_b = a["size"] - a["mass"], b["size"] - b["mass"]
        up, down = F.least(room_a, b["mass"]), F.least(a["mass"], room_b)
        luck = unit_hash(F.lit(seed), F.lit(level), a["id"], a["copy"], b["id"], b["copy"])
        grows = luck * (up + down) < down
        a_settles = F.when(grows, room_a <= b["mass"]).otherwise(a["mass"] <= room_b)
        both = a["mass"] + b["mass"]

        def rest(of: Column, other: Column, taken: Column) -> Column:
            return F.struct(
                of["size"].alias("size"), of["id"].alias("id"), of["copy"].alias("copy"),
                F.greatest(F.lit(0.0), both - F.when(taken, other["size"]).otherwise(0)).alias("mass"),
            )

        def done(of: Column, taken: Column) -> Column:
            return F.struct(of["id"].alias("id"), of["copy"].alias("copy"), of["size"].alias("size"), taken.cast("int").alias("take"))

        return F.struct(
            F.when(a_settles, rest(b, a, grows)).otherwise(rest(a, b, ~grows)).alias("open"),
            F.concat(acc["settled"], F.array(F.when(a_settles, done(a, grows)).otherwise(done(b, ~grows)))).alias("settled"),
        )

    start = F.struct(F.element_at(items, 1).alias("open"), F.array().cast(settled_type).alias("settled"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, merge)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeat: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each document the mixture takes.

    Returns one row per input row: the id column, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source in the mixture), ``copies``
    and ``taken`` (``copies * size``).  No document is taken more than
    ``ceil(max_repeat)`` times.  The result depends only on the rows and the
    seed, not on how they are stored.

    NULL and empty texts have size 0 and take no words; a NULL source is a
    source of its own; repeated rows are settled one by one; an empty table gives
    an empty result.  Other columns of ``docs`` are ignored.
    """
    rows = store(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mix-sizes",
    )
    id_type = rows.schema["id"].dataType.simpleString()
    targets = store(source_targets(rows, weights, max_repeat), "mix-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0

    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(_STRIDE).cast("long")))
    copy = F.explode(F.sequence("first", F.least(F.col("rows") - 1, F.col("first") + _STRIDE - 1)))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    keys = ["source", "source_size", "target", "blocks", "block"]
    items = (
        rows.groupBy("source", "id", "size").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("first", chunk).withColumn("copy", copy)
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("blocks", F.ceil(F.col("documents") / FAN_IN))
        .select(
            "source", "source_size", "target", "blocks",
            F.pmod(F.xxhash64(F.lit(seed), "id", "copy", "size"), F.col("blocks")).alias("block"),
            F.struct("size", "id", "copy", ((ratio - F.floor(ratio)) * F.col("size")).alias("mass")).alias("item"),
        )
    )
    settled, level = [], 0
    while True:
        folded = store(
            items.groupBy(*keys).agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
            .withColumn("fold", _settle(F.col("items"), level, seed, id_type)).drop("items"),
            f"mix-level-{level}",
        )
        settled.append(folded.select("source", "source_size", "target", F.inline("fold.settled")))
        level, largest = level + 1, -(-largest // FAN_IN)
        if largest <= 1:
            break
        items = folded.select(
            "source", "source_size", "target", F.ceil(F.col("blocks") / FAN_IN).alias("blocks"),
            F.floor(F.col("block") / FAN_IN).alias("block"), F.col("fold.open").alias("item"),
        )
    last = F.col("fold.open")
    settled.append(folded.select(
        "source", "source_size", "target", last["id"].alias("id"), last["copy"].alias("copy"), last["size"].alias("size"),
        (last["mass"] * 2 >= last["size"]).cast("int").alias("take"),
    ))
    copies = (F.floor(ratio) + F.col("take")).cast("long")
    return reduce(DataFrame.unionByName, settled).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )
