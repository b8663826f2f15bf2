"""Connected components of a link table, as a distributed union-find.

Links are rewired in turns: every node points its larger neighbours, then its
smaller ones, at the smallest node it knows.  Each turn is two grouped minima and
joins, links never grow in number, and every component ends as a star around its
smallest id after about log(size) turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import store


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or smaller) neighbours of each node at its smallest neighbour."""
    seen = links.select(F.col("id").alias("at"), F.col("root").alias("near"))
    if larger:
        seen = seen.unionByName(links.select(F.col("root").alias("at"), F.col("id").alias("near")))
    least = seen.groupBy("at").agg(F.min("near").alias("low")).select(
        F.col("at").alias("_at"), F.least("at", "low").alias("low")
    )
    moved = seen.join(least, F.col("at") == F.col("_at"))
    if larger:
        return moved.where("near > at").select(F.col("near").alias("id"), F.col("low").alias("root")).distinct()
    rest = moved.where("near <> low").select(F.col("near").alias("id"), F.col("low").alias("root"))
    return rest.unionByName(least.select(F.col("_at").alias("id"), F.col("low").alias("root"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node named in ``links``: ``id`` and ``root``, its smallest id.

    Nodes may be of any type with an order.  Links with a NULL end and links of a node
    to itself join nothing; repeated links count once.
    """
    stars = store(
        links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
        "component-links",
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = store(_rewire(_rewire(stars, larger=True), larger=False), "component-links")
    roots = stars.select(F.col("root").alias("id"), "root").distinct()
    return stars.unionByName(roots)
