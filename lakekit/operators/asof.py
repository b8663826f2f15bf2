"""As-of lookups without a range join.

Finding, for each query row, the latest version row of the same key at or
before the query time is usually written as an equi-join on the key with a
range condition, which pairs every query with every version of its key.
Here both sides are unioned into one stream per key, ordered by time (version
rows first on ties), and each query row takes the last version seen with
``last(..., ignorenulls=True)``: no pairs, and the scan is a balanced ordered
scan, so a key with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.operators.scan import ordered_scan


def asof_lookup(
    queries: DataFrame,
    versions: DataFrame,
    query_key: str,
    query_time: str,
    version_key: str,
    version_time: str,
    payload: list[str],
    valid: Column | None = None,
    payload_name: str = "_version",
) -> DataFrame:
    """Attach to every query row the latest version with ``version_time <= query_time``.

    ``payload`` names version columns to carry; they arrive in a struct column
    ``payload_name`` (NULL when no version precedes the query).  ``valid`` is
    an optional predicate over ``payload_name`` and the query columns that
    turns a found version back into NULL (for example an expired interval).
    Query rows with a NULL key or time get NULL.
    """
    qcols = queries.columns
    vtype = versions.select(F.struct(*[F.col(c) for c in payload]).alias("v")).schema["v"].dataType
    qtype = queries.select(F.struct(*[F.col(c) for c in qcols]).alias("q")).schema["q"].dataType
    marks = versions.where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(version_key).alias("_key"),
        F.col(version_time).alias("_time"),
        F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in payload]).alias("_payload"),
        F.lit(None).cast(qtype).alias("_q"),
    )
    asks = queries.select(
        F.col(query_key).alias("_key"),
        F.col(query_time).alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(vtype).alias("_payload"),
        F.struct(*[F.col(c) for c in qcols]).alias("_q"),
    )
    # Lookups without a key or time cannot match; they bypass the window so
    # that a mass of NULL keys never forms one hot partition.
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    matched = ordered_scan(
        marks.unionByName(asks.where(known)), ["_key"], ["_time", "_kind"],
        [(payload_name, "last_nonnull", F.col("_payload"))],
    ).where(F.col("_kind") == 1)
    unmatched = asks.where(~known).withColumn(payload_name, F.col("_payload"))
    found = matched.unionByName(unmatched).select(*[F.col("_q")[c].alias(c) for c in qcols], payload_name)
    if valid is not None:
        found = found.withColumn(payload_name, F.when(valid, F.col(payload_name)))
    return found
