"""Incremental loads, merges and versioned history over plain Parquet tables.

There is no table format with ``MERGE``; every operator here computes the
*next state* of a target as a DataFrame from the current state and a batch.
Writing that state to a new location is a separate step (see ``sources.files``).
All of them are joins and aggregates, so they partition on the key and never
gather a table in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import OPEN_END, ts_lit
from lakekit.operators.asof import asof_lookup
from lakekit.operators.dedupe import pick_one_per_key
from lakekit.operators.scan import ordered_scan

LOW_WATER = "1900-01-01 00:00:00"


def incremental_append(target: DataFrame | None, source: DataFrame, ts: str) -> DataFrame:
    """Rows of ``source`` to append: all of them on the first run, later only newer ones.

    A later run keeps rows with ``ts`` strictly greater than the target's
    maximum (1900-01-01 when the target has no timestamp), so equal, older and
    NULL timestamps are skipped.  The maximum enters as a scalar subquery and
    is pushed into the scan of ``source`` as a filter.
    """
    if target is None:
        return source
    high_water = target.agg(F.coalesce(F.max(ts), ts_lit(LOW_WATER)).alias("m")).scalar()
    return source.where(F.col(ts) > high_water)


def upsert_by_key(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows, insert new ones, keep target-only rows."""
    if target is None:
        return source
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source, allowMissingColumns=True)


def merge_on_change(
    target: DataFrame | None,
    source: DataFrame,
    keys: list[str],
    hash_col: str,
    update_cols: list[str],
) -> DataFrame:
    """Merge ``source`` into ``target`` touching a key only when its hash changed.

    A matched key whose hashes differ takes the ``update_cols`` from the source
    and keeps every other column (first-ingestion metadata) from the target.
    A NULL hash never updates.  New keys are inserted; nothing is deleted.
    """
    if target is None:
        return source
    t = target.alias("t")
    s = source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    t_present = F.col(f"t.{keys[0]}").isNotNull()
    s_present = F.col(f"s.{keys[0]}").isNotNull()
    changed = s_present & t_present & (F.col(f"t.{hash_col}") != F.col(f"s.{hash_col}"))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols or c == hash_col:
            value = (
                F.when(~t_present, F.col(f"s.{c}"))
                .when(changed, F.col(f"s.{c}"))
                .otherwise(F.col(f"t.{c}"))
            )
            cols.append(value.alias(c))
        else:
            cols.append(F.when(t_present, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)


def scd2_versions(
    rows: DataFrame,
    key: str,
    updated_at: str,
    transform=None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Versioned dimension built from every change seen so far (timestamp strategy).

    One version per distinct non-NULL ``updated_at`` of a key, its attributes
    from the smallest copy with that timestamp.  ``valid_to`` is the next
    newer timestamp of the key, or 9999-12-31 for the open version.  The next
    timestamp comes from a balanced ordered scan over the collapsed versions,
    so a key with very many versions is spread over many tasks.
    """
    clean = rows.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull())
    picked = pick_one_per_key(clean, [key, updated_at])
    versions = picked if transform is None else transform(picked)
    scanned = ordered_scan(versions, [key], [updated_at], [("_next", "lead", F.col(updated_at))])
    return scanned.withColumn(valid_from, F.col(updated_at)).withColumn(
        valid_to, F.coalesce(F.col("_next"), ts_lit(OPEN_END))
    ).drop("_next")


def scd2_snapshot(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """One snapshot run: close open versions whose source row is strictly newer.

    ``source`` holds the current rows (one per key is taken, the newest).  A
    key whose ``updated_at`` is strictly newer than its open version's
    ``valid_from`` closes that version at the new timestamp and opens another;
    keys missing from the source stay open.  History rows keep every column
    of ``source`` plus ``valid_from`` and ``valid_to``.
    """
    latest = pick_one_per_key(
        source.where(F.col(key).isNotNull() & F.col(updated_at).isNotNull()),
        [key],
        [F.col(updated_at).isNull(), -F.unix_micros(F.col(updated_at))],
    )
    fresh = latest.withColumn(valid_from, F.col(updated_at)).withColumn(valid_to, ts_lit(OPEN_END))
    if history is None:
        return fresh
    is_open = F.col(valid_to) == ts_lit(OPEN_END)
    open_rows = history.where(is_open)
    closed_rows = history.where(~is_open)
    o = open_rows.alias("o")
    n = fresh.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    newer = F.col(f"n.{key}").isNotNull() & (
        F.col(f"o.{key}").isNull() | (F.col(f"n.{updated_at}") > F.col(f"o.{valid_from}"))
    )
    cols = history.columns
    # The open version as it stands after this run (closed when a newer row came).
    kept_open = joined.where(F.col(f"o.{key}").isNotNull()).select(
        *[
            (
                F.when(newer, F.col(f"n.{updated_at}")).otherwise(F.col(f"o.{valid_to}"))
                if c == valid_to
                else F.col(f"o.{c}")
            ).alias(c)
            for c in cols
        ]
    )
    opened = joined.where(newer).select(*[F.col(f"n.{c}").alias(c) for c in cols])
    return closed_rows.unionByName(kept_open).unionByName(opened)


def scd2_as_of(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, ts: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Point-in-time lookup: the dimension version with ``valid_from <= ts < valid_to``.

    Versions of a key do not overlap, so the match is the latest version
    starting at or before ``ts`` if it has not ended yet: an as-of scan, not
    a range join pairing every fact with every version of its key.  The
    version's columns are added to the fact columns (NULL when none matches).
    """
    payload = [c for c in dim.columns]
    found = asof_lookup(
        facts, dim, fact_key, ts, dim_key, valid_from, payload,
        valid=F.col(f"_version.{valid_to}") > F.col(ts),
    )
    clashing = set(facts.columns)
    return found.select(
        *facts.columns,
        *[F.col(f"_version.{c}").alias(c if c not in clashing else f"dim_{c}") for c in payload],
    )
