"""Ordered validation rules with quarantine (the rule cascade).

A feed is standardized (every string stripped of surrounding spaces, then the
listed case changes) and checked rule by rule.  Each rule sees only the rows
that passed the earlier ones, and a rejected row carries the first rule it
failed as ``quarantine_reason``.

Consecutive row rules collapse into one ``CASE`` chain evaluated in a single
projection.  Set rules need the surviving rows as a whole:

* a duplicate rule quarantines every row of a key repeated among survivors,
  and lets the smallest copy continue (so it is listed twice); the copy is
  picked with a grouped struct minimum, never a window over a hot key;
* a reference rule keeps rows whose key exists in a parent set (an anti/semi
  split done as one left join to the parent's distinct keys);
* a custom rule receives the survivors and returns a reason column.

Every input row ends in exactly one of: accepted, or quarantined once per
failed rule (the duplicate survivor being the only row listed twice).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakekit.functions.columns import strip
from lakekit.operators.dedupe import pick_one_per_key
from lakekit.session import store

REASON = "quarantine_reason"
REQUIRED = "REQUIRED_FIELD_MISSING"


@dataclass
class RowRule:
    """Fails a row when ``fails`` is true; a NULL result passes."""

    reason: str
    fails: Column


@dataclass
class DuplicateRule:
    reason: str
    keys: list[str]


@dataclass
class ReferenceRule:
    """Fails a row whose ``column`` (when not NULL, or always if ``null_passes`` is False)
    is not among ``parent_keys`` (a one-column frame)."""

    reason: str
    column: str
    parent_keys: DataFrame | Callable[[DataFrame], DataFrame]
    null_passes: bool = True


@dataclass
class CustomRule:
    """``check(survivors)`` returns survivors with a boolean column ``_fails``."""

    reason: str
    check: Callable[[DataFrame], DataFrame]


Rule = RowRule | DuplicateRule | ReferenceRule | CustomRule


def required(columns: list[str], blank_checked: list[str] | tuple[str, ...] = ()) -> RowRule:
    """NULL in any column, or blank in the ``blank_checked`` ones, fails."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
        if c in blank_checked:
            cond = cond | (F.col(c) == "")
    return RowRule(REQUIRED, cond)


def not_in(column: str, values: list[str], reason: str) -> RowRule:
    """Enum rule: fails when the value is not listed (NULL fails)."""
    return RowRule(reason, ~F.coalesce(F.col(column).isin(*values), F.lit(False)))


def not_matching(column: str, pattern: str, reason: str, null_passes: bool = False) -> RowRule:
    matches = F.col(column).rlike(pattern)
    if null_passes:
        return RowRule(reason, ~F.coalesce(matches, F.lit(True)))
    return RowRule(reason, ~F.coalesce(matches, F.lit(False)))


def standardize(df: DataFrame, upper: tuple[str, ...] = (), lower: tuple[str, ...] = ()) -> DataFrame:
    """Strip every string column, then upper- or lower-case the listed ones."""
    exprs = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            c = strip(f.name)
            if f.name in upper:
                c = F.upper(c)
            elif f.name in lower:
                c = F.lower(c)
            exprs[f.name] = c
    return df.withColumns(exprs)


class CascadeResult:
    """Every input row tagged with ``quarantine_reason`` (NULL when accepted).

    The duplicate survivor of a repeated key is listed twice: once with the
    duplicate reason and once continuing through the later rules.
    """

    def __init__(self, tagged: DataFrame, duplicate_survivors: list[DataFrame] | None = None):
        self._tagged = tagged
        self.duplicate_survivors = duplicate_survivors or []

    def tagged(self) -> DataFrame:
        return self._tagged

    @property
    def accepted(self) -> DataFrame:
        return self._tagged.where(F.col(REASON).isNull())

    @property
    def quarantined(self) -> DataFrame:
        return self._tagged.where(F.col(REASON).isNotNull())

    def materialize(self) -> "CascadeResult":
        """Write the tagged rows once under the checkpoint root and read that copy.

        Feeds that validate against other feeds' accepted keys then read a
        stored table instead of re-running the upstream cascades, and the
        plans downstream stay short.
        """
        return CascadeResult(store(self._tagged, "cascade"), self.duplicate_survivors)


def run_cascade(df: DataFrame, rules: list[Rule]) -> CascadeResult:
    """Apply ``rules`` in order to ``df`` (already standardized).

    One frame carries ``quarantine_reason`` (the first failure so far) through
    all rules; a rule only judges rows whose reason is still NULL.  So the
    input is read once and each rule is one projection or one join, instead of
    a split into accepted and rejected branches at every rule.
    """
    cols = df.columns
    undecided = F.col(REASON).isNull()
    tagged = df.withColumn(REASON, F.lit(None).cast("string"))
    pending: list[RowRule] = []
    survivors: list[DataFrame] = []

    def flush(frame: DataFrame) -> DataFrame:
        if not pending:
            return frame
        reason = F.col(REASON)
        for rule in reversed(pending):
            reason = F.when(undecided & F.coalesce(rule.fails, F.lit(False)), F.lit(rule.reason)).otherwise(reason)
        pending.clear()
        return frame.withColumn(REASON, reason)

    for rule in rules:
        if isinstance(rule, RowRule):
            pending.append(rule)
            continue
        tagged = flush(tagged)
        if isinstance(rule, DuplicateRule):
            key_alias = [F.col(k).alias(f"_key{i}") for i, k in enumerate(rule.keys)]
            counts = tagged.where(undecided).groupBy(*key_alias).agg(F.count(F.lit(1)).alias("_copies"))
            cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(rule.keys)]
            # Read twice below: once to tag the copies, once to pick the one that stays.
            counted = store(tagged.join(counts, cond, "left"), "cascade-copies")
            repeated = undecided & (F.col("_copies") > 1)
            kept = pick_one_per_key(counted.where(repeated).select(*cols), rule.keys)
            survivors.append(kept)
            tagged = counted.select(
                *cols, F.when(repeated, F.lit(rule.reason)).otherwise(F.col(REASON)).alias(REASON)
            ).unionByName(kept.withColumn(REASON, F.lit(None).cast("string")))
        elif isinstance(rule, ReferenceRule):
            base = tagged.where(undecided).select(*cols)
            parent = rule.parent_keys(base) if callable(rule.parent_keys) else rule.parent_keys
            keys = parent.select(F.col(parent.columns[0]).alias("_parent_key")).distinct().withColumn(
                "_found", F.lit(True)
            )
            # Parent keys come from stored feeds, so the planner knows their
            # size: a small key set is broadcast (a hot key such as one busy
            # store then costs no skewed shuffle); a large one is a sort-merge
            # join whose hot keys adaptive execution splits.
            joined = tagged.join(keys, F.col(rule.column) == F.col("_parent_key"), "left")
            missing = F.col("_found").isNull()
            if rule.null_passes:
                missing = missing & F.col(rule.column).isNotNull()
            tagged = joined.select(
                *cols, F.when(undecided & missing, F.lit(rule.reason)).otherwise(F.col(REASON)).alias(REASON)
            )
        elif isinstance(rule, CustomRule):
            checked = rule.check(tagged)
            tagged = checked.select(
                *cols,
                F.when(undecided & F.coalesce(F.col("_fails"), F.lit(False)), F.lit(rule.reason))
                .otherwise(F.col(REASON)).alias(REASON),
            )
    tagged = flush(tagged)
    return CascadeResult(tagged.select(*cols, REASON), survivors)
