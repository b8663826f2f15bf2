"""Governance jobs over the governed tables: profile, classify, check, protect.

The governed set is the customer, order and payment feeds.  Profiles are data
jobs (two passes per table); every later step works on per-column metadata.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import governance as gov
from lakekit.session import store
from lakekit.sources.tables import read_table

log = logging.getLogger(__name__)

GOVERNED_TABLES = ["shoppers", "shop_orders", "payments"]
# Tables that already have an ACTIVE row-level policy.
ACTIVE_ROW_POLICIES = ["shop_orders"]
AUDIT_DATE = date(2026, 7, 1)


def profile_tables(spark: SparkSession, root: str, tables: list[str]) -> tuple[DataFrame | None, dict[str, str]]:
    """Stored profiles of every table that can be read, and the error of each that cannot."""
    frames, errors = [], {}
    for name in tables:
        try:
            frames.append(store(gov.profile_table(read_table(spark, root, name), name), f"profile-{name}"))
        except Exception as exc:  # a missing or unreadable table is logged, not fatal
            log.error("profiling %s failed: %s", name, exc)
            errors[name] = str(exc)
    if not frames:
        return None, errors
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, errors


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    profile, _ = profile_tables(spark, root, GOVERNED_TABLES)
    return profile


def column_classification(spark: SparkSession, root: str) -> DataFrame:
    return gov.classify_columns(column_profile(spark, root))


def column_compliance(spark: SparkSession, root: str) -> DataFrame:
    return gov.column_compliance(column_classification(spark, root))


def compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    return gov.compliance_summary(column_compliance(spark, root))


def _active_policies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in ACTIVE_ROW_POLICIES], "table_name string")


def tables_missing_row_policy(spark: SparkSession, root: str) -> DataFrame:
    return gov.tables_missing_row_policy(column_classification(spark, root), _active_policies(spark))


def masking_policy_plan(spark: SparkSession, root: str) -> DataFrame:
    return gov.masking_policies(column_classification(spark, root))


def apply_masking_policies(spark: SparkSession, root: str) -> DataFrame:
    """The customer feed with its planned masks applied for a data engineer."""
    plan_rows = (
        masking_policy_plan(spark, root).where(F.col("table_name") == "shoppers").select("column_name", "mask_type")
        .collect()
    )
    plan = [(r["column_name"], r["mask_type"]) for r in plan_rows]
    masked = gov.apply_masking(read_table(spark, root, "shoppers"), plan, {"data_engineer"})
    return masked.select("customer_id", "first_name", "email", "phone", "date_of_birth", "city")


def column_tags(spark: SparkSession, root: str) -> DataFrame:
    """Final tag and level of every governed column; an active curated tag overrides the class."""
    curated = gov.curated_tags(read_table(spark, root, "column_tag_registry"))
    return gov.column_tags(column_classification(spark, root), curated)


def governance_scan(spark: SparkSession, root: str, tables: list[str] | None = None,
                    profiled: tuple[DataFrame | None, dict[str, str]] | None = None) -> DataFrame:
    """Scan every listed table end to end and return the audit log of its steps.

    ``profiled`` hands over the result of ``profile_tables`` when it exists already.
    """
    tables = tables or GOVERNED_TABLES
    profile, errors = profiled or profile_tables(spark, root, tables)
    error_frame = spark.createDataFrame(
        [(t, False, e) for t, e in errors.items()], "table_name string, passed boolean, error string"
    )

    def produced(frame: DataFrame) -> DataFrame:
        return frame.groupBy("table_name").agg((F.count(F.lit(1)) > 0).alias("passed")).withColumn(
            "error", F.lit(None).cast("string")
        ).unionByName(error_frame)

    if profile is None:
        steps = {s: error_frame for s in ("PROFILE", "CLASSIFY", "COMPLIANCE", "MASKING", "ROW_POLICY")}
        return gov.governance_audit(steps, tables, AUDIT_DATE, spark)
    classes = gov.classify_columns(profile)
    compliance = gov.column_compliance(classes)
    plan = gov.masking_policies(classes)
    missing_rls = gov.tables_missing_row_policy(classes, _active_policies(spark))
    unplanned = classes.where(F.col("masking_required")).join(plan, ["table_name", "column_name"], "left_anti")
    masking = classes.select("table_name").distinct().join(
        unplanned.groupBy("table_name").agg(F.count(F.lit(1)).alias("_missing")), "table_name", "left"
    ).select("table_name", F.col("_missing").isNull().alias("passed"), F.lit(None).cast("string").alias("error"))
    row_policy = classes.select("table_name").distinct().join(
        missing_rls.select("table_name", F.lit(True).alias("_missing")), "table_name", "left"
    ).select("table_name", F.col("_missing").isNull().alias("passed"), F.lit(None).cast("string").alias("error"))
    steps = {
        "PROFILE": produced(profile),
        "CLASSIFY": produced(classes),
        "COMPLIANCE": produced(compliance),
        "MASKING": masking.unionByName(error_frame),
        "ROW_POLICY": row_policy.unionByName(error_frame),
    }
    return gov.governance_audit(steps, tables, AUDIT_DATE, spark)
