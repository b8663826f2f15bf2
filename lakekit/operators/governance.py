"""Profiling, classification, compliance checks and protection plans for tables.

Profiling a wide table costs two passes whatever its width: one aggregate with
NULL counts, ranges and pattern flags for every column, and one distinct count
over (column, value) pairs.  Spark would otherwise plan one ``Expand`` copy of
every row per distinct column.  Everything after profiling works on metadata
frames with one row per column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from lakekit.functions.columns import EMAIL_PATTERN, PHONE_PATTERN, date_lit, strip

PROFILE_COLUMNS = [
    "table_name", "column_name", "data_type", "row_count", "null_count", "null_percentage", "distinct_count",
    "uniqueness_percentage", "min_value", "max_value", "contains_numeric", "contains_email_pattern",
    "contains_phone_pattern",
]

# Name fragments per class, checked in this order; the first match wins.
CLASS_RULES = [
    ("PII", 0.98, ["email"], "email"),
    ("PII", 0.95, ["phone", "mobile"], "phone"),
    ("PII", 0.97, ["date_of_birth", "dob", "birth_date"], None),
    ("FINANCIAL", 0.95, ["salary", "income", "transaction_amount", "payment_amount", "account_balance"], None),
    ("PCI", 0.99, ["card_number", "credit_card", "debit_card", "cvv"], None),
]
SENSITIVITY = {"PII": "CONFIDENTIAL", "FINANCIAL": "RESTRICTED", "PCI": "RESTRICTED", "INTERNAL": "INTERNAL"}
# Classification levels: access is restricted from level 3 and masking starts at level 4.
LEVELS = {"PUBLIC": 1, "INTERNAL": 2, "CONFIDENTIAL": 3, "PII": 4, "SENSITIVE": 5, "FINANCIAL": 5, "RESTRICTED": 6}
RESTRICTED_FROM_LEVEL = 3
MASKED_FROM_LEVEL = 4


def _utc_text(c: Column) -> Column:
    """An instant as UTC text ``YYYY-MM-DD HH:MM:SS[.fraction]`` without trailing zeros.

    It is counted from the epoch, so the session's time zone and its clock changes don't matter.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), start).cast("string")


def _value_text(c: Column, dtype) -> Column:
    if isinstance(dtype, TimestampType):
        return _utc_text(c)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One profile row per column of ``df``."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.coalesce(F.bool_or(c.rlike(EMAIL_PATTERN)), F.lit(False)).alias(f"_e{i}"))
            aggs.append(F.coalesce(F.bool_or(c.rlike(PHONE_PATTERN)), F.lit(False)).alias(f"_p{i}"))
        else:
            aggs.append(F.min(c).alias(f"_lo{i}"))
            aggs.append(F.max(c).alias(f"_hi{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        is_string = isinstance(f.dataType, StringType)
        entries.append(
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                (F.lit(None).cast("string") if is_string else _value_text(F.col(f"_lo{i}"), f.dataType)).alias(
                    "min_value"
                ),
                (F.lit(None).cast("string") if is_string else _value_text(F.col(f"_hi{i}"), f.dataType)).alias(
                    "max_value"
                ),
                F.lit(not is_string).alias("contains_numeric"),
                (F.col(f"_e{i}") if is_string else F.lit(False)).alias("contains_email_pattern"),
                (F.col(f"_p{i}") if is_string else F.lit(False)).alias("contains_phone_pattern"),
            )
        )
    per_column = wide.select("_rows", F.inline(F.array(*entries)))
    pairs = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_pos"), _value_text(F.col(f.name), f.dataType).alias("_v")) for i, f in enumerate(fields)])
        )
    ).where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_pos").agg(F.count(F.lit(1)).alias("_distinct"))
    joined = per_column.join(distinct, "_pos", "left")
    rows = F.col("_rows")
    distinct_count = (F.coalesce(F.col("_distinct"), F.lit(0)) + F.when(F.col("null_count") > 0, 1).otherwise(0)).cast(
        "bigint"
    )
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        rows.cast("bigint").alias("row_count"),
        "null_count",
        F.when(rows > 0, F.col("null_count").cast("double") / rows * 100).otherwise(F.lit(0.0)).alias("null_percentage"),
        distinct_count.alias("distinct_count"),
        F.when(rows > 0, distinct_count.cast("double") / rows * 100).otherwise(F.lit(0.0)).alias("uniqueness_percentage"),
        "min_value",
        "max_value",
        "contains_numeric",
        "contains_email_pattern",
        "contains_phone_pattern",
    )


def classify_columns(profile: DataFrame) -> DataFrame:
    """Class, sensitivity and protection flags per profiled column (first matching rule wins)."""
    name = F.lower(F.col("column_name"))
    cls = F.lit("INTERNAL")
    conf = F.lit(0.60)
    for label, score, fragments, pattern in reversed(CLASS_RULES):
        hit = F.lit(False)
        for frag in fragments:
            hit = hit | name.contains(frag)
        if label == "PCI":
            hit = hit | (name == "pan")
        if pattern == "email":
            hit = hit | F.col("contains_email_pattern")
        elif pattern == "phone":
            hit = hit | F.col("contains_phone_pattern")
        cls = F.when(hit, F.lit(label)).otherwise(cls)
        conf = F.when(hit, F.lit(score)).otherwise(conf)
    sensitivity = F.lit("INTERNAL")
    for label, level in SENSITIVITY.items():
        sensitivity = F.when(F.col("classification") == label, F.lit(level)).otherwise(sensitivity)
    protected = F.col("classification").isin("PII", "FINANCIAL", "PCI")
    return profile.select("table_name", "column_name", cls.alias("classification"), conf.alias("confidence_score")).select(
        "table_name",
        "column_name",
        "classification",
        sensitivity.alias("sensitivity_level"),
        "confidence_score",
        (F.col("classification") == "PII").alias("contains_pii"),
        (F.col("classification") == "FINANCIAL").alias("contains_financial_data"),
        (F.col("classification") == "PCI").alias("contains_pci_data"),
        protected.alias("masking_required"),
        protected.alias("encryption_required"),
    )


def column_compliance(classes: DataFrame) -> DataFrame:
    """Five checks per classified column: masking, encryption, PCI controls, sensitivity, confidence."""
    pii, fin, pci = F.col("contains_pii"), F.col("contains_financial_data"), F.col("contains_pci_data")
    masked, encrypted = F.col("masking_required"), F.col("encryption_required")
    level, cls = F.col("sensitivity_level"), F.col("classification")

    def pass_fail(fails: Column, always_critical: bool = False) -> tuple[Column, Column]:
        status = F.when(fails, F.lit("FAIL")).otherwise(F.lit("PASS"))
        severity = F.lit("CRITICAL") if always_critical else F.when(fails, F.lit("CRITICAL")).otherwise(F.lit("HIGH"))
        return status, severity

    checks = [
        ("PII_MASKING_REQUIRED", "SECURITY", *pass_fail(pii & ~masked)),
        ("ENCRYPTION_REQUIRED", "SECURITY", *pass_fail((pii | fin | pci) & ~encrypted)),
        ("PCI_SECURITY_CONTROLS", "SECURITY", *pass_fail(pci & ~((level == "RESTRICTED") & masked & encrypted), True)),
        (
            "SENSITIVITY_CLASSIFICATION",
            "GOVERNANCE",
            *pass_fail(
                (cls.isin("PCI", "FINANCIAL") & (level != "RESTRICTED"))
                | ((cls == "PII") & ~level.isin("CONFIDENTIAL", "RESTRICTED"))
            ),
        ),
    ]
    score = F.col("confidence_score")
    confidence = (
        "CLASSIFICATION_CONFIDENCE",
        "GOVERNANCE",
        F.when(score >= 0.95, "PASS").when(score >= 0.80, "REVIEW").otherwise("FAIL"),
        F.when(score >= 0.95, "LOW").when(score >= 0.80, "MEDIUM").otherwise("HIGH"),
    )
    entries = [
        F.struct(F.lit(n).alias("check_name"), F.lit(cat).alias("check_category"), st.alias("status"), sev.alias("severity"))
        for n, cat, st, sev in checks + [confidence]
    ]
    return classes.select("table_name", "column_name", F.inline(F.array(*entries)))


def compliance_summary(results: DataFrame) -> DataFrame:
    s = F.col("status")
    return results.groupBy("check_category").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(s == "PASS").alias("passed"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(s == "REVIEW").alias("review"),
    ).orderBy("check_category")


def tables_missing_row_policy(classes: DataFrame, active_policies: DataFrame) -> DataFrame:
    """Tables with sensitive columns and no ACTIVE row policy, with a proposed policy name.

    ``active_policies`` has one column ``table_name`` (tables with an ACTIVE policy).
    """
    sensitive = classes.where(F.col("contains_pii") | F.col("contains_pci_data") | F.col("contains_financial_data"))
    per_table = sensitive.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("sensitive_columns"), F.min("column_name").alias("_first")
    )
    missing = per_table.join(active_policies.select("table_name").distinct(), "table_name", "left_anti")
    return missing.select(
        "table_name",
        "sensitive_columns",
        F.lower(F.concat(F.lit("rls_"), F.col("table_name"), F.lit("_"), F.col("_first"))).alias("proposed_policy"),
        F.lit("PROPOSED").alias("policy_status"),
    )


def masking_policies(classes: DataFrame) -> DataFrame:
    """A masking policy for every column that needs masking."""
    name = F.lower(F.col("column_name"))
    cls = F.col("classification")
    mask_type = (
        F.when((cls == "PCI") & (name.contains("last4") | name.contains("last_4")), "LAST4")
        .when(cls == "PCI", "FULL")
        .when(name.contains("email"), "EMAIL")
        .when(name.contains("phone") | name.contains("mobile"), "PHONE")
        .when(cls.isin("PII", "FINANCIAL"), "PARTIAL")
        .otherwise("FULL")
    )
    second = F.when(cls == "PCI", "security_admin").when(cls == "PII", "data_engineer").when(
        cls == "FINANCIAL", "finance_manager"
    )
    policy = F.replace(
        F.lower(F.concat(F.lit("mask_"), F.col("table_name"), F.lit("_"), F.col("column_name"))), F.lit("-"), F.lit("_")
    )
    return classes.where(F.col("masking_required")).select(
        "table_name",
        "column_name",
        "classification",
        mask_type.alias("mask_type"),
        policy.alias("policy_name"),
        F.array_compact(F.array(F.lit("data_owner"), second)).alias("allowed_roles"),
    )


def mask_expression(c: Column, mask_type: str, is_string: bool) -> Column:
    """The masked value of ``c`` for a principal who may not see it clear."""
    if mask_type == "EMAIL":
        after_first = F.instr(F.substring(c, 2, 1 << 30), "@")
        rest = F.substring(c, F.instr(c, "@") + 1, 1 << 30)
        masked = F.when(after_first > 0, F.concat(F.substring(c, 1, 1), F.lit("***@"), rest)).otherwise(F.lit("********"))
    elif mask_type == "PHONE":
        masked = F.when(F.length(c) <= 4, F.lit("******")).otherwise(F.concat(F.lit("******"), F.substring(c, -4, 4)))
    elif mask_type == "LAST4":
        masked = F.concat(F.lit("****"), F.substring(c, -4, 4))
    elif is_string:
        masked = F.lit("********")
    else:
        return F.lit(None).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(masked)


def apply_masking(df: DataFrame, plan: list[tuple[str, str]], roles: set[str]) -> DataFrame:
    """Mask the planned columns of ``df`` for a principal with ``roles``.

    ``plan`` holds (column, mask type) pairs for this table: metadata, one
    entry per column, already read from the policy registry.  Values stay
    clear only for ``data_owner`` (LAST4: only ``security_admin``).  A masked
    non-string column becomes NULL, so masked columns are typed as strings.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    planned = dict(plan)
    cols = []
    for name in df.columns:
        mask_type = planned.get(name)
        if mask_type is None:
            cols.append(F.col(name))
            continue
        clear = "security_admin" in roles if mask_type == "LAST4" else "data_owner" in roles
        if clear:
            cols.append(F.col(name))
            continue
        masked = mask_expression(F.col(name), mask_type, isinstance(types[name], StringType))
        if not isinstance(types[name], StringType) and mask_type in ("PARTIAL", "FULL"):
            masked = masked.cast(types[name])
        cols.append(masked.alias(name))
    return df.select(*cols)


def governance_audit(
    steps: dict[str, DataFrame], tables: list[str], audit_date: date | str, spark: SparkSession
) -> DataFrame:
    """Audit rows per (table, step): true is PASS/INFO, false FAIL/HIGH, an error ERROR/CRITICAL.

    ``steps`` maps a step name to a frame of (table_name, passed boolean,
    error string) rows; a table missing from a step's frame did not pass.
    """
    table_frame = spark.createDataFrame([(t,) for t in tables], "table_name string")
    frames = []
    for step, result in steps.items():
        r = result.select("table_name", "passed", "error")
        joined = table_frame.join(r, "table_name", "left")
        status = (
            F.when(F.col("error").isNotNull(), "ERROR").when(F.coalesce(F.col("passed"), F.lit(False)), "PASS")
            .otherwise("FAIL")
        )
        severity = F.when(status == "ERROR", "CRITICAL").when(status == "PASS", "INFO").otherwise("HIGH")
        frames.append(
            joined.select("table_name", F.lit(step).alias("step"), status.alias("status"), severity.alias("severity"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("audit_date", date_lit(audit_date))


def curated_tags(registry: DataFrame) -> DataFrame:
    """The latest active tag of each column: table_name, column_name and tag.

    Names and classes are compared without case and outer blanks; proposed and withdrawn
    tags and classes without a level don't count.
    """
    clean = registry.select(
        F.lower(strip("table_name")).alias("table_name"), F.lower(strip("column_name")).alias("column_name"),
        F.upper(strip("classification")).alias("tag"), F.upper(strip("classification_status")).alias("status"), "updated_at", "tag_id",
    ).where(F.col("tag").isin(*LEVELS) & (F.col("status") == "ACTIVE"))
    latest = clean.groupBy("table_name", "column_name").agg(F.max(F.struct("updated_at", "tag_id", "tag")).alias("_last"))
    return latest.select("table_name", "column_name", F.col("_last.tag").alias("tag"))


def column_tags(classes: DataFrame, curated: DataFrame) -> DataFrame:
    """Final tag per column: a curated tag overrides the automatic class.

    ``curated`` holds (table_name, column_name, tag).  The level table gives
    each tag a numeric level, and with it whether access is restricted and
    whether values must be masked.
    """
    level = F.lit(None).cast("int")
    tag = F.col("tag")
    for name, lvl in LEVELS.items():
        level = F.when(tag == name, F.lit(lvl)).otherwise(level)
    joined = classes.join(
        curated.select("table_name", "column_name", F.col("tag").alias("_curated")),
        ["table_name", "column_name"],
        "left",
    )
    tagged = joined.select(
        "table_name",
        "column_name",
        "classification",
        F.coalesce("_curated", "classification").alias("tag"),
        F.when(F.col("_curated").isNotNull(), "CURATED").otherwise("AUTOMATIC").alias("tag_source"),
    )
    return tagged.select(
        "*",
        level.alias("classification_level"),
        (level >= RESTRICTED_FROM_LEVEL).alias("access_restricted"),
        (level >= MASKED_FROM_LEVEL).alias("masking_required"),
    )


# Strongest class first: an asset is classified by its most sensitive column.
CLASS_RANK = ["PCI", "FINANCIAL", "PII", "INTERNAL"]


def asset_registry(classes: DataFrame, owners: DataFrame) -> DataFrame:
    """One asset per classified table: owner, criticality and sensitive-data flags.

    ``owners`` holds table_name, business_owner and criticality (the curated
    part of the registry); the flags come from the column classes.
    """
    rank = F.lit(len(CLASS_RANK))
    for i, name in reversed(list(enumerate(CLASS_RANK))):
        rank = F.when(F.col("classification") == name, F.lit(i)).otherwise(rank)
    per_table = classes.groupBy("table_name").agg(
        F.min(rank).alias("_rank"),
        F.bool_or("contains_pii").alias("contains_pii"),
        F.bool_or("contains_financial_data").alias("contains_financial_data"),
        F.bool_or("contains_pci_data").alias("contains_pci_data"),
    )
    label = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(CLASS_RANK))):
        label = F.when(F.col("_rank") == i, F.lit(name)).otherwise(label)
    return per_table.join(owners, "table_name", "full_outer").select(
        "table_name", "business_owner", "criticality", label.alias("data_classification"),
        F.coalesce("contains_pii", F.lit(False)).alias("contains_pii"),
        F.coalesce("contains_financial_data", F.lit(False)).alias("contains_financial_data"),
        F.coalesce("contains_pci_data", F.lit(False)).alias("contains_pci_data"),
    )


def _active_policy_tables(policies: DataFrame) -> DataFrame:
    return policies.where(F.upper(F.col("policy_status")) == "ACTIVE").select("table_name").distinct().withColumn(
        "has_active_policy", F.lit(True)
    )


def asset_compliance(assets: DataFrame, policies: DataFrame) -> DataFrame:
    """COMPLIANT unless a required active row policy is missing or the owner is NULL.

    PII, PCI and financial assets require an ACTIVE row policy.
    """
    joined = assets.join(_active_policy_tables(policies), "table_name", "left")
    has = F.coalesce(F.col("has_active_policy"), F.lit(False))
    required = F.col("contains_pii") | F.col("contains_pci_data") | F.col("contains_financial_data")
    ok = ~(required & ~has) & F.col("business_owner").isNotNull()
    return joined.select(
        *assets.columns,
        has.alias("has_active_policy"),
        required.alias("policy_required"),
        F.when(ok, "COMPLIANT").otherwise("NON_COMPLIANT").alias("compliance_status"),
    )


def governance_metrics(report: DataFrame) -> DataFrame:
    status = F.col("compliance_status")
    return report.agg(
        F.count(F.lit(1)).alias("total_assets"),
        F.count_if(status == "COMPLIANT").alias("compliant_assets"),
        F.count_if(status == "NON_COMPLIANT").alias("non_compliant_assets"),
        F.count_if(F.col("contains_pii")).alias("pii_assets"),
        F.count_if(F.col("contains_pci_data")).alias("pci_assets"),
        F.count_if(F.col("contains_financial_data")).alias("financial_assets"),
    )


def metadata_issues(assets: DataFrame, policies: DataFrame) -> DataFrame:
    """Findings: missing owner, missing class, critical asset without owner, sensitive asset without policy."""
    owner_missing = F.col("business_owner").isNull() | (F.trim(F.col("business_owner")) == "")
    sensitive = F.col("contains_pii") | F.col("contains_pci_data") | F.col("contains_financial_data")
    with_policy = assets.join(_active_policy_tables(policies), "table_name", "left")
    findings = [
        ("MISSING_OWNER", "HIGH", owner_missing),
        ("MISSING_CLASSIFICATION", "MEDIUM", F.col("data_classification").isNull()),
        ("CRITICAL_ASSET_WITHOUT_OWNER", "CRITICAL",
         (F.upper(F.col("criticality")) == "CRITICAL") & F.col("business_owner").isNull()),
        ("SENSITIVE_WITHOUT_ROW_POLICY", "HIGH", sensitive & F.col("has_active_policy").isNull()),
    ]
    entries = F.array(
        *[F.when(cond, F.struct(F.lit(n).alias("issue_type"), F.lit(sev).alias("severity"))) for n, sev, cond in findings]
    )
    return with_policy.select("table_name", F.explode(F.array_compact(entries)).alias("f")).select(
        "table_name", "f.issue_type", "f.severity"
    )
