"""Row-level access, effective privileges and access audits.

Row filters never multiply rows: the allowed values for one principal are
reduced to a distinct key set and applied as a semi join, or folded into an
``isin`` for literal grants.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.columns import date_lit, utc_date
from lakekit.functions.masks import Principal

# Default role matrix: (role, layer, privileges, access level).
ROLE_MATRIX = [
    ("DATA_PLATFORM_ADMIN", "bronze", "ALL", "FULL"),
    ("DATA_PLATFORM_ADMIN", "silver", "ALL", "FULL"),
    ("DATA_PLATFORM_ADMIN", "gold", "ALL", "FULL"),
    ("DATA_PLATFORM_ADMIN", "governance", "ALL", "FULL"),
    ("DATA_ENGINEER", "bronze", "SELECT,MODIFY", "FULL"),
    ("DATA_ENGINEER", "silver", "SELECT,MODIFY", "FULL"),
    ("DATA_ENGINEER", "gold", "SELECT", "READ_ONLY"),
    ("DATA_ANALYST", "bronze", "NONE", "DENIED"),
    ("DATA_ANALYST", "silver", "SELECT", "MASKED"),
    ("DATA_ANALYST", "gold", "SELECT", "MASKED"),
    ("FINANCE_ANALYST", "bronze", "NONE", "DENIED"),
    ("FINANCE_ANALYST", "silver", "SELECT", "MASKED"),
    ("FINANCE_ANALYST", "gold", "SELECT", "MASKED"),
    ("DATA_SCIENTIST", "bronze", "NONE", "DENIED"),
    ("DATA_SCIENTIST", "silver", "SELECT", "MASKED"),
    ("DATA_SCIENTIST", "gold", "SELECT", "MASKED"),
    ("BI_READER", "bronze", "NONE", "DENIED"),
    ("BI_READER", "silver", "NONE", "DENIED"),
    ("BI_READER", "gold", "SELECT", "READ_ONLY"),
    ("AUDITOR", "bronze", "NONE", "DENIED"),
    ("AUDITOR", "silver", "NONE", "DENIED"),
    ("AUDITOR", "gold", "NONE", "DENIED"),
    ("AUDITOR", "governance", "SELECT", "READ_ONLY"),
]


def row_filter_by_policy(df: DataFrame, column: str, policies: DataFrame, object_name: str,
                         access_type: str, p: Principal) -> DataFrame:
    """Rows whose ``column`` value an active policy entry grants to the user.

    ``policies`` has principal_name, access_type, access_value, object_name and
    is_active.  Admins see every row.
    """
    if p.is_admin:
        return df
    allowed = policies.where(
        F.col("is_active")
        & (F.col("principal_name") == p.user)
        & (F.col("access_type") == access_type)
        & (F.col("object_name") == object_name)
    ).select(F.col("access_value").alias("_allowed")).distinct()
    return df.join(allowed, F.col(column) == F.col("_allowed"), "left_semi")


def row_filter_by_mapping(df: DataFrame, column: str, mapping: DataFrame, p: Principal, as_of: date | str) -> DataFrame:
    """Rows visible through a dated group-to-region mapping with ``ALL`` wildcards.

    A mapping row grants when its principal is one of the user's groups
    (case-insensitive, ``ALL`` matches any group), it is ACTIVE and
    ``effective_from <= as_of <= effective_to`` (a NULL end is open).  Its
    region ``ALL`` grants every row.
    """
    groups = [g.lower() for g in sorted(p.groups)]
    day = date_lit(as_of)
    grants = mapping.where(
        (F.upper(F.col("access_status")) == "ACTIVE")
        & (F.lower(F.col("principal_name")).isin(*groups) | (F.upper(F.col("principal_name")) == "ALL"))
        & (F.col("effective_from") <= day)
        & (F.col("effective_to").isNull() | (day <= F.col("effective_to")))
    ).select(F.upper(F.col("region")).alias("_region")).distinct()
    everything = grants.where(F.col("_region") == "ALL").limit(1)
    specific = grants.where(F.col("_region") != "ALL")
    by_value = df.join(specific, F.upper(F.col(column)) == F.col("_region"), "left_semi")
    if everything.count() > 0:
        return df
    return by_value


# Access levels from weakest to strongest.
ACCESS_LEVELS = ["MASKED", "READ_ONLY", "FULL"]


def effective_access(members: DataFrame, group_roles: DataFrame, assets: DataFrame,
                     matrix: DataFrame | None = None, grants: DataFrame | None = None) -> DataFrame:
    """What each user may do: one row per user, table and privilege with the strongest level.

    ``members`` maps users to groups and ``group_roles`` maps groups to roles;
    ``assets`` lists tables with their layer.  ``grants`` adds direct grants to a group or
    user on a table or, with table_name ``*``, on a whole layer: principal, layer,
    table_name, privilege and access_level.  What is not listed is denied.
    """
    spark = members.sparkSession
    if matrix is None:
        matrix = spark.createDataFrame(ROLE_MATRIX, "role string, layer string, privileges string, access_level string")
    tables = assets.select("table_name", "layer")
    entries = matrix.select("role", "layer", F.explode(F.split("privileges", ",")).alias("privilege"), "access_level")
    found = (
        members.join(group_roles, "group").select("user", "role").distinct().join(entries, "role").join(tables, "layer")
        .select("user", "table_name", "privilege", "access_level")
    )
    if grants is not None:
        principals = members.select("user", F.col("group").alias("principal")).unionByName(
            members.select("user", F.col("user").alias("principal"))
        ).distinct()
        own = grants.join(principals, "principal").select("user", "layer", F.col("table_name").alias("_table"), "privilege", "access_level")
        found = found.unionByName(
            own.join(tables, "layer").where((F.col("_table") == "*") | (F.col("_table") == F.col("table_name")))
            .select("user", "table_name", "privilege", "access_level")
        )
    names = F.array(*[F.lit(x) for x in ACCESS_LEVELS])
    strongest = found.withColumn("_level", F.array_position(names, F.col("access_level"))).where("_level > 0")
    return strongest.groupBy("user", "table_name", "privilege").agg(F.max("_level").alias("_level")).select(
        "user", "table_name", "privilege", F.element_at(names, F.col("_level").cast("int")).alias("access_level")
    )


def sensitive_access_audit(access_log: DataFrame, sensitive_tables: DataFrame, as_of: date | str,
                           days: int = 90) -> DataFrame:
    """Who read sensitive tables in the last ``days`` days, how often and when last."""
    day = date_lit(as_of)
    access_day = utc_date("access_time")
    recent = access_log.where((access_day > F.date_sub(day, days)) & (access_day <= day))
    sensitive = recent.join(sensitive_tables.select("table_name").distinct(), "table_name", "left_semi")
    return sensitive.groupBy("user", "table_name").agg(
        F.count(F.lit(1)).alias("access_count"), F.max("access_time").alias("last_access_time")
    )


def access_review(granted: DataFrame, used: DataFrame) -> DataFrame:
    """Granted access beside used access: one row per ``user`` and ``table`` with a ``finding``.

    ``granted`` holds rows of ``effective_access`` that allow reading, ``used`` those of
    ``sensitive_access_audit``.  Reads without a grant are UNAUTHORISED, grants without reads
    UNUSED; reads by an unknown (NULL) user are never granted.
    """
    names = F.array(*[F.lit(x) for x in ACCESS_LEVELS])
    widest = granted.groupBy(F.col("user").alias("_user"), F.col("table_name").alias("_table")).agg(
        F.max(F.array_position(names, F.col("access_level"))).cast("int").alias("_level")
    )
    both = widest.join(used, (F.col("_user") == F.col("user")) & (F.col("_table") == F.col("table_name")), "full_outer")
    finding = F.when(F.col("_level").isNull(), "UNAUTHORISED").when(F.col("access_count").isNull(), "UNUSED").otherwise("IN_USE")
    return both.select(
        F.coalesce("user", "_user").alias("user"), F.coalesce("table_name", "_table").alias("table"),
        F.when(F.col("_level").isNotNull(), F.element_at(names, F.col("_level"))).alias("granted_level"),
        F.coalesce("access_count", F.lit(0)).alias("reads"), F.col("last_access_time").alias("last_read"), finding.alias("finding"),
    )
