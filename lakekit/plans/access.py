"""Who may read what, who did, and which assets are governed, from the governance registry and the access log.

The registry keeps assets, row policies, group members, grants and region mappings in one
table, told apart by ``record_type``.  Tables are named ``catalog.schema.table``; names of
tables, groups and users compare without case and outer blanks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.masks import Principal
from lakekit.operators import governance as gov
from lakekit.operators import security
from lakekit.session import fresh_work_dir
from lakekit.sources.tables import read_table

AS_OF = date(2026, 6, 30)
SENSITIVE = "contains_pii OR contains_pci_data OR contains_financial_data"


def _name(c: str) -> Column:
    return F.lower(F.trim(c))


def _layer() -> Column:
    return F.concat(_name("catalog_name"), F.lit("."), _name("schema_name"))


def _table(name: str = "table_name") -> Column:
    """The full name of a table; NULL if a part of it is missing."""
    return F.concat(_layer(), F.lit("."), _name(name))


def _entries(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The entries of one registry, each once although it may be delivered again."""
    return read_table(spark, root, "governance_registry").where(F.col("record_type") == kind).dropDuplicates(["entry_id"])


def assets(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered table, as its last entry has it; entries without a full name register nothing."""
    flags = ["contains_pii", "contains_financial_data", "contains_pci_data"]
    last = _entries(spark, root, "data_assets").where(_table().isNotNull()).groupBy(_layer().alias("layer"), _table().alias("table_name")).agg(F.max(F.struct(
        "entry_id", F.nullif(F.trim("business_owner"), F.lit("")).alias("business_owner"), F.upper("criticality").alias("criticality"),
        F.upper("data_classification").alias("data_classification"), *[F.coalesce(c, F.lit(False)).alias(c) for c in flags],
    )).alias("last"))
    return last.select("table_name", "layer", "last.*").drop("entry_id")


def _row_policies(spark: SparkSession, root: str) -> DataFrame:
    return _entries(spark, root, "row_policies").select(_table().alias("table_name"), "policy_status")


def asset_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Every registered asset with its required and active row policies and whether it complies."""
    return gov.asset_compliance(assets(spark, root).drop("layer"), _row_policies(spark, root))


def governance_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gov.governance_metrics(asset_compliance(spark, root))


def metadata_issues(spark: SparkSession, root: str) -> DataFrame:
    return gov.metadata_issues(assets(spark, root), _row_policies(spark, root))


def policy_row_filter(spark: SparkSession, root: str, user: str = "analyst.one") -> DataFrame:
    """Orders of the regions that row-access entries let a user see."""
    policies = _entries(spark, root, "row_access_policies").withColumn("access_value", F.upper(F.trim("access_value")))
    return security.row_filter_by_policy(read_table(spark, root, "shop_orders"), "region", policies, "orders", "REGION", Principal.of(user))


def mapping_row_filter(spark: SparkSession, root: str, group: str = "sales_west") -> DataFrame:
    """Orders that a member of a sales desk sees on the closing day."""
    mapping = _entries(spark, root, "region_mappings")
    return security.row_filter_by_mapping(read_table(spark, root, "shop_orders"), "region", mapping, Principal.of("member", group), AS_OF)


def effective_access(spark: SparkSession, root: str) -> DataFrame:
    """What every user may do with every registered table, by active grants to the user or a group of theirs."""
    members = _entries(spark, root, "group_members").select(_name("user_name").alias("user"), _name("group_name").alias("group"))
    active = _entries(spark, root, "access_grants").where("access_status = 'ACTIVE'")
    user = _name("principal_name")
    # Users without a group are known by their own grants.
    users = members.unionByName(active.where("principal_type = 'USER'").select(user.alias("user"), F.lit(None).cast("string").alias("group"))).distinct()
    table = F.when(F.col("object_name") == "*", "*").otherwise(_table("object_name"))
    grants = active.select(
        user.alias("principal"), _layer().alias("layer"), table.alias("table_name"), F.explode(F.split("privilege", r"\s*,\s*")).alias("privilege"), "access_level"
    )
    return security.effective_access(users, spark.createDataFrame([], "group string, role string"), assets(spark, root), grants=grants)


def sensitive_access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Who read tables with personal, card or financial data in the last 90 days, how often and when last."""
    log = read_table(spark, root, "access_log").where("action = 'SELECT'").dropDuplicates(["access_id"]).select(
        _name("user_name").alias("user"), _table().alias("table_name"), "access_time"
    )
    return security.sensitive_access_audit(log, assets(spark, root).where(SENSITIVE), AS_OF, 90)


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """Granted against used access to sensitive tables; unauthorised reads are also written on their own."""
    granted = effective_access(spark, root).where("privilege IN ('SELECT', 'ALL')").join(assets(spark, root).where(SENSITIVE).select("table_name"), "table_name")
    work = fresh_work_dir(spark, "access_review")
    security.access_review(granted, sensitive_access_audit(spark, root)).write.parquet(f"{work}/review")
    review = spark.read.parquet(f"{work}/review")
    review.where("finding = 'UNAUTHORISED'").write.parquet(f"{work}/unauthorised_reads")
    part = lambda i: F.split("table", r"\.", 3)[i]
    return review.select(
        F.col("user").alias("user_name"), part(0).alias("catalog_name"), part(1).alias("schema_name"), part(2).alias("table_name"),
        "granted_level", "reads", "last_read", "finding",
    )
