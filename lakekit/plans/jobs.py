"""Runnable jobs that write their tables, and a command line to start them.

The query functions in the other plan modules return DataFrames; the jobs
here run them end to end and write the layers, registries, audits, outboxes
and exports into a work folder (a new folder per run, on shared storage).

    python -m lakekit.plans.jobs <job> <tables folder> <work folder>
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import alerts as alert_ops
from lakekit.operators import governance as gov
from lakekit.operators import lineage as lineage_ops
from lakekit.operators.customers import customer_360, transaction_calendar
from lakekit.operators.ingest import ingestion_audit
from lakekit.plans import alerts as alert_plans
from lakekit.plans import governance as gov_plans
from lakekit.plans import governed
from lakekit.plans import operations as ops_plans
from lakekit.plans import lineage as lineage_plans
from lakekit.plans.governed import GovernedFeeds
from lakekit.plans.rental import run_rental_data_tests, run_rental_warehouse
from lakekit.plans.sales import run_sales_medallion
from lakekit.session import build_session, fresh_work_dir, store
from lakekit.sources.folders import children, exists
from lakekit.sources.files import quarantine_write, report_export, table_overwrite

log = logging.getLogger(__name__)

FEEDS = [
    ("customer_ingestion", "shoppers", "customers"),
    ("product_ingestion", "products", "products"),
    ("employee_ingestion", "staff", "employees"),
    ("store_ingestion", "stores", "stores"),
    ("order_ingestion", "shop_orders", "orders"),
    ("payment_ingestion", "payments", "payments"),
]
AUDIT_SCHEMA = (
    "pipeline_name string, reason string, source_count bigint, target_count bigint, invalid_count bigint, "
    "duplicate_count bigint, status string, batch_id string, run_time timestamp"
)


def run_governed_ingestion(spark: SparkSession, root: str, work: str, batch_id: str = "batch",
                           source_format: str = "parquet") -> DataFrame:
    """Validate every governed feed; write bronze, one shared quarantine table and the ingestion audit.

    A feed that fails records zero counts with status FAILED and the others
    still run.  Returns the audit rows of this run.
    """
    feeds = GovernedFeeds(spark, root, source_format)
    now = datetime.now(timezone.utc)
    audits, rejects = [], []
    for pipeline, table, attr in FEEDS:
        try:
            result = getattr(feeds, attr)()
            result.accepted.drop("quarantine_reason").write.mode("overwrite").parquet(f"{work}/bronze/{attr}")
            rejects.append(result.quarantined.withColumns(
                {"feed_name": F.lit(attr), "record_id": F.col(f"{attr.rstrip('s')}_id").cast("string")}
            ))
            rows = ingestion_audit([(pipeline, feeds.raw(table), result)]).withColumn("status", F.lit("SUCCESS"))
        except Exception as exc:  # one failing feed is recorded, the others continue
            log.error("ingestion of %s failed: %s", pipeline, exc)
            rows = spark.createDataFrame(
                [(pipeline, "ALL", 0, 0, 0, 0, "FAILED")],
                "pipeline_name string, reason string, source_count bigint, target_count bigint, "
                "invalid_count bigint, duplicate_count bigint, status string",
            )
        audits.append(rows.withColumn("batch_id", F.lit(batch_id)).withColumn("run_time", F.lit(now)))
    if rejects:
        quarantine_write(rejects, f"{work}/quarantine")
    out = reduce(DataFrame.unionByName, audits)
    out.write.mode("append").parquet(f"{work}/audit/ingestion")
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{work}/audit/ingestion").where(F.col("batch_id") == batch_id)


def governed_feeds_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all governed feeds and return every rejected row from the shared quarantine table."""
    work = fresh_work_dir(spark, "governed_feeds")
    run_governed_ingestion(spark, root, work)
    return spark.read.parquet(f"{work}/quarantine").select("feed_name", "record_id", "quarantine_reason")


def run_governance_scan(spark: SparkSession, root: str, work: str) -> str:
    """Profile, classify, check and plan protection for the governed tables.

    Writes the profile, classification, compliance, masking-policy and
    row-policy registries and appends the audit log; returns the run status,
    FAILED when any table has a FAIL or ERROR step.
    """
    profiled = gov_plans.profile_tables(spark, root, gov_plans.GOVERNED_TABLES)
    if profiled[0] is not None:
        profiled[0].write.mode("overwrite").parquet(f"{work}/governance/profile")
        gov.classify_columns(profiled[0]).write.mode("overwrite").parquet(f"{work}/governance/classification")
        classes = spark.read.parquet(f"{work}/governance/classification")
        gov.column_compliance(classes).write.mode("append").parquet(f"{work}/governance/compliance_results")
        gov.masking_policies(classes).write.mode("overwrite").parquet(f"{work}/governance/masking_policies")
        missing = gov.tables_missing_row_policy(
            classes, spark.createDataFrame([(t,) for t in gov_plans.ACTIVE_ROW_POLICIES], "table_name string")
        )
        missing.write.mode("append").parquet(f"{work}/governance/row_policies")
    audit = store(gov_plans.governance_scan(spark, root, profiled=profiled), "governance-audit")
    audit.write.mode("append").parquet(f"{work}/governance/audit_log")
    failed = audit.where(F.col("status").isin("FAIL", "ERROR")).limit(1).count()
    return "FAILED" if failed else "SUCCESS"


def run_escalation(spark: SparkSession, root: str, work: str, as_of: datetime | None = None) -> DataFrame:
    """Append newly due escalation levels to the history; a rerun appends nothing."""
    history_path = f"{work}/escalation_history"
    history = spark.read.parquet(history_path) if exists(spark, history_path) else None
    due = alert_ops.incident_escalation(
        alert_plans.incident_state(spark, root), as_of or alert_plans.ESCALATION_AS_OF, history
    )
    due.write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)


def run_archive(spark: SparkSession, root: str, work: str) -> dict[str, str]:
    """Write archived alerts and incidents to the archive table and live ones to the live table."""
    split = alert_plans.ops_archive_split(spark, root)
    paths = {"archive": f"{work}/ops/archive", "live": f"{work}/ops/live"}
    split.where(F.col("archive_state") == "ARCHIVED").write.mode("overwrite").parquet(paths["archive"])
    split.where(F.col("archive_state") == "LIVE").write.mode("overwrite").parquet(paths["live"])
    return paths


def run_alert_outbox(spark: SparkSession, root: str, work: str) -> str:
    """Write the notification outbox; nothing is sent."""
    path = f"{work}/ops/outbox"
    alert_plans.alert_routing(spark, root).write.mode("overwrite").parquet(path)
    return path


def run_dashboard(spark: SparkSession, root: str, work: str) -> str:
    """Write the daily operations KPI table and export it as JSON."""
    path = f"{work}/ops/dashboard"
    ops_plans.operations_dashboard(spark, root).write.mode("overwrite").parquet(path)
    report_export(spark.read.parquet(path), f"{work}/ops/dashboard_json", "json")
    return path


def run_customer_layers(spark: SparkSession, root: str, work: str) -> dict[str, str]:
    """Overwrite the silver customer and transaction tables and the gold customer 360 and
    transaction tables (each write replaces the table's schema too)."""
    paths = {
        "silver_customers": f"{work}/silver/customers",
        "silver_transactions": f"{work}/silver/transactions",
        "gold_customer_360": f"{work}/gold/customer_360",
        "gold_transactions": f"{work}/gold/transactions",
    }
    table_overwrite(governed.customer_silver(spark, root), paths["silver_customers"])
    table_overwrite(governed.transaction_silver(spark, root), paths["silver_transactions"])
    customers = spark.read.parquet(paths["silver_customers"])
    transactions = spark.read.parquet(paths["silver_transactions"])
    table_overwrite(customer_360(customers, transactions), paths["gold_customer_360"])
    table_overwrite(transaction_calendar(transactions), paths["gold_transactions"])
    return paths


def run_lineage_registration(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Upsert the jobs' declared lineage into the registry; re-registering changes nothing.

    Each run writes the registry's next state to a new version folder; the last one
    that was written to its end is the current registry.
    """
    registry = f"{work}/lineage_registry"
    versions = children(spark, registry)
    done = [v for v in versions if exists(spark, f"{registry}/{v}/_SUCCESS")]
    current = spark.read.parquet(f"{registry}/{done[-1]}") if done else None
    edges = lineage_ops.lineage_edges(lineage_plans.declarations(spark), lineage_plans.source_classes(spark, root))
    version = f"{registry}/v{len(versions):08d}"
    lineage_ops.register_lineage(current, edges).write.parquet(version)
    return spark.read.parquet(version)


JOBS = {
    "sales-nightly": run_sales_medallion,
    "rental-warehouse": run_rental_warehouse,
    "rental-data-tests": run_rental_data_tests,
    "governed-ingestion": run_governed_ingestion,
    "governance-scan": run_governance_scan,
    "escalation": run_escalation,
    "archive": run_archive,
    "alert-outbox": run_alert_outbox,
    "dashboard": run_dashboard,
    "customer-layers": run_customer_layers,
    "lineage-registration": run_lineage_registration,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a lakekit job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one <table>.parquet per input")
    parser.add_argument("work", help="new folder for this run's outputs (shared storage on a cluster)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.tables, args.work)
    print(result if isinstance(result, (str, dict)) else "done")


if __name__ == "__main__":
    main()
