"""Jobs that write tables: audits, registries, history, archive, outbox, exports."""

import os
import tempfile

from pyspark.sql import functions as F

from lakekit.plans import jobs


def _work():
    """A new folder, named by a URI as shared storage is."""
    return "file:" + tempfile.mkdtemp(prefix="lakekit-job-")


def test_governed_ingestion_writes_layers_and_audit(spark, sf001):
    work = _work()
    audit = {(r.pipeline_name, r.reason): r for r in jobs.run_governed_ingestion(spark, sf001, work).collect()}
    assert all(r.status == "SUCCESS" for r in audit.values())
    cust = audit[("customer_ingestion", "ALL")]
    assert spark.read.parquet(f"{work}/bronze/customers").count() == cust.target_count
    assert spark.read.parquet(f"{work}/quarantine").where("feed_name = 'customers'").count() == cust.invalid_count


def test_escalation_rerun_appends_nothing(spark, sf001):
    work = _work()
    first = jobs.run_escalation(spark, sf001, work).count()
    assert jobs.run_escalation(spark, sf001, work).count() == first


def test_archive_split_is_complete_and_disjoint(spark, sf001):
    work = _work()
    paths = jobs.run_archive(spark, sf001, work)
    archive = spark.read.parquet(paths["archive"])
    live = spark.read.parquet(paths["live"])
    keys = ["entity_type", "entity_id"]
    assert archive.select(keys).intersect(live.select(keys)).count() == 0
    assert archive.where(F.col("archive_state") != "ARCHIVED").count() == 0


def test_outbox_and_dashboard_exports(spark, sf001):
    work = _work()
    assert spark.read.parquet(jobs.run_alert_outbox(spark, sf001, work)).count() > 0
    jobs.run_dashboard(spark, sf001, work)
    assert spark.read.json(f"{work}/ops/dashboard_json").count() == spark.read.parquet(f"{work}/ops/dashboard").count()


def test_governed_ingestion_reads_csv_feeds(spark, sf001):
    from lakekit.plans.governed import GovernedFeeds

    # Made-up customer feed: one clean row, one blank id, one repeated id.
    src = tempfile.mkdtemp(prefix="lakekit-feed-")
    header = ("customer_id,first_name,last_name,email,phone,date_of_birth,customer_type,status,loyalty_tier,"
              "address_line1,city,state,postal_code,country,registration_date,created_at\n")
    rows = [
        "C1, ann ,Lee,a@x.io,555,1990-01-01,retail,active,GOLD,1 Road,Pune,mh,411001,IN,2024-01-01,2026-01-01T00:00:00Z",
        " ,Bo,Kim,b@x.io,556,1991-01-01,retail,active,GOLD,2 Road,Pune,mh,411001,IN,2024-01-01,2026-01-01T00:00:00Z",
        "C2,Cy,Ng,c@x.io,557,1992-01-01,retail,active,GOLD,3 Road,Pune,mh,411001,IN,2024-01-01,2026-01-01T00:00:00Z",
        "C2,Cy,Ng,c@x.io,557,1992-01-01,retail,inactive,GOLD,3 Road,Pune,mh,411001,IN,2024-01-01,2026-01-02T00:00:00Z",
    ]
    with open(os.path.join(src, "shoppers.csv"), "w") as f:
        f.write(header + "\n".join(rows) + "\n")
    result = GovernedFeeds(spark, src, "csv").customers()
    reasons = sorted((r.customer_id, r.quarantine_reason or "") for r in result.tagged().collect())
    assert reasons == [("", "REQUIRED_FIELD_MISSING"), ("C1", ""), ("C2", ""), ("C2", "DUPLICATE_CUSTOMER_ID"),
                       ("C2", "DUPLICATE_CUSTOMER_ID")]
    accepted = {r.customer_id: r for r in result.accepted.collect()}
    assert accepted["C1"].first_name == "ann" and accepted["C1"].state == "MH" and accepted["C2"].status == "ACTIVE"


def test_customer_layers_and_lineage_registry(spark, sf001):
    work = _work()
    paths = jobs.run_customer_layers(spark, sf001, work)
    c360 = spark.read.parquet(paths["gold_customer_360"])
    assert c360.count() == spark.read.parquet(paths["silver_customers"]).count()
    first = jobs.run_lineage_registration(spark, sf001, work)
    second = jobs.run_lineage_registration(spark, sf001, work)
    assert first.count() == second.count() and first.exceptAll(second).count() == 0
