"""Row filters, effective access, access audits, asset compliance and tags.

All registries here are made up for the tests: principals, grants, mappings,
owners and access logs are invented names and values.
"""

import tempfile
from datetime import date, datetime, timezone

from lakekit.functions.masks import Principal
from lakekit.operators import governance, security

UTC = timezone.utc


def _orders(spark):
    rows = [("o1", "WEST"), ("o2", "EAST"), ("o3", "west"), ("o4", None), ("o5", "NORTH"), ("o1", "WEST")]
    return spark.createDataFrame(rows, "order_id string, region string")


def test_policy_filter_uses_active_entries_of_the_user(spark):
    policies = spark.createDataFrame(
        [("ann", "REGION", "WEST", "orders", True), ("ann", "REGION", "EAST", "orders", False),
         ("ann", "REGION", "NORTH", "other", True), ("bob", "REGION", "NORTH", "orders", True),
         ("ann", "REGION", "WEST", "orders", True)],
        "principal_name string, access_type string, access_value string, object_name string, is_active boolean",
    )
    got = security.row_filter_by_policy(_orders(spark), "region", policies, "orders", "REGION", Principal.of("ann"))
    assert sorted(r.order_id for r in got.collect()) == ["o1", "o1"]
    admin = Principal.of("root", "data_governance_admins")
    assert security.row_filter_by_policy(_orders(spark), "region", policies, "orders", "REGION", admin).count() == 6


def _mapping(spark, rows):
    return spark.createDataFrame(
        rows, "principal_type string, principal_name string, region string, access_status string, "
              "effective_from date, effective_to date",
    )


def test_mapping_filter_matches_case_dates_and_wildcards(spark):
    mapping = _mapping(spark, [
        ("GROUP", "SALES_WEST", "West", "active", date(2026, 1, 1), None),
        ("GROUP", "sales_west", "EAST", "ACTIVE", date(2025, 1, 1), date(2026, 1, 31)),
        ("GROUP", "sales_west", "NORTH", "INACTIVE", date(2025, 1, 1), None),
        ("GROUP", "ALL", "NORTH", "ACTIVE", date(2026, 6, 30), date(2026, 6, 30)),
    ])
    p = Principal.of("rep", "sales_west")
    got = security.row_filter_by_mapping(_orders(spark), "region", mapping, p, date(2026, 6, 30))
    assert sorted(r.order_id for r in got.collect()) == ["o1", "o1", "o3", "o5"]
    everything = _mapping(spark, [("GROUP", "sales_west", "ALL", "ACTIVE", date(2020, 1, 1), None)])
    assert security.row_filter_by_mapping(_orders(spark), "region", everything, p, date(2026, 6, 30)).count() == 6


def test_effective_access_keeps_the_strongest_level(spark):
    members = spark.createDataFrame([("ann", "eng"), ("ann", "eng"), ("bob", "bi"), ("cy", "none"), ("ann", "bi"), ("dee", "data")],
                                    "user string, group string")
    group_roles = spark.createDataFrame([("eng", "DATA_ENGINEER"), ("bi", "BI_READER"), ("data", "DATA_ANALYST")], "group string, role string")
    assets = spark.createDataFrame([("b1", "bronze"), ("g1", "gold"), ("gov", "governance")],
                                   "table_name string, layer string")
    rows = {(r.user, r.table_name, r.privilege, r.access_level)
            for r in security.effective_access(members, group_roles, assets).collect()}
    assert rows == {
        ("ann", "b1", "SELECT", "FULL"), ("ann", "b1", "MODIFY", "FULL"), ("ann", "g1", "SELECT", "READ_ONLY"),
        ("bob", "g1", "SELECT", "READ_ONLY"), ("dee", "g1", "SELECT", "MASKED"),
    }
    grants = spark.createDataFrame(
        [("dee", "gold", "*", "SELECT", "FULL"), ("none", "bronze", "b1", "SELECT", "READ_ONLY"), ("x", "gold", "*", "SELECT", "FULL")],
        "principal string, layer string, table_name string, privilege string, access_level string")
    more = {(r.user, r.table_name, r.privilege, r.access_level)
            for r in security.effective_access(members, group_roles, assets, grants=grants).collect()}
    assert more == rows - {("dee", "g1", "SELECT", "MASKED")} | {("dee", "g1", "SELECT", "FULL"), ("cy", "b1", "SELECT", "READ_ONLY")}


def test_sensitive_access_audit_window(spark):
    log = spark.createDataFrame(
        [("ann", "cards", datetime(2026, 6, 30, 23, 0, tzinfo=UTC)), ("ann", "cards", datetime(2026, 4, 1, tzinfo=UTC)),
         ("ann", "cards", datetime(2026, 4, 2, tzinfo=UTC)), ("bob", "public", datetime(2026, 6, 1, tzinfo=UTC)),
         ("cy", "cards", datetime(2026, 7, 1, tzinfo=UTC))],
        "user string, table_name string, access_time timestamp",
    )
    sensitive = spark.createDataFrame([("cards",)], "table_name string")
    rows = [tuple(r) for r in security.sensitive_access_audit(log, sensitive, date(2026, 6, 30), 90).collect()]
    assert rows == [("ann", "cards", 2, datetime(2026, 6, 30, 23, 0))]


def _classes(spark):
    return spark.createDataFrame(
        [("t1", "email", "PII", True, False, False), ("t1", "id", "INTERNAL", False, False, False),
         ("t2", "amount", "INTERNAL", False, False, False), ("t3", "card", "PCI", False, False, True)],
        "table_name string, column_name string, classification string, contains_pii boolean, "
        "contains_financial_data boolean, contains_pci_data boolean",
    )


def test_asset_compliance_metrics_and_issues(spark):
    owners = spark.createDataFrame([("t1", "team", "CRITICAL"), ("t2", " ", "LOW"), ("t3", None, "CRITICAL")],
                                   "table_name string, business_owner string, criticality string")
    policies = spark.createDataFrame([("t1", "ACTIVE"), ("t3", "PROPOSED")], "table_name string, policy_status string")
    assets = governance.asset_registry(_classes(spark), owners)
    report = {r.table_name: r for r in governance.asset_compliance(assets, policies).collect()}
    assert report["t1"].compliance_status == "COMPLIANT" and report["t1"].data_classification == "PII"
    assert report["t3"].compliance_status == "NON_COMPLIANT" and report["t3"].data_classification == "PCI"
    assert report["t2"].compliance_status == "COMPLIANT"
    m = governance.governance_metrics(governance.asset_compliance(assets, policies)).first()
    assert (m.total_assets, m.compliant_assets, m.non_compliant_assets, m.pii_assets, m.pci_assets) == (3, 2, 1, 1, 1)
    issues = {(r.table_name, r.issue_type) for r in governance.metadata_issues(assets, policies).collect()}
    assert issues == {("t2", "MISSING_OWNER"), ("t3", "MISSING_OWNER"), ("t3", "CRITICAL_ASSET_WITHOUT_OWNER"),
                      ("t3", "SENSITIVE_WITHOUT_ROW_POLICY")}


def test_curated_tags_override_automatic_classes(spark):
    curated = spark.createDataFrame([("t2", "amount", "FINANCIAL"), ("t1", "id", "PUBLIC")],
                                    "table_name string, column_name string, tag string")
    tags = {(r.table_name, r.column_name): r for r in governance.column_tags(_classes(spark), curated).collect()}
    assert (tags[("t2", "amount")].tag, tags[("t2", "amount")].tag_source) == ("FINANCIAL", "CURATED")
    assert tags[("t2", "amount")].masking_required and tags[("t2", "amount")].access_restricted
    assert (tags[("t1", "id")].classification_level, tags[("t1", "id")].access_restricted) == (1, False)
    assert tags[("t1", "email")].tag_source == "AUTOMATIC" and tags[("t1", "email")].classification_level == 4


def test_alert_stream_restart_adds_and_drops_nothing(spark, sf001):
    from lakekit.streaming.alerts import stream_alert_dedupe

    work = tempfile.mkdtemp(prefix="lakekit-alerts-")
    first = sorted(r.alert_id for r in stream_alert_dedupe(spark, sf001, work).collect())
    second = sorted(r.alert_id for r in stream_alert_dedupe(spark, sf001, work).collect())
    assert first == second and len(first) > 0
