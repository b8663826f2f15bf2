import pytest
from pyspark.sql import functions as F

from lakekit.plans import governance, governance_sql
from oracle import assert_same, data_root, duck

CASES = [
    (governance.column_tags, governance_sql.COLUMN_TAGS_SQL),
    (governance.column_profile, governance_sql.COLUMN_PROFILE_SQL),
    (governance.column_classification, governance_sql.COLUMN_CLASSIFICATION_SQL),
    (governance.column_compliance, governance_sql.COLUMN_COMPLIANCE_SQL),
    (governance.compliance_summary, governance_sql.COMPLIANCE_SUMMARY_SQL),
    (governance.tables_missing_row_policy, governance_sql.TABLES_MISSING_ROW_POLICY_SQL),
    (governance.masking_policy_plan, governance_sql.MASKING_POLICY_PLAN_SQL),
    (governance.apply_masking_policies, governance_sql.APPLY_MASKING_POLICIES_SQL),
    (governance.governance_scan, governance_sql.GOVERNANCE_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


def test_missing_table_is_logged_as_error(spark, sf001):
    audit = governance.governance_scan(spark, sf001, ["shoppers", "no_such_table"])
    rows = {(r.table_name, r.step): (r.status, r.severity) for r in audit.collect()}
    assert rows[("no_such_table", "PROFILE")] == ("ERROR", "CRITICAL")
    assert rows[("shoppers", "PROFILE")] == ("PASS", "INFO")


def test_an_unreadable_table_is_reported_and_the_others_are_scanned(spark, sf001, tmp_path):
    for name in governance.GOVERNED_TABLES[:2]:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    # A made-up damaged file.
    (tmp_path / "payments.parquet").write_bytes(b"PAR1 this is no table PAR1")
    audit = {(r.table_name, r.step): (r.status, r.severity) for r in governance.governance_scan(spark, str(tmp_path)).collect()}
    assert audit["payments", "PROFILE"] == ("ERROR", "CRITICAL")
    assert audit["shoppers", "PROFILE"] == ("PASS", "INFO")


def test_profile_does_not_depend_on_the_session_zone(spark):
    from lakekit.operators.governance import profile_table

    # Two instants an hour apart that share their wall time in New York.
    rows = spark.range(2).select((F.lit(1793511000) + F.col("id") * 3600).cast("timestamp").alias("t"))
    zone, seen = spark.conf.get("spark.sql.session.timeZone"), []
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        seen.append(profile_table(rows, "x").select("distinct_count", "min_value", "max_value").first())
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1] and seen[0].distinct_count == 2
