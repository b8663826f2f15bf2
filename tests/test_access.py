import pytest

from lakekit.plans import access, access_sql
from oracle import assert_same, data_root, duck

CASES = [
    (access.asset_compliance, access_sql.ASSET_COMPLIANCE_SQL),
    (access.governance_metrics, access_sql.GOVERNANCE_METRICS_SQL),
    (access.metadata_issues, access_sql.METADATA_ISSUES_SQL),
    (access.policy_row_filter, access_sql.POLICY_ROW_FILTER_SQL),
    (access.mapping_row_filter, access_sql.MAPPING_ROW_FILTER_SQL),
    (access.effective_access, access_sql.EFFECTIVE_ACCESS_SQL),
    (access.sensitive_access_audit, access_sql.SENSITIVE_ACCESS_AUDIT_SQL),
    (access.access_review, access_sql.ACCESS_REVIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    result = query(spark, root)
    assert_same(result, duck(root), sql)
    assert not result.isEmpty()


def test_review_counts_every_read_once(spark, sf001):
    review = access.access_review(spark, sf001)
    assert {r.finding for r in review.select("finding").distinct().collect()} == {"UNAUTHORISED", "UNUSED", "IN_USE"}
    assert review.agg({"reads": "sum"}).first()[0] == access.sensitive_access_audit(spark, sf001).agg({"access_count": "sum"}).first()[0]
