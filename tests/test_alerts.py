import pytest

from lakekit.plans import alerts, alerts_sql
from oracle import assert_same, data_root, duck

CASES = [
    (alerts.root_cause_report, alerts_sql.ROOT_CAUSE_REPORT_SQL),
    (alerts.alert_dedupe, alerts_sql.ALERT_DEDUPE_SQL),
    (alerts.alert_stream_dedupe, alerts_sql.ALERT_STREAM_DEDUPE_SQL),
    (alerts.alert_routing, alerts_sql.ALERT_ROUTING_SQL),
    (alerts.alert_state, alerts_sql.ALERT_STATE_SQL),
    (alerts.alert_statistics, alerts_sql.ALERT_STATISTICS_SQL),
    (alerts.incident_state, alerts_sql.INCIDENT_STATE_SQL),
    (alerts.ops_archive_split, alerts_sql.OPS_ARCHIVE_SPLIT_SQL),
    (alerts.incident_duplicates, alerts_sql.INCIDENT_DUPLICATES_SQL),
    (alerts.incident_escalation, alerts_sql.INCIDENT_ESCALATION_SQL),
    (alerts.escalation_statistics, alerts_sql.ESCALATION_STATISTICS_SQL),
    (alerts.incident_distribution, alerts_sql.INCIDENT_DISTRIBUTION_SQL),
    (alerts.incident_summary, alerts_sql.INCIDENT_SUMMARY_SQL),
    (alerts.top_recurring_incidents, alerts_sql.TOP_RECURRING_INCIDENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)
