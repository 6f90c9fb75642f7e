"""Log, site and threat views against their reference SQL."""

from __future__ import annotations

import pytest

from gridsentry.plans import logs as L
from gridsentry.plans import sites as S
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (L.classify_logs, L.CLASSIFY_LOGS_SQL),
    (L.source_timeline, L.SOURCE_TIMELINE_SQL),
    (L.merge_logs, L.MERGE_LOGS_SQL),
    (L.correlation_chains, L.CORRELATION_CHAINS_SQL),
    (L.correlation_edges, L.CORRELATION_EDGES_SQL),
    (L.correlation_edges_all, L.LOG_CORRELATION_EDGES_SQL),
    (L.chain_summary, L.CHAIN_SUMMARY_SQL),
    (L.late_log_report, L.LATE_LOG_REPORT_SQL),
    (L.log_source_hourly, L.LOG_SOURCE_HOURLY_SQL),
    (L.sensor_log_table, L.SENSOR_LOG_TABLE_SQL),
    (S.site_status, S.SITE_STATUS_SQL),
    (S.site_alert_status, S.SITE_ALERT_STATUS_SQL),
    (S.threat_timeline, S.THREAT_TIMELINE_SQL),
    (S.site_threat_timeline, S.SITE_THREAT_TIMELINE_SQL),
    (S.threat_base_hourly, S.THREAT_BASE_HOURLY_SQL),
    (S.site_response_baseline, S.SITE_RESPONSE_BASELINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_view_matches_sql(spark, fn, sql, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(fn(spark, data_dir), duck(data_dir), sql)
