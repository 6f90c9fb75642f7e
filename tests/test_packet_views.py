"""Packet views against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from gridsentry.plans import packets as P
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (P.label_packets, P.LABEL_PACKETS_SQL),
    (P.derive_alerts, P.DERIVE_ALERTS_SQL),
    (P.admit_alerts, P.ADMIT_ALERTS_SQL),
    (P.active_alerts, P.ACTIVE_ALERTS_SQL),
    (P.active_alerts_by_feed, P.ACTIVE_ALERTS_BY_FEED_SQL),
    (P.format_alerts, P.FORMAT_ALERTS_SQL),
    (P.active_threat_history, P.ACTIVE_THREAT_HISTORY_SQL),
    (P.system_metrics, P.SYSTEM_METRICS_SQL),
    (P.insights, P.INSIGHTS_SQL),
    (P.top_alert_sources, P.TOP_ALERT_SOURCES_SQL),
    (P.alert_rate_hourly, P.ALERT_RATE_HOURLY_SQL),
    (P.protocol_events, P.PROTOCOL_EVENTS_SQL),
    (P.retain_last_packets, P.RETAIN_LAST_SQL),
    (P.protocol_counts, P.PROTOCOL_COUNTS_SQL),
    (P.protocol_pivot, P.PROTOCOL_PIVOT_SQL),
    (P.protocol_mix, P.PROTOCOL_MIX_SQL),
    (P.protocol_mix_all, P.PROTOCOL_MIX_ALL_SQL),
    (P.protocol_mix_by_feed, P.PROTOCOL_MIX_BY_FEED_SQL),
    (P.command_log, P.COMMAND_LOG_SQL),
    (P.recent_anomalies, P.RECENT_ANOMALIES_SQL),
    (P.response_baseline, P.RESPONSE_BASELINE_SQL),
    (P.response_baseline_all, P.RESPONSE_BASELINE_ALL_SQL),
    (P.response_baseline_by_feed, P.RESPONSE_BASELINE_BY_FEED_SQL),
    (P.latency_deviation, P.LATENCY_DEVIATION_SQL),
    (P.feed_silence, P.FEED_SILENCE_SQL),
    (P.duplicate_packet_report, P.DUPLICATE_PACKET_REPORT_SQL),
    (P.packet_quality_report, P.PACKET_QUALITY_REPORT_SQL),
    (P.alert_bursts, P.ALERT_BURSTS_SQL),
    (P.latency_forecast, P.LATENCY_FORECAST_SQL),
    (P.new_connections, P.NEW_CONNECTIONS_SQL),
    (P.protocol_command_profile, P.PROTOCOL_COMMAND_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_packet_view_matches_sql(spark, fn, sql, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


ZONED = [(P.command_log, P.COMMAND_LOG_SQL), (P.alert_rate_hourly, P.ALERT_RATE_HOURLY_SQL),
         (P.format_alerts, P.FORMAT_ALERTS_SQL), (P.recent_anomalies, P.RECENT_ANOMALIES_SQL),
         (P.feed_silence, P.FEED_SILENCE_SQL)]


@pytest.mark.parametrize("fn,sql", ZONED, ids=[c[0].__name__ for c in ZONED])
def test_time_views_ignore_session_zone(spark, fn, sql, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(fn(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
