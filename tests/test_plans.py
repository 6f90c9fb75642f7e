"""Physical-plan checks: no row-at-a-time Python UDFs in batch views, filters
and column pruning reach the Parquet scan, and ordered scans over a whole
table never collapse it into one partition once it is large enough to split."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridsentry.operators.ordered import MIN_SPLIT_ROWS_CONF
from gridsentry.plans import logs, packets, sites
from gridsentry.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


BATCH_VIEWS = [
    packets.label_packets, packets.derive_alerts, packets.active_alerts,
    packets.active_alerts_by_feed, packets.system_metrics, packets.alert_rate_hourly,
    packets.protocol_mix, packets.protocol_mix_by_feed, packets.command_log,
    packets.response_baseline_all, packets.latency_deviation, packets.feed_silence,
    packets.packet_quality_report, packets.duplicate_packet_report,
    logs.correlation_edges_all, logs.chain_summary, logs.late_log_report,
    sites.site_alert_status, sites.threat_timeline,
]


@pytest.mark.parametrize("fn", BATCH_VIEWS, ids=[f.__name__ for f in BATCH_VIEWS])
def test_no_row_python_udfs(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(packets.alert_rate_hourly(spark, sf0001))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,protocol:string,is_anomaly:int," \
           "confidence_score:int>" in plan


UNKEYED = [packets.response_baseline_all, logs.late_log_report]
KEYED = [packets.response_baseline_by_feed, packets.latency_deviation, packets.feed_silence,
         packets.alert_bursts,
         packets.packet_quality_report, logs.correlation_edges_all]


def _split_plan(spark, fn, data_dir) -> str:
    spark.conf.set(MIN_SPLIT_ROWS_CONF, "0")
    try:
        return _plan(fn(spark, data_dir))
    finally:
        spark.conf.unset(MIN_SPLIT_ROWS_CONF)


@pytest.mark.parametrize("fn", UNKEYED, ids=[f.__name__ for f in UNKEYED])
def test_unkeyed_ordered_scans_split_the_table(spark, sf0001, fn):
    plan = _split_plan(spark, fn, sf0001)
    # The rows are windowed per value range; only the per-range summary (one
    # row per range) is gathered into one partition.
    assert "_bucket" in plan and "Window [" in plan


@pytest.mark.parametrize("fn", KEYED, ids=[f.__name__ for f in KEYED])
def test_keyed_ordered_scans_stay_partitioned(spark, sf0001, fn):
    plan = _split_plan(spark, fn, sf0001)
    assert "Window [" in plan and "SinglePartition" not in plan


SPLIT_CASES = [
    (packets.response_baseline_all, packets.RESPONSE_BASELINE_ALL_SQL),
    (packets.response_baseline_by_feed, packets.RESPONSE_BASELINE_BY_FEED_SQL),
    (packets.latency_deviation, packets.LATENCY_DEVIATION_SQL),
    (packets.feed_silence, packets.FEED_SILENCE_SQL),
    (packets.packet_quality_report, packets.PACKET_QUALITY_REPORT_SQL),
    (packets.alert_bursts, packets.ALERT_BURSTS_SQL),
    (sites.site_response_baseline, sites.SITE_RESPONSE_BASELINE_SQL),
    (logs.correlation_edges_all, logs.LOG_CORRELATION_EDGES_SQL),
    (logs.late_log_report, logs.LATE_LOG_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", SPLIT_CASES, ids=[c[0].__name__ for c in SPLIT_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_split_ordered_scans_match_sql(spark, fn, sql, which, sf001, odd_dir):
    from tests.compare import assert_same
    from tests.conftest import duck

    data_dir = sf001 if which == "sf0.01" else odd_dir
    spark.conf.set(MIN_SPLIT_ROWS_CONF, "0")
    try:
        assert_same(fn(spark, data_dir), duck(data_dir), sql)
    finally:
        spark.conf.unset(MIN_SPLIT_ROWS_CONF)


ALERT_VIEWS = [packets.derive_alerts, packets.admit_alerts, packets.format_alerts]


@pytest.mark.parametrize("fn", ALERT_VIEWS, ids=[f.__name__ for f in ALERT_VIEWS])
def test_alert_filters_reach_the_scan(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "EqualTo(is_anomaly,1)" in plan
    # Printed from the last step to the first: rows are filtered before they move.
    assert plan.index("Exchange") < plan.index("Filter")


def test_detector_moves_no_payload_text(spark, sf0001):
    from gridsentry.operators.model import packet_features
    from gridsentry.operators.retention import distinct_rows

    assert "info" not in distinct_rows(packet_features(tables.packets(spark, sf0001))).columns
